"""Online learning of latent factors from batches of new ratings, without reprocessing earlier batches.

The state of an entity (a user or an item) is its factor vector and the running sum of its normal equations,
as in recursive least squares. Each step adds its equations, built from the other side's current vectors,
and re-solves every entity that appears in the step.

Each step is one job that writes one *delta*: the updated state of its entities, each keyed by the next step
in which that entity appears. The row keyed by a step is therefore the state just before that step, and all
predictions are computed at the end with a single join of the events to the deltas.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, struct

from tasteweave.functions import aliased_columns
from tasteweave.functions.vectors import array_of, components
from tasteweave.operators import ridge
from tasteweave.operators.factors import FactorModel
from tasteweave.operators.ratings import (
    ENTITY_KINDS,
    ENTITY_KEY,
    OTHER_KIND,
    explode_by_entity,
    select_entity_kind,
)
from tasteweave.operators.skew import find_hot_keys, lookup_join_both
from tasteweave.operators.sweeps import ChainedSweeps
from tasteweave.sources.scratch import materialize, scratch_path, with_row_ids

# Regularization toward an entity's initial vector: its stored vector, or the mean for its kind on a cold start.
STORED_PRIOR_STRENGTH = 4.0
COLD_START_PRIOR_STRENGTH = 2.0


def build_initial_state(model: FactorModel) -> DataFrame:
    return _add_prior_equations(model.factors(), model.rank, STORED_PRIOR_STRENGTH)


def compute_mean_vectors(model: FactorModel) -> DataFrame:
    """Return the model's mean user vector and mean item vector as (kind, typical) rows."""
    mean_expr = array_of(f"avg({x})" for x in components("features", model.rank))
    return model.factors().groupBy("kind").agg(*aliased_columns(typical=mean_expr))


def predict_and_update(
    state: DataFrame, events: DataFrame, mean_vectors: DataFrame, rank: int
) -> tuple[DataFrame, DataFrame]:
    """Process `events` in `step` order, predicting each step from the current state before training on it.

    Returns the events with `prediction` in place of `step`, and the final state of their entities.
    """
    entities = with_row_ids(
        _init_entity_states(state, events, mean_vectors, rank), "code"
    )
    users, items = (
        select_entity_kind(entities, kind, f"code AS {kind}") for kind in ENTITY_KINDS
    )
    encoded_events = materialize(lookup_join_both(events, users, items, repeats=True))
    cells = encoded_events.groupBy("step", *ENTITY_KINDS).agg(
        *aliased_columns(n_rows="double(count(*))", row_mean="avg(rating)")
    )
    self_links = entities.selectExpr(
        "code AS user", "code AS item", "steps", "posexplode(steps) AS (turn, step)"
    )
    self_links = self_links.selectExpr(
        "step", *ENTITY_KINDS, "get(steps, turn + 1) AS next_step"
    )
    links = materialize(cells.unionByName(self_links, allowMissingColumns=True))
    states = _compute_state_deltas(entities.drop(*ENTITY_KEY, "steps"), links, rank)

    # Build a single model with a separate vector for each (step, entity).
    vectors = states.filter("forecasts AND step IS NOT NULL").selectExpr(
        "step || ' ' || code", "features"
    )
    model = FactorModel(
        vectors.toDF("user_id", "features"), vectors.toDF("item_id", "features"), rank
    )
    event_struct = struct(*events.drop("step").columns).alias("event")
    requests = encoded_events.select(
        event_struct,
        *aliased_columns(user_id="step || ' ' || user", item_id="step || ' ' || item"),
    )
    final_states = entities.select(*ENTITY_KEY, "code").join(
        states.filter("step IS NULL"), "code"
    )
    predictions = model.predict(requests, keep_cold=True).select(
        "event.*", "prediction"
    )
    return predictions, final_states.select(*ENTITY_KEY, "features", "sums.*")


def _init_entity_states(
    state: DataFrame, events: DataFrame, mean_vectors: DataFrame, rank: int
) -> DataFrame:
    """Return each entity in `events` with its normal equations (`sums`) and all its `steps`, keyed by its first step.

    A new entity is initialized to the mean vector for its kind, or to all ones if there is none. That initial
    state has `forecasts` set to false, so it is not used for predictions.
    """
    entity_steps = (
        explode_by_entity(events, "step")
        .groupBy(ENTITY_KEY)
        .agg(*aliased_columns(steps="sort_array(collect_set(step))"))
    )
    entities = entity_steps.join(state, ENTITY_KEY, "left").join(
        broadcast(mean_vectors), "kind", "left"
    )
    equation_cols = list(ridge.equation_columns(rank))
    initial_states = entities.selectExpr(
        *ENTITY_KEY,
        "steps",
        "string(steps[0]) AS step",
        "features IS NOT NULL AS forecasts",
        f"coalesce(features, typical, array_repeat(1D, {rank})) AS features",
        f"struct({', '.join(equation_cols)}) AS known",
    )
    sums = struct(
        *aliased_columns(
            **{name: f"coalesce(known.{name}, {name})" for name in equation_cols}
        )
    )
    return (
        _add_prior_equations(initial_states, rank, COLD_START_PRIOR_STRENGTH)
        .withColumn("sums", sums)
        .drop("known", *equation_cols)
    )


def _compute_state_deltas(
    initial_states: DataFrame, links: DataFrame, rank: int
) -> DataFrame:
    """Return `initial_states` plus every step's delta. `links` holds each step's rating cells and entity self-links.

    Deltas are compacted on a binary-counter schedule: a new delta also copies the unconsumed rows of the last few,
    with `forecasts` set to false. Deltas read per step and rewrites per row are thus logarithmic in the step count.
    """
    spark = links.sparkSession
    schema = initial_states.schema
    steps = sorted(row.step for row in links.select("step").distinct().collect())
    paths = [scratch_path(spark, "delta") for _ in range(len(steps) + 1)]
    initial_states.sortWithinPartitions("step").write.parquet(paths[0])
    active_paths = paths[:1]
    # String literals are not inlined in generated code, so casting the step lets Spark compile once for all steps.
    string_step_links = links.withColumn("step", F.col("step").cast("string"))
    with ChainedSweeps(
        string_step_links, find_hot_keys(links, *ENTITY_KINDS), sorted_by="step"
    ) as sweeps:
        reader = sweeps.spark.read.schema(schema)
        for step_index, step in enumerate(steps, 1):
            delta = sweeps.spark.sql(
                _build_step_query(sweeps, step, rank),
                states=reader.parquet(*active_paths),
            )
            if paths_to_compact := [
                active_paths.pop()
                for _ in range((step_index & -step_index).bit_length() - 1)
            ]:
                pending_states = reader.parquet(*paths_to_compact).filter(
                    f"bigint(step) > {step}"
                )
                delta = delta.unionByName(
                    pending_states.withColumn("forecasts", lit(False))
                )
            delta.write.parquet(paths[step_index])
            active_paths.append(paths[step_index])
    return spark.read.schema(schema).parquet(*paths)


def _build_step_query(sweeps: ChainedSweeps, step: int, rank: int) -> str:
    """Build the SQL query that computes one step's delta from the `{states}` table.

    Users are solved first, then items against the updated user vectors, so an error is not corrected twice. In both
    sweeps, an entity's self-link supplies its accumulated normal equations.
    """
    terms = ridge.terms(rank, reg=0.0)
    sum_exprs = ", ".join(
        f"sum(if(user = item, sums.{name}, {term})) AS {name}"
        for name, term in terms.items()
    )
    query = f"SELECT code AS item, features, sums FROM {{states}} WHERE step = '{step}'"
    for kind in ENTITY_KINDS:
        join_query = (
            f"{sweeps.attach_query(OTHER_KIND[kind], query)} WHERE step = '{step}'"
        )
        agg_query = f"SELECT {kind}, max(next_step) AS due, {sum_exprs} FROM ({join_query}) GROUP BY {kind}"
        state_query = f"SELECT *, struct({', '.join(terms)}) AS sums FROM ({agg_query})"
        query = ridge.solve_query(state_query, [kind, "due", "sums"], rank)
    return f"SELECT item AS code, string(due) AS step, true AS forecasts, features, sums FROM ({query})"


def _add_prior_equations(entities: DataFrame, rank: int, strength: float) -> DataFrame:
    """Add the normal equations for the prior strength * |x - features|^2, whose solution is `features` itself."""

    def entry_expr(row: int, col: int) -> str:
        return (
            f"{strength}D * features[{row}]"
            if col == rank
            else f"{strength if row == col else 0}D"
        )

    entries = [
        f"{entry_expr(*position)} AS {name}"
        for name, position in ridge.equation_columns(rank).items()
    ]
    return entities.selectExpr("*", *entries)
