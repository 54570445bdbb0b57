"""Streaming jobs. Each job stores its tables and checkpoint in one directory and resumes from it on restart."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tasteweave.functions import aliased_columns
from tasteweave.operators import online
from tasteweave.operators.factors import FactorModel
from tasteweave.operators.feed import ACTED_AT, latest_events, rating_events, utc_date
from tasteweave.operators.ids import distinct_ids
from tasteweave.operators.neighborhood import NeighborhoodModel, VotingConfig
from tasteweave.operators.ratings import ENTITY_KEY, PAIR_KEY, request_pairs, user_means
from tasteweave.operators.serving import ServedModel
from tasteweave.operators.skew import lookup_join
from tasteweave.plans.uploads import split_uploads
from tasteweave.sources import text
from tasteweave.sources.scratch import materialize
from tasteweave.sources.stages import ResumableStages
from tasteweave.sources.stored import KeyedTable, StoredTable
from tasteweave.sources.tables import RATINGS_SCHEMA
from tasteweave.streaming.runner import start, file_stream_reader

LEARNING_STEP = timedelta(days=1)
_EVENT_COLUMNS = ["event_id", *PAIR_KEY, "rating"]
_SCORED_SCHEMA = f"event_id bigint, {RATINGS_SCHEMA}, prediction double"


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and its main output table."""

    query: StreamingQuery
    table: StoredTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.table.read()


def ingest_uploads(
    spark: SparkSession, inbox: str, folder: str, interval: str | None = None
) -> RunningJob:
    """Ingest files from `inbox`, appending valid lines to `ratings` and invalid lines to `quarantine`.

    Each file or directory of part files must appear in the inbox atomically, for example through a move.
    """
    ratings_table = StoredTable(
        spark, f"{folder}/ratings", schema=f"file_name string, {RATINGS_SCHEMA}"
    )
    quarantine_table = StoredTable(spark, f"{folder}/quarantine")
    file_name = text.upload_name(spark, inbox)

    def process_batch(lines: DataFrame, batch_label: str) -> None:
        valid, invalid = split_uploads(text.number_lines(lines, file_name, inbox))
        ratings_table.append(valid, batch_label)
        quarantine_table.append(invalid, batch_label)

    line_stream = text.with_source(
        file_stream_reader(spark).text(inbox, recursiveFileLookup=True)
    )
    return RunningJob(
        start(
            line_stream,
            folder,
            process_batch,
            interval=interval,
            prepare=text.with_position,
        ),
        ratings_table,
    )


def keep_latest_ratings(
    feed: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Upsert the latest rating for each user-item pair into `ratings`.

    An older event never overrides a newer update or delete.
    """
    table = KeyedTable(
        feed.sparkSession,
        f"{folder}/ratings",
        PAIR_KEY,
        f"{RATINGS_SCHEMA}, event_id bigint",
    )
    latest = latest_events(feed).select(*PAIR_KEY, "rating", "event_id", "deleted")
    return RunningJob(start(latest, folder, table.merge, "update", interval), table)


def maintain_user_means(
    history: DataFrame, feed: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Maintain each user's rating count and mean in `means`, initialized from `history`. Deletes are ignored."""
    table = KeyedTable(feed.sparkSession, f"{folder}/means", ["user_id"])
    if not table.exists():
        table.replace(user_means(history))

    def process_batch(events: DataFrame, batch_label: str) -> None:
        batch_means = user_means(events)
        partial_means = batch_means.unionByName(table.read_for(events))
        agg_exprs = aliased_columns(
            n_ratings="sum(n_ratings)",
            mean_rating="sum(n_ratings * mean_rating) / sum(n_ratings)",
        )
        table.merge(partial_means.groupBy("user_id").agg(*agg_exprs), batch_label)

    return RunningJob(
        start(
            rating_events(feed).select("user_id", "rating"),
            folder,
            process_batch,
            interval=interval,
        ),
        table,
    )


def score_with_neighbors(
    history: DataFrame,
    feed: DataFrame,
    folder: str,
    voting: VotingConfig = VotingConfig(),
    interval: str | None = None,
) -> RunningJob:
    """Score events into `scored` with a neighborhood model that is fitted on `history` and saved in `model`."""
    persist_stage = ResumableStages(f"{folder}/model", history).keep
    model = ServedModel.of(
        NeighborhoodModel.fit(history, persist_stage), voting, persist_stage
    )
    table = StoredTable(feed.sparkSession, f"{folder}/scored", schema=_SCORED_SCHEMA)

    def process_batch(events: DataFrame, batch_label: str) -> None:
        join_key_expr = "to_json(struct(user_id, item_id)) AS pair"
        predictions = materialize(
            model.predict(request_pairs(events)).selectExpr(join_key_expr, "prediction")
        )
        scored = lookup_join(
            events.selectExpr("*", join_key_expr), predictions, "pair", "event_id"
        )
        table.append(scored.select(*_EVENT_COLUMNS, "prediction"), batch_label)

    return RunningJob(
        start(
            rating_events(feed).select(_EVENT_COLUMNS),
            folder,
            process_batch,
            interval=interval,
        ),
        table,
    )


def monitor_daily_error(
    model: FactorModel, feed: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Maintain the model's coverage and RMSE per UTC day in `daily`. Late events count toward their event date."""
    schema = "rated_on date, n_events bigint, n_scored bigint, squared_error double, rmse double"
    table = StoredTable(feed.sparkSession, f"{folder}/daily", schema=schema)

    def process_batch(events: DataFrame, batch_label: str) -> None:
        event_counts = events.groupBy(events.columns).agg(
            *aliased_columns(n="count(*)")
        )
        batch_metrics = model.predict(event_counts, keep_cold=True).selectExpr(
            "rated_on",
            "n AS n_events",
            "if(prediction IS NULL, 0, n) AS n_scored",
            "n * pow(rating - prediction, 2) AS squared_error",
        )
        agg_exprs = aliased_columns(
            n_events="sum(n_events)",
            n_scored="sum(n_scored)",
            squared_error="sum(squared_error)",
        )
        daily_totals = (
            table.read()
            .drop("rmse")
            .unionByName(batch_metrics)
            .groupBy("rated_on")
            .agg(*agg_exprs)
        )
        table.replace(
            daily_totals.selectExpr(
                "*", "sqrt(try_divide(squared_error, n_scored)) AS rmse"
            ),
            batch_label,
        )

    event_stream = rating_events(feed).selectExpr(
        *PAIR_KEY, "rating", f"{utc_date(ACTED_AT)} AS rated_on"
    )
    return RunningJob(
        start(event_stream, folder, process_batch, interval=interval), table
    )


def refresh_factors(
    model: FactorModel,
    feed: DataFrame,
    folder: str,
    interval: str | None = None,
    step: timedelta = LEARNING_STEP,
) -> RunningJob:
    """Incrementally update the vectors in `factors` from the feed, initialized from `model`.

    Events are processed in `received_at` windows of length `step`, even within a backlog. Each window is
    scored into `scored` before the model trains on it, so every `prediction` is out-of-sample. It is null
    while the user or item has no vector. Results are the same whether windows arrive together or one per
    micro-batch. If a window spans several micro-batches, the model is updated after each of them.
    """
    if step < timedelta(seconds=1):
        raise ValueError(f"a step lasts at least a second, not {step}")
    factors_table = KeyedTable(feed.sparkSession, f"{folder}/factors", ENTITY_KEY)
    scored_table = StoredTable(
        feed.sparkSession, f"{folder}/scored", schema=_SCORED_SCHEMA
    )
    mean_vectors = materialize(online.compute_mean_vectors(model))
    if not factors_table.exists():
        factors_table.replace(online.build_initial_state(model))

    def process_batch(events: DataFrame, batch_label: str) -> None:
        state = factors_table.read_for(distinct_ids(events))
        predictions, state = online.predict_and_update(
            state, events, mean_vectors, model.rank
        )
        scored_table.append(predictions, batch_label)
        factors_table.merge(state, batch_label)

    step_expr = f"coalesce(unix_seconds(received_at), 0) DIV {int(step.total_seconds())} AS step"
    event_stream = rating_events(feed).selectExpr(*_EVENT_COLUMNS, step_expr)
    return RunningJob(
        start(event_stream, folder, process_batch, interval=interval), scored_table
    )
