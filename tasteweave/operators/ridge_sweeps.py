"""Alternating least squares (ALS) sweeps that shuffle factor vectors while the ratings stay in place.

Each cell is cached in the partition (`task`) of its user's cluster (`circle`), and also in that of its item's if
they differ. An entity's normal equations are aggregated and solved in the partition holding its cells, and its
vector is sent once to each partition that needs it. When users and their items share clusters, most vectors are
needed only in the partition that solved them and are not shuffled.

To avoid skew, a hot entity's cells are partitioned by the opposite side instead. Each partition sends out its
`partial` equations, and the receiving partitions sum and solve them.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tasteweave.functions import aliased_columns
from tasteweave.functions.vectors import array_of
from tasteweave.operators import ridge
from tasteweave.operators.circles import (
    task_id_expr,
    hash_join_task_count,
    repartition_by_task,
)
from tasteweave.operators.matrix import RatingMatrix
from tasteweave.operators.ratings import ENTITY_KINDS, OTHER_KIND
from tasteweave.operators.skew import isin_predicate
from tasteweave.session import create_fixed_partition_session, rebind_to_session

_SWEEP_SETTINGS = {
    # Delete shuffle files when their query ends. Relying on garbage collection lets them accumulate across sweeps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Building a runtime filter would add a job to every sweep without reducing the shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
}


class RidgeSweeps:
    """Runs ALS sweeps in its own session, `spark`. Use as a context manager and materialize results before exiting."""

    def __init__(self, matrix: RatingMatrix):
        self._tasks = n_tasks = hash_join_task_count(
            matrix.cells.sparkSession, matrix.cells.count()
        )
        self.spark = create_fixed_partition_session(
            matrix.cells.sparkSession, n_tasks, _SWEEP_SETTINGS
        )
        self.fills_cluster = n_tasks > self.spark.sparkContext.defaultParallelism
        hot_entities = matrix.members.filter(
            isin_predicate("code", matrix.hot_codes)
        ).collect()
        self._hot = {
            side: [entity.code for entity in hot_entities if entity.kind == side]
            for side in ENTITY_KINDS
        }
        task_cols = aliased_columns(
            user_task=task_id_expr("circle", n_tasks),
            item_task=task_id_expr("item_circle", n_tasks),
        )
        cells = rebind_to_session(matrix.cells, self.spark).select(
            *ENTITY_KINDS,
            *aliased_columns(n_rows="double(n_rows)"),
            "row_mean",
            *task_cols,
        )
        task_exprs = {
            side: f"if({isin_predicate(side, self._hot[side])}, {OTHER_KIND[side]}_task, {side}_task)"
            for side in ENTITY_KINDS
        }
        replicated = cells.selectExpr(
            "*", f"explode(array_distinct({array_of(task_exprs.values())})) AS task"
        )
        self._placed = repartition_by_task(replicated, n_tasks)
        self._cells = {}
        self._routes = {}
        self._has_circles = matrix.has_circles
        for side, other_side in OTHER_KIND.items():
            self._cells[side] = self._placed.filter(f"task = {task_exprs[side]}")
            routes = (
                self._cells[side]
                .select(other_side, f"{other_side}_task", "task")
                .distinct()
                .toDF(other_side, "task", "target")
            )
            self._routes[other_side] = repartition_by_task(routes, n_tasks)

    def __enter__(self) -> "RidgeSweeps":
        for df in (self._placed, *self._routes.values()):
            df.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        for df in (*self._routes.values(), self._placed):
            df.unpersist()

    def refit(
        self,
        sides: Sequence[str],
        initial_factors: DataFrame,
        rank: int,
        reg: float,
        exit_stack: ExitStack,
    ) -> dict[str, DataFrame]:
        """Solve each of `sides` in order and return the latest factors for each side.

        The first side is solved against `initial_factors`, and each later side against the previous result. The
        results must be materialized in a single write before `exit_stack` closes and unpersists the checkpoints.
        """
        factors_by_side = {}
        for side in sides:
            other_side = OTHER_KIND[side]
            if other_side in factors_by_side and self._has_circles:
                factors_by_side[other_side] = _scoped_local_checkpoint(
                    factors_by_side[other_side], exit_stack
                )
                cells = self._beside_held(side, factors_by_side[other_side], rank)
            else:
                routed_factors = self._delivered(
                    other_side,
                    factors_by_side.get(other_side, initial_factors),
                    self._routes[other_side],
                    rank,
                )
                cells = self._cells[side].join(
                    routed_factors.hint("shuffle_hash"), ["task", other_side]
                )
            factors_by_side[side] = self._solved(side, cells, rank, reg)
        return {
            side: self._completed(factors, [side], rank)
            for side, factors in factors_by_side.items()
        }

    def _beside_held(self, side: str, local_factors: DataFrame, rank: int) -> DataFrame:
        """Join the cells of `side` to the opposite side's `features`, shuffling only vectors from other partitions."""
        other_side = OTHER_KIND[side]
        cells = self._cells[side]
        remote_factors = self._delivered(
            other_side,
            local_factors,
            self._routes[other_side].filter("target != task"),
            rank,
        )
        for name, factors in (("sent", remote_factors), ("held", local_factors)):
            aliased_factors = factors.selectExpr(
                "task", other_side, f"features AS {name}"
            )
            cells = cells.join(
                aliased_factors.hint("shuffle_hash"), ["task", other_side], "left"
            )
        return cells.withColumn("features", coalesce("sent", "held"))

    def _solved(self, side: str, cells: DataFrame, rank: int, reg: float) -> DataFrame:
        passthrough_cols = ["task", side]
        equations = ridge.equations_query(
            "TABLE {rows}", ", ".join(passthrough_cols), rank, reg
        )
        if self._hot[side]:
            partial_expr = f"if({isin_predicate(side, self._hot[side])}, {array_of(ridge.equation_columns(rank))}, NULL)"
            equations = f"SELECT *, {partial_expr} AS partial FROM ({equations})"
            passthrough_cols = [*passthrough_cols, "partial"]
        return self.spark.sql(
            ridge.solve_query(equations, passthrough_cols, rank), rows=cells
        )

    def _delivered(
        self, side: str, factors: DataFrame, routes: DataFrame, rank: int
    ) -> DataFrame:
        """Replicate each vector to its entity's target partitions in `routes`, or to all partitions for a hot entity."""
        join_keys = [name for name in ("task", side) if name in factors.columns]
        if "partial" in factors.columns:
            routes = routes.filter(f"NOT {isin_predicate(side, self._hot[side])}")
            target_expr = f"explode(if(partial IS NULL, array(target), sequence(0, {self._tasks - 1}))) AS task"
            routed = factors.join(routes.hint("shuffle_hash"), join_keys, "left")
            replicated = routed.selectExpr(target_expr, "partial", side, "features")
        else:
            routed = factors.join(routes.hint("shuffle_hash"), join_keys)
            replicated = routed.selectExpr("target AS task", side, "features")
        return self._completed(
            repartition_by_task(replicated, self._tasks), ["task", side], rank
        )

    def _completed(
        self, factors: DataFrame, keys: Sequence[str], rank: int
    ) -> DataFrame:
        """Sum and solve partial equations into one vector per key. A solved vector x passes through as I * x = x."""
        if "partial" not in factors.columns:
            return factors.select(*keys, "features")
        sum_exprs = []
        for index, (name, (row, col)) in enumerate(
            ridge.equation_columns(rank).items()
        ):
            identity_term = (
                f"get(features, {row})" if col == rank else f"{int(row == col)}D"
            )
            sum_exprs.append(
                f"sum(coalesce(get(partial, {index}), {identity_term})) AS {name}"
            )
        equations = f"SELECT {', '.join([*keys, *sum_exprs])} FROM {{solved}} GROUP BY {', '.join(keys)}"
        return self.spark.sql(ridge.solve_query(equations, keys, rank), solved=factors)


def _scoped_local_checkpoint(df: DataFrame, exit_stack: ExitStack) -> DataFrame:
    """Checkpoint `df` locally, so that it is computed once and stays cached until `exit_stack` closes.

    Unlike `persist`, a lazy local checkpoint also truncates the query plan, which would double with every sweep. It
    retains its lineage until the write completes, so partitions on a lost executor are recomputed.
    """
    # Spark only preserves the partitioning by `task` in both uses of the result if the column is renamed first.
    renamed = df.withColumnRenamed("task", "home")
    checkpointed = renamed.localCheckpoint(
        eager=False, storageLevel=StorageLevel.MEMORY_AND_DISK
    )
    exit_stack.callback(
        checkpointed._jdf.queryExecution().logical().rdd().unpersist, False
    )
    return checkpointed.withColumnRenamed("home", "task")
