"""Partitioning support for iterative algorithms that alternate between users and items."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from tasteweave.operators.ratings import ENTITY_KINDS, OTHER_KIND
from tasteweave.operators.skew import SALT_COLUMN, Salting, get_broadcast_threshold
from tasteweave.session import create_fixed_partition_session, rebind_to_session
from tasteweave.settings import get_shuffle_partitions, estimate_task_count

# Per-row overhead on top of the numeric values: null flags, the encoded id and an array header.
_ROW_OVERHEAD_BYTES = 40


class SweepLayout:
    """Encoded rating matrix cells, cached twice (partitioned by user and by item) with hot keys salted.

    Each sweep then transfers only the per-entity values and never shuffles the cells. Use as a context manager
    and materialize results before exiting. Lost partitions are recomputed from the stored cells.
    """

    def __init__(
        self,
        cells: DataFrame,
        hot_codes: Sequence[int],
        n_partitions: int | None = None,
    ):
        spark = cells.sparkSession
        self._tasks = n_partitions or estimate_task_count(spark, cells.count())
        self._broadcast_limit = get_broadcast_threshold(spark)
        self._saltings = {
            side: Salting(side, hot_codes, get_shuffle_partitions(spark))
            for side in ENTITY_KINDS
        }
        self._cells = {
            side: salting.spread(cells, OTHER_KIND[side]).repartition(
                self._tasks, *salting.keys
            )
            for side, salting in self._saltings.items()
        }
        self._n_members: dict[str, int] = {}

    def __enter__(self) -> "SweepLayout":
        users, items = (
            cells.persist().select(side).distinct().select(lit(side).alias("side"))
            for side, cells in self._cells.items()
        )
        self._n_members = dict(users.union(items).groupBy("side").count().collect())
        return self

    def __exit__(self, *exc_info) -> None:
        for cells in self._cells.values():
            cells.unpersist()

    def attach(
        self, side: str, values: DataFrame, values_per_row: int = 1
    ) -> DataFrame:
        """Join the cells to `values`, which has one row of `values_per_row` numbers per encoded id of `side`.

        If the size estimated from that side's entity count fits the broadcast threshold, `values` is broadcast
        to the cells partitioned by the other side, whose aggregation then needs no shuffle. Otherwise `values`
        is shuffled to match the cells partitioned by `side`.
        """
        if (
            self._n_members.get(side, 0) * (_ROW_OVERHEAD_BYTES + 8 * values_per_row)
            <= self._broadcast_limit
        ):
            return (
                self._cells[OTHER_KIND[side]]
                .join(broadcast(values), side)
                .drop(SALT_COLUMN)
            )
        salting = self._saltings[side]
        copartitioned = salting.replicate(values).repartition(
            self._tasks, *salting.keys
        )
        return (
            self._cells[side]
            .join(copartitioned.hint("shuffle_hash"), salting.keys)
            .drop(SALT_COLUMN)
        )


class ChainedSweeps(SweepLayout):
    """A layout for chaining several sweeps into one SQL query that is planned once and run as one job.

    Nothing is broadcast, regardless of size. Each sweep's sums are co-partitioned with the cells for the next,
    so a sweep costs one shuffle of partial sums, plus a shuffle of values only if keys are salted.
    Queries run in the session `self.spark`. A filter on the `sorted_by` column prunes most of the cached cells.
    """

    def __init__(
        self, cells: DataFrame, hot_codes: Sequence[int], sorted_by: str | None = None
    ):
        n_partitions = estimate_task_count(cells.sparkSession, cells.count())
        self.spark = create_fixed_partition_session(cells.sparkSession, n_partitions)
        super().__init__(rebind_to_session(cells, self.spark), hot_codes, n_partitions)
        if sorted_by:
            self._cells = {
                side: cells.sortWithinPartitions(sorted_by)
                for side, cells in self._cells.items()
            }
        self._views = {
            side: f"cells_by_{side}_{uuid.uuid4().hex}" for side in ENTITY_KINDS
        }

    def __enter__(self) -> "ChainedSweeps":
        for side, view in self._views.items():
            self._cells[side].persist().createTempView(view)
        return self

    def __exit__(self, *exc_info) -> None:
        super().__exit__(*exc_info)
        for view in self._views.values():
            self.spark.catalog.dropTempView(view)

    def attach_query(self, side: str, values: str) -> str:
        """Build the SQL equivalent of `attach`, with `values` given as a subquery."""
        salting = self._saltings[side]
        if salting.hot:
            max_salt = f"if({side} IN ({', '.join(map(str, salting.hot))}), {salting.n_salts - 1}, 0)"
            values = f"SELECT *, explode(sequence(0, {max_salt})) AS {SALT_COLUMN} FROM ({values})"
        join_clause = f"{self._views[side]} JOIN ({values}) AS attached USING ({', '.join(salting.keys)})"
        return f"SELECT /*+ SHUFFLE_HASH(attached) */ * FROM {join_clause}"
