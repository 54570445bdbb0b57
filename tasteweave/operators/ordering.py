"""Sorting, row numbering and top-k operators that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tasteweave.functions import aliased_columns
from tasteweave.session import with_defaults
from tasteweave.sources.scratch import materialize


def sort_by_key(
    rows: DataFrame, keys: Sequence[str] = ("user_id", "item_id")
) -> DataFrame:
    """Sort globally by `keys`. Ids compare by their UTF-8 bytes, so "u10" comes before "u2"."""
    return rows.orderBy(*keys)


def preview(
    rows: DataFrame, n: int, keys: Sequence[str] = ("user_id", "item_id")
) -> DataFrame:
    """Return the first `n` rows in key order."""
    return sort_by_key(rows, keys).limit(n)


def top_k(rows: DataFrame, by: str, order: str, k: int) -> DataFrame:
    """Return the first `k` rows per group by the SQL ordering `order`, with a 1-based row number in `place`.

    For `k` up to 1000, Spark also applies the limit before the shuffle, so each task emits at most
    `k` rows per group regardless of the group's size.
    """
    row_number = expr(f"row_number() OVER (PARTITION BY {by} ORDER BY {order})")
    return rows.withColumn("place", row_number).filter(f"place <= {k}")


def materialize_top_k(rows: DataFrame, by: str, order: str, k: int) -> DataFrame:
    """Compute `top_k` eagerly, applying the limit before the shuffle for any `k`."""
    with with_defaults(
        rows.sparkSession,
        {"spark.sql.optimizer.windowGroupLimitThreshold": str(max(k, 1000))},
    ):
        return materialize(top_k(rows, by, order, k))


def number_rows(
    rows: DataFrame, by: str, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based bigint row number per group as `output_col`, sorted by `order`. Intended for a few large groups.

    Range partitioning spreads each group over many partitions. Each partition numbers its own segment of
    a group, and a window over the segment sizes alone computes the offsets. These are small enough to
    broadcast: the segment count is at most the number of partitions plus the number of groups.
    """
    position_cols = aliased_columns(
        _part="spark_partition_id()", _at="monotonically_increasing_id()"
    )
    indexed = materialize(rows.orderBy(by, *order).select("*", *position_cols))
    segments = indexed.groupBy(by, "_part").agg(
        *aliased_columns(_length="count(*)", _start="min(_at)")
    )
    rows_before = f"sum(_length) OVER (PARTITION BY {by} ORDER BY _part) - _length"
    offsets = broadcast(
        segments.selectExpr(by, "_part", f"{rows_before} - _start AS _shift")
    )
    return indexed.join(offsets, [by, "_part"]).selectExpr(
        *rows.columns, f"_at + _shift AS {output_col}"
    )
