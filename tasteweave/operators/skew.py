"""Skew-resistant joins for data in which one key accounts for a large share of the rows.

Salts and tiles are derived from hashes of stored or deterministic columns, so a retried task partitions
its rows exactly as the failed attempt did.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tasteweave.functions import aliased_columns
from tasteweave.functions.numeric import total
from tasteweave.settings import (
    BLOCK_ROWS,
    HOT_KEY_ROWS,
    get_shuffle_partitions,
    estimate_task_count,
)
from tasteweave.sources.scratch import materialize, with_row_ids

SALT_COLUMN = "_salt"
_HOT_KEY_MIN_SHARE = 0.02


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file statistics. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def isin_predicate(column: str, codes: Sequence[int]) -> str:
    return f"({column} IN ({', '.join(map(str, codes))}))" if codes else "false"


def find_hot_keys(df: DataFrame, *columns: str) -> list:
    """Return the values of `columns` that are too frequent to join in a single task."""
    key_counts = (
        df.selectExpr(f"explode(array({', '.join(columns)})) AS key")
        .groupBy("key")
        .count()
    )
    return [row.key for row in collect_hot_key_counts(key_counts, "count")]


def collect_hot_key_counts(key_counts: DataFrame, count_col: str) -> list[Row]:
    """Collect the rows of `key_counts` whose `count_col` indicates a hot key.

    A key is hot if its count exceeds both an absolute threshold and a fraction of the average partition size.
    The result is capped at the number of shuffle partitions, since any further key is smaller than that average.
    """
    spark = key_counts.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    threshold = key_counts.selectExpr(
        f"greatest({HOT_KEY_ROWS.of(spark)}, sum({count_col}) / {n_partitions} * {_HOT_KEY_MIN_SHARE})"
    )
    return (
        key_counts.filter(col(count_col) > threshold.scalar())
        .orderBy(desc(count_col))
        .limit(n_partitions)
        .collect()
    )


@dataclass(frozen=True)
class Salting:
    """Salting scheme for the `hot` values of the join key `on`.

    Both sides of a join must use the same instance: `n_salts` is derived from the cluster's parallelism,
    which changes as executors are added and removed.
    """

    on: str
    hot: Sequence
    n_salts: int

    @property
    def keys(self) -> list[str]:
        return [self.on, SALT_COLUMN] if self.hot else [self.on]

    def spread(self, df: DataFrame, hash_col: str) -> DataFrame:
        """Distribute each hot key's rows across all salts by hashing `hash_col`."""
        if not self.hot:
            return df
        return df.withColumn(
            SALT_COLUMN,
            self._if_hot(expr(f"int(pmod(xxhash64({hash_col}), {self.n_salts}))")),
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's row once per salt."""
        if not self.hot:
            return lookup_df
        return lookup_df.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._if_hot(lit(self.n_salts - 1))))
        )

    def _if_hot(self, salt: Column) -> Column:
        return when(col(self.on).isin(*self.hot), salt).otherwise(0)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    hash_col: str,
    how: str = "inner",
    hot: Sequence | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key.

    The lookup table is broadcast if it is known to be small. Otherwise the `hot` keys are salted by
    hashing `hash_col`. Hot keys are detected here unless the caller provides them.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    salting = Salting(
        on,
        find_hot_keys(df, on) if hot is None else hot,
        get_shuffle_partitions(df.sparkSession),
    )
    return (
        salting.spread(df, hash_col)
        .join(salting.replicate(lookup_df), salting.keys, how)
        .drop(SALT_COLUMN)
    )


def lookup_join_both(
    pairs: DataFrame,
    first_lookup: DataFrame,
    second_lookup: DataFrame,
    how: str = "inner",
    hot: Sequence | None = None,
    on: Sequence[str] = ("user_id", "item_id"),
    repeats: bool = False,
) -> DataFrame:
    """Join `pairs` to one lookup table per key column, such as a user table and an item table.

    Hot keys in one column are salted by the other column. Duplicate pairs then share a salt, which can overload
    a task if both columns have hot keys. Set `repeats` to salt by row id in that case.
    """
    if hot is None and not (
        fits_broadcast(first_lookup) and fits_broadcast(second_lookup)
    ):
        hot_keys_per_column = _find_hot_keys_per_column(pairs, on)
    else:
        hot_keys_per_column = [hot, hot]
    hash_cols = on[::-1]
    if all(hot_keys_per_column) and repeats:
        pairs = with_row_ids(pairs, "_row")
        hash_cols = ["_row", "_row"]
    for lookup_df, join_key, hash_col, hot_keys in zip(
        (first_lookup, second_lookup), on, hash_cols, hot_keys_per_column
    ):
        pairs = lookup_join(pairs, lookup_df, join_key, hash_col, how, hot_keys)
    return pairs.drop("_row")


def _find_hot_keys_per_column(pairs: DataFrame, on: Sequence[str]) -> list[list]:
    """Find the hot keys of each column in `on` in a single pass."""
    key_counts = (
        pairs.selectExpr(f"posexplode(array({', '.join(on)})) AS (side, key)")
        .groupBy("side", "key")
        .count()
    )
    hot_key_counts = collect_hot_key_counts(key_counts, "count")
    return [
        [row.key for row in hot_key_counts if row.side == side]
        for side in range(len(on))
    ]


def lookup_join_composite_key(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hash_col: str,
    hot: Sequence,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a lookup table with a unique two-column key, salting rows where both key values are `hot`."""
    if not hot:
        return df.join(lookup_df, list(on), how)
    both_hot = col(on[0]).isin(*hot) & col(on[1]).isin(*hot)
    n_salts = when(both_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    salted = df.withColumn(SALT_COLUMN, pmod(xxhash64(hash_col), n_salts).cast("int"))
    replicated = lookup_df.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*on, SALT_COLUMN], how).drop(SALT_COLUMN)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    hash_cols: tuple[str, str],
    right_size: str = "1",
) -> DataFrame:
    """Run a many-to-many inner join with the output balanced across tasks.

    Rows are first counted per key on both sides. The cross product of each skewed key is split into tiles
    by hashing one column per side (`hash_cols`), and the task count scales with the output size.
    `right_size` is a SQL expression for the number of rows that a right row represents if it holds an array.
    """
    spark = left.sparkSession
    block_rows = BLOCK_ROWS.of(spark)
    row_weights = left.selectExpr(*on, "1 AS height", "0 AS width").union(
        right.selectExpr(*on, "0", right_size)
    )
    key_counts = row_weights.groupBy(*on).agg(
        *aliased_columns(height="sum(height)", width="sum(width)")
    )
    match_count_expr = "double(height) * width"
    is_skewed = f"{match_count_expr} > {4 * block_rows**2} OR greatest(height, width) > {HOT_KEY_ROWS.of(spark)}"
    n_matches, n_inputs, n_skewed_keys = key_counts.selectExpr(
        total(match_count_expr), total("height + width"), total("1", is_skewed)
    ).first()
    join_keys = list(on)
    if not n_matches:
        return left.join(right, join_keys).limit(0)
    if n_skewed_keys:
        tile_count_exprs = [
            f"ceil(height / {block_rows}) AS _n_down",
            f"ceil(width / {block_rows}) AS _n_across",
        ]
        tile_counts = materialize(
            key_counts.filter(is_skewed).selectExpr(*on, *tile_count_exprs)
        )
        left = _assign_tiles(
            left.join(tile_counts, join_keys, "left"), hash_cols[0], "down", "across"
        )
        right = _assign_tiles(
            right.join(tile_counts, join_keys, "left"), hash_cols[1], "across", "down"
        )
        join_keys += ["_down", "_across"]
    repartitioned = left.repartition(
        estimate_task_count(spark, n_matches + n_inputs), *join_keys
    )
    return repartitioned.join(right, join_keys).drop("_down", "_across")


def _assign_tiles(
    df: DataFrame, hash_col: str, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Hash each row to one tile index on `hash_axis` and replicate it to every index on `replica_axis`."""
    n_buckets, n_replicas = (
        f"coalesce(_n_{axis}, 1)" for axis in (hash_axis, replica_axis)
    )
    tiled = df.filter(f"{n_replicas} > 0").selectExpr(
        "*",
        f"pmod(xxhash64({hash_col}), {n_buckets}) AS _{hash_axis}",
        f"explode(sequence(0, {n_replicas} - 1)) AS _{replica_axis}",
    )
    return tiled.drop("_n_down", "_n_across")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, splitting large counts into chunks across tasks."""
    chunk_size = HOT_KEY_ROWS.of(df.sparkSession)
    chunks = df.selectExpr(
        "*", f"explode(sequence(0, {count_col} - 1, {chunk_size})) AS _done"
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    repeated = repartitioned.selectExpr(
        "*",
        f"explode(array_repeat(0, int(least({count_col} - _done, {chunk_size})))) AS _copy",
    )
    return repeated.drop(count_col, "_done", "_copy")
