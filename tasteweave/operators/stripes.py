"""Aggregations over the products of two sparse matrices, without shuffling the individual products.

A join followed by a group-by would shuffle one row per product, and partial aggregation would barely reduce
them. Instead, one side is packed into *stripes*, bounded parallel arrays (Lin and Dyer, Data-Intensive
Text Processing with MapReduce, 2010). Rows are shuffled with their stripes to the task that owns their key `a`,
which explodes them directly into a hash aggregate.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tasteweave.functions import aliased_columns
from tasteweave.operators.circles import task_id_expr, repartition_by_task
from tasteweave.operators.skew import tiled_join
from tasteweave.settings import BLOCK_ROWS


def pack_stripes(
    rows: DataFrame, group_cols: Sequence[str], partner_col: str, values: Sequence[str]
) -> DataFrame:
    """Pack each group into `partners` and `<value>_list` arrays sorted by `partner_col`. Groups must be small."""
    packed = rows.groupBy(*group_cols).agg(
        *aliased_columns(
            entries=f"sort_array(collect_list(struct({partner_col}, {', '.join(values)})))"
        )
    )
    list_exprs = [f"entries.{name} AS {name}_list" for name in values]
    return packed.selectExpr(
        *group_cols, f"entries.{partner_col} AS partners", *list_exprs
    )


def pack_split_stripes(
    rows: DataFrame,
    group_cols: Sequence[str],
    partner_col: str,
    values: Sequence[str],
    size: str,
) -> DataFrame:
    """Like `pack_stripes`, but hash each group into as many numbered `stripe`s as its `size` requires."""
    stripe_expr = f"pmod(xxhash64({partner_col}), ceil({size} / {BLOCK_ROWS.of(rows.sparkSession)})) AS stripe"
    return pack_stripes(
        rows.selectExpr("*", stripe_expr), [*group_cols, "stripe"], partner_col, values
    )


def join_stripes(rows: DataFrame, parts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join each row to all of its group's stripes from `pack_split_stripes`. `rows` must have a column `a`."""
    return tiled_join(rows, parts, on, ("a", "stripe"), right_size="size(partners)")


def aggregate(
    carried: DataFrame,
    aggregates: Mapping[str, str],
    tasks: int,
    is_hot: str | None,
    where: str = "true",
    home: str = "a",
    keys: Sequence[str] = (),
    unfold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Compute `aggregates` per key `a` and partner `b` over the stripe entries that satisfy `where`.

    These expressions and any extra grouping `keys` refer to an element of `<value>_list` as `<value>_b`. Rows are
    assigned a `task` by the partition key `home`, which must be the same for all rows of an `a`. Rows with the same
    `home` may be packed into one if `unfold` expands them after the shuffle. Rows matching `is_hot` would overload
    a single task, so they are exploded in their current partitions and aggregated in two phases.
    """
    value_cols = [
        name.removesuffix("_list") for name in carried.columns if name.endswith("_list")
    ]
    carried = carried.selectExpr(f"{task_id_expr(home, tasks)} AS task", "*")

    def explode_and_aggregate(rows: DataFrame) -> DataFrame:
        exploded = unfold(rows).selectExpr("posexplode(partners) AS (slot, b)", "*")
        entries = exploded.selectExpr(
            "*", *[f"get({name}_list, slot) AS {name}_b" for name in value_cols]
        )
        return (
            entries.filter(where)
            .groupBy("task", "a", "b", *keys)
            .agg(*aliased_columns(**aggregates))
        )

    if is_hot is None:
        return explode_and_aggregate(repartition_by_task(carried, tasks))
    return explode_and_aggregate(
        repartition_by_task(carried.filter(f"NOT ({is_hot})"), tasks)
    ).union(explode_and_aggregate(carried.filter(is_hot)))
