"""Leave-one-out sums over groups of any size.

Preceding and following rows are summed separately. Nothing is subtracted, so a row's own value cannot
leak into its result, not even as rounding error.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tasteweave.functions import aliased_columns, quote_identifiers
from tasteweave.settings import HOT_KEY_ROWS


def leave_one_out_sum_expr(
    term: str, by: Sequence[str], position: str, later_only: bool = False
) -> str:
    """Return a window expression equivalent to `sums_of_others` for one term. Use only for small groups."""
    window_specs = [
        f"PARTITION BY {', '.join(by)} ORDER BY {position} {direction} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        for direction in (["DESC"] if later_only else ["DESC", "ASC"])
    ]
    return " + ".join(
        f"coalesce(sum({term}) OVER ({window_spec}), 0)" for window_spec in window_specs
    )


def sums_of_others(
    rows: DataFrame,
    by: Sequence[str],
    position: str,
    terms: Mapping[str, str],
    size: str | None = None,
    later_only: bool = False,
) -> DataFrame:
    """Add the sum of each of `terms` over the group's rows at a different `position` (a greater one if `later_only`).

    `position` is an entity code, and an empty sum is 0. Large groups are split into blocks of consecutive
    codes, so each row needs only its own block and the totals of the other blocks. `size` is an upper bound on a
    group's row count and lets small groups skip the split. `rows` is read twice, so it should be materialized.
    """
    block_size = HOT_KEY_ROWS.of(rows.sparkSession)
    is_large = f"{size} > {block_size}" if size else "true"
    block_keys = [*by, "_block"]

    def sum_others_expr(
        name: str, partition_cols: Sequence[str], order_col: str
    ) -> str:
        return leave_one_out_sum_expr(
            f"_own_{name}", partition_cols, order_col, later_only
        )

    with_blocks = rows.selectExpr(
        "*",
        f"if({is_large}, {position} DIV {block_size}, 0) AS _block",
        *[f"{term} AS _own_{name}" for name, term in terms.items()],
    )
    aggregates = aliased_columns(
        **{f"_own_{name}": f"sum(_own_{name})" for name in terms}
    )
    block_totals = with_blocks.filter(is_large).groupBy(block_keys).agg(*aggregates)
    other_block_totals = block_totals.selectExpr(
        *block_keys,
        *[f"{sum_others_expr(name, by, '_block')} AS _far_{name}" for name in terms],
    )
    sum_exprs = [
        f"{sum_others_expr(name, block_keys, position)} + coalesce(_far_{name}, 0) AS {name}"
        for name in terms
    ]
    return with_blocks.join(other_block_totals, block_keys, "left").selectExpr(
        *quote_identifiers(rows.columns), *sum_exprs
    )
