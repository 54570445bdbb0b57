"""Pairwise aggregation over the items co-rated by two users.

Each item's raters are packed into a stripe, which is sent once to every user cluster (`circle`) that contains
one of them and is expanded into pairs there.

A *hot* item has more raters than fit in one stripe, so its stripes and cells are matched with a tiled join. If
only pairs with at least m co-rated items are needed, each user's m - 1 most popular hot items are *deferred*.
Two deferred cells are never joined, since a qualifying pair must also match on some other item. Instead they are
attached to all of the user's cells and added once per matched pair. The most popular item therefore generates
no pairs at all and the result is still exact. This is prefix filtering (Chaudhuri et al., ICDE 2006).
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame

from tasteweave.functions import pushdown_barrier, aliased_columns
from tasteweave.functions.numeric import total
from tasteweave.operators import stripes
from tasteweave.operators.circles import (
    colocated_lookup,
    task_id_expr,
    hash_join_task_count,
    repartition_by_task,
)
from tasteweave.operators.matrix import RatingMatrix
from tasteweave.operators.ordering import top_k
from tasteweave.operators.skew import isin_predicate, lookup_join
from tasteweave.settings import BLOCK_ROWS, estimate_task_count
from tasteweave.sources.scratch import materialize


def overlap_sums(
    matrix: RatingMatrix,
    cells: DataFrame,
    values: Sequence[str],
    terms: Mapping[str, str],
    min_shared: int = 1,
    chosen: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per pair of user codes `a` < `b`, with each of `terms` summed over their co-rated items.

    `cells` is `matrix.cells`, optionally filtered. Terms are SQL expressions over its `values` columns, suffixed
    with `_a` and `_b`. Every pair with at least `min_shared` co-rated items is returned with complete sums;
    other pairs may be missing. `chosen` optionally names a boolean column in `values` that is constant per user.
    Pairs in which neither user is flagged are then excluded, before any stripe is shuffled.

    The output includes `circle_a` and `circle_b`, plus `user_a` and `user_b` if `with_ids` is set. The ids are
    packed into the stripes, which avoids shuffling the pairs to look them up.

    The values of the deferred cells of `a` are returned as `mine_<value><place>`. Where `b` deferred the same
    item, its values are returned as `theirs_<value><place>`.
    """
    spark = cells.sparkSession
    block_size = BLOCK_ROWS.of(spark)
    n_hot_items = count_hot_items(matrix)
    deferred_ranks = range(1, min(min_shared - 1, n_hot_items) + 1)
    n_tasks = _estimate_aggregation_tasks(matrix, deferred_ranks)

    cells = cells.select("user", "item", "n_raters", "circle", "item_circle", *values)
    cells = _join_deferred_cells(cells, values, deferred_ranks, matrix.hot_codes)
    payload_cols = [
        "circle",
        *values,
        *[f"{name}{rank}" for rank in deferred_ranks for name in ("item", *values)],
    ]
    id_renames = {"id_a": "user_a", "id_b": "user_b"} if with_ids else {}
    if with_ids:
        payload_cols.append("id")
    stripe_rows = _build_intra_stripe_rows(
        _partition_regular_cells_by_cluster(matrix, cells, with_ids), payload_cols
    )
    if chosen:
        stripe_rows = stripe_rows.filter(f"array_contains({chosen}_list, true)")
    if n_hot_items:
        hot_cells = cells.filter(f"n_raters > {block_size}").drop("item_circle")
        if with_ids:
            hot_cells = lookup_join(
                hot_cells,
                matrix.codes_of("user", "id"),
                "user",
                "item",
                hot=matrix.hot_codes,
            )
        cross_stripe_rows = _build_cross_stripe_rows(
            materialize(hot_cells), payload_cols, deferred_ranks, chosen or "true"
        )
        stripe_rows = stripe_rows.unionByName(
            cross_stripe_rows, allowMissingColumns=True
        )

    aggregates = {
        **{name: total(term) for name, term in terms.items()},
        **_shared_deferred_aggs(values, deferred_ranks),
    }
    aggregates |= {f"circle_{side}": f"max(circle_{side})" for side in "ab"}
    is_hot = isin_predicate("circle_a", matrix.hot_codes) if matrix.hot_codes else None
    pair_filter = f"a < b AND ({chosen}_a OR {chosen}_b)" if chosen else "a < b"
    explode_fn = partial(_explode_by_rater, values=payload_cols)
    sums = stripes.aggregate(
        stripe_rows,
        aggregates,
        n_tasks,
        is_hot,
        pair_filter,
        home="circle_a",
        keys=[*id_renames],
        unfold=explode_fn,
    )
    sums = sums.drop("task").withColumnsRenamed(id_renames)
    return (
        _add_deferred_terms(sums, values, terms, deferred_ranks)
        if deferred_ranks
        else sums
    )


def _estimate_aggregation_tasks(matrix: RatingMatrix, deferred_ranks: range) -> int:
    """Estimate the task count needed to aggregate pairs in memory without spilling, even on a small Spark cluster."""
    spark = matrix.cells.sparkSession
    min_matches = matrix.n_matches
    max_matches = matrix.n_matches
    if deferred_ranks:
        regular_items = matrix.members.filter(
            f"kind = 'item' AND n_cells <= {BLOCK_ROWS.of(spark)}"
        )
        min_matches = regular_items.selectExpr(total("n_cells / 2 * n_cells")).first()[
            0
        ]
        max_matches -= matrix.max_raters**2 / 2
    return max(
        estimate_task_count(spark, max_matches),
        hash_join_task_count(spark, min_matches),
    )


def count_hot_items(matrix: RatingMatrix) -> int:
    """Count the items with more raters than fit in one stripe."""
    block_size = BLOCK_ROWS.of(matrix.cells.sparkSession)
    return (
        matrix.members.filter(f"kind = 'item' AND n_cells > {block_size}").count()
        if matrix.max_raters > block_size
        else 0
    )


def collect_deferred_cells(
    cells: DataFrame, values: Sequence[str], deferred_ranks: range
) -> DataFrame:
    """Pivot the deferred cells of each `user` who rated a hot item into `item<place>` and `<value><place>` columns.

    Items are ranked by descending popularity, so any two users list their common deferred items in the same order.
    """
    hot_cells = cells.filter(f"n_raters > {BLOCK_ROWS.of(cells.sparkSession)}")
    pivot_exprs = {
        f"{name}{rank}": f"max({name}) FILTER (WHERE place = {rank})"
        for rank, name in product(deferred_ranks, ("item", *values))
    }
    return (
        top_k(hot_cells, "user", "n_raters DESC, item", len(deferred_ranks))
        .groupBy("user")
        .agg(*aliased_columns(**pivot_exprs))
    )


def _partition_regular_cells_by_cluster(
    matrix: RatingMatrix, cells: DataFrame, with_ids: bool
) -> DataFrame:
    """Partition the cells of regular items by their item cluster's `task`, adding the user's `id` if `with_ids`.

    Stripes with mostly the same raters are then written consecutively, so they compress much better.
    """
    spark = cells.sparkSession
    n_tasks = hash_join_task_count(spark, 2 * matrix.cells.count())
    is_regular = f"n_raters BETWEEN 2 AND {BLOCK_ROWS.of(spark)}"
    task_expr = f"{task_id_expr('item_circle', n_tasks)} AS task"
    regular_cells, lookup_keys = (
        df.filter(is_regular).selectExpr("*", task_expr) for df in (cells, matrix.cells)
    )
    partitioned = repartition_by_task(regular_cells, n_tasks)
    return (
        colocated_lookup(
            partitioned, matrix.codes_of("user", "id"), "user", lookup_keys, n_tasks
        )
        if with_ids
        else partitioned
    )


def _build_intra_stripe_rows(cells: DataFrame, values: Sequence[str]) -> DataFrame:
    """Replicate each regular item's stripe to its raters' clusters, sliced to start at each cluster's first rater."""
    clusters_expr = (
        "explode(array_distinct(slice(circle_list, 1, size(partners) - 1))) AS circle_a"
    )
    replicated = stripes.pack_stripes(
        cells, ["task", "item_circle", "item"], "user", values
    ).selectExpr(clusters_expr, "*")
    array_cols = ["partners", *[f"{name}_list" for name in values]]
    # Spark may merge a cluster filter with a filter on the arrays and search stripes that lack that cluster,
    # so keep the index at 1 or above.
    start_index = "int(greatest(array_position(circle_list, circle_a), 1))"
    return replicated.selectExpr(
        "circle_a",
        *[
            f"slice({name}, {start_index}, size({name})) AS {name}"
            for name in array_cols
        ],
    )


def _explode_by_rater(carried: DataFrame, values: Sequence[str]) -> DataFrame:
    """Explode each stripe into one row per rater `a` in its cluster. Rows that already have `a` pass through."""
    rater_exprs = {"a": "get(partners, own)"} | {
        f"{name}_a": f"get({name}_list, own)" for name in values if name != "circle"
    }
    clusters_expr = "circle_list"
    if "a" in carried.columns:
        rater_exprs = {
            name: f"if(a IS NULL, {expr}, {name})" for name, expr in rater_exprs.items()
        }
        clusters_expr = "if(a IS NULL, circle_list, array(circle_a))"
    raters = carried.selectExpr(
        f"posexplode({clusters_expr}) AS (own, own_circle)", "*"
    ).filter("own_circle = circle_a")
    return raters.select(
        *[name for name in carried.columns if name not in rater_exprs],
        *aliased_columns(**rater_exprs),
    )


def _build_cross_stripe_rows(
    hot_cells: DataFrame, values: Sequence[str], deferred_ranks: range, is_selected: str
) -> DataFrame:
    """Join each hot item's cells to its stripes, skipping matches where both are deferred or neither is selected."""
    is_deferred = (
        " OR ".join(f"item <=> item{rank}" for rank in deferred_ranks) or "false"
    )
    join_keys = ["item", "held", "sought"]
    flagged_cells = hot_cells.selectExpr(
        "*", f"{is_deferred} AS held", f"{is_selected} AS sought"
    )
    rater_stripes = stripes.pack_split_stripes(
        flagged_cells, join_keys, "user", values, "n_raters"
    )
    cells = hot_cells.selectExpr(
        "*", f"explode(if({is_deferred}, array(false), array(false, true))) AS held"
    )
    cells = cells.selectExpr(
        "*", f"explode(if({is_selected}, array(false, true), array(true))) AS sought"
    )
    cells = cells.selectExpr(
        *join_keys, "user AS a", *[f"{name} AS {name}_a" for name in values]
    )
    return stripes.join_stripes(cells, rater_stripes, join_keys).drop(
        *join_keys, "stripe"
    )


def _join_deferred_cells(
    cells: DataFrame,
    values: Sequence[str],
    deferred_ranks: range,
    hot_keys: Sequence[int],
) -> DataFrame:
    """Left-join each cell to its user's row from `collect_deferred_cells`."""
    if not deferred_ranks:
        return cells
    return lookup_join(
        cells,
        materialize(collect_deferred_cells(cells, values, deferred_ranks)),
        "user",
        "item",
        "left",
        hot_keys,
    )


def _shared_deferred_aggs(
    values: Sequence[str], deferred_ranks: range
) -> dict[str, str]:
    """Build aggregates for the values of each deferred cell of `a`, and those of `b` if it deferred the same item."""
    aggregates = {}
    for rank, name in product(deferred_ranks, values):
        when_clauses = " ".join(
            f"WHEN item{rank_b}_b THEN {name}{rank_b}_b" for rank_b in deferred_ranks
        )
        aggregates[f"mine_{name}{rank}"] = f"max({name}{rank}_a)"
        aggregates[f"theirs_{name}{rank}"] = (
            f"max(CASE item{rank}_a {when_clauses} END)"
        )
    return aggregates


def _add_deferred_terms(
    sums: DataFrame,
    values: Sequence[str],
    terms: Mapping[str, str],
    deferred_ranks: range,
) -> DataFrame:
    """Add to each pair's sums the terms for the items that both users deferred."""
    passthrough_cols = [name for name in sums.columns if name not in terms]
    for rank in deferred_ranks:
        with_deferred = sums.selectExpr(
            "*",
            *[f"mine_{name}{rank} AS {name}_a" for name in values],
            *[f"theirs_{name}{rank} AS {name}_b" for name in values],
        )
        is_shared = f"{values[0]}_b IS NOT NULL"
        sums = with_deferred.selectExpr(
            *passthrough_cols,
            *[
                f"{name} + if({is_shared}, {terms[name]}, 0) AS {name}"
                for name in terms
            ],
        )
    return sums.selectExpr(
        *passthrough_cols, pushdown_barrier(**{name: name for name in terms})
    )
