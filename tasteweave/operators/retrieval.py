"""Exact top-N retrieval from a factor model, without scoring every user against every item.

A user's ranking depends only on the direction of their vector. Users are grouped by direction into
narrow *cones*, and within a cone each item's score has an upper and a lower bound (Ram and Gray, KDD
2012). An item whose upper bound is below the lower bounds of `depth` other items cannot be in the top
`depth` of any user in that cone, so it is pruned. Cones are refined from coarse to fine, each starting
from its parent's candidates, and users are scored only against the candidates of their own cone.

The bounds are tight at the low ranks typical of rating models. With dozens of factors the result
is still exact, but little is pruned.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tasteweave.functions import pushdown_barrier, aliased_columns, vectors
from tasteweave.functions.numeric import EPSILON, round_for_comparison
from tasteweave.operators.factors import FactorModel
from tasteweave.operators.ordering import top_k
from tasteweave.operators.ratings import PAIR_KEY
from tasteweave.operators.screen import apply_bloom_filter
from tasteweave.operators.skew import find_hot_keys, lookup_join, tiled_join
from tasteweave.sources.scratch import materialize

# Approximate number of child cones per parent, and of users per cone at the finest level.
_BRANCHING_FACTOR = 16
_USERS_PER_CONE = 32
# Extra items to fetch beyond the top N on each pass, to make up for items the user has already rated.
_OVERFETCH_DEPTHS = (14, 490)
# Tolerance for rounding error in the bounds, relative to the item vector's norm.
_BOUND_TOLERANCE = 1e-7
_SCORE_ORDER = "score DESC, item_id"


def recommend_from_factors(
    model: FactorModel, rated: DataFrame, n: int = 10
) -> DataFrame:
    """Return each user's top `n` items not in `rated`, ordered by dot product (to nine decimals) and then by id.

    The columns are user_id, place, item_id, score, user_features and item_features. Users left with fewer
    than `n` unrated candidates are retried at a greater depth, and finally scored against all items.
    """
    rated = rated.select(PAIR_KEY)
    rank = model.rank
    users = model.users.selectExpr(
        "user_id",
        "features AS user_features",
        pushdown_barrier(
            length=vectors.length("features", rank),
            direction=vectors.l2_normalize("features", rank),
        ),
    )
    items = model.items.selectExpr("item_id", "features AS item_features")

    results = []
    n_users = users.count()
    for depth in (n + overfetch for overfetch in _OVERFETCH_DEPTHS):
        if n_users <= _USERS_PER_CONE:
            break
        n_levels = max(
            1, math.floor(math.log(n_users / _USERS_PER_CONE, _BRANCHING_FACTOR))
        )
        candidates = _generate_candidates(users, items, rank, depth, n_levels)
        scored = _score_candidates(
            _assign_cones(users, n_levels, rank), candidates, rank
        )
        rated_candidates = materialize(
            apply_bloom_filter(
                rated, materialize(candidates.select("item_id").distinct())
            )
        )
        top_n = materialize(
            _select_complete_top_n(
                top_k(scored, "user_id", _SCORE_ORDER, depth), rated_candidates, n
            )
        )
        results.append(top_n)
        users = materialize(
            users.join(top_n.filter(f"place = {n}"), "user_id", "left_anti")
        )
        rated = apply_bloom_filter(rated, users.select("user_id"))
        n_users = users.count()
    if n_users or not results:
        users, items = (
            materialize(_assign_cones(df, 0, rank)) for df in (users, items)
        )
        results.append(
            _select_top_n(
                _score_candidates(users, items, rank).join(
                    rated.distinct(), PAIR_KEY, "left_anti"
                ),
                n,
            )
        )
    return reduce(DataFrame.union, results)


def _select_top_n(scored: DataFrame, n: int) -> DataFrame:
    top_n = top_k(scored, "user_id", _SCORE_ORDER, n)
    return top_n.selectExpr(
        "user_id", "place", "item_id", "score", "user_features", "item_features"
    )


def _select_complete_top_n(ranked: DataFrame, rated: DataFrame, n: int) -> DataFrame:
    """Return each user's top `n` unrated items from `ranked`, omitting users with fewer than `n`.

    Rated items are joined as one set per user, so the ranked items stay in their partitions. Hot users, whose
    sets would be too large, use an anti join on (user, item) instead.
    """
    hot_users = find_hot_keys(rated, "user_id")
    is_hot = col("user_id").isin(hot_users)
    rated_sets = (
        rated.filter(~is_hot)
        .groupBy("user_id")
        .agg(*aliased_columns(rated="collect_set(item_id)"))
    )
    unrated_dfs = [
        ranked.filter(~is_hot)
        .join(rated_sets, "user_id", "left")
        .filter("array_contains(rated, item_id) IS NOT TRUE")
    ]
    if hot_users:
        unrated_dfs.append(
            ranked.filter(is_hot).join(
                rated.filter(is_hot).distinct(), PAIR_KEY, "left_anti"
            )
        )
    top_n_dfs = [
        _select_top_n(df, n).selectExpr(
            "*", "count(*) OVER (PARTITION BY user_id) AS n_listed"
        )
        for df in unrated_dfs
    ]
    return reduce(DataFrame.union, top_n_dfs).filter(f"n_listed = {n}").drop("n_listed")


def _score_candidates(users: DataFrame, candidates: DataFrame, rank: int) -> DataFrame:
    pairs = tiled_join(users, candidates, ["cone"], ("user_id", "item_id"))
    return pairs.selectExpr(
        "*",
        f"{round_for_comparison(vectors.dot('user_features', 'item_features', rank))} AS score",
    )


def _cone_id_expr(level: int, rank: int) -> str:
    """Build the SQL for the id of the grid cell containing a user's direction. Each level nests in the previous one."""
    if not level:
        return "'all'"
    cells_per_unit = 2 * 4 ** (level - 1)
    grid_coords = ", ".join(
        f"floor({x} * {cells_per_unit})" for x in vectors.components("direction", rank)
    )
    return f"if(length > 0, concat_ws(' ', {grid_coords}), 'zero')"


def _assign_cones(df: DataFrame, level: int, rank: int) -> DataFrame:
    return df.selectExpr(f"{_cone_id_expr(level, rank)} AS cone", "*")


def _generate_candidates(
    users: DataFrame, items: DataFrame, rank: int, depth: int, n_levels: int
) -> DataFrame:
    """Return (cone, item_id, item_features) rows: per leaf cone, a superset of each user's top `depth` items."""
    capped_items = top_k(items, "item_features", "item_id", depth).drop("place")
    candidates = materialize(_assign_cones(capped_items, 0, rank))
    for level in range(1, n_levels + 1):
        cones = materialize(
            _compute_cone_geometry(users.filter("length > 0"), level, rank)
        )
        parent_candidates = tiled_join(
            candidates.withColumnRenamed("cone", "parent"),
            cones,
            ["parent"],
            ("item_id", "cone"),
        )
        candidates = materialize(
            _prune_candidates(
                _with_score_bounds(parent_candidates, rank), depth
            ).selectExpr(*candidates.columns)
        )
    # All items tie for a zero user vector, so its candidates are the first items in id order.
    return candidates.union(
        items.orderBy("item_id").limit(depth).selectExpr("'zero'", "*")
    )


def _compute_cone_geometry(users: DataFrame, level: int, rank: int) -> DataFrame:
    """Compute each non-empty cone's axis and half-angle from the ball enclosing its directions' bounding box."""
    components = vectors.components("direction", rank)
    box_aggs = aliased_columns(
        centre=vectors.array_of(f"(min({x}) + max({x})) / 2" for x in components),
        corner=vectors.array_of(f"(max({x}) - min({x})) / 2" for x in components),
        tie_margin=f"2 * {EPSILON} / min(length)",
    )
    boxes = users.groupBy(
        *aliased_columns(
            parent=_cone_id_expr(level - 1, rank), cone=_cone_id_expr(level, rank)
        )
    ).agg(*box_aggs)
    radius = vectors.length("corner", rank)
    distance = vectors.length("centre", rank)
    with_angle = boxes.selectExpr(
        "*", f"if({radius} < {distance}, asin({radius} / {distance}), pi()) AS angle"
    )
    geometry_cols = aliased_columns(
        axis=vectors.l2_normalize("centre", rank), cos="cos(angle)", sin="sin(angle)"
    )
    return with_angle.select("parent", "cone", "tie_margin", *geometry_cols)


def _with_score_bounds(pairs: DataFrame, rank: int) -> DataFrame:
    """Add `upper` and `lower` bounds on the item's dot product with any unit vector in the cone."""
    norm = vectors.length("item_features", rank)
    parallel = vectors.dot("item_features", "axis", rank)
    perpendicular = "sqrt(greatest(size * size - along * along, 0))"
    return pairs.selectExpr(
        "*", pushdown_barrier(size=norm, along=parallel)
    ).selectExpr(
        "*",
        f"if(along >= size * cos, size, along * cos + {perpendicular} * sin) + {_BOUND_TOLERANCE} * size AS upper",
        f"if(-along >= size * cos, -size, along * cos - {perpendicular} * sin) - {_BOUND_TOLERANCE} * size AS lower",
    )


def _prune_candidates(candidates: DataFrame, depth: int) -> DataFrame:
    """Drop items that score below at least `depth` other items everywhere in the cone.

    The threshold is the `depth`-th highest of the maximum lower bounds of many hash buckets. This is nearly
    as high as the true `depth`-th lower bound and avoids sorting the items.
    """
    buckets = candidates.groupBy(
        "cone", *aliased_columns(bucket=f"pmod(xxhash64(item_id), {8 * depth})")
    )
    bucket_maxima = buckets.agg(*aliased_columns(bar="max(lower)"))
    thresholds = (
        top_k(bucket_maxima, "cone", "bar DESC", depth)
        .filter(f"place = {depth}")
        .selectExpr("cone", "bar")
    )
    with_threshold = lookup_join(
        candidates, materialize(thresholds), "cone", "item_id", "left"
    )
    return with_threshold.filter("bar IS NULL OR upper + tie_margin >= bar")
