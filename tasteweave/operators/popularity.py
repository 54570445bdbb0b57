"""Popularity-based recommendations: one global ranking, excluding the items each user has already rated.

Users are never cross-joined with the catalog. A user's rated items split the ranking into unrated intervals, and
recommendations come from the start of the first few, so the cost scales with the ratings and the output size.
"""

from pyspark.sql import DataFrame

from tasteweave.functions import aliased_columns, inline_rows
from tasteweave.operators.ordering import number_rows, top_k
from tasteweave.operators.ratings import PAIR_KEY
from tasteweave.operators.skew import lookup_join
from tasteweave.sources.scratch import materialize


def recommend_popular(
    ratings: DataFrame, for_users: DataFrame, n: int = 10
) -> DataFrame:
    """Return the `n` most popular unrated items per user, known or new, as (user_id, place, item_id, popularity)."""
    rated_pairs = materialize(ratings.select(PAIR_KEY).distinct())
    ranking = rank_by_popularity(rated_pairs.select("item_id").distinct(), rated_pairs)
    recommendations = select_top_unrated(
        for_users.select("user_id").distinct(), ranking, rated_pairs, n
    )
    return recommendations.select("user_id", "place", "item_id", "popularity")


def rank_by_popularity(items: DataFrame, rated_pairs: DataFrame) -> DataFrame:
    """Rank `items` by descending rater count, returning (item_id, popularity, rank) with a 0-based rank.

    Both inputs must be deduplicated. Ties are broken by item id, and an item with no ratings has popularity 0.
    """
    rater_counts = rated_pairs.groupBy("item_id").agg(
        *aliased_columns(n_raters="count(*)")
    )
    with_sort_keys = items.join(rater_counts, "item_id", "left").selectExpr(
        "item_id", "-coalesce(n_raters, 0) AS lack", "0 AS all"
    )
    ranked = number_rows(with_sort_keys, "all", ["lack", "item_id"], "rank")
    return materialize(ranked.selectExpr("item_id", "-lack AS popularity", "rank"))


def select_top_unrated(
    users: DataFrame, ranking: DataFrame, rated_pairs: DataFrame, n: int = 10
) -> DataFrame:
    """Return the first `n` rows of `ranking` that each user has not rated, with their position in `place`.

    `ranking` must have a contiguous 0-based `rank` column. `users` and `rated_pairs` must be deduplicated.
    """
    users = materialize(users.select("user_id"))
    rated_ranks = lookup_join(
        lookup_join(rated_pairs, users, "user_id", "item_id", "left_semi"),
        ranking,
        "item_id",
        "user_id",
    )

    def interval_bounds_expr(start: str, end: str, sign: int) -> str:
        return inline_rows(
            {"edge": start, "opens": str(sign)}, {"edge": end, "opens": str(-sign)}
        )

    # Subtract each rated rank from the full range using signed boundaries. Those between adjacent ranks cancel out.
    full_range = users.selectExpr(
        "user_id", interval_bounds_expr("0L", f"{ranking.count()}L", 1)
    )
    signed_bounds = full_range.union(
        rated_ranks.selectExpr("user_id", interval_bounds_expr("rank", "rank + 1", -1))
    )
    boundaries = (
        signed_bounds.groupBy("user_id", "edge")
        .agg(*aliased_columns(opens="sum(opens)"))
        .filter("opens != 0")
    )
    next_boundary = "lead(edge) OVER (PARTITION BY user_id ORDER BY edge) AS end"
    unrated_intervals = (
        top_k(boundaries, "user_id", "edge", 2 * n)
        .selectExpr("*", next_boundary)
        .filter("opens > 0")
    )
    unrated_ranks = unrated_intervals.selectExpr(
        "user_id", f"explode(sequence(edge, least(end, edge + {n}) - 1)) AS rank"
    )
    return lookup_join(
        materialize(top_k(unrated_ranks, "user_id", "rank", n)),
        ranking,
        "rank",
        "user_id",
    )
