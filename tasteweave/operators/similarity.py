"""User-user and item-item rating similarity.

A weight is the Pearson correlation of two users' ratings over their co-rated items, centred on the
means over those items. It is 0 if either side is constant, including when there is only one co-rated item.

Duplicate (user, item) pairs are handled in one of two ways. *Set* semantics keep the pair's highest
rating. *Bag* semantics match every rating with every rating, so an item rated j and k times
gives j * k matches. Graphs use set semantics; co-rated means and the dense matrix use bag semantics.
"""

from pyspark.sql import DataFrame

from tasteweave.functions import pushdown_barrier, aliased_columns, pearson, inline_rows
from tasteweave.functions.numeric import clamp, round_for_comparison, snap_to_zero
from tasteweave.operators.matrix import BASE_RATING_EXPR, RatingMatrix
from tasteweave.operators.ordering import top_k
from tasteweave.operators.overlap import overlap_sums
from tasteweave.operators.ratings import (
    PAIR_KEY,
    select_entity_kind,
    rating_cells,
    transpose,
)
from tasteweave.operators.skew import (
    find_hot_keys,
    lookup_join,
    lookup_join_both,
    lookup_join_composite_key,
    repeat_rows,
    tiled_join,
)
from tasteweave.sources.scratch import materialize

USER_PAIR_KEY = ["user_a", "user_b"]
EDGE_COLUMNS = [*USER_PAIR_KEY, "n_corated", "weight"]
CORATED_MEAN_COLUMNS = ["level_a", "level_b"]

# Sort from most to least similar. Callers break the remaining ties by id.
SIMILARITY_ORDER = f"{round_for_comparison('weight')} DESC, n_corated DESC"


def corated_ratings(ratings: DataFrame, keep: str = "max") -> DataFrame:
    """Return both ratings of every item co-rated by `user_a` < `user_b`, using set semantics.

    An item with d raters produces d(d-1)/2 rows. No other operator here needs to enumerate them.
    """
    cells = materialize(rating_cells(ratings, keep).drop("n_rows"))
    return _self_join_user_pairs(cells, "item_id").selectExpr(
        *USER_PAIR_KEY, "item_id", "rating_a", "rating_b"
    )


def corated_bag(ratings: DataFrame) -> DataFrame:
    """Return co-rated ratings like `corated_ratings`, but using bag semantics."""
    rating_counts = materialize(ratings.groupBy(*PAIR_KEY, "rating").count())
    matches = _self_join_user_pairs(rating_counts, "item_id").selectExpr(
        *USER_PAIR_KEY, "item_id", "rating_a", "rating_b", "count_a * count_b AS times"
    )
    return (
        matches.filter("times = 1")
        .drop("times")
        .union(repeat_rows(matches.filter("times > 1"), "times"))
    )


def user_pairs(ratings: DataFrame) -> DataFrame:
    """Return all n(n-1)/2 pairs `user_a` < `user_b`, with or without overlap. Intended for small user samples."""
    users = materialize(ratings.selectExpr("user_id", "0 AS panel").distinct())
    return _self_join_user_pairs(users, "panel").drop("panel")


def _self_join_user_pairs(df: DataFrame, join_key: str) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (join_key, "user_id")]
    left, right = (
        df.selectExpr(
            join_key,
            f"user_id AS user_{suffix}",
            *[f"{name} AS {name}_{suffix}" for name in value_cols],
        )
        for suffix in "ab"
    )
    return tiled_join(left, right, [join_key], ("user_a", "user_b")).filter(
        "user_a < user_b"
    )


def corated_means(ratings: DataFrame) -> DataFrame:
    """Compute each user's mean rating over their co-rated matches with each other user, in both directions."""
    n_matches = "n_rows_a * n_rows_b"
    terms = {
        "n_matches": n_matches,
        "sum_a": f"{n_matches} * row_mean_a",
        "sum_b": f"{n_matches} * row_mean_b",
    }
    matrix = RatingMatrix.of(ratings)
    sums = overlap_sums(
        matrix, matrix.cells, ["n_rows", "row_mean"], terms, with_ids=True
    )
    directed_pairs = symmetrize_pairs(
        sums,
        user_id=("user_a", "user_b"),
        other_user_id=("user_b", "user_a"),
        own_sum=("sum_a", "sum_b"),
    )
    return directed_pairs.selectExpr(
        "user_id", "other_user_id", "n_matches", "own_sum / n_matches AS corated_mean"
    )


def symmetrize_pairs(pairs: DataFrame, **columns: tuple[str, str]) -> DataFrame:
    """Emit each row twice. `columns` maps each new column to its source columns in the first and second copy."""
    projections = [
        {name: sources[direction] for name, sources in columns.items()}
        for direction in (0, 1)
    ]
    return pairs.selectExpr(inline_rows(*projections), "*")


def pearson_similarity(ratings: DataFrame) -> DataFrame:
    """Compute the overlap and weight of every user pair with a co-rated item, including zero weights."""
    matrix = RatingMatrix.of(ratings)
    sums = overlap_sums(
        matrix,
        _with_centered_rating(matrix.cells, "rating"),
        ["level"],
        pearson.UNWEIGHTED_TERMS,
        with_ids=True,
    )
    return with_pearson_weight(sums).selectExpr(
        *USER_PAIR_KEY, "n AS n_corated", "weight"
    )


def build_encoded_graph(
    matrix: RatingMatrix,
    min_shared: int = 2,
    touching: DataFrame | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Build the edges between encoded users `a` < `b` with a non-zero weight over at least `min_shared` items.

    `level_a` and `level_b` are the users' means over the co-rated items, minus their base ratings. If `touching`,
    a table of distinct `user_id`s, is given, only pairs involving those users are computed. Edges include both
    users' clusters (`circle_a`, `circle_b`), plus `user_a` and `user_b` if `with_ids` is set.
    """
    min_shared = max(min_shared, 2)
    sums = compute_pearson_sums(
        matrix,
        filter_eligible_cells(matrix, min_shared),
        min_shared,
        touching,
        with_ids,
    )
    edges = with_pearson_weight(sums.filter(f"n >= {min_shared}")).filter("weight != 0")
    endpoint_cols = [
        "a",
        "b",
        "circle_a",
        "circle_b",
        *(USER_PAIR_KEY if with_ids else []),
    ]
    return edges.selectExpr(
        *endpoint_cols,
        "n AS n_corated",
        "weight",
        "x / n AS level_a",
        "y / n AS level_b",
    )


def filter_eligible_cells(matrix: RatingMatrix, min_shared: int = 2) -> DataFrame:
    """Keep the cells of users with non-constant ratings and at least `min_shared` items, adding the centred `level`."""
    return _with_centered_rating(
        matrix.cells.filter(f"user_varies AND n_rated >= {min_shared}"), "rating"
    )


def compute_pearson_sums(
    matrix: RatingMatrix,
    cells: DataFrame,
    min_shared: int,
    touching: DataFrame | None,
    with_ids: bool = False,
) -> DataFrame:
    """Sum the Pearson terms over `filter_eligible_cells` output, for all pairs or those with a user in `touching`."""
    value_cols, flag_col = ["level"], None
    if touching is not None:
        selected_users = select_entity_kind(
            matrix.members, "user", "code AS user"
        ).join(touching, "user_id", "left_semi")
        joined = lookup_join(
            cells, selected_users, "user", "item", "left", matrix.hot_codes
        )
        cells = joined.selectExpr("*", "user_id IS NOT NULL AS chosen")
        value_cols = ["level", "chosen"]
        flag_col = "chosen"
    return overlap_sums(
        matrix,
        cells,
        value_cols,
        pearson.UNWEIGHTED_TERMS,
        min_shared,
        flag_col,
        with_ids,
    )


def _with_centered_rating(cells: DataFrame, rating_col: str) -> DataFrame:
    return cells.selectExpr("*", f"{rating_col} - user_base AS level")


def with_pearson_weight(sums: DataFrame, n_terms: str = "n") -> DataFrame:
    """Add the correlation `weight` computed from the summed `pearson` terms."""
    with_correlation = sums.selectExpr(
        "*", pushdown_barrier(correlation=pearson.correlation_from_sums(n_terms))
    )
    return with_correlation.selectExpr(
        "*", f"{snap_to_zero(clamp('correlation', -1.0, 1.0))} AS weight"
    )


def sparse_similarity(
    ratings: DataFrame, touching: DataFrame | None = None
) -> DataFrame:
    """Build the user similarity graph of all pairs with a non-zero weight, including negative weights."""
    return build_encoded_graph(
        RatingMatrix.of(ratings), touching=touching, with_ids=True
    ).selectExpr(*EDGE_COLUMNS)


def shared_ratings(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Expand distinct user `pairs` to one row per co-rated item in `cells`, at a cost that scales with those pairs.

    Adds both users' `rating` and `base`, with the suffixes `_a` and `_b`. For each pair, the cells of the less
    active user are scanned and looked up in those of the other user.
    """
    users = materialize(
        pairs.selectExpr("explode(array(user_a, user_b)) AS user_id").distinct()
    )
    cells = materialize(
        lookup_join(
            cells.select(*PAIR_KEY, "rating"), users, "user_id", "item_id", "left_semi"
        )
    )
    user_stats = materialize(
        cells.groupBy("user_id").agg(
            *aliased_columns(n_cells="count(*)", base=BASE_RATING_EXPR)
        )
    )
    stats_a, stats_b = (
        user_stats.toDF(f"user_{suffix}", f"n_cells_{suffix}", f"base_{suffix}")
        for suffix in "ab"
    )
    pair_stats = lookup_join_both(pairs, stats_a, stats_b, on=USER_PAIR_KEY).selectExpr(
        "*", "n_cells_a <= n_cells_b AS a_walks"
    )
    oriented_pairs = pair_stats.select(
        "*",
        *aliased_columns(
            walker="if(a_walks, user_a, user_b)", other="if(a_walks, user_b, user_a)"
        ),
    )
    probe_cells = tiled_join(
        materialize(oriented_pairs),
        cells.toDF("walker", "item_id", "own"),
        ["walker"],
        ("other", "item_id"),
    )
    lookup_cells = cells.toDF("other", "item_id", "theirs")
    corated = lookup_join_composite_key(
        probe_cells,
        lookup_cells,
        ["other", "item_id"],
        "walker",
        find_hot_keys(cells, *PAIR_KEY),
    )
    rating_cols = aliased_columns(
        rating_a="if(a_walks, own, theirs)", rating_b="if(a_walks, theirs, own)"
    )
    return corated.select(*pairs.columns, *rating_cols, "base_a", "base_b")


def item_similarity(ratings: DataFrame) -> DataFrame:
    """Build the item similarity graph of non-zero weights, computed over the users who rated both items."""
    return sparse_similarity(transpose(ratings)).withColumnsRenamed(
        {"user_a": "item_a", "user_b": "item_b"}
    )


def find_strong_pairs(
    ratings: DataFrame, min_shared: int = 5, min_strength: float = 0.8
) -> DataFrame:
    """Find user pairs with at least `min_shared` co-rated items and an absolute weight of at least `min_strength`.

    The overlap threshold is applied before pairs are generated: users with fewer items are dropped, and prefix
    filtering skips `min_shared` - 1 popular items for each remaining user. Neither step loses a qualifying pair.
    """
    matrix = RatingMatrix.of(ratings)
    strong_edges = build_encoded_graph(matrix, min_shared).filter(
        f"{round_for_comparison('abs(weight)')} >= {min_strength}D"
    )
    return matrix.name_pairs(strong_edges).selectExpr(*EDGE_COLUMNS)


def find_encoded_top_neighbors(matrix: RatingMatrix, k: int) -> DataFrame:
    """For each encoded user `a`, find the `k` most similar users `b` with a positive weight, ranked in `place`."""
    directed_edges = symmetrize_pairs(
        build_encoded_graph(matrix).filter("weight > 0"),
        user=("a", "b"),
        other=("b", "a"),
    )
    return top_k(
        directed_edges.selectExpr("user AS a", "other AS b", "n_corated", "weight"),
        "a",
        f"{SIMILARITY_ORDER}, b",
        k,
    )


def top_neighbors(ratings: DataFrame, k: int = 20) -> DataFrame:
    """Return each user's `k` most similar users."""
    matrix = RatingMatrix.of(ratings)
    pairs = matrix.name_pairs(find_encoded_top_neighbors(matrix, k))
    return pairs.selectExpr(
        "user_a AS user_id", "place", "user_b AS neighbor_id", "n_corated", "weight"
    )


def dense_similarity(ratings: DataFrame) -> DataFrame:
    """Every pair of users with both co-rated means and the weight, in the bag reading.

    A pair without overlap has null means and weight 0.
    """
    matrix = RatingMatrix.of(ratings)
    cells = _with_centered_rating(matrix.cells, "row_mean")
    sums = overlap_sums(
        matrix, cells, ["n_rows", "level", "row_variance"], pearson.WEIGHTED_TERMS
    )
    overlapping = matrix.name_pairs(
        with_pearson_weight(sums, "n_terms"), "base"
    ).selectExpr(
        *USER_PAIR_KEY,
        "(x + n * base_a) / n AS mean_a",
        "(y + n * base_b) / n AS mean_b",
        "weight",
    )
    return (
        user_pairs(select_entity_kind(matrix.members, "user"))
        .join(overlapping, USER_PAIR_KEY, "left")
        .fillna({"weight": 0.0})
    )
