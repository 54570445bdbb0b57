import math
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tasteweave.functions.pearson import UNWEIGHTED_TERMS
from tasteweave.operators import similarity
from tasteweave.operators.matrix import RatingMatrix
from tasteweave.operators.overlap import overlap_sums
from tasteweave.operators.ratings import rating_cells
from tasteweave.settings import BLOCK_ROWS, HOT_KEY_ROWS
from tests import examples
from tests.support import assert_rows_equal, make_df, get_query_plan

EDGES = [
    ("u1", "u2", 2, -1.0),
    ("u1", "u3", 2, 1.0),
    ("u1", "u4", 2, 1.0),
    ("u1", "u5", 2, -1.0),
    ("u2", "u3", 2, -1.0),
    ("u2", "u4", 2, -1.0),
    ("u2", "u5", 2, 1.0),
    ("u3", "u4", 3, 1.0),
    ("u3", "u5", 3, -1.0),
    ("u4", "u5", 4, -7 / math.sqrt(55)),
]


def exact_edges(profiles):
    """Yield edges with non-zero Pearson weights from {user: {item: rating}}, using rational arithmetic for the sums."""
    for a, b in combinations(sorted(profiles), 2):
        corated_items = profiles[a].keys() & profiles[b].keys()
        xs, ys = (
            [Fraction(str(profiles[user][item])) for item in corated_items]
            for user in (a, b)
        )
        xs, ys = (
            [value - sum(values) / len(values) for value in values]
            for values in (xs, ys)
        )
        if covariance := sum(x * y for x, y in zip(xs, ys)):
            yield a, b, len(corated_items), covariance / math.sqrt(
                sum(x * x for x in xs) * sum(y * y for y in ys)
            )


def test_similarity_matches_worked_example(spark):
    ratings = make_df(spark, examples.TRAIN)
    assert_rows_equal(similarity.sparse_similarity(ratings), EDGES)
    dense = {
        (row.user_a, row.user_b): row[2:]
        for row in similarity.dense_similarity(ratings).collect()
    }
    assert len(dense) == 21
    assert dense["u4", "u5"] == pytest.approx((3.5, 2.5, -7 / math.sqrt(55)))
    assert dense["u1", "u6"] == (4.5, 4.0, 0.0)
    assert dense["u1", "u7"] == (None, None, 0.0)


def test_duplicate_ratings_under_set_and_bag_semantics(spark):
    ratings = make_df(spark, examples.RATINGS_WITH_DUPLICATES)
    assert_rows_equal(similarity.pearson_similarity(ratings), [("a", "b", 2, -1.0)])
    assert_rows_equal(
        similarity.pearson_similarity(rating_cells(ratings, keep="min")),
        [("a", "b", 2, 1.0)],
    )
    assert_rows_equal(
        similarity.dense_similarity(ratings), [("a", "b", 3.0, 8 / 3, 0.0)]
    )


def test_weights_are_invariant_to_user_scale_and_large_offset(spark):
    rescaled_rows = [
        (user, item, 1e9 + 2 * rating if user == "u4" else rating)
        for user, item, rating in examples.TRAIN
    ]
    assert_rows_equal(
        similarity.sparse_similarity(make_df(spark, rescaled_rows)), EDGES
    )


def test_tiny_ratings_do_not_underflow_into_a_division_by_zero(spark):
    tiny_ratings = [
        (user, item, rating * 2.0**-400) for user, item, rating in examples.TRAIN
    ]
    assert_rows_equal(similarity.sparse_similarity(make_df(spark, tiny_ratings)), EDGES)


def test_large_overlap_of_constant_decimal_ratings_has_zero_weight(spark):
    rows = [("flat", f"i{item}", 3.1) for item in range(3000)] + [
        ("flat", "elsewhere", 1.0)
    ]
    rows += [("varied", f"i{item}", 1.3 + item % 4) for item in range(3000)]
    assert_rows_equal(
        similarity.pearson_similarity(make_df(spark, rows)),
        [("flat", "varied", 3000, 0.0)],
    )


def test_item_rated_by_all_users_counts_toward_overlap_without_generating_pairs(
    cramped,
):
    rows = [
        (f"u{user}", item, 1.0)
        for user in range(200)
        for item in ("landmark", f"local{user // 2}")
    ]
    matrix = RatingMatrix.of(make_df(cramped, rows))
    cells = matrix.cells.withColumnRenamed("rating", "level")
    sums = overlap_sums(matrix, cells, ["level"], UNWEIGHTED_TERMS, min_shared=2)
    assert [row.n for row in sums.collect()] == [2] * 100
    assert "Join" not in get_query_plan(sums).partition("HashAggregate")[0]


PROFILES = st.dictionaries(
    st.sampled_from(["", "u1", "u2", "u10", "U1", "é", "guest"]),
    st.dictionaries(
        st.sampled_from("abcdef"),
        st.sampled_from([-1.0, 1.0, 2.5, 3.1, 3.3, 5.0]),
        min_size=1,
    ),
    min_size=4,
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(PROFILES, st.integers(2, 4))
def test_deferring_popular_items_is_exact_for_any_min_overlap(
    spark, profiles, min_shared
):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS.key, "2")
    session.conf.set(HOT_KEY_ROWS.key, "4")
    rows = [
        (user, item, rating)
        for user, profile in profiles.items()
        for item, rating in profile.items()
    ]
    pairs_df = similarity.find_strong_pairs(
        make_df(session, rows), min_shared, min_strength=0.0
    )
    assert_rows_equal(
        pairs_df, [edge for edge in exact_edges(profiles) if edge[2] >= min_shared]
    )


@pytest.mark.parametrize(
    "operator", [similarity.corated_means, similarity.pearson_similarity]
)
def test_pair_ids_require_no_join_after_aggregation(spark, operator):
    assert (
        "Join"
        not in get_query_plan(operator(make_df(spark, examples.TRAIN))).partition(
            "HashAggregate"
        )[0]
    )
