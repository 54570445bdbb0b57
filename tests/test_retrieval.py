import numpy as np
import pytest

from tasteweave import settings
from tasteweave.operators.factors import FactorModel
from tasteweave.operators.retrieval import recommend_from_factors
from tests.support import assert_rows_equal, make_df


def assert_equals_brute_force(spark, users, items, rated_mask, n=10):
    """Assert that the top-n recommendations match a brute-force search. `rated_mask` is a boolean user-item matrix."""
    user_ids, item_ids = (
        [f"{i:05d}" for i in range(len(factors))] for factors in (users, items)
    )
    scores = np.round(users @ items.T, 9)
    top_items = np.argsort(
        np.where(rated_mask, np.inf, -scores), axis=1, kind="stable"
    )[:, :n]
    expected = [
        (user_ids[user], rank, item_ids[item], float(scores[user, item]))
        for user, row in enumerate(top_items)
        for rank, item in enumerate(row, 1)
        if not rated_mask[user, item]
    ]
    model = FactorModel(
        make_df(
            spark,
            zip(user_ids, users.tolist()),
            "user_id string, features array<double>",
        ),
        make_df(
            spark,
            zip(item_ids, items.tolist()),
            "item_id string, features array<double>",
        ),
        users.shape[1],
    )
    ratings = make_df(
        spark,
        [
            (user_ids[user], item_ids[item], 1.0)
            for user, item in np.argwhere(rated_mask)
        ],
    )
    assert_rows_equal(
        recommend_from_factors(model, ratings, n).drop(
            "user_features", "item_features"
        ),
        expected,
    )


@pytest.mark.parametrize("rank, n_users", [(1, 100), (3, 9000), (6, 100)])
def test_matches_brute_force_for_random_user_vectors(spark, rank, n_users):
    rng = np.random.default_rng(rank)
    users = rng.normal(size=(n_users, rank)).round(3)
    items = rng.normal(0.5, 1, (600, rank)).round(3)
    assert_equals_brute_force(
        spark, users, items, rng.random((n_users, 600)) < 0.01, n=3
    )


def test_breaks_ties_by_item_id_for_zero_tiny_and_equal_vectors(spark):
    rng = np.random.default_rng(1)
    users = rng.normal(1, 0.3, (120, 3)).round(1)
    items = rng.normal(1, 0.3, (900, 3)).round(1)
    users[:40], users[40], users[41] = 0, 1e-13, [1, 0, 0]
    items[300:600], items[:5] = 3, 0
    assert_equals_brute_force(spark, users, items, rng.random((120, 900)) < 0.1)


def test_matches_brute_force_when_top_items_are_already_rated(spark):
    rng = np.random.default_rng(2)
    users = rng.normal(size=(80, 3)).round(3)
    items = rng.normal(size=(900, 3)).round(3)
    item_ranks = np.argsort(np.argsort(-(users @ items.T)))
    n_rated = np.array([900, 895, 700, *[100] * 50, *[0] * 27])
    assert_equals_brute_force(spark, users, items, item_ranks < n_rated[:, None])


def test_matches_brute_force_for_hot_users_with_broadcast_disabled(spark):
    session = spark.newSession()
    rng = np.random.default_rng(3)
    session.conf.set(settings.HOT_KEY_ROWS.key, "25")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    users = rng.normal(size=(60, 3)).round(3)
    items = rng.normal(size=(200, 3)).round(3)
    rated_fractions = np.array([0.97, 0.4, 0.3, *[0.03] * 57])
    assert_equals_brute_force(
        session, users, items, rng.random((60, 200)) < rated_fractions[:, None]
    )
