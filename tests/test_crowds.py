"""Votes aggregated by user class match per-user votes, at a cost that scales with users rather than user pairs."""

import random
from dataclasses import asdict

import pytest

from tasteweave import settings
from tasteweave.operators import crowds, neighborhood
from tasteweave.operators.neighborhood import VotingConfig, user_cf
from tasteweave.operators.ordering import top_k
from tasteweave.operators.others import sums_of_others
from tests.plain import ReferenceModel
from tests.support import assert_rows_equal, make_df, track_shuffled_pairs


def expected_votes(train, requests, voting=VotingConfig()):
    model = ReferenceModel(train, **asdict(voting))
    return [
        (*pair, model.predict(*pair), len(model.voters(*pair)))
        for pair in {row[:2] for row in requests}
    ]


def make_dense_ratings(n_users, n_common):
    rng = random.Random(n_users)
    return [
        (f"u{u:05}", f"common{i}", float(rng.randint(1, 5)))
        for u in range(n_users)
        for i in range(n_common)
    ]


@pytest.fixture
def work(monkeypatch):
    """Return a function that counts the user pairs, class votes and per-user votes generated since its last call."""
    counts = track_shuffled_pairs(monkeypatch)

    def track_input_rows(operator):
        def wrapper(df, *args, **kwargs):
            counts.append(df.count())
            return operator(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(crowds, "sums_of_others", track_input_rows(sums_of_others))
    monkeypatch.setattr(neighborhood, "top_k", track_input_rows(top_k))
    return lambda: sum(counts.pop() for _ in range(len(counts)))


@pytest.mark.parametrize(
    "voting, n_held",
    [
        pytest.param(VotingConfig(), 2, id="higher ids"),
        pytest.param(VotingConfig("all"), 4, id="all"),
        pytest.param(VotingConfig("all", corated_means=True), 3, id="co-rated means"),
        pytest.param(VotingConfig("all", nearest=3), 4, id="nearest"),
        pytest.param(
            VotingConfig(nearest=5, corated_means=True),
            3,
            id="nearest of higher id with co-rated means",
        ),
    ],
)
def test_class_votes_with_corrections_match_per_user_votes(spark, voting, n_held):
    session = spark.newSession()
    rng = random.Random(n_held)
    for setting, value in (
        (settings.BLOCK_ROWS, 20),
        (settings.HOT_KEY_ROWS, 30),
        (settings.CLASS_ITEMS, n_held),
    ):
        session.conf.set(setting.key, str(value))
    users = [f"u{number}" for number in range(120)]
    density = {f"crowded{n}": 0.9 - n / 9 for n in range(6)} | {
        f"rare{n}": 0.03 for n in range(40)
    }
    ratings = [1.0, 2.0, 3.0, 3.1, 4.5, 5.0, 5.0]
    train = [
        (user, item, rng.choice(ratings))
        for user in users
        for item in density
        if rng.random() < density[item]
    ]
    test = [
        (user, item, 1.0)
        for user in [*users, "new"]
        for item in [*list(density)[:10], "new"]
    ]
    predictions = user_cf(make_df(session, train), make_df(session, test), voting).drop(
        "basis"
    )
    assert_rows_equal(predictions, expected_votes(train, test, voting))


def test_hot_item_predictions_scale_linearly(spark, work):
    costs = []
    for n_users in (1000, 2000):
        train = make_dense_ratings(n_users, 2)
        predictions = sorted(
            user_cf(make_df(spark, train), make_df(spark, train))
            .drop("basis")
            .collect()
        )
        costs.append(work())
        assert sum(row.n_voters for row in predictions) > n_users**2 / 2
        assert_rows_equal(predictions[::97], expected_votes(train, train[::97]))
    assert costs[1] < 2.2 * costs[0] < 20_000


def test_nearest_neighbor_search_on_hot_items_scales_linearly(spark, work):
    voting = VotingConfig("all", nearest=20, corated_means=True)
    costs = []
    for n_users in (1000, 2000):
        train = make_dense_ratings(n_users, 2)
        predictions = sorted(
            user_cf(make_df(spark, train), make_df(spark, train), voting)
            .drop("basis")
            .collect()
        )
        costs.append(work())
        assert_rows_equal(predictions[::97], expected_votes(train, train[::97], voting))
    assert costs[1] < 2.2 * costs[0] and costs[1] < 25 * len(train)


@pytest.mark.parametrize("n_common", [2, 6])
def test_pair_count_is_linear_when_many_users_request_single_rater_item(
    spark, work, n_common
):
    n_users = 1500
    sole_rater_rows = [
        ("zed", f"common{item}", 1.0 + item % 2) for item in range(n_common)
    ] + [("zed", "rare", 5.0)]
    train = make_dense_ratings(n_users, n_common) + sole_rater_rows
    test = [(f"u{user:05}", "rare", 1.0) for user in range(n_users)]
    assert_rows_equal(
        user_cf(make_df(spark, train), make_df(spark, test)).drop("basis"),
        expected_votes(train, test),
    )
    assert work() < 6 * n_users
