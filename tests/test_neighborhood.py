from collections import defaultdict

import pytest

from tasteweave.operators.evaluation import error_metrics
from tasteweave.operators.neighborhood import (
    NEIGHBOR_MODES,
    NeighborhoodModel,
    VotingConfig,
    user_cf,
)
from tasteweave.operators.ratings import PAIR_KEY, request_pairs
from tests import examples
from tests.support import (
    assert_rows_equal,
    make_df,
    track_shuffled_pairs,
    get_query_plan,
)


@pytest.fixture(scope="module")
def model(spark):
    return NeighborhoodModel.fit(make_df(spark, examples.TRAIN))


@pytest.fixture(scope="module")
def requests(spark):
    return request_pairs(make_df(spark, examples.TEST))


@pytest.mark.parametrize("neighbors", NEIGHBOR_MODES)
def test_predictions_match_worked_example(model, requests, neighbors):
    predictions = model.predict(requests, VotingConfig(neighbors)).select(
        *PAIR_KEY, "prediction"
    )
    assert_rows_equal(
        predictions, examples.EXPECTED_PREDICTIONS[neighbors], tolerance=1e-6
    )


def test_predict_preserves_extra_request_columns(model, requests):
    tagged_df = requests.selectExpr("*", "concat(user_id, item_id) AS `request no.`")
    assert all(
        row["request no."] == row.user_id + row.item_id
        for row in model.predict(tagged_df).collect()
    )


def test_contributions_sum_to_offset_from_user_mean(model, requests):
    offsets = defaultdict(float)
    for row in model.explain(requests, k=10, neighbors="all").collect():
        offsets[row.user_id, row.item_id] += row.contribution
    assert 3.5 + offsets["u4", "i1"] == pytest.approx(4.612549)
    assert 4.5 + offsets["u1", "i4"] == pytest.approx(6.25)
    assert ("u6", "i3") not in offsets


def test_symmetric_voting_is_invariant_to_user_ids_row_order_and_partitioning(spark):
    def remap_and_reverse(rows):
        return [
            (f"v{99 - int(user[1:])}", item, value)
            for user, item, value in reversed(rows)
        ]

    train, test = (
        make_df(spark, remap_and_reverse(rows)).repartition(7)
        for rows in (examples.TRAIN, examples.TEST)
    )
    predictions = user_cf(train, test, VotingConfig("all")).select(
        *PAIR_KEY, "prediction"
    )
    assert_rows_equal(
        predictions,
        remap_and_reverse(examples.EXPECTED_PREDICTIONS["all"]),
        tolerance=1e-6,
    )


def test_neighbor_modes_have_low_rmse_on_polarized_ratings(spark):
    train, test = (make_df(spark, rows) for rows in examples.make_polarized_ratings())
    model = NeighborhoodModel.fit(train)
    for neighbors in NEIGHBOR_MODES:
        assert (
            error_metrics(
                model.predict(request_pairs(test), VotingConfig(neighbors)), test
            )
            .first()
            .rmse
            < 0.5
        )


def test_pair_count_is_linear_for_single_request_on_popular_items(spark, monkeypatch):
    n_users = 3000
    rows = [
        (f"u{user:04}", f"i{item}", 2.0 + (user + item) % 3)
        for user in range(n_users)
        for item in range(2)
    ]
    pair_counts = track_shuffled_pairs(monkeypatch)
    (prediction,) = user_cf(make_df(spark, rows), make_df(spark, rows[:1])).collect()
    assert prediction.n_voters == n_users - 1
    assert pair_counts[0] <= 2 * n_users


def test_model_fitted_for_user_subset_matches_full_model(spark, model, requests):
    user_requests = requests.filter("user_id = 'u4'")
    subset_model = NeighborhoodModel.fit(
        make_df(spark, examples.TRAIN), for_users=user_requests
    )
    assert subset_model.graph.count() == 4
    assert_rows_equal(
        subset_model.predict(user_requests, VotingConfig("all")),
        model.predict(user_requests, VotingConfig("all")).collect(),
    )


@pytest.mark.parametrize("name, value", [("neighbors", "lower_id"), ("nearest", 0)])
def test_voting_config_rejects_invalid_values(name, value):
    with pytest.raises(ValueError, match=name):
        VotingConfig(**{name: value})


def test_rmse_matches_baseline_on_ratings_derived_from_orders(spark, small_dir):
    orders, line_items = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("orders", "lineitem")
    )
    ratings = line_items.join(
        orders, line_items.l_orderkey == orders.o_orderkey
    ).selectExpr(
        "concat('u', o_custkey) AS user_id",
        "concat('b', l_partkey) AS item_id",
        "double(ceil(l_quantity / 10)) AS rating",
        "l_orderkey % 5 = 0 OR o_custkey % 100 = 7 OR l_partkey % 100 = 7 AS held_out",
    )
    model = NeighborhoodModel.fit(ratings.filter("NOT held_out"))
    test = ratings.filter("held_out")
    assert model.graph.count() == 7914
    for neighbors, expected in (("higher_id", 1.812399), ("all", 1.727969)):
        predictions = model.predict(request_pairs(test), VotingConfig(neighbors))
        assert error_metrics(predictions, test).first().rmse == pytest.approx(
            expected, abs=1e-6
        )


def test_small_batch_uses_semi_join_when_model_exceeds_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    unrelated_ratings = [
        (f"other{user}", f"far{(user + step) % 900}", float(step))
        for user in range(900)
        for step in range(4)
    ]
    predictions = user_cf(
        make_df(session, examples.TRAIN + unrelated_ratings),
        make_df(session, examples.TEST),
    )
    assert "LeftSemi" in get_query_plan(predictions)
    assert_rows_equal(
        predictions.select(*PAIR_KEY, "prediction"),
        examples.EXPECTED_PREDICTIONS["higher_id"],
    )
