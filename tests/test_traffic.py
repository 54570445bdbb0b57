"""Shuffle bytes per rating for the expensive operators, on data where users rate items in their own community."""

import re
from functools import partial
from pathlib import Path

import pytest

from tasteweave.operators import circles
from tasteweave.operators.factors import FactorModel
from tasteweave.operators.matrix import RatingMatrix, _cells, _assign_id_codes
from tasteweave.operators.neighborhood import NeighborhoodModel, VotingConfig, user_cf
from tasteweave.operators.overlap import overlap_sums
from tasteweave.operators.ratings import PAIR_KEY, transpose
from tasteweave.operators.retrieval import recommend_from_factors
from tasteweave.operators.serving import ServedModel
from tasteweave.operators.skew import SALT_COLUMN, estimate_size_bytes
from tasteweave.plans.release import unseen_pairs
from tasteweave.sources.scratch import materialize
from tasteweave.sources.stages import ResumableStages
from tests import examples
from tests.support import (
    assert_rows_equal,
    total_shuffle_bytes,
    make_df,
    get_query_plan,
)


@pytest.fixture
def per_rating(spark, towns):
    def measure_shuffle_bytes(build_df):
        bytes_before = total_shuffle_bytes(spark)
        build_df().write.format("noop").mode("append").save()
        return (total_shuffle_bytes(spark) - bytes_before) / towns.count()

    return measure_shuffle_bytes


def test_every_item_shares_a_cluster_with_at_least_one_rater(circled):
    sparse_ratings = circled.range(6000).selectExpr(
        "string(id DIV 6) AS user_id",
        "concat(id DIV 600, '/', int(pow(pmod(xxhash64(id), 1000) / 1000, 3) * 150)) AS item_id",
        "1D AS rating",
    )
    cells = RatingMatrix.of(sparse_ratings).cells.collect()
    assert {cell.item for cell in cells if cell.circle == cell.item_circle} == {
        cell.item for cell in cells
    }


def test_unseen_pairs_does_not_shuffle_rating_history(circled, towns, per_rating):
    test_df = make_df(circled, [*map(tuple, towns.take(50)), ("newcomer", "item", 2.0)])
    assert per_rating(lambda: unseen_pairs(test_df, towns)) < 2
    assert_rows_equal(
        unseen_pairs(test_df, towns).select(PAIR_KEY), [("newcomer", "item")]
    )


@pytest.fixture(scope="module")
def town_factors(towns):
    """Return a synthetic factor model for the users and items in the `towns` dataset."""
    features_expr = "transform(array(1, 2, 3), n -> hash({}, n) / 2e9) AS features"
    users, items = (
        towns.select(key).distinct().selectExpr(key, features_expr.format(key))
        for key in PAIR_KEY
    )
    return FactorModel(materialize(users), materialize(items))


def test_recommend_shuffles_top_items_per_user_once(towns, town_factors, per_rating):
    assert per_rating(lambda: recommend_from_factors(town_factors, towns)) < 110


def test_hot_user_requests_are_salted_without_materializing(cramped):
    requests = make_df(
        cramped, [("guest", f"i{n // 2}", 1.0) for n in range(600)]
    ).select(PAIR_KEY)
    users, items = (
        requests.selectExpr(key, "array(1D, 1D, 1D) AS features").distinct()
        for key in PAIR_KEY
    )
    predictions = FactorModel(users, items).predict(requests)
    assert not predictions.inputFiles() and SALT_COLUMN in get_query_plan(predictions)
    assert_rows_equal(predictions, [(*pair, 3.0) for pair in requests.collect()])


@pytest.fixture(scope="module")
def town_matrix(towns):
    return RatingMatrix.of(towns)


def test_partition_count_scales_with_pair_count(town_matrix, monkeypatch):
    monkeypatch.setattr(circles, "_MOST_ROWS_HELD", 20_000)
    sums = overlap_sums(
        town_matrix, town_matrix.cells, ["n_rows"], {"n": "n_rows_a * n_rows_b"}
    )
    assert sums.rdd.getNumPartitions() >= town_matrix.n_matches / 20_000


def test_attaching_ids_to_pairs_adds_little_shuffle_overhead(town_matrix, per_rating):
    compute_sums = partial(
        overlap_sums,
        town_matrix,
        town_matrix.cells,
        ["rating"],
        {"xy": "rating_a * rating_b"},
    )
    assert (
        per_rating(partial(compute_sums, with_ids=True)) - per_rating(compute_sums) < 10
    )


@pytest.fixture(scope="module")
def town_model(town_matrix):
    return NeighborhoodModel.of_matrix(town_matrix)


def test_graph_traversal_shuffles_only_edges_used_by_requests(
    towns, town_model, monkeypatch
):
    join_input_counts = []
    original_walked_votes = NeighborhoodModel._walked_votes

    def record_input_counts(model, starts, near, far, stats):
        join_input_counts.extend(df.count() for df in (starts, near, far))
        return original_walked_votes(model, starts, near, far, stats)

    monkeypatch.setattr(NeighborhoodModel, "_walked_votes", record_input_counts)
    town_model.predict(towns)
    assert join_input_counts == [0, 0, 0]


def test_top_k_neighbor_selection_does_not_shuffle_individual_votes(
    towns, town_model, per_rating
):
    top_k_bytes, all_bytes = (
        per_rating(partial(town_model.predict, towns, VotingConfig("all", k)))
        for k in (20, None)
    )
    assert top_k_bytes < 1.1 * all_bytes


def test_intra_cluster_edge_is_shuffled_once_for_both_users(
    circled, towns, town_model, per_rating
):
    located_requests = town_model.locate(
        make_df(circled, map(tuple, towns.take(200))), VotingConfig()
    )
    one_way_votes, two_way_votes = (
        town_model.votes(located_requests, VotingConfig(mode, corated_means=True))
        for mode in ("higher_id", "all")
    )
    assert per_rating(lambda: two_way_votes) < 1.2 * per_rating(lambda: one_way_votes)


def test_served_model_stores_corated_means_only_when_enabled(
    towns, town_model, tmp_path
):
    plain_model, corated_model = (
        ServedModel.of(
            town_model,
            VotingConfig(corated_means=enabled),
            ResumableStages(str(tmp_path), towns).keep,
        )
        for enabled in (False, True)
    )
    assert estimate_size_bytes(plain_model.edges["a"]) < estimate_size_bytes(
        corated_model.edges["a"]
    )
    assert (
        "level_a" in corated_model.edges["a"].columns
        and "row_mean" not in plain_model.cells.columns
    )


@pytest.fixture
def locating(town_matrix, monkeypatch):
    """Stub `RatingMatrix.of` with `town_matrix` and return a list recording (model, requests) per `locate` call."""
    calls = []
    original_locate = NeighborhoodModel.locate
    monkeypatch.setattr(RatingMatrix, "of", lambda *args: town_matrix)
    monkeypatch.setattr(
        NeighborhoodModel,
        "locate",
        lambda *args: calls.append(args[:2]) or original_locate(*args),
    )
    return calls


def test_user_cf_does_not_store_corated_means_by_default(towns, locating):
    user_cf(towns, towns, VotingConfig("all"))
    [(model, _)] = locating
    assert "level_a" not in model.graph.columns


def test_cells_shuffle_count_is_equal_for_item_and_user_skew(cramped):
    ratings = make_df(cramped, [("guest", f"i{n // 2}", 1.0) for n in range(200)])
    user_skewed, item_skewed = (
        _cells(df, materialize(_assign_id_codes(df)))
        for df in (ratings, transpose(ratings))
    )
    assert get_query_plan(item_skewed).count("Exchange") == get_query_plan(
        user_skewed
    ).count("Exchange")
    assert [cell.n_rows for cell in item_skewed.collect()] == [2] * 100


def test_requests_are_deduplicated_without_a_shuffle_before_lookup(towns, locating):
    assert user_cf(towns, towns.union(towns)).count() == 40_000
    [(_, requests)] = locating
    assert "Exchange" not in get_query_plan(requests)
