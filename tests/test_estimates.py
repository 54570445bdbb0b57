"""Compare the approximate queries with exact counts and brute-force results."""

import bisect
from collections import defaultdict

import numpy as np
import pytest

from tasteweave.operators import evaluation, nearest, profiling
from tasteweave.queries import factors, matrix, scoring, scoring_sql
from tasteweave.queries.inputs import DataFolder
from tests.support import make_df, query_duckdb

parametrize_data_dirs = pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])


def assert_quantiles(rows, errors, rank_tolerance):
    errors = sorted(errors)
    assert [row.pct for row in rows] == [50, 90, 95, 99]
    for pct, n_scored, error in rows:
        min_rank = bisect.bisect_left(errors, error) + 1
        max_rank = bisect.bisect_right(errors, error)
        assert n_scored == len(errors)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= n_scored * pct / 100
            <= max_rank + rank_tolerance
        )


def assert_near_neighbors(rows, vectors, k=10):
    ids = [item for item, vector in vectors.items() if any(vector)]
    unit_vectors = np.array([vectors[item] for item in ids])
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    index = {item: i for i, item in enumerate(ids)}
    neighbors_by_item = defaultdict(list)
    for row in sorted(rows):
        neighbors_by_item[row.item_id].append(row)
    assert neighbors_by_item.keys() == index.keys()

    n_expected, hits = min(k, len(ids) - 1), 0
    for item, neighbors in neighbors_by_item.items():
        cosines = unit_vectors @ unit_vectors[index[item]]
        similarities = [row.similarity for row in neighbors]
        assert [row.place for row in neighbors] == list(range(1, n_expected + 1))
        assert len({row.other_item_id for row in neighbors} - {item}) == n_expected
        assert neighbors == sorted(
            neighbors, key=lambda row: (-row.similarity, row.other_item_id)
        )
        assert np.allclose(
            similarities,
            cosines[[index[row.other_item_id] for row in neighbors]],
            rtol=0,
            atol=1e-9,
        )
        threshold = np.sort(np.delete(cosines, index[item]))[-n_expected]
        hits += sum(similarity >= threshold - 1e-9 for similarity in similarities)
    assert hits >= 0.95 * len(rows)


@parametrize_data_dirs
def test_approx_matrix_size(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train, test = (df.collect() for df in DataFolder(spark, data_dir).train_and_test())
    tables = {"train": train, "test": test, "both": train + test}
    estimates = matrix.approx_matrix_size(spark, data_dir).collect()
    assert {row.origin for row in estimates} == tables.keys()
    for origin, n_ratings, *approx_counts in estimates:
        exact_counts = [
            len({row[key] for row in tables[origin]}) for key in (0, 1, slice(2))
        ]
        assert n_ratings == len(tables[origin])
        assert approx_counts == pytest.approx(exact_counts, rel=0.03)


@parametrize_data_dirs
def test_approx_neighbor_counts(cramped, request, folder):
    data_dir = request.getfixturevalue(folder)
    users_by_item = defaultdict(set)
    items_by_user = defaultdict(set)
    for user, item, _ in DataFolder(cramped, data_dir).train().collect():
        users_by_item[item].add(user)
        items_by_user[user].add(item)
    estimates = matrix.approx_neighbor_reach(cramped, data_dir).collect()
    assert len(estimates) == len(items_by_user)
    for user, n_items, reach in estimates:
        assert n_items == len(items_by_user[user])
        assert reach == pytest.approx(
            len(set().union(*map(users_by_item.get, items_by_user[user]))) - 1,
            rel=0.1,
            abs=2,
        )


def test_approx_neighbor_counts_with_single_hot_item(spark):
    ratings = spark.range(30_000).selectExpr(
        "string(id) AS user_id", "'landmark' AS item_id"
    )
    assert profiling.estimate_neighbor_counts(ratings).first().reach == pytest.approx(
        30_000, rel=0.1
    )


@parametrize_data_dirs
def test_error_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    errors = [
        row[4] for row in query_duckdb(data_dir, scoring_sql.PREDICTION_ERRORS)[1]
    ]
    assert_quantiles(
        scoring.approx_error_quantiles(spark, data_dir).collect(),
        errors,
        len(errors) / 2000 + 1,
    )


@pytest.mark.parametrize("n_shards", [4, 80])
def test_error_quantiles_stay_within_bound_when_shards_are_downsampled(spark, n_shards):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", n_shards)
    pairs = session.range(20_000).selectExpr(
        "string(id) AS user_id", "'i' AS item_id", "least(id, 19500D) AS rating"
    )
    rows = evaluation.error_quantiles(
        pairs.selectExpr("*", "0D AS prediction"), pairs, accuracy=100
    ).collect()
    assert_quantiles(
        rows, [min(error, 19_500) for error in range(20_000)], 20_000 / 100 + 1
    )


@parametrize_data_dirs
def test_similar_items(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vectors = dict(DataFolder(spark, data_dir).stored_model().items.collect())
    assert_near_neighbors(
        factors.approx_similar_items(spark, data_dir).collect(), vectors
    )


@pytest.mark.parametrize("n_each", [1, 1200])
def test_similar_items_with_scattered_clustered_and_identical_vectors(cramped, n_each):
    rng = np.random.default_rng(5)
    points = np.vstack(
        [
            rng.normal(size=(n_each, 3)),
            rng.normal(1, 0.01, (n_each, 3)),
            np.tile([1, 0, 0], (n_each, 1)),
        ]
    )
    vectors = {f"i{number}": vector for number, vector in enumerate(points.tolist())}
    items = make_df(cramped, vectors.items(), "item_id string, features array<double>")
    assert_near_neighbors(nearest.find_similar_items(items).collect(), vectors)
