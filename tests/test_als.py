"""ALS is randomly initialized, so these tests check invariants of any good fit and compare with a NumPy reference."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from tasteweave.operators.evaluation import error_metrics
from tasteweave.queries import factors, files, neighborhood_sql
from tasteweave.queries.inputs import DataFolder
from tasteweave.queries.shared_sql import EVENTS_CTE, file_ratings_cte, build_query
from tasteweave.session import map_concurrently
from tests import examples
from tests.support import assert_rows_equal, query_duckdb


def solve_ridge(indices, y, ratings, reg):
    """Solve ridge regression per zero-based user or item index, given each rating's fixed factor vector in `y`."""
    rank = y.shape[1]
    gram = np.zeros((indices.max() + 1, rank, rank))
    rhs = np.zeros((indices.max() + 1, rank))
    np.add.at(gram, indices, y[:, :, None] * y[:, None, :] + reg * np.eye(rank))
    np.add.at(rhs, indices, y * ratings[:, None])
    return np.linalg.solve(gram, rhs[:, :, None])[:, :, 0]


def index_ids(rows, column):
    id_to_index = {}
    return id_to_index, np.array(
        [id_to_index.setdefault(row[column], len(id_to_index)) for row in rows]
    )


def solve_user_factors(rows, item_factors):
    users, user_indices = index_ids(rows, 0)
    y = np.array([item_factors[row[1]] for row in rows])
    ratings = np.array([row[2] for row in rows])
    return dict(zip(users, solve_ridge(user_indices, y, ratings, reg=0.3)))


def numpy_fit(rows, rank=3, reg=0.3):
    (users, u), (items, i), ratings = (
        index_ids(rows, 0),
        index_ids(rows, 1),
        np.array([row[2] for row in rows]),
    )
    x = np.random.default_rng(0).normal(size=(len(users), rank))
    for _ in range(20):
        y = solve_ridge(i, x[u], ratings, reg)
        x = solve_ridge(u, y[i], ratings, reg)
    return dict(zip(users, x)), dict(zip(items, y))


def residuals(rows, users, items):
    return np.array(
        [
            rating - np.dot(users[u], items[i])
            for u, i, rating in rows
            if u in users and i in items
        ]
    )


def rmse(rows, users, items):
    return np.sqrt(np.mean(residuals(rows, users, items) ** 2))


def objective(rows, users, items):
    penalty = sum(
        np.dot(users[u], users[u]) + np.dot(items[i], items[i]) for u, i, _ in rows
    )
    return np.sum(residuals(rows, users, items) ** 2) + 0.3 * penalty


def split_factors_by_kind(rows):
    return (
        {row.id: row.features for row in rows if row.kind == kind}
        for kind in ("user", "item")
    )


def known_pairs(train, test):
    users, items = ({row[column] for row in train} for column in (0, 1))
    return {(user, item) for user, item, _ in test if user in users and item in items}


def assert_users_solved_last(factor_rows, train):
    users, items = split_factors_by_kind(factor_rows)
    counts = Counter(
        (kind, row[column])
        for row in train
        for column, kind in enumerate(("user", "item"))
    )
    assert {(row.kind, row.id): row.n_ratings for row in factor_rows} == counts
    for user, expected in solve_user_factors(train, items).items():
        assert users[user] == pytest.approx(expected, abs=1e-5)


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    return [
        [tuple(row) for row in df.collect()]
        for df in DataFolder(spark, medium_dir).train_and_test()
    ]


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    """Return the collected rows of every query that trains a model, keyed by query name."""
    queries = [
        files.als_cf_job,
        files.als_cf_job_report,
        factors.als_train,
        factors.als_recommend,
        factors.als_tuning,
    ]
    queries += [
        factors.als_monthly_retrain,
        factors.hybrid_predict,
        factors.model_comparison,
    ]
    return dict(
        map_concurrently(
            spark,
            lambda query: (query.__name__, query(spark, medium_dir).collect()),
            queries,
        )
    )


@pytest.fixture(scope="module")
def plain_fit(tables):
    return numpy_fit(tables[0])


def test_stored_model_loss_matches_numpy_reference(results, tables, plain_fit):
    factor_rows = results["als_train"]
    assert_users_solved_last(factor_rows, tables[0])
    assert objective(tables[0], *split_factors_by_kind(factor_rows)) == pytest.approx(
        objective(tables[0], *plain_fit), rel=0.01
    )


def test_predictions_exclude_cold_start_pairs(spark, odd_dir):
    train, test = (df.collect() for df in DataFolder(spark, odd_dir).train_and_test())
    predictions = factors.als_cf(spark, odd_dir).collect()
    assert_rows_equal([row[:2] for row in predictions], known_pairs(train, test))
    by_pair = {row[:2]: row for row in predictions}
    assert_rows_equal(
        factors.als_predict(spark, odd_dir),
        [by_pair[row[:2]] for row in test if row[:2] in by_pair],
        tolerance=1e-4,
    )


def test_file_job_predictions_and_report(results, medium_dir):
    train, test = (
        query_duckdb(
            medium_dir,
            build_query(file_ratings_cte("valid", table), select="FROM valid"),
        )[1]
        for table in ("train_lines", "test_lines")
    )
    predictions = {(user, item): value for user, item, value in results["als_cf_job"]}
    assert predictions.keys() == known_pairs(train, test)
    y_true, y_pred = np.array(
        [(rating, predictions[u, i]) for u, i, rating in test if (u, i) in predictions]
    ).T
    job_rmse = np.sqrt(np.mean((y_true - y_pred) ** 2))
    assert job_rmse == pytest.approx(rmse(test, *numpy_fit(train)), rel=0.05)
    assert job_rmse < np.sqrt(
        np.mean((y_true - np.mean([row[2] for row in train])) ** 2)
    )

    buckets = np.bincount(np.abs(y_true - y_pred).astype(int), minlength=5)[:5].tolist()
    assert_rows_equal(
        results["als_cf_job_report"],
        [(len(test), len(y_true), *buckets, job_rmse)],
        tolerance=1e-5,
    )


def test_tuning_reports_full_param_grid_and_flags_best(results, tables):
    train, test = tables
    rows = results["als_tuning"]
    assert sorted(row[:2] for row in rows) == [(3, 0.1), (3, 0.3), (8, 0.1), (8, 0.3)]
    assert [row for row in rows if row.best] == [
        min(rows, key=lambda row: row.test_rmse)
    ]
    for row in rows:
        fit = numpy_fit(train, row.n_factors, row.reg)
        assert row.n_scored == len(residuals(test, *fit))
        assert (row.train_rmse, row.test_rmse) == pytest.approx(
            (rmse(train, *fit), rmse(test, *fit)), rel=0.05
        )


def test_hybrid_blends_both_models_and_comparison_scores_common_rows(
    results, medium_dir, tables, plain_fit
):
    train, test = tables
    by_pair = {(row.user_id, row.item_id): row for row in results["hybrid_predict"]}
    assert_rows_equal(
        [row[:3] for row in by_pair.values()],
        query_duckdb(medium_dir, neighborhood_sql.USER_CF)[1],
    )
    known = known_pairs(train, test)
    for pair, row in by_pair.items():
        assert (row.by_factors is not None) == (pair in known)
        blend = (
            (row.by_neighbors + row.by_factors) / 2
            if pair in known
            else row.by_neighbors
        )
        assert row.prediction == min(5.0, max(0.0, blend))

    errors = np.array(
        [
            rating - by_pair[u, i].by_neighbors
            for u, i, rating in test
            if (u, i) in known
        ]
    )
    comparison = results["model_comparison"][0]
    assert comparison.n_scored == len(errors)
    assert comparison.rmse_neighbors == pytest.approx(np.sqrt(np.mean(errors**2)))
    assert comparison.rmse_factors == pytest.approx(rmse(test, *plain_fit), rel=0.05)


def test_backtest_trains_each_month_on_prior_data(results, medium_dir, tables):
    month_expr = "date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE"
    events = query_duckdb(
        medium_dir,
        build_query(
            EVENTS_CTE,
            select=f"SELECT {month_expr}, user_id, item_id, rating FROM rated",
        ),
    )[1]
    rows = results["als_monthly_retrain"]
    assert [row.month_start for row in rows] == [date(2024, 3, 1), date(2024, 4, 1)]
    for row in rows:
        train = tables[0] + [
            event[1:] for event in events if event[0] < row.month_start
        ]
        test = [event[1:] for event in events if event[0] == row.month_start]
        fit = numpy_fit(train)
        assert row[1:4] == (len(train), len(test), len(residuals(test, *fit)))
        assert row.rmse == pytest.approx(rmse(test, *fit), rel=0.05)


def test_recommendations_are_top_scoring_unrated_items(results, tables):
    users, items = split_factors_by_kind(results["als_train"])
    rated_pairs = {row[:2] for row in tables[0]}
    item_matrix = np.array(list(items.values()))
    scores_by_user = defaultdict(list)
    for row in sorted(results["als_recommend"]):
        assert (row.user_id, row.item_id) not in rated_pairs
        assert row.score == pytest.approx(np.dot(row.user_features, row.item_features))
        scores_by_user[row.user_id].append(row.score)
    for user, vector in users.items():
        scores = [
            score
            for item, score in zip(items, item_matrix @ vector)
            if (user, item) not in rated_pairs
        ]
        assert scores_by_user[user] == pytest.approx(
            sorted(scores, reverse=True)[:10], abs=1e-4
        )
