"""Model release tests and helpers for simulating failures during and immediately after each write."""

import pytest
from tasteweave.operators.factors import FactorModel
from tasteweave.plans.release import COMPARISON_COLUMNS, ModelRegistry
from tasteweave.queries import factors, live_sql
from tasteweave.queries.inputs import DataFolder
from tasteweave.sources.tables import SCHEMAS
from tests.support import make_event, make_df, query_duckdb
from tests.test_als import numpy_fit, rmse

USERS = [f"u{i}" for i in range(6)]
ITEMS = [f"i{i}" for i in range(6)]
HISTORY = [(user, item, 4.0) for user in USERS for item in ITEMS if user[1] != item[1]]
HELD_OUT = [(user, item, 4.0) for user, item in zip(USERS, ITEMS)]
EVENTS = [
    make_event(1, "u0", "i0", 4.0),
    make_event(2, "u1", "i0", None),
    make_event(3, "newcomer", "i1", 4.0),
]


class SimulatedFailure(Exception):
    pass


def constant_model(spark, prediction):
    users = make_df(
        spark, [(user, [1.0, 0.0, 0.0]) for user in USERS], SCHEMAS["user_vectors"]
    )
    items = make_df(
        spark,
        [(item, [prediction, 0.0, 0.0]) for item in ITEMS],
        SCHEMAS["item_vectors"],
    )
    return FactorModel.of_vectors(users, items)


def init_releases(spark, registry_dir, prediction):
    registry = ModelRegistry(spark, str(registry_dir))
    registry.start_from(constant_model(spark, prediction))
    return registry


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_model_comparison_matches_numpy_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    data = DataFolder(spark, data_dir)
    ratings = [row[:3] for row in query_duckdb(data_dir, live_sql.MERGE_RATING_FEED)[1]]
    stored_factors = [
        dict(df.collect())
        for df in (data.stored_model().users, data.stored_model().items)
    ]
    models = {"stored": stored_factors, "fresh": numpy_fit(ratings)}
    train_pairs = {row[:2] for row in ratings}
    test = [
        (user, item, rating)
        for user, item, rating in data.test().collect()
        if (user, item) not in train_pairs
        and all(user in users and item in items for users, items in models.values())
    ]
    expected_rmse = {name: rmse(test, *model) for name, model in models.items()}
    comparison = factors.als_retrain_promote(spark, data_dir).collect()
    assert sorted(row.model for row in comparison) == ["fresh", "stored"]
    for row in comparison:
        assert row[1:4] == (*map(len, models[row.model]), len(test))
        assert row.rmse == pytest.approx(
            expected_rmse[row.model], rel=0.05 if row.model == "fresh" else 1e-9
        )
        assert row.serving == (row.model == min(expected_rmse, key=expected_rmse.get))
