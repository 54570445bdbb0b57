from dataclasses import replace

import pytest

from tasteweave.operators.neighborhood import NeighborhoodModel, VotingConfig
from tasteweave.operators.ratings import request_pairs
from tasteweave.operators.serving import ServedModel
from tests import examples
from tests.support import assert_rows_equal, make_df, get_query_plan


@pytest.fixture(scope="module")
def model(spark):
    return NeighborhoodModel.fit(make_df(spark, examples.TRAIN))


@pytest.mark.parametrize(
    "voting", [VotingConfig(), VotingConfig("all", corated_means=True)]
)
def test_served_predictions_match_full_model(spark, model, voting):
    requests = request_pairs(make_df(spark, examples.TEST[1:]))
    assert_rows_equal(
        ServedModel.of(model, voting).predict(requests),
        model.predict(requests, voting).collect(),
    )


def test_single_request_reads_only_relevant_cells_and_edges(spark, model):
    served_model = ServedModel.of(model)
    request_df = make_df(spark, [("u1", "i4", 5.0)])
    pruned_model = served_model.part_for(request_df)
    user = pruned_model.users.first()
    assert pruned_model.matrix.cells.count() == sum(
        item == "i4" for _, item, _ in examples.TRAIN
    )
    assert pruned_model.graph.count() == user.n_higher_id < model.graph.count()
    assert "In(item," in get_query_plan(
        pruned_model.matrix.cells
    ) and "In(a," in get_query_plan(pruned_model.graph)
    assert replace(served_model, max_members=1).part_for(request_df) is model


def test_unknown_users_get_fallback_prediction(spark, model):
    predictions = ServedModel.of(model).predict(
        request_pairs(make_df(spark, [("stranger", "novelty", 5.0)]))
    )
    assert_rows_equal(
        predictions.select("prediction", "basis"), [(0.0, "unknown_user")]
    )
