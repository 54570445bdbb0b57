import pytest

from tasteweave.functions.numeric import pair_count
from tasteweave.operators import evaluation
from tasteweave.operators.predictions import clamp_predictions
from tasteweave.operators.ratings import request_pairs
from tasteweave.sources.scratch import materialize
from tests import examples
from tests.support import PREDICTIONS_SCHEMA, assert_rows_equal, make_df


def test_metrics_and_histogram_match_worked_example(spark):
    inputs = make_df(
        spark, examples.EXPECTED_PREDICTIONS["higher_id"], PREDICTIONS_SCHEMA
    ), make_df(spark, examples.TEST)
    assert_rows_equal(evaluation.error_metrics(*inputs), [(10, 6.45, 6.45**0.5)])
    histogram = evaluation.error_histogram(*inputs, overflow=True).collect()
    assert [row.n for row in histogram] == [2, 3, 2, 1, 1, 1]
    assert [histogram[0].label, histogram[-1].label] == [">=0 and <1", ">=5"]


def test_floating_point_noise_does_not_change_error_bucket(spark):
    assert 4.1 - 3.1 < 1
    inputs = make_df(spark, [("u", "i", 3.1)], PREDICTIONS_SCHEMA), make_df(
        spark, [("u", "i", 4.1)]
    )
    assert evaluation.error_summary(*inputs).first().err_1 == 1


def test_duplicate_key_matches_are_counted_without_join_explosion(spark):
    duplicates = materialize(
        spark.range(100_000).selectExpr("'u' AS user_id", "'i' AS item_id", "id")
    )
    inputs = duplicates.selectExpr(
        "*", "if(id < 60000, 4D, 2D) AS prediction"
    ), duplicates.selectExpr("*", "5D AS rating")
    assert tuple(evaluation.error_metrics(*inputs).first())[:2] == (
        10**10,
        pytest.approx(4.2),
    )
    assert [row.n for row in evaluation.error_histogram(*inputs).collect()] == [
        0,
        6 * 10**9,
        0,
        4 * 10**9,
        0,
    ]
    assert [row.abs_error for row in evaluation.error_quantiles(*inputs).collect()] == [
        1.0,
        3.0,
        3.0,
        3.0,
    ]


def test_duplicate_requests_cause_quadratic_join_fanout(spark):
    test = make_df(spark, [("a", "y", 2.0), ("a", "y", 4.0)])
    for distinct, n_matches in ((True, 2), (False, 4)):
        predictions = request_pairs(test, distinct).selectExpr("*", "3D AS prediction")
        assert evaluation.prediction_errors(predictions, test).count() == n_matches


def test_clamping_preserves_nulls(spark):
    predictions = make_df(
        spark,
        [("u", "i", value) for value in (None, -0.5, 2.5, 7.0)],
        PREDICTIONS_SCHEMA,
    )
    assert [row.prediction for row in clamp_predictions(predictions).collect()] == [
        None,
        0.0,
        2.5,
        5.0,
    ]


def test_pair_count_is_exact_when_product_would_overflow(spark):
    n = 4_000_000_001
    assert spark.sql(f"SELECT {pair_count(str(n))}").first()[0] == n * (n - 1) // 2
