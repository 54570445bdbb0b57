"""Queries that post-process and evaluate external predictions, and compute baselines for comparison."""

from pyspark.sql import DataFrame, SparkSession

from tasteweave.operators import (
    baselines,
    evaluation,
    ordering,
    popularity,
    predictions,
    significance,
)
from tasteweave.operators.ratings import PAIR_KEY, request_pairs, user_means
from tasteweave.queries.inputs import DataFolder


def clamp_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp the external scores to the rating scale."""
    return predictions.clamp_predictions(DataFolder(spark, data_dir).predictions())


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five external scores in export order."""
    return ordering.preview(
        DataFolder(spark, data_dir).predictions(), 5, [*PAIR_KEY, "prediction"]
    )


def fill_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a clamped prediction per test pair: the external score, falling back to the user's mean, then 0."""
    data = DataFolder(spark, data_dir)
    filled_df = predictions.fill_cold_start(
        request_pairs(data.test()), data.predictions(), user_means(data.train())
    )
    return predictions.clamp_predictions(filled_df)


def bias_baseline_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test pair from the global mean and regularized user and item biases."""
    data = DataFolder(spark, data_dir)
    return baselines.bias_baseline(data.train(), request_pairs(data.test()))


def popular_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten most-rated unseen items to each user in train or test, including cold-start users."""
    train_df, test_df = DataFolder(spark, data_dir).train_and_test()
    return popularity.recommend_popular(train_df, for_users=train_df.union(test_df))


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors for the global mean, user mean and item mean baselines."""
    return baselines.baseline_errors(*DataFolder(spark, data_dir).train_and_test())


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join external scores to test ratings on user and item, and compute per-row errors."""
    return evaluation.prediction_errors(
        *DataFolder(spark, data_dir).predictions_and_test()
    )


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the external scores' absolute errors in five buckets of width 1."""
    return evaluation.error_histogram(
        *DataFolder(spark, data_dir).predictions_and_test()
    )


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE and RMSE of the external scores."""
    return evaluation.error_metrics(*DataFolder(spark, data_dir).predictions_and_test())


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the external scores' absolute error."""
    return evaluation.error_quantiles(
        *DataFolder(spark, data_dir).predictions_and_test()
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 per user, ranking their test items by external score."""
    return evaluation.ndcg_per_user(*DataFolder(spark, data_dir).predictions_and_test())


def rmse_gap_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the external scores' RMSE minus the stored factor model's, with a 95% user-level bootstrap interval."""
    data = DataFolder(spark, data_dir)
    return significance.compare_rmse_to_model(
        data.predictions(), data.stored_model(), data.test()
    )
