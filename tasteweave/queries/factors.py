"""Queries that train, serve and refresh factor models."""

from pyspark.sql import DataFrame, SparkSession

from tasteweave.operators import (
    als,
    experiments,
    factors,
    list_quality,
    nearest,
    retrieval,
)
from tasteweave.operators.ratings import request_pairs
from tasteweave.plans import release, training
from tasteweave.queries.inputs import DataFolder
from tasteweave.sources.scratch import scratch_path


def als_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rank-3 model on the train table and return its stored factors."""
    return training.train_and_store(
        DataFolder(spark, data_dir).train(), scratch_path(spark, "factors")
    )


def als_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a factor model and predict the test pairs whose user and item were seen in training."""
    return als.als_cf(*DataFolder(spark, data_dir).train_and_test())


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, store and reload a model, then predict each test row that it can score, keeping duplicates."""
    requests = request_pairs(DataFolder(spark, data_dir).test(), distinct=False)
    return factors.FactorModel.of_factors(als_train(spark, data_dir)).predict(requests)


def als_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a factor model and publish each user's top 10 unrated items."""
    return training.publish_recommendations(
        DataFolder(spark, data_dir).train(), scratch_path(spark, "recommendations")
    )


def als_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test error over a grid of two ranks and two regularisation strengths."""
    return experiments.tune_factors(*DataFolder(spark, data_dir).train_and_test())


def als_monthly_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backtest error for each month of the feed, using a model trained on all earlier data."""
    data = DataFolder(spark, data_dir)
    return experiments.monthly_backtest(data.train(), data.feed())


def als_warm_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the stale item vectors and return all factors after five checkpointed iterations."""
    data = DataFolder(spark, data_dir)
    factors_df = training.retrain_in_stages(
        data.train(), data.table("item_vectors"), scratch_path(spark, "stages")
    )
    return factors_df.selectExpr("kind", "id", *factors.factor_columns())


def als_retrain_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the history with the feed applied, and promote the new model if it outperforms the stored one."""
    data = DataFolder(spark, data_dir)
    registry = release.ModelRegistry(spark, scratch_path(spark, "models"))
    registry.start_from(data.stored_model())
    return registry.retrain(data.train(), data.feed(), data.test()).select(
        release.COMPARISON_COLUMNS
    )


def factor_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test pairs whose user and item are in the stored model."""
    data = DataFolder(spark, data_dir)
    return data.stored_model().predict(request_pairs(data.test()))


def factor_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top 10 unrated items from the full catalogue, using the stored model."""
    data = DataFolder(spark, data_dir)
    return retrieval.recommend_from_factors(data.stored_model(), data.train()).drop(
        "user_features", "item_features"
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-10 hits, catalogue coverage and popularity bias for the stored model and a most-rated baseline."""
    data = DataFolder(spark, data_dir)
    return list_quality.compute_hit_rates(data.stored_model(), *data.train_and_test())


def factor_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the factors of every user in the train table against the stored item vectors."""
    data = DataFolder(spark, data_dir)
    user_factors = factors.fold_in(data.train(), data.table("item_vectors"))
    return user_factors.selectExpr("user_id", "n_ratings", *factors.factor_columns())


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours of each item in the stored model, by cosine similarity."""
    return nearest.find_similar_items(DataFolder(spark, data_dir).stored_model().items)


def hybrid_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both recommenders' predictions and a blended prediction for every test pair."""
    return experiments.hybrid(*DataFolder(spark, data_dir).train_and_test())


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two recommenders' RMSE on the test rows that both can score."""
    return experiments.compare_models(*DataFolder(spark, data_dir).train_and_test())
