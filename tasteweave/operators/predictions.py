"""Post-processing of (user_id, item_id, prediction) rows from any source before serving."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tasteweave.functions import aliased_columns
from tasteweave.functions.numeric import MAX_RATING, MIN_RATING, clamp
from tasteweave.operators.ratings import PAIR_KEY
from tasteweave.operators.skew import lookup_join


def clamp_predictions(
    predictions: DataFrame, low: float = MIN_RATING, high: float = MAX_RATING
) -> DataFrame:
    return predictions.withColumn("prediction", expr(clamp("prediction", low, high)))


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Keep the highest `prediction` for each (user_id, item_id) pair."""
    return predictions.groupBy(PAIR_KEY).agg(
        *aliased_columns(prediction="max(prediction)")
    )


def fill_cold_start(
    requests: DataFrame,
    predictions: DataFrame,
    user_means: DataFrame,
    default: float = 0.0,
) -> DataFrame:
    """Return the highest prediction for each request, falling back to the user's mean and then to `default`.

    The `basis` column records which source was used.
    """
    scored_requests = requests.join(
        deduplicate_predictions(predictions).withColumnRenamed("prediction", "score"),
        PAIR_KEY,
        "left",
    )
    return lookup_join(
        scored_requests, user_means, "user_id", "item_id", "left"
    ).selectExpr(
        *PAIR_KEY,
        f"coalesce(score, mean_rating, {default}D) AS prediction",
        """CASE WHEN score IS NOT NULL THEN 'score'
                WHEN mean_rating IS NOT NULL THEN 'user_mean'
                ELSE 'unknown_user' END AS basis""",
    )
