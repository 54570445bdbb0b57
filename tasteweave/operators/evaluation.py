"""Evaluate predictions against held-out ratings.

Predictions have columns (user_id, item_id, prediction). A pair with j predictions and k ratings yields j * k
*matches*. Both sides are pre-aggregated to counts, so duplicate rows never cause join fan-out.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tasteweave.functions import aliased_columns, inline_rows
from tasteweave.functions.numeric import clamp, round_for_comparison, total
from tasteweave.operators.ordering import top_k
from tasteweave.operators.predictions import deduplicate_predictions
from tasteweave.operators.ratings import PAIR_KEY, cell_statistics, rating_cells
from tasteweave.operators.skew import repeat_rows
from tasteweave.settings import get_shuffle_partitions
from tasteweave.sources.scratch import materialize

# Absolute errors are counted in one-star buckets, [0, 1) up to [4, 5).
N_BUCKETS = 5

_SHARDS_PER_MERGE = 32


def count_matches(predictions: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row per distinct match, with its `abs_error` and occurrence count `n`."""
    prediction_counts = predictions.groupBy(*PAIR_KEY, "prediction").agg(
        *aliased_columns(j="count(*)")
    )
    rating_counts = test.groupBy(*PAIR_KEY, "rating").agg(
        *aliased_columns(k="count(*)")
    )
    return rating_counts.join(prediction_counts, PAIR_KEY).selectExpr(
        *PAIR_KEY,
        "rating",
        "prediction",
        "abs(rating - prediction) AS abs_error",
        "j * k AS n",
    )


def prediction_errors(predictions: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row per match, with its absolute and squared error."""
    return repeat_rows(count_matches(predictions, test), "n").selectExpr(
        "*", "abs_error * abs_error AS sq_error"
    )


def error_summary(predictions: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row with `n_scored`, bucket counts `err_0` to `err_4`, and `rmse`, which includes larger errors."""
    return summarize_errors(count_matches(predictions, test))


def summarize_errors(errors: DataFrame) -> DataFrame:
    """Compute the `error_summary` from rows of `abs_error` and occurrence count `n`."""
    matches = errors.selectExpr("*", f"{round_for_comparison('abs_error')} AS error")
    buckets = {
        f"err_{k}": total("n", f"error >= {k} AND error < {k + 1}")
        for k in range(N_BUCKETS)
    }
    return matches.agg(
        *aliased_columns(
            n_scored=total("n"),
            **buckets,
            rmse="sqrt(sum(n * abs_error * abs_error) / sum(n))",
        )
    )


def bucket_label(bucket: int) -> str:
    return f">={bucket} and <{bucket + 1}" if bucket < N_BUCKETS else f">={bucket}"


def error_histogram(
    predictions: DataFrame, test: DataFrame, overflow: bool = False
) -> DataFrame:
    """Return (bucket, label, n) for all buckets, including empty ones. `overflow` adds one for errors of 5 or more."""
    count_exprs = [f"err_{bucket}" for bucket in range(N_BUCKETS)]
    if overflow:
        count_exprs.append(" - ".join(["n_scored", *count_exprs]))
    rows = [
        {"bucket": str(bucket), "label": f"'{bucket_label(bucket)}'", "n": n}
        for bucket, n in enumerate(count_exprs)
    ]
    return error_summary(predictions, test).selectExpr(inline_rows(*rows))


def aggregate_test_pairs(test: DataFrame) -> DataFrame:
    """Return one row per user-item pair, with the rating statistics that `mean_squared_error` needs."""
    return cell_statistics(test).drop("rating")


def squared_error(prediction: str) -> str:
    """Build SQL for the sum of squared errors of `prediction` over the ratings in one `aggregate_test_pairs` row."""
    return f"n_rows * (row_variance + pow(row_mean - {prediction}, 2))"


def mean_squared_error(prediction: str) -> str:
    """Build a SQL aggregate for the MSE of `prediction` over `aggregate_test_pairs` rows, ignoring null predictions."""
    return f"(sum({squared_error(prediction)}) / sum(n_rows) FILTER (WHERE {prediction} IS NOT NULL))"


def rmse(prediction: str) -> str:
    return f"sqrt({mean_squared_error(prediction)})"


def error_metrics(predictions: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row with `n_scored`, `mse` and `rmse`. Both error metrics are null if there are no matches."""
    moments = aliased_columns(
        j="count(*)", guess="avg(prediction)", scatter="var_pop(prediction)"
    )
    pairs = aggregate_test_pairs(test).join(
        predictions.groupBy(PAIR_KEY).agg(*moments), PAIR_KEY
    )
    matches = pairs.selectExpr(
        "j * n_rows AS n_rows",
        "row_variance + scatter AS row_variance",
        "row_mean",
        "guess",
    )
    return matches.agg(
        *aliased_columns(
            n_scored=total("n_rows"),
            mse=mean_squared_error("guess"),
            rmse=rmse("guess"),
        )
    )


def error_quantiles(
    predictions: DataFrame,
    test: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """For each percentile `pct`, return an observed `abs_error` with a rank error of at most `n_scored` / `accuracy`.

    Spark's built-in quantile sketch does not support weights. Instead, each shard of errors is downsampled to a
    bounded number of points, each weighted by the count of the errors it replaces. This repeats with progressively
    fewer shards until a fixed number of points remains, from which a single task computes the quantiles.
    """
    shard_counts = [get_shuffle_partitions(test.sparkSession)]
    while shard_counts[-1] > _SHARDS_PER_MERGE:
        shard_counts.append(math.ceil(shard_counts[-1] / _SHARDS_PER_MERGE))
    points = (
        count_matches(predictions, test)
        .groupBy("abs_error")
        .agg(*aliased_columns(n="sum(n)"))
    )
    for n_shards in shard_counts:
        points = _downsample_errors(points, n_shards, accuracy * len(shard_counts))
    rows = [
        {
            "pct": str(pct),
            "n_scored": total("n"),
            "abs_error": f"min(abs_error) FILTER (WHERE n_so_far >= {pct / 100}D * n_all)",
        }
        for pct in percentiles
    ]
    return _with_running_count(points).selectExpr(inline_rows(*rows))


def _downsample_errors(
    errors: DataFrame, n_shards: int, points_per_shard: int
) -> DataFrame:
    sharded = errors.selectExpr(
        "abs_error", "n", f"pmod(xxhash64(abs_error), {n_shards}) AS shard"
    )
    quantile_bin = aliased_columns(
        step=f"floor((n_so_far - n) / n_all * {points_per_shard})"
    )
    running_counts = _with_running_count(sharded, "PARTITION BY shard")
    return running_counts.groupBy("shard", *quantile_bin).agg(
        *aliased_columns(abs_error="max(abs_error)", n="sum(n)")
    )


def _with_running_count(errors: DataFrame, partition_clause: str = "") -> DataFrame:
    return errors.selectExpr(
        "*",
        f"sum(n) OVER ({partition_clause} ORDER BY abs_error) AS n_so_far",
        f"sum(n) OVER ({partition_clause}) AS n_all",
    )


def ndcg_per_user(predictions: DataFrame, test: DataFrame, k: int = 10) -> DataFrame:
    """Compute NDCG at `k` for each user with at least two predicted items, or null if the ideal DCG is zero.

    Pairs are deduplicated by keeping the highest prediction. A pair's gain is its highest rating, clamped to the scale.
    """
    pairs = deduplicate_predictions(predictions).join(rating_cells(test), PAIR_KEY)
    pairs = materialize(
        pairs.selectExpr(*PAIR_KEY, "prediction", f"{clamp('rating')} AS gain")
    )

    def compute_dcg(alias: str, order_by: str) -> DataFrame:
        return (
            top_k(pairs, "user_id", order_by, k)
            .groupBy("user_id")
            .agg(*aliased_columns(**{alias: "sum(gain / log2(place + 1))"}))
        )

    return (
        pairs.groupBy("user_id")
        .agg(*aliased_columns(n_items="count(*)"))
        .filter("n_items >= 2")
        .join(compute_dcg("achieved", "prediction DESC, item_id"), "user_id")
        .join(compute_dcg("ideal", "gain DESC"), "user_id")
        .selectExpr("user_id", "n_items", "try_divide(achieved, ideal) AS ndcg")
    )
