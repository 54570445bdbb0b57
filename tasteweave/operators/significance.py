"""Significance testing for the RMSE difference between two predictors, using a user-level bootstrap.

A user's rows are not independent, so the resampling unit is the user. Each user is first aggregated to three
sums, and users are then hashed into a fixed number of buckets. Resampling buckets has the same variance as
resampling users, at a cost independent of data size. Each resample gives every bucket a Poisson(1) weight,
which needs no coordination (Chamandy et al., Estimating Uncertainty for Massive Data Streams, 2012).
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame

from tasteweave.functions import aliased_columns
from tasteweave.functions.numeric import round_for_comparison, snap_to_zero, total
from tasteweave.operators.evaluation import aggregate_test_pairs, squared_error
from tasteweave.operators.factors import FactorModel
from tasteweave.operators.predictions import deduplicate_predictions
from tasteweave.operators.ratings import PAIR_KEY
from tasteweave.settings import get_shuffle_partitions
from tasteweave.sources.scratch import materialize

_N_BUCKETS = 1 << 14
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def bootstrap_rmse_difference(
    pairs: DataFrame,
    first_col: str,
    second_col: str,
    confidence: float = 0.95,
    n_resamples: int = 4000,
    seed: int = 42,
) -> DataFrame:
    """Return one row with RMSE(`first_col`) - RMSE(`second_col`) as `gap`, and its interval `gap_low` to `gap_high`.

    `pairs` is the output of `aggregate_test_pairs` with both prediction columns; `n_scored` counts its test rows and
    `n_users` its users. Sampling is hash-based, so the confidence interval is deterministic. The three gap columns
    are null for empty input.
    """
    if not 0 < confidence < 1 or n_resamples < 1:
        raise ValueError(
            f"no interval has confidence {confidence} from {n_resamples} resamples"
        )
    user_aggs = aliased_columns(
        n="sum(n_rows)",
        first=f"sum({squared_error(first_col)})",
        second=f"sum({squared_error(second_col)})",
    )
    user_errors = pairs.groupBy("user_id").agg(*user_aggs)
    bucket_aggs = aliased_columns(
        n_users="count(*)", n="sum(n)", first="sum(first)", second="sum(second)"
    )
    buckets = materialize(
        user_errors.groupBy(
            *aliased_columns(bucket=f"pmod(xxhash64(user_id, {seed}), {_N_BUCKETS})")
        ).agg(*bucket_aggs)
    )

    def rmse_difference_expr(weight: str) -> str:
        rmse_exprs = (
            f"sqrt(try_divide(sum({weight} * {name}), sum({weight} * n)))"
            for name in ("first", "second")
        )
        return " - ".join(rmse_exprs)

    repartitioned = buckets.repartition(
        get_shuffle_partitions(pairs.sparkSession), "bucket"
    )
    draws = repartitioned.selectExpr(
        "*", f"explode(sequence(1, {n_resamples})) AS resample"
    )
    draws = draws.selectExpr(
        "*", f"xxhash64(bucket, resample, {seed}) / pow(2, 64) + 0.5 AS chance"
    )
    draws = draws.selectExpr(
        "*",
        f"{' + '.join(f'int(chance > {cum_prob}D)' for cum_prob in _POISSON_CDF)} AS times",
    )
    differences = draws.groupBy("resample").agg(
        *aliased_columns(gap=rmse_difference_expr("times"))
    )
    interval_bounds = differences.selectExpr(
        f"percentile(gap, array({(1 - confidence) / 2}D, {(1 + confidence) / 2}D))"
    ).scalar()

    point_estimate = buckets.agg(
        *aliased_columns(
            n_scored=total("n"),
            n_users=total("n_users"),
            gap=f"round({rmse_difference_expr('1')}, 12)",
        )
    )
    metrics = aliased_columns(
        gap=snap_to_zero("gap"),
        gap_low=round_for_comparison("get(ends, 0)"),
        gap_high=round_for_comparison("get(ends, 1)"),
    )
    return point_estimate.withColumn("ends", interval_bounds).select(
        "n_scored", "n_users", *metrics
    )


def compare_rmse_to_model(
    predictions: DataFrame, model: FactorModel, test: DataFrame
) -> DataFrame:
    """Bootstrap the RMSE difference between each pair's highest prediction and `model`, on test rows both can score."""
    deduplicated = deduplicate_predictions(predictions).withColumnRenamed(
        "prediction", "delivered"
    )
    return bootstrap_rmse_difference(
        model.predict(
            materialize(aggregate_test_pairs(test).join(deduplicated, PAIR_KEY))
        ),
        "delivered",
        "prediction",
    )
