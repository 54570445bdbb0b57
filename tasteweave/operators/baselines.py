"""Baseline predictors, used as benchmarks and fallbacks for a recommender."""

from pyspark.sql import DataFrame

from tasteweave.functions import aliased_columns, inline_rows
from tasteweave.functions.numeric import clamp, total
from tasteweave.operators.matrix import RatingMatrix
from tasteweave.operators.ratings import (
    ENTITY_KINDS,
    ENTITY_KEY,
    OTHER_KIND,
    PAIR_KEY,
    explode_by_entity,
    select_entity_kind,
)
from tasteweave.operators.skew import lookup_join_both
from tasteweave.operators.sweeps import SweepLayout
from tasteweave.sources.scratch import materialize


def _global_mean(entity_stats: DataFrame) -> float:
    """Compute the global mean from each entity's `n_ratings` and `mean_rating`, or 0 if there are no ratings."""
    return (
        entity_stats.selectExpr(
            "sum(n_ratings * mean_rating) / sum(n_ratings)"
        ).first()[0]
        or 0.0
    )


def baseline_errors(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute MAE and RMSE for the global, user and item mean baselines. Cold-start entities use the global mean."""
    by_entity = explode_by_entity(train, "rating").groupBy(ENTITY_KEY)
    entity_stats = materialize(
        by_entity.agg(*aliased_columns(n_ratings="count(*)", mean_rating="avg(rating)"))
    )
    global_mean = f"{_global_mean(entity_stats)}D"
    prediction_exprs = {
        "global_mean": global_mean,
        **{
            f"{kind}_mean": f"coalesce({kind}_mean, {global_mean})"
            for kind in ENTITY_KINDS
        },
    }
    metric_rows = [
        {
            "baseline": f"'{name}'",
            "n_scored": total("n"),
            "mae": f"sum(n * abs(rating - {prediction})) / sum(n)",
            "rmse": f"sqrt(sum(n * pow(rating - {prediction}, 2)) / sum(n))",
        }
        for name, prediction in prediction_exprs.items()
    ]
    user_means, item_means = (
        select_entity_kind(entity_stats, kind, f"mean_rating AS {kind}_mean")
        for kind in ENTITY_KINDS
    )
    rating_counts = test.groupBy(*PAIR_KEY, "rating").agg(
        *aliased_columns(n="count(*)")
    )
    return lookup_join_both(rating_counts, user_means, item_means, "left").selectExpr(
        inline_rows(*metric_rows)
    )


def bias_baseline(
    train: DataFrame, requests: DataFrame, iterations: int = 10, damping: float = 10.0
) -> DataFrame:
    """Predict the global mean plus user and item biases, clamped to the rating scale.

    Biases are fitted alternately, items first. Each is sum(residuals) / (count + `damping`) for its entity,
    so entities with few ratings shrink toward 0 and cold-start entities get a bias of 0.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    matrix = RatingMatrix.of(train)
    global_mean = f"{_global_mean(matrix.members)}D"
    cells = matrix.cells.selectExpr(
        "user", "item", "n_rows", f"row_mean - {global_mean} AS residual"
    )
    bias_agg = aliased_columns(
        offset=f"sum(n_rows * (residual - offset)) / (sum(n_rows) + {damping}D)"
    )

    with SweepLayout(cells, matrix.hot_codes) as layout:

        def update_biases(side: str, fixed_biases: DataFrame) -> DataFrame:
            return (
                layout.attach(OTHER_KIND[side], fixed_biases)
                .groupBy(side)
                .agg(*bias_agg)
            )

        user_biases = matrix.codes_of("user", "0D AS offset")
        for _ in range(iterations):
            item_biases = update_biases("item", user_biases)
            user_biases = materialize(update_biases("user", item_biases))
        biases = materialize(matrix.name_members(user_biases, item_biases))

    user_biases, item_biases = (
        select_entity_kind(biases, kind, f"offset AS {kind}_offset")
        for kind in ENTITY_KINDS
    )
    prediction = clamp(
        f"{global_mean} + coalesce(user_offset, 0) + coalesce(item_offset, 0)"
    )
    return lookup_join_both(requests, user_biases, item_biases, "left").selectExpr(
        *PAIR_KEY, f"{prediction} AS prediction"
    )
