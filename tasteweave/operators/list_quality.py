"""Offline evaluation of top-N recommendations against held-out ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tasteweave.functions import aliased_columns
from tasteweave.functions.numeric import total
from tasteweave.operators.factors import FactorModel
from tasteweave.operators.popularity import select_top_unrated, rank_by_popularity
from tasteweave.operators.ratings import PAIR_KEY
from tasteweave.operators.retrieval import recommend_from_factors
from tasteweave.operators.skew import lookup_join, lookup_join_both
from tasteweave.session import run_concurrently
from tasteweave.sources.scratch import materialize


def compute_hit_rates(
    model: FactorModel,
    train: DataFrame,
    test: DataFrame,
    n: int = 10,
    relevance_threshold: float = 4.0,
) -> DataFrame:
    """Run `compute_recommendation_metrics` on the top `n` by model (`method` "factors") and by popularity ("popular").

    Candidates for both are the model's items that the user has not rated in `train`. A candidate is relevant if the
    user rated it at least `relevance_threshold` in `test`. Every user in the model with a relevant item is evaluated.
    """
    rated = materialize(train.select(PAIR_KEY).distinct())
    popularity_ranking = rank_by_popularity(model.items, rated)
    positives = (
        test.filter(col("rating") >= relevance_threshold)
        .select(PAIR_KEY)
        .distinct()
        .join(rated, PAIR_KEY, "left_anti")
    )
    relevant = materialize(
        lookup_join_both(
            materialize(positives), model.users, popularity_ranking, "left_semi"
        )
    )
    eval_users = materialize(
        model.users.join(relevant.select("user_id").distinct(), "user_id", "left_semi")
    )

    def recommend_with_model() -> DataFrame:
        top_n = recommend_from_factors(
            FactorModel(eval_users, model.items, model.rank), rated, n
        )
        return lookup_join(
            materialize(top_n.select(PAIR_KEY)),
            popularity_ranking,
            "item_id",
            "user_id",
        )

    results = run_concurrently(
        train.sparkSession,
        recommend_with_model,
        lambda: select_top_unrated(eval_users, popularity_ranking, rated, n),
    )
    model_metrics, baseline_metrics = (
        compute_recommendation_metrics(recommendations, relevant)
        for recommendations in results
    )
    return model_metrics.selectExpr("'factors' AS method", "*").union(
        baseline_metrics.selectExpr("'popular'", "*")
    )


def compute_recommendation_metrics(
    recommendations: DataFrame, relevant: DataFrame
) -> DataFrame:
    """Return one row of metrics for (user_id, item_id, popularity) recommendations.

    `relevant` must contain distinct pairs, with at least one for every user in `recommendations`.
    `n_hits` counts relevant recommendations and `n_items` counts distinct recommended items. `hit_rate` is the
    fraction of the `n_users` with a hit, `recall` is the mean per-user recall, and `mean_popularity` is averaged
    over all recommendations. With no recommendations, the counts are 0 and the other metrics are null.
    """
    labeled = recommendations.join(
        relevant.selectExpr(*PAIR_KEY, "true AS is_liked"), PAIR_KEY, "full"
    )
    user_aggs = aliased_columns(
        n_hits="count_if(is_liked AND popularity IS NOT NULL)",
        n_liked="count(is_liked)",
        n_listed="count(popularity)",
        popularity="sum(double(popularity))",
    )
    user_stats = labeled.groupBy("user_id").agg(*user_aggs)
    metric_exprs = {
        "hit_rate": "avg(int(n_hits > 0))",
        "recall": "avg(n_hits / n_liked)",
        "mean_popularity": "sum(popularity) / sum(n_listed)",
    }
    metrics = user_stats.filter("n_listed > 0").agg(
        *aliased_columns(n_users="count(*)", n_hits=total("n_hits"), **metric_exprs)
    )
    n_items = recommendations.selectExpr("count(DISTINCT item_id)").scalar()
    return metrics.select("n_users", "n_hits", n_items.alias("n_items"), *metric_exprs)
