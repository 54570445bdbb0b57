"""Factor model releases: retrain, evaluate on held-out ratings, and promote the better model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tasteweave.functions import aliased_columns, inline_rows
from tasteweave.functions.numeric import EPSILON, total
from tasteweave.operators.als import AlsSettings, AlsTrainer
from tasteweave.operators.evaluation import aggregate_test_pairs, rmse
from tasteweave.operators.factors import FactorModel
from tasteweave.operators.feed import current_ratings
from tasteweave.operators.ratings import PAIR_KEY
from tasteweave.operators.screen import apply_bloom_filter
from tasteweave.sources.scratch import materialize
from tasteweave.sources.stages import compute_cache_key
from tasteweave.sources.stored import StoredTable

COMPARISON_COLUMNS = ["model", "n_users", "n_items", "n_scored", "rmse", "serving"]


class ModelRegistry:
    """A file-based registry that stores factor models and tracks which one is serving.

    Each model is an immutable table of user and item factors under `models/<name>`.
    A *release* is a single write to the `releases` table: `COMPARISON_COLUMNS` plus each model's `name` and `rank`.
    That write happens last and is the only step visible to readers, so an interrupted run always leaves a
    complete model serving, along with the comparison that selected it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir.rstrip("/")

    def exists(self) -> bool:
        return self._releases().exists()

    def latest(self) -> DataFrame:
        """Return the rows of the current release."""
        return self._releases().read()

    def serving(self) -> FactorModel:
        """Return the current serving model. It remains intact and readable after later releases."""
        entry = self.latest().filter("serving").first()
        return self.model(entry.name, entry.rank)

    def model(self, name: str, rank: int) -> FactorModel:
        return FactorModel.of_factors(self._factors(name).read(), rank)

    def start_from(self, model: FactorModel) -> None:
        """Store and promote a model without evaluation, to initialize the registry or roll back."""
        name = compute_cache_key(model.factors())
        self._factors(name).replace(model.factors(), name)
        placeholder_metrics = aliased_columns(
            model="'stored'", n_scored="0L", rmse="double(NULL)", serving="true"
        )
        self._release(
            self._spark.range(1).select(*placeholder_metrics), stored=(name, model.rank)
        )

    def retrain(
        self,
        history: DataFrame,
        feed: DataFrame,
        test: DataFrame,
        settings: AlsSettings = AlsSettings(),
    ) -> DataFrame:
        """Train a "fresh" model on `history` with `feed` applied, and promote it if it outperforms the "stored" one.

        Returns the release. The model name is derived from its ratings and settings, so a retry after an
        interruption reuses the saved model, and a rerun after the release is a no-op.
        """
        serving_entry = self.latest().filter("serving").first()
        ratings = materialize(current_ratings(history, feed))
        name = compute_cache_key(ratings, settings=settings)
        label = compute_cache_key(test, settings=name)
        if label != self._releases().last_label():
            if not self._factors(name).exists():
                self._factors(name).replace(AlsTrainer(ratings).fit(settings), name)
            test_pairs = materialize(unseen_pairs(test, ratings))
            metrics = _compare_models(
                self.model(serving_entry.name, serving_entry.rank),
                self.model(name, settings.rank),
                test_pairs,
            )
            self._release(
                metrics,
                label,
                stored=(serving_entry.name, serving_entry.rank),
                fresh=(name, settings.rank),
            )
        return self.latest()

    def _release(
        self, metrics: DataFrame, label: str = "", **models: tuple[str, int]
    ) -> None:
        entries = []
        for role, (name, rank) in models.items():
            entity_counts = dict(
                self._factors(name).read().groupBy("kind").count().collect()
            )
            count_exprs = {
                f"n_{kind}s": f"{entity_counts.get(kind, 0)}L"
                for kind in ("user", "item")
            }
            entries.append(
                {
                    "role": f"'{role}'",
                    "name": f"'{name}'",
                    "rank": str(rank),
                    **count_exprs,
                }
            )
        release_df = metrics.selectExpr("*", inline_rows(*entries)).filter(
            col("model") == col("role")
        )
        self._releases().replace(
            release_df.select(*COMPARISON_COLUMNS, "name", "rank"), label
        )

    def _releases(self) -> StoredTable:
        return StoredTable(self._spark, f"{self._folder}/releases")

    def _factors(self, name: str) -> StoredTable:
        return StoredTable(self._spark, f"{self._folder}/models/{name}")


def unseen_pairs(test: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the aggregated test pairs absent from `ratings`. A Bloom filter limits the shuffle to possible matches."""
    return aggregate_test_pairs(test).join(
        apply_bloom_filter(ratings, test.select(PAIR_KEY)), PAIR_KEY, "left_anti"
    )


def _compare_models(
    serving_model: FactorModel, candidate_model: FactorModel, test_pairs: DataFrame
) -> DataFrame:
    """Compare RMSE on the test pairs that both models can score. Keep the serving model on a tie or with no such pairs."""
    scored_pairs = materialize(
        serving_model.predict(test_pairs).withColumnRenamed("prediction", "by_stored")
    )
    metrics = candidate_model.predict(scored_pairs).agg(
        *aliased_columns(
            n=total("n_rows"), stored=rmse("by_stored"), fresh=rmse("prediction")
        )
    )
    should_promote = f"coalesce(fresh < stored - {EPSILON}, false)"
    serving_exprs = {"stored": f"NOT {should_promote}", "fresh": should_promote}
    rows = [
        {"model": f"'{role}'", "n_scored": "n", "rmse": role, "serving": is_serving}
        for role, is_serving in serving_exprs.items()
    ]
    return metrics.selectExpr(inline_rows(*rows))
