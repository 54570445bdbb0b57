"""File-to-file jobs for neighbourhood predictions, ALS predictions and the dense similarity matrix."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from tasteweave.operators.als import AlsSettings, als_cf
from tasteweave.operators.evaluation import N_BUCKETS, bucket_label, error_summary
from tasteweave.operators.lists import number_list_entries, collect_paged_lists
from tasteweave.operators.neighborhood import VotingConfig, user_cf
from tasteweave.operators.ordering import preview
from tasteweave.operators.ratings import PAIR_KEY, user_counts
from tasteweave.operators.similarity import dense_similarity
from tasteweave.plans.inputs import LoadOptions, load_files
from tasteweave.session import map_concurrently, run_concurrently
from tasteweave.sources import exports
from tasteweave.sources.scratch import materialize
from tasteweave.sources.stored import publish
from tasteweave.sources.text import RatingsFile

_N_PREVIEW_PREDICTIONS = 5
_N_PREVIEW_USERS = 2
_METRIC_LABELS = {
    "n_users": "Users",
    "n_pairs": "User pairs",
    "n_test": "Test lines",
    "n_scored": "Lines scored",
    **{f"err_{bucket}": bucket_label(bucket) for bucket in range(N_BUCKETS)},
    "rmse": "RMSE",
}


@dataclass(frozen=True)
class JobResult:
    """A job's input `files`, output `rows` (read back if written), single-row `summary` and preview `examples`."""

    files: dict[str, RatingsFile]
    rows: DataFrame
    summary: DataFrame
    examples: DataFrame

    def report(self) -> Iterator[str]:
        """Yield the invalid line counts, examples and summary as text. Examples are fetched one partition at a time."""
        yield from (
            f"Invalid {name} lines: {file.n_invalid}"
            for name, file in self.files.items()
        )
        formatted = self.examples.selectExpr(
            *[f"string({name})" for name in self.examples.columns if name != "page"]
        )
        yield from map(",".join, formatted.toLocalIterator())
        yield from (
            f"{_METRIC_LABELS[name]}: {value}"
            for name, value in self.summary.first().asDict().items()
        )

    def store_report(self, output_dir: str) -> None:
        """Overwrite the `examples` and `summary` tables in `output_dir`, adding invalid line counts to the summary."""
        invalid_counts = {
            f"n_invalid_{name}": lit(file.n_invalid)
            for name, file in self.files.items()
        }
        tables = {
            "examples": self.examples,
            "summary": self.summary.withColumns(invalid_counts),
        }
        map_concurrently(
            self.rows.sparkSession,
            lambda name: publish(tables[name], f"{output_dir}/{name}"),
            tables,
        )


def run_user_cf(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str | None = None,
    voting: VotingConfig = VotingConfig(),
    loading: LoadOptions = LoadOptions(),
    single_file: bool = False,
) -> JobResult:
    """Predict every test pair with user-based collaborative filtering and overwrite the CSV at `output_path`.

    The summary has the number of user pairs `n_pairs` and the columns of `error_summary`.
    """
    if output_path:
        exports.require_replaceable(spark, output_path, inputs=[train_path, test_path])
    files = load_files(spark, loading, train=train_path, test=test_path)
    train = files["train"].ratings
    test = files["test"].ratings
    staged = exports.materialize_predictions(user_cf(train, test, voting))
    predictions = staged.select(*PAIR_KEY, "prediction")

    def export_predictions() -> DataFrame:
        if not output_path:
            return predictions
        exports.write_predictions_csv(staged, output_path, single_file)
        return exports.read_predictions(spark, output_path, exports.CSV_SEPARATOR)

    n_pairs = user_counts(train).select("n_pairs")
    output_df, summary = run_concurrently(
        spark, export_predictions, lambda: _build_summary(n_pairs, predictions, test)
    )
    return JobResult(
        files, output_df, summary, preview(predictions, _N_PREVIEW_PREDICTIONS)
    )


def run_als_cf(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str | None = None,
    settings: AlsSettings = AlsSettings(),
    loading: LoadOptions = LoadOptions(),
    single_file: bool = False,
    legacy_duplicates: bool = False,
) -> JobResult:
    """Fit an ALS model, predict test pairs with a known user and item, and export to the new directory `output_path`.

    The summary has the number of valid test lines `n_test` and the columns of `error_summary`. With
    `legacy_duplicates`, a pair on k test lines is written k times and scored k^2 times, matching older jobs.
    """
    if output_path:
        exports.require_path_absent(spark, output_path)
    files = load_files(spark, loading, train=train_path, test=test_path)
    train = files["train"].ratings
    test = files["test"].ratings
    staged = exports.materialize_predictions(
        als_cf(train, test, settings, distinct=not legacy_duplicates)
    )
    predictions = staged.select(*PAIR_KEY, "prediction")

    def export_predictions() -> DataFrame:
        if not output_path:
            return predictions
        exports.write_predictions_text(staged, output_path, single_file)
        return exports.read_predictions(spark, output_path, exports.TEXT_SEPARATOR)

    n_test = test.selectExpr("count(*) AS n_test")
    output_df, summary = run_concurrently(
        spark, export_predictions, lambda: _build_summary(n_test, predictions, test)
    )
    return JobResult(
        files, output_df, summary, preview(predictions, _N_PREVIEW_PREDICTIONS)
    )


def run_dense_similarity(
    spark: SparkSession,
    train_path: str,
    output_path: str | None = None,
    loading: LoadOptions = LoadOptions(),
) -> JobResult:
    """Compute the similarity of every user pair in a ratings file and overwrite the table at `output_path`.

    The summary has `n_users` and `n_pairs`. The examples are the full rating lists of the first two users,
    in pages of 1,000 ratings.
    """
    files = load_files(spark, loading, train=train_path)
    ratings = files["train"].ratings
    similarities = dense_similarity(ratings)
    pages = collect_paged_lists(_filter_preview_users(ratings), "user_id").orderBy(
        "user_id", "page"
    )
    profiles = pages.selectExpr(
        "user_id", "page", "size(entries) AS n_ratings", "entries AS ratings"
    )
    return JobResult(
        files,
        publish(similarities, output_path) if output_path else similarities,
        user_counts(ratings),
        profiles,
    )


def run_panel_report(
    spark: SparkSession, path: str, loading: LoadOptions = LoadOptions()
) -> JobResult:
    """Build the `run_dense_similarity` report for a ratings file without computing similarities.

    The output rows, also used as examples, contain `n_users` and each rating of the first two users with
    its list position `place`.
    """
    files = load_files(spark, loading, train=path)
    ratings = files["train"].ratings
    summary = materialize(user_counts(ratings))
    numbered_ratings = number_list_entries(_filter_preview_users(ratings), "user_id")
    output_df = numbered_ratings.select(
        summary.select("n_users").scalar().alias("n_users"), "*"
    )
    return JobResult(
        files, output_df, summary, numbered_ratings.orderBy("user_id", "place")
    )


def _filter_preview_users(ratings: DataFrame) -> DataFrame:
    first_users = preview(
        ratings.select("user_id").distinct(), _N_PREVIEW_USERS, ["user_id"]
    )
    return ratings.join(broadcast(first_users), "user_id")


def _build_summary(
    metric_df: DataFrame, predictions: DataFrame, test: DataFrame
) -> DataFrame:
    """Return the scalar in `metric_df` followed by the `error_summary` columns."""
    return materialize(
        error_summary(predictions, test).select(
            metric_df.scalar().alias(*metric_df.columns), "*"
        )
    )
