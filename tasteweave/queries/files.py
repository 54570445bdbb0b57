"""Queries that read or write text files."""

from pyspark.sql import DataFrame, SparkSession

from tasteweave.operators import lines
from tasteweave.plans import recommenders, uploads, validation
from tasteweave.plans.inputs import LoadOptions
from tasteweave.queries.inputs import DataFolder
from tasteweave.queries.reports import save_report_and_get_rows
from tasteweave.sources import exports, text
from tasteweave.sources.scratch import scratch_path


def user_cf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run user-based collaborative filtering (CF) on the text files and read back the sorted export."""
    paths = DataFolder(spark, data_dir).train_and_test_files()
    return save_report_and_get_rows(
        recommenders.run_user_cf(spark, *paths, scratch_path(spark, "predictions"))
    )


def user_cf_job_legacy_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user-based CF job with legacy header handling to reproduce predictions from older loaders."""
    paths = DataFolder(spark, data_dir).train_and_test_files()
    output_path = scratch_path(spark, "predictions")
    return save_report_and_get_rows(
        recommenders.run_user_cf(
            spark, *paths, output_path, loading=LoadOptions(legacy_header=True)
        )
    )


def user_cf_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-based CF job's summary metrics: user pair count, error buckets and RMSE."""
    return recommenders.run_user_cf(
        spark, *DataFolder(spark, data_dir).train_and_test_files()
    ).summary


def als_cf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ALS recommender on the text files and read back the sorted export."""
    paths = DataFolder(spark, data_dir).train_and_test_files()
    return save_report_and_get_rows(
        recommenders.run_als_cf(spark, *paths, scratch_path(spark, "predictions"))
    )


def als_cf_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ALS job's summary metrics: scored row count, error buckets and RMSE."""
    return recommenders.run_als_cf(
        spark, *DataFolder(spark, data_dir).train_and_test_files()
    ).summary


def dense_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of users in the panel's file, with both co-rated means and the weight."""
    return save_report_and_get_rows(
        recommenders.run_dense_similarity(
            spark, DataFolder(spark, data_dir).text_file("panel_lines")
        )
    )


def dense_similarity_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel file's user count and all ratings of its first two users."""
    return recommenders.run_panel_report(
        spark, DataFolder(spark, data_dir).text_file("panel_lines")
    ).rows


def holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rating history into train and test files, holding out 20% of each user's items, and read them back."""
    history_df = DataFolder(spark, data_dir).table("train_ratings")
    return validation.run_holdout_split(
        history_df, scratch_path(spark, "train"), scratch_path(spark, "test")
    ).rows


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records of the train file as typed rows."""
    return text.read_ratings(
        spark, DataFolder(spark, data_dir).text_file("train_lines")
    ).ratings


def read_ratings_legacy_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train file with legacy header handling, which drops the first record."""
    return text.read_ratings(
        spark, DataFolder(spark, data_dir).text_file("train_lines"), legacy_header=True
    ).ratings


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines of the train file with every occurrence of the header removed."""
    return text.read_records(
        spark, DataFolder(spark, data_dir).text_file("train_lines")
    )


def drop_lines_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines of the train file that do not contain "user_id"."""
    return lines.drop_lines_containing(DataFolder(spark, data_dir).table("train_lines"))


def load_uploads_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads, rejecting any file with an invalid line, and return a per-file report."""
    return uploads.load_strict(
        spark,
        DataFolder(spark, data_dir).upload_inbox(),
        scratch_path(spark, "ratings"),
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid upload lines and return the quarantined ones with file name, line number and reason."""
    flagged_df = lines.mark_headers(DataFolder(spark, data_dir).table("upload_lines"))
    return uploads.load_lenient(
        flagged_df, scratch_path(spark, "ratings"), scratch_path(spark, "quarantine")
    )


def write_predictions_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all external scores as sorted text and read them back with line numbers."""
    path = scratch_path(spark, "export")
    exports.write_predictions_text(DataFolder(spark, data_dir).raw_predictions(), path)
    return exports.read_predictions(spark, path, exports.TEXT_SEPARATOR, numbered=True)


def write_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one clamped external score per user-item pair as sorted CSV and read it back with line numbers."""
    path = scratch_path(spark, "export")
    exports.write_predictions_csv(DataFolder(spark, data_dir).raw_predictions(), path)
    return exports.read_predictions(spark, path, exports.CSV_SEPARATOR, numbered=True)
