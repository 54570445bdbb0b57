"""Model validation jobs: train/test file splits and leave-one-out cross-validation."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tasteweave.functions.numeric import round_for_comparison
from tasteweave.operators.evaluation import summarize_errors
from tasteweave.operators.holdout import split_per_user
from tasteweave.operators.leave_out import leave_one_out
from tasteweave.operators.ratings import PAIR_KEY, union_ratings
from tasteweave.plans.inputs import LoadOptions, load_files
from tasteweave.plans.recommenders import JobResult
from tasteweave.session import map_concurrently
from tasteweave.sources import exports
from tasteweave.sources.scratch import materialize
from tasteweave.sources.stored import publish

log = logging.getLogger(__name__)

_N_PREVIEW_ERRORS = 5


@dataclass(frozen=True)
class SplitResult:
    """The `rows` read back from both files, tagged with their `origin`, and the number of excluded rows."""

    rows: DataFrame
    n_left_out: int


def run_holdout_split(
    history: DataFrame, train_path: str, test_path: str, test_one_in: int = 5
) -> SplitResult:
    """Split a rating history with `split_per_user` and write the train and test files to two new directories.

    Rows that are invalid, or have an id that the text format cannot represent, are excluded and counted.
    """
    spark = history.sparkSession
    paths = {"train": train_path, "test": test_path}
    for path in paths.values():
        exports.require_path_absent(spark, path)
    is_exportable = exports.is_exportable("rating")
    n_excluded = history.filter(f"NOT {is_exportable}").count()
    log.info("left %d rows out of the split", n_excluded)
    split_df = materialize(
        split_per_user(
            history.filter(is_exportable).select(*PAIR_KEY, "rating"), test_one_in
        )
    )
    map_concurrently(
        spark,
        lambda name: exports.write_ratings(
            split_df.filter(split_df.origin == name), paths[name]
        ),
        paths,
    )
    files = load_files(spark, LoadOptions(strict=True), **paths)
    return SplitResult(
        union_ratings(**{name: file.ratings for name, file in files.items()}),
        n_excluded,
    )


def run_cross_validation(
    ratings: DataFrame, output_path: str, neighbors: str = "higher_id"
) -> JobResult:
    """Compute a leave-one-out prediction for every rated pair and overwrite the table at `output_path`.

    The summary has the error buckets and the RMSE over all pairs. The examples have the largest absolute errors.
    """
    predictions = publish(leave_one_out(ratings, neighbors), output_path)
    errors = predictions.selectExpr(
        "*", "abs(rating - prediction) AS abs_error", "1 AS n"
    )
    largest_errors = errors.orderBy(
        expr(round_for_comparison("abs_error")).desc(), *PAIR_KEY
    ).limit(_N_PREVIEW_ERRORS)
    return JobResult(
        {},
        predictions,
        materialize(summarize_errors(errors)),
        largest_errors.select(predictions.columns),
    )
