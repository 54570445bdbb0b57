"""Export predictions and ratings as text.

Prediction exports have no header and are globally sorted by (user, item) across part files in name order.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, split

from tasteweave.operators.ordering import sort_by_key
from tasteweave.operators.predictions import clamp_predictions, deduplicate_predictions
from tasteweave.operators.ratings import PAIR_KEY, valid_row_predicate
from tasteweave.settings import estimate_task_count
from tasteweave.sources import folders
from tasteweave.sources.scratch import with_row_ids
from tasteweave.sources.text import read_numbered_lines

log = logging.getLogger(__name__)

# The field separators of the two export formats.
TEXT_SEPARATOR = ", "
CSV_SEPARATOR = ","
RATINGS_HEADER = "user_id,business_id,rating"

_EXPORT_FILE_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")
_ROW = "_staged_row"
_LINES_PER_PART = 5_000_000


def materialize_predictions(predictions: DataFrame) -> DataFrame:
    """Materialize predictions with row ids unless already done, so that exporting and scoring share one copy."""
    return (
        predictions
        if _ROW in predictions.columns
        else with_row_ids(predictions.select(*PAIR_KEY, "prediction"), _ROW)
    )


def write_predictions_text(
    predictions: DataFrame, path: str, single_file: bool = False
) -> int:
    """Write each row as "user, item, prediction" to a new directory, and return the number of skipped rows.

    Rows are skipped if they are invalid or have an id that the format cannot represent.
    """
    require_path_absent(predictions.sparkSession, path)
    exportable_df, n_skipped = _filter_exportable(predictions)
    # The row id lets range partitioning spread many identical rows across several tasks.
    _write(
        sort_by_key(exportable_df, [*PAIR_KEY, "prediction", _ROW]),
        path,
        TEXT_SEPARATOR,
        "errorifexists",
        single_file,
    )
    return n_skipped


def write_predictions_csv(
    predictions: DataFrame, path: str, single_file: bool = False
) -> int:
    """Write each pair's highest prediction, clamped, as "user,item,prediction", overwriting any previous export.

    Returns the number of skipped rows, as `write_predictions_text` does.
    """
    require_replaceable(predictions.sparkSession, path)
    exportable_df, n_skipped = _filter_exportable(predictions)
    _write(
        sort_by_key(clamp_predictions(deduplicate_predictions(exportable_df))),
        path,
        CSV_SEPARATOR,
        "overwrite",
        single_file,
    )
    return n_skipped


def write_ratings(ratings: DataFrame, path: str) -> None:
    """Write ratings to a new directory, with a header in every part file. Rows must satisfy `is_exportable`."""
    spark = ratings.sparkSession
    lines_df = with_row_ids(
        ratings.select(_format_line("rating", CSV_SEPARATOR).alias("line")), "row"
    )
    n_parts = estimate_task_count(spark, lines_df.count(), _LINES_PER_PART)
    records_df = lines_df.selectExpr(
        f"int(pmod(xxhash64(row), {n_parts})) AS part", "true AS is_record", "line"
    )
    headers_df = spark.range(n_parts).selectExpr(
        "int(id)", "false", f"'{RATINGS_HEADER}'"
    )
    partitioned_df = (
        records_df.union(headers_df)
        .repartitionById(n_parts, "part")
        .sortWithinPartitions("is_record")
    )
    partitioned_df.select("line").write.option("maxRecordsPerFile", 0).text(path)


def is_exportable(value_col: str) -> str:
    """Return a SQL predicate for valid rows whose ids have no commas or line breaks, as exports are unquoted."""
    return rf"({valid_row_predicate(value_col)} AND concat(user_id, item_id) NOT RLIKE r'[,\r\n]')"


def require_path_absent(spark: SparkSession, path: str) -> None:
    if folders.exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def require_replaceable(
    spark: SparkSession, path: str, inputs: Sequence[str] = ()
) -> None:
    """Raise if `path` is one of the job's `inputs` or contains anything other than a complete or partial export."""
    if folders.qualify_path(spark, path) in [
        folders.qualify_path(spark, input_path) for input_path in inputs
    ]:
        raise FileExistsError(f"{path} is an input of this job")
    unexpected_names = [
        name
        for name in folders.list_names(spark, path)
        if not name.startswith(_EXPORT_FILE_PREFIXES)
        or ("part-" in name and ".txt" not in name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not an earlier export: it holds {unexpected_names[0]}"
        )


def _filter_exportable(predictions: DataFrame) -> tuple[DataFrame, int]:
    predicate = is_exportable("prediction")
    materialized_df = materialize_predictions(predictions)
    if n_skipped := materialized_df.filter(f"NOT {predicate}").count():
        log.info("left %d rows out of the export", n_skipped)
    return materialized_df.filter(predicate), n_skipped


def _format_line(value_col: str, separator: str) -> Column:
    return concat_ws(separator, *PAIR_KEY, col(value_col).cast("string"))


def _write(
    sorted_df: DataFrame, path: str, separator: str, mode: str, single_file: bool
) -> None:
    lines_df = sorted_df.select(_format_line("prediction", separator))
    (lines_df.coalesce(1) if single_file else lines_df).write.mode(mode).text(path)


def read_predictions(
    spark: SparkSession, path: str, separator: str, numbered: bool = False
) -> DataFrame:
    """Read exported predictions. If `numbered`, prepend a `line_no` column that runs across all part files."""
    if numbered:
        lines_df = read_numbered_lines(spark, path, lit(path), headers=False)
    else:
        lines_df = spark.read.text(path).toDF("line")
    split_df = lines_df.withColumn("fields", split("line", separator))
    columns = [
        "fields[0] AS user_id",
        "fields[1] AS item_id",
        "double(fields[2]) AS prediction",
    ]
    return (
        split_df.selectExpr("line_no", *columns)
        if numbered
        else split_df.selectExpr(*columns)
    )
