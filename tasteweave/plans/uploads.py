"""Ingest many small ratings files, rejecting invalid data per file or per line."""

from pyspark.sql import DataFrame, SparkSession

from tasteweave.functions import aliased_columns
from tasteweave.operators.lines import parse_lines, clear_valid_line_text
from tasteweave.operators.skew import lookup_join
from tasteweave.session import run_concurrently
from tasteweave.sources.scratch import materialize
from tasteweave.sources.stored import StoredTable, publish
from tasteweave.sources.text import read_uploads

LOADED_COLUMNS = ["file_name", "user_id", "item_id", "rating"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def load_strict(spark: SparkSession, input_dir: str, table_path: str) -> DataFrame:
    """Append the files under `input_dir` that have no invalid lines and have not been loaded yet.

    All files are appended in one atomic write, so retrying an interrupted run never loads a file twice. Returns
    one row per file: n_lines, n_headers, n_invalid, accepted, and `n_loaded` as counted in the table. This
    result also overwrites the `report` table under `table_path`.
    """
    table = StoredTable(spark, table_path)
    parsed = materialize(parse_lines(read_uploads(spark, input_dir)).drop("line"))
    count_exprs = aliased_columns(
        n_lines="count(*)",
        n_headers="count_if(is_header)",
        n_invalid="count_if(NOT is_header AND reason IS NOT NULL)",
    )
    file_stats = materialize(
        parsed.groupBy("file_name")
        .agg(*count_exprs)
        .selectExpr("*", "n_invalid = 0 AS accepted")
    )
    pending_files = file_stats.filter("accepted AND n_lines > n_headers")
    is_first_load = not table.exists()
    if not is_first_load:
        pending_files = materialize(
            pending_files.join(
                table.read().select("file_name").distinct(), "file_name", "left_anti"
            )
        )
    if is_first_load or not pending_files.isEmpty():
        table.append(
            lookup_join(
                parsed.filter("NOT is_header"),
                pending_files,
                "file_name",
                "line_no",
                "left_semi",
            ).select(LOADED_COLUMNS)
        )
    loaded_counts = (
        table.read().groupBy("file_name").agg(*aliased_columns(n_loaded="count(*)"))
    )
    return publish(
        file_stats.join(loaded_counts, "file_name", "left").fillna({"n_loaded": 0}),
        f"{table_path}/report",
    )


def split_uploads(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split (file_name, line_no, line, is_header) rows into typed ratings and invalid lines."""
    parsed = materialize(
        clear_valid_line_text(parse_lines(lines.filter("NOT is_header")))
    )
    return parsed.filter("reason IS NULL").select(LOADED_COLUMNS), parsed.filter(
        "reason IS NOT NULL"
    ).select(QUARANTINE_COLUMNS)


def load_lenient(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write valid lines as ratings, quarantine the rest with their location and reason, and return the quarantine."""
    ratings, invalid_lines = split_uploads(lines)
    writes = (
        lambda: publish(ratings, table_path),
        lambda: publish(invalid_lines, quarantine_path),
    )
    return run_concurrently(lines.sparkSession, *writes)[1]
