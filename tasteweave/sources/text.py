"""Read ratings from text files.

Any file path can also be a directory of part files, which are read in name order as one logical
file. This supports files that are too large for a single writer.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from tasteweave.functions import aliased_columns
from tasteweave.operators.lines import (
    drop_header,
    drop_lines_containing,
    parse_lines,
    clear_valid_line_text,
)
from tasteweave.sources import folders, marks
from tasteweave.sources.scratch import materialize

log = logging.getLogger(__name__)

_SPLIT_KEYS = ["path", "block_start"]
_FILE_ORDER_WINDOW = "OVER (PARTITION BY file_name ORDER BY path, block_start)"
_HEADER = f"first(first_line) {_FILE_ORDER_WINDOW}"


class InvalidLinesError(ValueError):
    """Raised when a file read in strict mode contains invalid records."""


@dataclass(frozen=True)
class RatingsFile:
    """A parsed file: its typed `ratings` and its quarantined invalid lines as (line, reason)."""

    ratings: DataFrame
    invalid: DataFrame
    n_invalid: int


def read_records(
    spark: SparkSession, path: str, legacy_header: bool = False
) -> DataFrame:
    """Read a file into a single `line` column, excluding the header.

    `legacy_header` reproduces the behavior of older loaders, which dropped every line containing
    "user_id" and then still treated the first remaining line as a header, losing the first record.
    """

    def apply_legacy_filter(lines: DataFrame) -> DataFrame:
        return drop_lines_containing(lines) if legacy_header else lines

    def read_lines(input_path: str) -> DataFrame:
        return spark.read.text(input_path).toDF("line")

    # Collect the header as bytes so that invalid UTF-8 still matches after a round trip through Python.
    first_lines = (
        (part, _first_line(apply_legacy_filter(read_lines(part))))
        for part in folders.iter_data_files(spark, path)
    )
    header_part, header = next(
        (entry for entry in first_lines if entry[1] is not None), (None, None)
    )
    if header is None:
        return apply_legacy_filter(read_lines(path))
    if (
        not marks.has_bom(spark, header_part)
        or _first_line(read_lines(header_part)) != header
    ):
        return drop_header(apply_legacy_filter(read_lines(path)), header)
    return apply_legacy_filter(
        read_numbered_lines(spark, path, lit(path))
        .filter("NOT is_header")
        .select("line")
    )


def _first_line(lines: DataFrame) -> bytes | None:
    first_row = lines.selectExpr("binary(line)").first()
    return first_row and bytes(first_row[0])


def read_ratings(
    spark: SparkSession, path: str, strict: bool = False, legacy_header: bool = False
) -> RatingsFile:
    """Parse a ratings file once. Invalid lines are quarantined and counted, or raise an error if `strict` is set."""
    parsed = materialize(
        clear_valid_line_text(parse_lines(read_records(spark, path, legacy_header)))
    )
    invalid = parsed.filter("reason IS NOT NULL").select("line", "reason")
    if n_invalid := invalid.count():
        if strict:
            line, reason = invalid.first()
            raise InvalidLinesError(
                f"{path} has {n_invalid} invalid lines, such as {line!r} ({reason})"
            )
        log.info("set aside %d invalid lines of %s", n_invalid, path)
    return RatingsFile(
        parsed.filter("reason IS NULL").select("user_id", "item_id", "rating"),
        invalid,
        n_invalid,
    )


def with_source(text_df: DataFrame) -> DataFrame:
    """Select (line, path, block_start) from a batch or streaming text scan."""
    return text_df.selectExpr(
        "value AS line",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block_start",
    )


def with_position(sourced: DataFrame) -> DataFrame:
    """Add `at`, a row id that is consecutive within each input split. Materialize the result before using it."""
    return sourced.withColumn("at", monotonically_increasing_id())


def read_numbered_lines(
    spark: SparkSession, folder: str, file_name: Column, headers: bool = True
) -> DataFrame:
    """Read all text under `folder` and number it as in `number_lines`. Omit `is_header` if `headers` is false."""
    positioned_lines = materialize(
        with_position(with_source(spark.read.text(folder, recursiveFileLookup=True)))
    )
    if headers:
        return number_lines(positioned_lines, file_name, folder)
    return _assign_line_numbers(
        positioned_lines, _compute_split_offsets(positioned_lines, file_name)
    ).select("file_name", "line_no", "line")


def number_lines(
    positioned_lines: DataFrame, file_name: Column, folder: str
) -> DataFrame:
    """Return (file_name, line_no, line, is_header) with 1-based line numbers.

    `positioned_lines` is the materialized output of `with_position` for `folder`. `file_name` is derived
    from `path`, and paths with the same name are parts of one file. Lines are counted per input split,
    so the window runs only over the per-split totals.

    A byte-order mark (BOM) counts as part of the header. This only matters when the header repeats in a
    file, so the BOM is detected and restored only for parts of such files that start with the header.
    """
    splits = _compute_split_offsets(positioned_lines, file_name)
    numbered = _assign_line_numbers(positioned_lines, splits)
    repeated_header_files = numbered.filter(
        f"line_no > 1 AND line IN (header, '{marks.BOM}' || header)"
    ).select("file_name")
    header_splits = splits.filter("block_start = 0 AND first_line = header")
    bom_candidates = materialize(
        header_splits.join(
            repeated_header_files.distinct(), "file_name", "left_semi"
        ).select("path")
    )
    if not bom_candidates.isEmpty():
        bom_splits = marks.find_files_with_bom(
            folder, bom_candidates, positioned_lines
        ).selectExpr("path", "0L AS block_start", "true AS marked")
        restored_first_line = expr(
            f"if(marked, '{marks.BOM}' || first_line, first_line)"
        )
        splits = splits.join(bom_splits, _SPLIT_KEYS, "left").withColumn(
            "first_line", restored_first_line
        )
        numbered = _assign_line_numbers(
            positioned_lines, materialize(splits.withColumn("header", expr(_HEADER)))
        )
    return numbered.selectExpr(
        "file_name", "line_no", "line", "line = header AS is_header"
    )


def _compute_split_offsets(positioned_lines: DataFrame, file_name: Column) -> DataFrame:
    """Return each input split's first line, file `header`, and offset (`shift`) from `at` to the line number."""
    splits = positioned_lines.groupBy(_SPLIT_KEYS).agg(
        *aliased_columns(
            n_lines="count(*)", first_at="min(at)", first_line="min_by(line, at)"
        )
    )
    shift_expr = f"sum(n_lines) {_FILE_ORDER_WINDOW} - n_lines - first_at + 1 AS shift"
    return materialize(
        splits.withColumn("file_name", file_name).selectExpr(
            "*", f"{_HEADER} AS header", shift_expr
        )
    )


def _assign_line_numbers(positioned_lines: DataFrame, splits: DataFrame) -> DataFrame:
    line_expr = "if(at = first_at, first_line, line) AS line"
    return positioned_lines.join(splits, _SPLIT_KEYS).selectExpr(
        "file_name", "at + shift AS line_no", line_expr, "header"
    )


def upload_name(spark: SparkSession, inbox: str) -> Column:
    """Build a column that derives the upload name from a `path` under `inbox`.

    A plain file is named by its path relative to the inbox. Part files in a `file_name=NAME` partition
    directory, as written by Spark's partitioned writer, belong to the upload NAME.
    """
    encoded_path = regexp_replace(
        "path", rf"^[^/]*(//[^/]*)?+(/[^/]+){{{folders.depth(spark, inbox)}}}/", ""
    )
    relative_path = _percent_decode(encoded_path)
    partition_value = regexp_extract(relative_path, "^file_name=([^/]+)/", 1)
    return (
        when(partition_value == "", relative_path)
        .when(partition_value == "__HIVE_DEFAULT_PARTITION__", "")
        .otherwise(_percent_decode(partition_value))
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def read_uploads(spark: SparkSession, inbox: str) -> DataFrame:
    """Read every file under `inbox` as (file_name, line_no, line, is_header).

    Names that start with an underscore or a dot are skipped, so producers can use them for in-progress writes.
    """
    return read_numbered_lines(spark, inbox, upload_name(spark, inbox))
