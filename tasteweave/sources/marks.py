"""Detect byte-order marks (BOMs), which Spark's text reader strips from the first line of a file only."""

from pyspark.sql import DataFrame, SparkSession

from tasteweave.functions import aliased_columns
from tasteweave.sources import folders

BOM = "\ufeff"
_PATH_BUCKETS = 1 << 12
_MAX_LINE_LENGTH_KEY = "mapreduce.input.linerecordreader.line.maxlength"


def has_bom(spark: SparkSession, path: str) -> bool:
    """Return whether the file starts with a BOM."""
    return folders.first_bytes(spark, path, len(BOM.encode())) == BOM.encode()


def find_files_with_bom(
    directory: str, candidates_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Return the candidate files under `directory` that start with a BOM. `lines_df` holds their (path, line) rows.

    Tasks reread the files with the BOM as the line separator, skipping non-empty records without buffering
    them. An empty record occurs before a leading BOM and between consecutive BOMs. Consecutive BOMs are also
    visible in `lines_df`, so a file starts with a BOM if it has more empty records than they account for.

    The scan is pruned to the candidates using a fixed number of hash buckets, so their paths are never collected.
    """
    spark = candidates_df.sparkSession

    def bucket_expr(path_col: str) -> str:
        return f"pmod(xxhash64(substring_index({path_col}, '/', -2)), {_PATH_BUCKETS})"

    bucket_ids_sql = (
        ", ".join(
            str(row[0])
            for row in candidates_df.selectExpr(bucket_expr("path"))
            .distinct()
            .collect()
        )
        or "NULL"
    )
    reader = spark.read.option(_MAX_LINE_LENGTH_KEY, len(BOM.encode()) + 1)
    records_df = reader.text(directory, lineSep=BOM, recursiveFileLookup=True)
    empty_records_df = records_df.filter(
        f"{bucket_expr('_metadata.file_path')} IN ({bucket_ids_sql}) AND value = ''"
    )
    consecutive_boms_df = lines_df.filter(lines_df.line.contains(2 * BOM)).selectExpr(
        "path", f"-regexp_count(line, '{BOM}(?={BOM})')"
    )
    counts_df = empty_records_df.selectExpr(
        "_metadata.file_path AS path", "1 AS n"
    ).union(consecutive_boms_df)
    bom_files_df = (
        counts_df.groupBy("path").agg(*aliased_columns(n="sum(n)")).filter("n > 0")
    )
    return candidates_df.join(bom_files_df, "path", "left_semi")
