"""Restore text files that were archived as tables of numbered lines."""

from pyspark.sql import DataFrame


def restore_file(lines_df: DataFrame, path: str) -> str:
    """Write (line_no, line) rows as ordered text part files at a new `path`, and return the path."""
    lines_df.orderBy("line_no").select("line").write.text(path)
    return path


def restore_uploads(lines_df: DataFrame, upload_dir: str) -> str:
    """Write (file_name, line_no, line) rows to a new `upload_dir`, partitioned by file name, and return its path."""
    lines_df.orderBy("file_name", "line_no").select(
        "file_name", "line"
    ).write.partitionBy("file_name").text(upload_dir)
    return upload_dir
