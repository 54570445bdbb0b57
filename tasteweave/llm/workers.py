"""Utilities for operators that run Python code on executors."""

import io
import zipfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tasteweave.sources import folders
from tasteweave.sources.scratch import scratch_path

# Limit the Arrow batches sent to Python workers to a few megabytes.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000000"}
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_applications_with_package: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors, unless it was already submitted as a zip with the application."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    file_system, zip_path = folders.resolve(spark, f"{scratch_path(spark, 'code')}.zip")
    stream = file_system.create(zip_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(zip_path.toString())
    _applications_with_package.add(sc.applicationId)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode an Arrow array to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        text.decode(errors="replace") if text else ""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a batch into contiguous slices whose `sizes` sum to at most `limit`. An oversized row gets its own."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + limit,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with j < counts[i], in order, as two arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )
