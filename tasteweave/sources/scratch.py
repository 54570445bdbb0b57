"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tasteweave.session import is_local
from tasteweave.sources import folders

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def resolve_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one.

    It also becomes the context's checkpoint folder, where MLlib's ALS cuts its lineage.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="tasteweave-")
        )
    return configured_dir or context.getCheckpointDir()


@cache
def _create_run_folder(spark: SparkSession, root: str) -> str:
    """Create a directory unique to this run that is deleted when the application exits."""
    path = f"{root.rstrip('/')}/tasteweave-{uuid.uuid4().hex}"
    file_system, hadoop_path = folders.resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path on shared storage, cleaned up when the application or enclosing `scratch_scope` exits."""
    path = f"{_create_run_folder(spark, resolve_scratch_root(spark))}/{prefix}-{uuid.uuid4().hex}"
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that they do not accumulate in a long-running stream."""
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            file_system, hadoop_path = folders.resolve(spark, path)
            file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to scratch storage and read it back, using the session `spark` if given.

    This truncates lineage, makes generated row ids stable, and gives the optimizer the actual data
    size, so that it broadcasts the result only if it is small.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints each iteration, deleting the previous checkpoint once the new one is written."""

    def __init__(self):
        self._previous: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        path = scratch_path(df.sparkSession, "step")
        df.write.parquet(path)
        if self._previous:
            file_system, hadoop_path = folders.resolve(spark, self._previous)
            file_system.delete(hadoop_path, True)
        self._previous = path
        return spark.read.schema(df.schema).parquet(path)


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique bigint id column whose values are consecutive within each partition.

    The result is materialized, so the ids are stable across task retries and safe to use as shuffle keys.
    """
    return materialize(df.selectExpr("*", f"monotonically_increasing_id() AS {id_col}"))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. Unlike `createDataFrame([])`, it starts no Python workers and has a known size."""
    return (
        spark.range(0)
        .select(lit(None).cast(StructType.fromDDL(schema)).alias("row"))
        .select("row.*")
    )
