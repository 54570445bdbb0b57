"""SparkSession defaults, sessions tuned for iterative algorithms, and concurrent job submission."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is this small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    # Let identical stages in different iterations reuse the same generated class.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}
_MAX_CONCURRENT_JOBS = 4


@contextmanager
def with_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SQL_DEFAULTS
) -> Iterator[SparkSession]:
    """Temporarily apply `defaults` for any config keys the session has not set.

    A local session also defaults to one shuffle partition per core instead of Spark's 200.
    """
    if is_local(spark):
        defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
            **defaults,
        }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield spark
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_fixed_partition_session(
    spark: SparkSession, n_partitions: int, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the config of `spark`, adaptive execution off and `n_partitions` shuffle partitions.

    Intended for iterative algorithms with known data sizes and salted hot keys. Adaptive execution brings
    no benefit there, but would replan the rest of the query and start a new job after every shuffle.
    `extra_conf` applies only to the returned session.
    """
    partition_conf = dict.fromkeys(
        ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"),
        str(n_partitions),
    )
    settings = {
        **spark.conf.getAll,
        **_LOOP_SETTINGS,
        **partition_conf,
        **(extra_conf or {}),
    }
    return _clone_session(spark, frozenset(settings.items()))


@lru_cache(maxsize=16)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings - set(session.conf.getAll.items()):
        session.conf.set(key, value)
    return session


def rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Return `df` bound to another session of the same application, without evaluating it."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def map_concurrently(spark: SparkSession, job: Callable, arguments: Iterable) -> list:
    """Call `job` on each argument in a thread pool, so that the resulting Spark jobs run concurrently."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    return map_concurrently(spark, lambda job: job(), jobs)
