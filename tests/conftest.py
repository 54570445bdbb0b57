import os

import pytest
from pyspark.sql import SparkSession

from tasteweave import settings
from tasteweave.sources.tables import SCHEMAS
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.buffer.pageSize", "1m")
        # Keep shuffle byte metrics up to date after every task.
        .config("spark.ui.liveUpdate.period", "0")
        # Fail on implicit cross joins, and catch code that assumes a UTC session time zone.
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """A session that forces large-data code paths on small inputs: salting, tiling and no broadcast joins."""
    session = spark.newSession()
    session.conf.set(settings.HOT_KEY_ROWS.key, "25")
    session.conf.set(settings.BLOCK_ROWS.key, "12")
    session.conf.set(settings.ALS_BLOCK_ROWS.key, "25")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def circled(spark):
    """A session that partitions even small matrices into clusters and disables automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set(settings.CLUSTER_CELLS.key, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def towns(circled):
    """40,000 ratings in 20 disjoint clusters, each with 50 users who rate the same 40 items."""
    return circled.range(40_000).selectExpr(
        "md5(string(id DIV 40)) AS user_id",
        "md5(concat(id DIV 2000, '/', id % 40)) AS item_id",
        "double(1 + pmod(xxhash64(id), 5)) AS rating",
    )


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))
