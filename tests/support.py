"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tasteweave.operators import stripes
from tasteweave.sources.tables import SCHEMAS

HEADER = "user_id,business_id,rating"
RATINGS_SCHEMA = SCHEMAS["train_ratings"]
FEED_SCHEMA = SCHEMAS["rating_feed"]
PREDICTIONS_SCHEMA = "user_id string, item_id string, prediction double"


def make_event(
    event_id: int, user: str, item: str, rating: float | None, day: int = 1
) -> tuple:
    """Build a feed event at 23:30 UTC on the given day of March 2024. A null rating marks a withdrawal."""
    timestamp = datetime(2024, 3, day, 23, 30, tzinfo=timezone.utc)
    return event_id, user, item, rating, rating is None, timestamp, timestamp


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = RATINGS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_ratings(path: Path, rows: Iterable[tuple], *extra_lines: str) -> str:
    return write_lines(
        path, HEADER, *[",".join(map(str, row)) for row in rows], *extra_lines
    )


def read_exported_lines(folder: Path) -> list[str]:
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def track_shuffled_pairs(monkeypatch) -> list[int]:
    """Return a list that records the number of shuffled stripe entries for each graph built after this call."""
    pair_counts = []
    original_aggregate = stripes.aggregate

    def aggregate_spy(stripes_df: DataFrame, *args, **kwargs) -> DataFrame:
        pair_counts.append(
            stripes_df.selectExpr("coalesce(sum(size(partners)), 0)").first()[0]
        )
        return original_aggregate(stripes_df, *args, **kwargs)

    monkeypatch.setattr(stripes, "aggregate", aggregate_spy)
    return pair_counts


def total_shuffle_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes the application has written so far."""
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def query_duckdb(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement in DuckDB against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates, with floats compared within `tolerance`."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(_plain, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
