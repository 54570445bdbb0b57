from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tasteweave.sources import scratch
from tasteweave.sources.stages import ResumableStages
from tasteweave.sources.stored import KeyedTable, PairTable, StoredTable
from tests.support import (
    assert_rows_equal,
    total_shuffle_bytes,
    make_df,
    get_query_plan,
)

ROWS_SCHEMA = "key int, value string"
CHANGES_SCHEMA = f"{ROWS_SCHEMA}, deleted boolean"


def test_merge_upserts_and_deletes_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_df(spark, [(1, "kept"), (2, "old"), (3, "doomed")], ROWS_SCHEMA))
    snapshot_df = table.read()
    table.merge(
        make_df(
            spark, [(3, None, True), (4, "new", False), (5, None, True)], CHANGES_SCHEMA
        )
    )
    for i in range(9):
        table.merge(make_df(spark, [(2, f"update {i}")], ROWS_SCHEMA))
    assert_rows_equal(table.read(), [(1, "kept"), (2, "update 8"), (4, "new")])
    assert_rows_equal(snapshot_df, [(1, "kept"), (2, "old"), (3, "doomed")])
    assert len(table.versions) - len(table.superseded()) == 3
    with pytest.raises(ValueError, match="KeyedTable"):
        StoredTable(spark, str(tmp_path)).read()


def test_small_batches_prune_buckets_and_avoid_full_rewrite(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(
        spark.range(20_000).selectExpr("int(id) AS key", "string(id) AS value")
    )
    for i in range(17):
        table.merge(make_df(spark, [(i % 10, f"update {i}", i == 7)], CHANGES_SCHEMA))
    assert (
        max(
            spark.read.parquet(version.path).count()
            for version in table.versions
            if version.kind == "fold"
        )
        == 10
    )
    assert [version.kind for version in table.versions].count("snapshot") == 1
    assert len(table.versions) - len(table.superseded()) == 4

    matched_df = KeyedTable(spark, str(tmp_path), ["key"]).read_for(
        make_df(spark, [(6,), (7,), (8,), (500,)], "key int")
    )
    assert_rows_equal(matched_df, [(6, "update 16"), (8, "update 8"), (500, "500")])
    scans = [
        line for line in get_query_plan(matched_df).splitlines() if "FileScan" in line
    ]
    assert scans and all("In(_bucket" in scan for scan in scans)
    assert table.read().count() == 19_999


def test_changes_since_returns_all_changes_or_raises_on_missing_version(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for key in (10, 20, 30):
        table.merge(make_df(spark, [(key, "value")], ROWS_SCHEMA))
    assert_rows_equal(
        table.changes_since(1), [(20, "value", False), (30, "value", False)]
    )
    Path(table.versions[1].path, "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path), ["key"]).changes_since(1)


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(100).filter("id < 99 OR raise_error('stop') IS NULL"))
    assert_rows_equal(StoredTable(spark, str(tmp_path)).read(), [(0,), (1,)])


def test_append_is_idempotent_for_retried_batch(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), schema="id bigint")
    assert table.read().isEmpty()
    for label in ("first", "first", "second"):
        table.append(spark.range(1), label)
    assert table.read().count() == 2


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_stages_are_reused_only_while_input_and_upstream_stages_are_unchanged(
    spark, tmp_path
):
    def run_stages(rows, settings=None):
        built_stages = []
        df = make_df(spark, rows, "a string, b string")
        stages = ResumableStages(str(tmp_path), df, settings=settings)
        for name in ("one", "two", "three"):
            assert_rows_equal(
                stages.keep(name, lambda: built_stages.append(name) or df), rows
            )
        return built_stages

    rows = [("x", None), ("y", "z")]
    assert run_stages(rows) == ["one", "two", "three"]
    assert run_stages(rows[::-1]) == []
    next(tmp_path.glob("two/*/_SUCCESS")).unlink()
    assert run_stages(rows) == ["two", "three"]
    for changed_rows in ([(None, "x"), ("y", "z")], rows * 3, rows):
        assert run_stages(changed_rows) == ["one", "two", "three"]
    assert run_stages(rows, settings="other") == ["one", "two", "three"]


def test_scratch_tables_use_shared_root_and_scope_deletes_only_its_own_tables(spark):
    unscoped_file = Path(
        scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
    )
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
    assert unscoped_file.is_relative_to(
        scratch.resolve_scratch_root(spark).removeprefix("file:")
    )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.resolve_scratch_root(spark)


def test_pair_table_writes_without_shuffle_and_reads_legacy_tables(spark, tmp_path):
    schema = "a string, b string, value int"
    keys = ["a", "b"]
    rows = [("x", "y", 1), ("x", "z", 2), ("y", "z", 3)]
    shuffle_bytes_before = total_shuffle_bytes(spark)
    PairTable(spark, f"{tmp_path}/new", keys).replace(make_df(spark, rows, schema))
    assert total_shuffle_bytes(spark) == shuffle_bytes_before
    KeyedTable(spark, f"{tmp_path}/old", keys).replace(make_df(spark, rows, schema))
    for name in ("new", "old"):
        table = PairTable(spark, f"{tmp_path}/{name}", keys)
        table.merge(make_df(spark, [("x", "z", 5)], schema))
        assert_rows_equal(
            table.read_for(make_df(spark, rows[:2], schema)), [rows[0], ("x", "z", 5)]
        )
