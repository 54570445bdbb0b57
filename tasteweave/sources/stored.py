"""Versioned Parquet tables with atomic writes: readers see the old or the new version even if a writer fails.

Each write goes to its own numbered subdirectory and is committed only once Spark writes the `_SUCCESS`
marker. Nothing is overwritten or deleted. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from copy import copy
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tasteweave.sources import folders
from tasteweave.sources.scratch import empty_table

_FOLDER_NAME = re.compile(r"(\d+)-(snapshot|append|merge|fold)-(\w*)-[0-9a-f]{8}")
_MERGES_BETWEEN_COMPACTIONS = 8
_KEY_BUCKETS = 1 << 16
_MAX_FILTER_BUCKETS = 1000


class Version(NamedTuple):
    number: int
    kind: str
    label: str
    path: str


class StoredTable:
    """A versioned table consisting of its latest snapshot and any subsequent appends.

    A write may carry a label and is skipped if it matches the label of the last write, which makes batch
    retries idempotent. A table with a `schema` reads as empty until its first write.
    """

    _write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._schemas: dict[str, StructType] = {}

    @cached_property
    def versions(self) -> list[Version]:
        """Committed versions, oldest first: those found on first access plus this instance's later writes."""
        committed = []
        for name in folders.list_names(self.spark, self.path):
            name_match = _FOLDER_NAME.fullmatch(name)
            path = f"{self.path}/{name}"
            if name_match and folders.exists(self.spark, f"{path}/_SUCCESS"):
                committed.append(
                    Version(int(name_match[1]), name_match[2], name_match[3], path)
                )
        return sorted(committed)

    def exists(self) -> bool:
        return bool(self.versions)

    def last_label(self) -> str | None:
        return self.versions[-1].label if self.versions else None

    def as_of(self, version_number: int) -> "StoredTable":
        """Return a view of the table as of `version_number`, for time-travel reads."""
        view = copy(self)
        view.versions = [
            version for version in self.versions if version.number <= version_number
        ]
        return view

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        return (
            empty_table(self.spark, self.schema)
            if self.schema and not self.exists()
            else self._rows()
        )

    def replace(self, df: DataFrame, label: str = "") -> None:
        self._write_once(df, "snapshot", label)

    def append(self, df: DataFrame, label: str = "") -> None:
        self._write_once(df, "append", label)

    def superseded(self) -> list[str]:
        """Return the version paths that new readers no longer need, for use by a retention policy."""
        active_versions = set(self._in_force())
        return [
            version.path for version in self.versions if version not in active_versions
        ]

    def _rows(self) -> DataFrame:
        if any(version.kind == "merge" for version in self.versions):
            raise ValueError(
                f"{self.path} has been merged into; open it as a KeyedTable"
            )
        paths = [version.path for version in self._in_force()]
        return self.spark.read.schema(self._schema_at(paths[0])).parquet(*paths)

    def _schema_at(self, path: str) -> StructType:
        """Return the schema at `path`, cached on write or first read because inferring it runs a Spark job."""
        if path not in self._schemas:
            self._schemas[path] = self.spark.read.parquet(path).schema
        return self._schemas[path]

    def _in_force(self) -> list[Version]:
        if not self.versions:
            raise FileNotFoundError(f"no finished table at {self.path}")
        start = max(
            (
                index
                for index, version in enumerate(self.versions)
                if version.kind == "snapshot"
            ),
            default=0,
        )
        return self.versions[start:]

    def _write_once(self, df: DataFrame, kind: str, label: str) -> None:
        if not label or label != self.last_label():
            self._write(df, kind, label)

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        version_number = self.versions[-1].number + 1 if self.versions else 1
        name = f"{version_number:08d}-{kind}-{label}-{uuid.uuid4().hex[:8]}"
        if not _FOLDER_NAME.fullmatch(name):
            raise ValueError(
                f"a label holds only letters, digits and underscores: {label!r}"
            )
        path = f"{self.path}/{name}"
        df.write.options(**self._write_options).parquet(path)
        self._schemas[path] = df.schema
        self.versions.append(Version(version_number, kind, label, path))


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where each merge writes a delta of the changed rows.

    Readers apply the deltas to the snapshot. Deltas are periodically compacted into one, and the snapshot
    is rewritten only once they reach half its size. Rows are clustered by a hash bucket of their key, so
    a lookup of a few keys skips the data of all other buckets.
    """

    _bucket_name = "_bucket"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def merge(self, changes_df: DataFrame, label: str = "") -> None:
        """Upsert `changes_df`, which must have one row per key. Rows where `deleted` is true delete their key."""
        self._write_once(changes_df, "merge", label)
        base, *deltas = self._in_force()
        if len(deltas) >= _MERGES_BETWEEN_COMPACTIONS:
            base_size, *delta_sizes = (
                folders.size(self.spark, version.path) for version in (base, *deltas)
            )
            if 2 * sum(delta_sizes) >= base_size:
                self._write(self.read_with_deleted(), "snapshot", label)
            else:
                self._write(self._combined(deltas), "fold", label)

    def read_with_deleted(self) -> DataFrame:
        """Return the latest row for each key, including tombstones, which are flagged by the `deleted` column."""
        return self._combined(self._in_force())

    def read_for(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, whose column types must match the table's key columns."""
        keys = keys.select(self.keys).distinct()
        return self.read_around(keys).join(keys, self.keys, "left_semi")

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Return a superset of `read_for` using only bucket pruning, for callers that join on the keys anyway."""
        buckets = keys.selectExpr(self._bucket).take(_MAX_FILTER_BUCKETS + 1)
        bucket_ids_sql = ", ".join(str(row[0]) for row in buckets) or "NULL"
        bucket_filter = (
            f"{self._bucket_name} IN ({bucket_ids_sql})"
            if len(buckets) <= _MAX_FILTER_BUCKETS
            else "true"
        )
        return (
            self._combined(self._in_force(), bucket_filter)
            .filter("NOT deleted")
            .drop("deleted")
        )

    @property
    def _bucket(self) -> str:
        return f"int(pmod(xxhash64({', '.join(self._bucket_keys)}), {_KEY_BUCKETS})) AS {self._bucket_name}"

    @property
    def _bucket_keys(self) -> list[str]:
        return self.keys

    def _in_force(self) -> list[Version]:
        base, *deltas = super()._in_force()
        start = max(
            (index for index, version in enumerate(deltas) if version.kind == "fold"),
            default=0,
        )
        return [base, *deltas[start:]]

    def _combined(
        self, versions: Sequence[Version], bucket_filter: str = "true"
    ) -> DataFrame:
        """Return the latest row per key across `versions`. Legacy rows without a bucket are always read."""
        bucket_col = self._bucket_name
        fields = [
            field
            for field in self._schema_at(versions[0].path)
            if field.name not in ("_bucket", bucket_col)
        ]
        reader = self.spark.read.schema(StructType(fields).add(bucket_col, "integer"))
        base_df, *delta_dfs = (
            reader.parquet(version.path)
            .filter(f"{bucket_filter} OR {bucket_col} IS NULL")
            .drop(bucket_col)
            for version in versions
        )
        if not delta_dfs:
            return base_df
        versioned_dfs = [
            df.selectExpr("*", f"{index} AS _version")
            for index, df in enumerate(delta_dfs)
        ]
        changes_df = reduce(DataFrame.union, versioned_dfs)
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _version DESC) AS _age"
        latest_df = (
            changes_df.selectExpr("*", rank_expr)
            .filter("_age = 1")
            .drop("_version", "_age")
        )
        return latest_df.unionByName(base_df.join(changes_df, self.keys, "left_anti"))

    def changes_since(self, version_number: int) -> DataFrame:
        """Return the latest row for each key merged after `version_number`, with its `deleted` flag."""
        newer_versions = [
            version for version in self.versions if version.number > version_number
        ]
        if len(newer_versions) < self.versions[-1].number - version_number:
            raise FileNotFoundError(
                f"some versions of {self.path} after {version_number} have been removed"
            )
        merges = [version for version in newer_versions if version.kind == "merge"]
        return self._combined(merges) if merges else self.read_with_deleted().limit(0)

    def _rows(self) -> DataFrame:
        return self.read_with_deleted().filter("NOT deleted").drop("deleted")

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        default_cols = [] if "deleted" in df.columns else ["false AS deleted"]
        super()._write(
            self._arranged(df.selectExpr("*", *default_cols, self._bucket), kind),
            kind,
            label,
        )

    def _arranged(self, df: DataFrame, kind: str) -> DataFrame:
        partitioned_df = df.repartition(self._bucket_name) if kind == "snapshot" else df
        return partitioned_df.sortWithinPartitions(self._bucket_name)


class PairTable(KeyedTable):
    """A keyed table bucketed by its first key column only, with many rows per value of that column.

    Rows are written without a shuffle, so each file holds few distinct ids and stores each one once.
    A bucket may span every file, so Parquet pages are kept small to allow page-level data skipping.
    """

    _bucket_name = "_first_bucket"
    _write_options = KeyedTable._write_options | {
        "parquet.page.row.count.limit": "2000"
    }

    @property
    def _bucket_keys(self) -> list[str]:
        return self.keys[:1]

    def _arranged(self, df: DataFrame, kind: str) -> DataFrame:
        return df.sortWithinPartitions(self._bucket_name)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new snapshot of the table at `path` and read it back."""
    table = StoredTable(df.sparkSession, path)
    table.replace(df)
    return table.read()
