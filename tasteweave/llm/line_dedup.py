"""Cross-document line deduplication using an incrementally built index.

A line's dedup key is the line with surrounding whitespace stripped and ASCII letters lowercased. The index
stores 128-bit key hashes in sorted runs, like an LSM tree. Each batch adds a run at level 0, and a full level is
compacted into a single run at the next level, which keeps write amplification logarithmic.
"""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, length, lit, width_bucket

from tasteweave.functions import aliased_columns
from tasteweave.llm.columns import (
    ROW_KEY,
    ascii_lower,
    isolate_passthrough_columns,
    strip_whitespace,
)
from tasteweave.operators.screen import sparse_lookup
from tasteweave.operators.skew import lookup_join
from tasteweave.session import with_defaults
from tasteweave.settings import get_shuffle_partitions
from tasteweave.sources import folders
from tasteweave.sources.scratch import empty_table, materialize, scratch_path

_LINES = r"split(coalesce(text, ''), '\n')"
_RUN_SCHEMA = "line_hash binary, n_docs bigint, keeper bigint"
_RUN_NAME = re.compile(r"batches-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)-[0-9a-f]{8}")
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class IndexRun(NamedTuple):
    first_batch: int
    last_batch: int
    level: int
    n_buckets: int
    path: str


class LineIndex:
    """Maps each line hash to its document count and `keeper`, the largest id of a document containing it.

    Runs are Parquet directories under `path` with identical bucketing and sort order, so a batch can be
    sort-merge joined against them without reshuffling or re-sorting them. A run becomes visible once fully
    written and is never modified or deleted. The index supports only one writer at a time and must always be
    opened with the same `min_docs`.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_docs: int = 5, runs_per_level: int = 3
    ):
        if runs_per_level < 2:
            raise ValueError("a level must have room for at least two runs")
        self.spark = spark
        self.path = folders.qualify_path(spark, path)
        self.min_docs = min_docs
        self.runs_per_level = runs_per_level
        self.runs = self._live_runs()
        self._n_buckets = (
            self.runs[0].n_buckets if self.runs else get_shuffle_partitions(spark)
        )

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index the `hash_lines` output for new documents. Batch ids must increase; replayed batches are ignored.

        An anti join drops hashes that are already frequent in an existing run, unless this batch has a larger
        `keeper` id. The remaining hashes are written as a new run.
        """
        if self.runs and batch_id <= self.runs[-1].last_batch:
            return
        line_doc_pairs = (
            lines.filter("doc_id IS NOT NULL")
            .selectExpr("line_hash", "doc_id AS keeper")
            .distinct()
        )
        counts = _merge_line_counts(line_doc_pairs.withColumn("n_docs", lit(1)))
        for run in self.runs:
            frequent = self._read(run).filter(col("n_docs") >= self.min_docs)
            existing = frequent.selectExpr(
                "line_hash AS settled_hash", "keeper AS settled_keeper"
            ).hint("merge")
            counts = counts.join(
                existing,
                expr("line_hash = settled_hash AND keeper <= settled_keeper"),
                "anti",
            )
        self.runs.append(self._write(counts, batch_id, batch_id, level=0))
        self._compact()

    def frequent(self) -> DataFrame:
        """Return (line_hash, keeper) for hashes that appear in at least `min_docs` documents."""
        counts = (
            self._merge(self.runs)
            if self.runs
            else empty_table(self.spark, _RUN_SCHEMA)
        )
        return counts.filter(col("n_docs") >= self.min_docs).drop("n_docs")

    def clean(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove duplicate lines from `docs` using the current index. See `dedup_lines` for the output.

        `lines` must be the `hash_lines` output for `docs`. Only texts that may have a line removed are shuffled.
        """
        duplicates = lookup_join(
            lines, materialize(self.frequent()), "line_hash", "row_key"
        ).filter("NOT doc_id <=> keeper")
        lines_to_drop = materialize(
            duplicates.groupBy("row_key").agg(
                *aliased_columns(dropped="collect_set(line_no)")
            )
        )
        rows, restore = isolate_passthrough_columns(docs, "doc_id", "text")
        rows = sparse_lookup(
            rows.withColumn("row_key", expr(ROW_KEY)),
            lines_to_drop,
            "row_key",
            "doc_id",
            hot=[],
        )
        cleaned_text = r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at]), '\n')"
        output_columns = {
            "text": expr(f"if(dropped IS NULL, text, {cleaned_text})"),
            "n_lines": expr("bigint(size(lines))"),
            "n_dropped": expr("bigint(coalesce(array_size(dropped), 0))"),
        }
        return restore(
            rows.withColumn("lines", expr(_LINES)).withColumns(output_columns),
            "n_lines",
            "n_dropped",
        )

    def _compact(self) -> None:
        level = 0
        while (
            len(level_runs := [run for run in self.runs if run.level == level])
            >= self.runs_per_level
        ):
            level += 1
            merged = self._write(
                self._merge(level_runs),
                level_runs[0].first_batch,
                level_runs[-1].last_batch,
                level,
            )
            self.runs = [run for run in self.runs if run not in level_runs] + [merged]

    def _merge(self, runs: list[IndexRun]) -> DataFrame:
        """Merge the line counts of `runs`.

        They are read as one unbucketed table because Spark 4.1 incorrectly assumes that a union of bucketed
        scans is still partitioned by bucket.
        """
        return _merge_line_counts(
            self.spark.read.schema(_RUN_SCHEMA).parquet(*[run.path for run in runs])
        )

    def _live_runs(self) -> list[IndexRun]:
        """Return the committed runs not superseded by compaction, oldest first."""
        matches = filter(
            None, map(_RUN_NAME.fullmatch, folders.list_names(self.spark, self.path))
        )
        all_runs = [
            IndexRun(*map(int, match.groups()), f"{self.path}/{match[0]}")
            for match in matches
        ]
        live_runs: list[IndexRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first_batch, -run.level)):
            is_superseded = live_runs and run.first_batch <= live_runs[-1].last_batch
            if not is_superseded and folders.exists(self.spark, f"{run.path}/_SUCCESS"):
                live_runs.append(run)
        return live_runs

    def _write(
        self, counts: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> IndexRun:
        name = f"batches-{first_batch}-{last_batch}-level-{level}-buckets-{self._n_buckets}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path}/{name}"
        table = _unique_table_name()
        with with_defaults(self.spark, _SORTED_BUCKET_SCAN_CONF):
            writer = (
                counts.repartition(self._n_buckets, "line_hash")
                .write.format("parquet")
                .option("path", path)
            )
            writer.bucketBy(self._n_buckets, "line_hash").sortBy(
                "line_hash"
            ).saveAsTable(table)
        self.spark.sql(f"DROP TABLE {table}")
        return IndexRun(first_batch, last_batch, level, self._n_buckets, path)

    def _read(self, run: IndexRun) -> DataFrame:
        """Read a run as a bucketed table.

        Spark only gets bucketing metadata from the catalog, so the run is registered until the plan is resolved.
        """
        table = _unique_table_name()
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.n_buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION {{path}}",
            path=run.path,
        )
        try:
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def _unique_table_name() -> str:
    return f"line_run_{uuid.uuid4().hex}"


def _merge_line_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("line_hash").agg(
        *aliased_columns(n_docs="sum(n_docs)", keeper="max(keeper)")
    )


def hash_lines(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return (doc_id, row_key, line_no, line_hash) for each line whose key has at least `min_chars` code points."""
    keyed = docs.selectExpr("doc_id", "text", f"{ROW_KEY} AS row_key")
    stripped_lines = f"transform({_LINES}, line -> {strip_whitespace('line')})"
    lines = keyed.selectExpr(
        "doc_id", "row_key", f"posexplode({stripped_lines}) AS (line_no, line)"
    )
    long_lines = lines.filter(length("line") >= min_chars)
    return long_lines.withColumn(
        "line_hash", expr(f"unhex(md5({ascii_lower('line')}))")
    ).drop("line")


def dedup_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, n_batches: int = 4
) -> DataFrame:
    """Deduplicate lines of at least `min_chars` characters that appear in at least `min_docs` documents.

    Each such line is kept only in the document with the largest id. Returns every row of `docs` with cleaned
    `text`, `n_lines` (before deduplication) and `n_dropped`. The corpus is indexed in `n_batches` id ranges in
    descending order; the number of batches does not affect the result.

    Null or empty text counts as one empty line and is left unchanged. Text is never truncated. Rows that share
    an id count as one document but are cleaned independently. Rows with a null id are not counted and have all
    frequent lines removed. Other columns pass through, and empty input produces empty output.
    """
    spark = docs.sparkSession
    min_id, max_id = docs.agg(
        F.min("doc_id").cast("double"), F.max("doc_id").cast("double")
    ).first()
    id_bucket = width_bucket("doc_id", lit(max_id), lit(min_id), lit(n_batches))
    batched = hash_lines(docs, min_chars).withColumn(
        "batch", least(id_bucket, lit(n_batches))
    )
    path = scratch_path(spark, "lines")
    batched.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(batched.schema).parquet(path)

    index = LineIndex(spark, scratch_path(spark, "line-index"), min_docs)
    for batch_id in range(1, n_batches + 1):
        index.add(lines.filter(col("batch") == batch_id), batch_id)
    return index.clean(docs, lines)
