"""Read and write WARC archives as DataFrames, splitting payloads into rows keyed by (record_id, chunk_no)."""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, nullif, regexp_extract, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tasteweave.functions import pushdown_barrier, aliased_columns
from tasteweave.llm.warc_format import Chunk, Record, read_file, write_files
from tasteweave.llm.workers import ship_package
from tasteweave.operators.skew import lookup_join
from tasteweave.sources import folders
from tasteweave.sources.scratch import materialize

CHUNK_BYTES = 1 << 16
CHUNK_SCHEMA = (
    "path string, record_id string, chunk_no bigint, is_last boolean, warc_header string, http_header binary, "
    "data binary, bytes_so_far bigint, digest_so_far string, damage string"
)
_BATCH_BYTES = 1 << 22
_ROWS_PER_BATCH = 64
# Empty marker files recording that a write has started in a folder and which attempt committed it.
_STARTED, _FINISHED = "_STARTED", "_FINISHED-"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_KEY = (
    "md5(to_json(named_struct('page_id', page_id, 'url', url, 'html', xxhash64(html))))"
)
_PAYLOAD = "binary(coalesce(html, ''))"


def write_archives(
    records: DataFrame,
    chunks: DataFrame,
    folder: str,
    max_bytes: int = 1 << 30,
    level: int = 4,
) -> DataFrame:
    """Write gzipped WARC files of about `max_bytes` to a new folder and return (path, n_records) per file.

    `records` has one (record_id, warc_header, http_header, stored_bytes) row per record, and `chunks` has
    (record_id, chunk_no, data). A single shuffle sorts each header ahead of its chunks, which are then streamed
    through the compressor. Duplicate and orphaned chunks are dropped, and missing chunks raise an error.
    The folder must be on a file system that PyArrow can access from every executor.

    The write is committed by a marker file naming the successful attempt. An interrupted write is safe to
    retry: its leftover files are not deleted, but are never read.
    """
    spark = records.sparkSession
    attempt_id = uuid.uuid4().hex[:8]
    file_names = folders.list_names(spark, folder)
    if file_names and (
        _STARTED not in file_names or _find_finished_attempt(file_names)
    ):
        raise FileExistsError(f"{folder} is not empty")
    ship_package(spark)
    file_system, output_path = folders.resolve(spark, folder)
    file_system.createNewFile(folders.resolve(spark, f"{folder}/{_STARTED}")[1])

    header_expr = "concat(binary(warc_header), http_header) AS data"
    headers = records.selectExpr(
        "record_id", "-1L AS chunk_no", header_expr, "stored_bytes"
    )
    rows = headers.unionByName(
        chunks.select("record_id", "chunk_no", "data"), allowMissingColumns=True
    )
    sorted_rows = rows.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    stem = f"{output_path.toUri().toASCIIString()}/part-{attempt_id}"
    write_fn = partial(_write_partition, stem=stem, max_bytes=max_bytes, level=level)
    files = materialize(
        sorted_rows.mapInArrow(write_fn, "path string, n_records bigint")
    )
    file_system.createNewFile(
        folders.resolve(spark, f"{folder}/{_FINISHED}{attempt_id}")[1]
    )
    return files


def _find_finished_attempt(file_names: Iterable[str]) -> str | None:
    return next(
        (
            name.removeprefix(_FINISHED)
            for name in file_names
            if name.startswith(_FINISHED)
        ),
        None,
    )


def _write_partition(
    batches: Iterable[pa.RecordBatch], stem: str, max_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[Record]:
        slices = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for _, record_rows in groupby(
            (row for rows in slices for row in rows.to_pylist()),
            lambda row: row["record_id"],
        ):
            unique_rows = (
                next(duplicates)
                for _, duplicates in groupby(record_rows, lambda row: row["chunk_no"])
            )
            if (first_row := next(unique_rows))["chunk_no"] < 0:
                yield Record(
                    first_row["data"],
                    first_row["stored_bytes"],
                    (row["data"] for row in unique_rows),
                )

    prefix = f"{stem}-{TaskContext.get().partitionId():05d}"
    for path, n_records in write_files(iter_records(), prefix, max_bytes, level):
        yield pa.record_batch({"path": [path], "n_records": [n_records]})


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the payloads of all archives in `folder` as `CHUNK_SCHEMA` rows. An empty payload yields one row.

    Each row has the payload's cumulative length and base32 SHA-1, so the last chunk describes the whole payload.
    A corrupt file yields the chunks read before the error, followed by a row with the error message in `damage`.
    Raises FileNotFoundError if `write_archives` started writing to the folder but never committed.
    """
    file_names = folders.list_names(spark, folder)
    attempt_id = _find_finished_attempt(file_names)
    if _STARTED in file_names and not attempt_id:
        raise FileNotFoundError(f"the archives in {folder} were never finished")
    ship_package(spark)
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    read_fn = partial(
        _read_files,
        chunk_bytes=chunk_bytes,
        row_type=pa.struct(to_arrow_schema(schema)),
    )
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=f"part-{attempt_id}-*" if attempt_id else "*"
    )
    return files.select("_metadata.file_path").mapInArrow(read_fn, schema)


def _read_files(
    files: Iterable[pa.RecordBatch], chunk_bytes: int, row_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    buffer: list[Chunk] = []
    n_bytes = 0
    for path in (path for batch in files for path in batch["file_path"].to_pylist()):
        for chunk in read_file(path, chunk_bytes):
            buffer.append(chunk)
            n_bytes += (
                len(chunk.data)
                + len(chunk.warc_header or "")
                + len(chunk.http_header or "")
            )
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))


def extract_header_field(name: str, header_col: str = "warc_header") -> Column:
    """Extract the value of a header field, or null if it is missing or empty."""
    return nullif(
        regexp_extract(
            col(header_col).cast("string"), rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1
        ),
        lit(""),
    )


def build_record_table(chunks: DataFrame) -> DataFrame:
    """Return one row per record fully read by `read_chunks`, plus one per corrupt file.

    Revisit records store no payload, so their length and digest come from their headers. Any other
    record is `intact` unless its declared SHA-1 differs from the computed one.
    """
    declared_digest = nullif(
        regexp_extract(extract_header_field("WARC-Payload-Digest"), "^sha1:(.*)", 1),
        lit(""),
    )
    is_revisit = extract_header_field("WARC-Type").eqNullSafe("revisit")
    declared_bytes = extract_header_field("Content-Length", "http_header").try_cast(
        "bigint"
    )
    return chunks.filter("is_last").select(
        "path",
        "record_id",
        "warc_header",
        "http_header",
        "damage",
        extract_header_field("WARC-Type").alias("record_type"),
        extract_header_field("WARC-Target-URI").alias("url"),
        col("bytes_so_far").alias("stored_bytes"),
        when(is_revisit, declared_bytes)
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(col("digest_so_far"))
        .alias("payload_digest"),
        (
            isnull("damage")
            & (
                is_revisit
                | declared_digest.isNull()
                | (declared_digest == col("digest_so_far"))
            )
        ).alias("intact"),
    )


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row with `write_archives`, deduplicating payloads.

    Among identical payloads of at least `min_revisit_bytes`, the page with the smallest ID (nulls last) becomes
    the response record and the rest become revisit records. Exact duplicate rows are revisits regardless of size.
    Null HTML is treated as empty, a null or empty URL is written as about:blank, and whitespace in a URL is
    percent-encoded. Other columns are ignored, and empty input produces no archive files.
    """
    payloads = pages.selectExpr(
        "page_id", "url", pushdown_barrier(page_key=_PAGE_KEY, payload=_PAYLOAD)
    )
    chunk_no_expr = (
        f"explode(sequence(0L, (length(payload) - 1) div {chunk_bytes})) AS chunk_no"
    )
    data_expr = (
        f"substring(payload, int(chunk_no * {chunk_bytes} + 1), {chunk_bytes}) AS data"
    )
    exploded = payloads.filter("length(payload) > 0").selectExpr(
        "page_key", "payload", chunk_no_expr
    )
    chunks = exploded.selectExpr(
        f"{_record_id('page_key', '0')} AS record_id", "chunk_no", data_expr
    )
    return write_archives(
        _build_page_records(
            _with_revisit_targets(payloads, min_revisit_bytes), captured_at
        ),
        chunks,
        folder,
    )


def parse_archived_pages(chunks: DataFrame) -> DataFrame:
    """Parse `archive_pages` output into (page_id, payload_bytes, payload_digest, record_type, refers_to, intact)."""
    page_id = extract_header_field("WARC-Page-ID").cast("bigint").alias("page_id")
    refers_to = (
        extract_header_field("WARC-Refers-To-Page-ID").cast("bigint").alias("refers_to")
    )
    return build_record_table(chunks).select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to, "intact"
    )


def _with_revisit_targets(payloads: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one metadata row per page, with `original` set to its revisit target, if any."""
    fingerprint_cols = aliased_columns(
        n_bytes="bigint(length(payload))",
        sha1="sha1(payload)",
        second_hash="xxhash64(payload)",
    )
    fingerprints = payloads.select("page_key", "page_id", "url", *fingerprint_cols)
    # SHA-1 is vulnerable to collision attacks, so payloads must also match on a second hash.
    page_counts = (
        fingerprints.groupBy(fingerprints.columns)
        .count()
        .withColumn("content", expr("concat(sha1, second_hash)"))
    )
    pages = materialize(page_counts)
    original_aggs = aliased_columns(
        original="min(struct(page_id IS NULL, page_id, page_key, url))",
        n_pages="sum(count)",
    )
    originals = materialize(
        pages.groupBy("content").agg(*original_aggs).filter("n_pages > 1")
    )
    joined = lookup_join(pages, originals, "content", "page_key", "left")
    copies = joined.selectExpr("*", "explode(sequence(0, count - 1)) AS copy")
    is_revisit = (
        f"copy > 0 OR original.page_key != page_key AND n_bytes >= {min_revisit_bytes}"
    )
    return copies.withColumn("original", expr(f"if({is_revisit}, original, NULL)"))


def _build_page_records(pages: DataFrame, captured_at: str) -> DataFrame:
    http_fields = {
        "Content-Type": "'text/html; charset=utf-8'",
        "Content-Length": "n_bytes",
    }
    records = pages.withColumn("captured_at", lit(captured_at)).selectExpr(
        "*",
        f"{_record_id('page_key', 'copy')} AS record_id",
        f"binary({_format_header('HTTP/1.1 200 OK', http_fields)}) AS http_header",
        "if(original IS NULL, n_bytes, 0) AS stored_bytes",
    )
    warc_fields = {
        "WARC-Type": "if(original IS NULL, 'response', 'revisit')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "captured_at",
        "WARC-Target-URI": _target_uri("url"),
        "WARC-Page-ID": "page_id",
        "WARC-Profile": f"nvl2(original, '{_REVISIT_PROFILE}', NULL)",
        "WARC-Refers-To": _record_id("original.page_key", "0"),
        "WARC-Refers-To-Target-URI": f"nvl2(original, {_target_uri('original.url')}, NULL)",
        "WARC-Refers-To-Date": "nvl2(original, captured_at, NULL)",
        "WARC-Refers-To-Page-ID": "original.page_id",
        "WARC-Payload-Digest": f"concat('sha1:', {_hex_to_base32('sha1')})",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "length(http_header) + stored_bytes",
    }
    warc_header = f"{_format_header('WARC/1.1', warc_fields)} AS warc_header"
    return records.selectExpr("record_id", warc_header, "http_header", "stored_bytes")


def _format_header(first_line: str, fields: dict[str, str]) -> str:
    """Build a SQL expression for a header, including its terminating blank line. Null fields are omitted."""
    lines = ", ".join(f"concat('{name}: ', {value})" for name, value in fields.items())
    return rf"concat_ws('\r\n', '{first_line}', {lines}, '\r\n')"


def _record_id(page_key: str, copy_index: str) -> str:
    """Build a SQL expression for a deterministic, name-based UUID, so reruns write identical archives."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return f"regexp_replace(md5(concat({page_key}, {copy_index})), '{uuid_pattern}', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _target_uri(url: str) -> str:
    encoded = f"coalesce(nullif({url}, ''), 'about:blank')"
    for char in " \t\n\r":
        encoded = f"replace({encoded}, chr({ord(char)}), '%{ord(char):02X}')"
    return encoded


def _hex_to_base32(sha1: str) -> str:
    """Build a SQL expression converting a 40-digit hex digest to RFC 4648 base32, 40 bits at a time."""
    groups = ", ".join(
        f"lpad(conv(substring({sha1}, {pos}, 10), 16, 32), 8, '0')"
        for pos in range(1, 41, 10)
    )
    return f"translate(concat({groups}), '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"
