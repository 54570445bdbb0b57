import base64
import gzip
import hashlib
import tracemalloc

import pytest

from tasteweave.llm import queries, queries_sql, warc
from tasteweave.llm.tables import SCHEMAS
from tasteweave.llm.warc_format import Record, read_file, write_files
from tests.llm.support import generate_text, query_duckdb_rows, with_clashing_columns
from tests.support import assert_rows_equal, make_df

PAGES_SCHEMA = SCHEMAS["pages"]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_resource_record(
    name: str, payload: bytes, declared: bytes | None = None
) -> bytes:
    fields = f"WARC-Record-ID: <urn:{name}>\r\nwarc-payload-digest: sha1:{digest(declared or payload)}"
    header = f"WARC/1.0\r\nWARC-Type: resource\r\n{fields}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


def test_query_matches_sql(corpus):
    assert_rows_equal(
        queries.archived_pages(*corpus),
        query_duckdb_rows(corpus[1], queries_sql.ARCHIVED_PAGES),
    )


def test_chunks_have_running_digests_and_can_be_rearchived(spark, tmp_path):
    payload = generate_text(1, 3000).encode()
    html = payload.decode()
    pages = make_df(
        spark,
        [(2, "http://b/", html), (1, "http://a/ x", html), (3, None, "")],
        PAGES_SCHEMA,
    )
    first_dir = tmp_path / "first 100%"
    second_dir = tmp_path / "second"
    warc.archive_pages(with_clashing_columns(pages), str(first_dir), chunk_bytes=777)
    chunks = warc.read_chunks(spark, str(first_dir), chunk_bytes=1000)
    data_chunks = chunks.filter("length(data) > 0").orderBy("chunk_no").collect()
    assert [row.data for row in data_chunks] == [
        payload[i : i + 1000] for i in range(0, len(payload), 1000)
    ]
    assert all(
        row.digest_so_far == digest(payload[: row.bytes_so_far]) for row in data_chunks
    )

    records = warc.build_record_table(chunks)
    expected = [
        ("response", "http://a/%20x", len(payload)),
        ("revisit", "http://b/", 0),
    ]
    expected += [("response", "about:blank", 0)]
    assert_rows_equal(records.select("record_type", "url", "stored_bytes"), expected)
    revisit = records.filter("record_type = 'revisit'")
    assert (
        revisit.select(warc.extract_header_field("WARC-Refers-To")).first()[0]
        == data_chunks[0].record_id
    )

    files = warc.write_archives(records, chunks, str(second_dir), max_bytes=1)
    assert [row.n_records for row in files.collect()] == [1, 1, 1]
    original = b"".join(
        gzip.decompress(path.read_bytes()) for path in first_dir.glob("*.warc.gz")
    )
    members = [
        gzip.decompress(path.read_bytes()) for path in second_dir.glob("*.warc.gz")
    ]
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member in original for member in members
    )
    assert sum(map(len, members)) == len(original)
    with pytest.raises(FileExistsError):
        warc.archive_pages(pages, str(first_dir))


def test_incomplete_write_is_unreadable_and_can_be_retried(spark, tmp_path):
    pages = make_df(
        spark, [(1, "http://a/", "one"), (2, "http://b/", "two")], PAGES_SCHEMA
    )
    warc.archive_pages(pages.limit(1), str(tmp_path))
    next(tmp_path.glob("_FINISHED-*")).unlink()
    with pytest.raises(FileNotFoundError, match="never finished"):
        warc.read_chunks(spark, str(tmp_path))
    warc.archive_pages(pages, str(tmp_path))
    assert_rows_equal(
        warc.parse_archived_pages(warc.read_chunks(spark, str(tmp_path))).select(
            "page_id"
        ),
        [(1,), (2,)],
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = make_df(
        spark,
        [
            (n, "http://a/", html)
            for n, html in enumerate(["abc", "abc", "abcd", "abcd"])
        ],
        PAGES_SCHEMA,
    )
    warc.archive_pages(pages, str(tmp_path), min_revisit_bytes=4)
    parsed_pages = warc.parse_archived_pages(warc.read_chunks(spark, str(tmp_path)))
    assert_rows_equal(
        parsed_pages.select("page_id", "refers_to"),
        [(0, None), (1, None), (2, None), (3, 2)],
    )


def test_external_archives_are_read_up_to_point_of_corruption(spark, tmp_path):
    # The digest mismatch, truncation and trailing garbage are intentional.
    (tmp_path / "plain.warc").write_bytes(
        make_resource_record("a", b"\r\n\r\nWARC/1.0\r\n")
        + make_resource_record("b", b"x", declared=b"y")
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(make_resource_record("c", b"x"))
        + gzip.compress(make_resource_record("d", b"x"))[:30]
    )
    (tmp_path / "garbage.warc").write_bytes(
        make_resource_record("e", b"") + b"\xff\xfe"
    )
    records = warc.build_record_table(warc.read_chunks(spark, str(tmp_path)))
    complete_records = [
        ("<urn:a>", 14, True),
        ("<urn:b>", 1, False),
        ("<urn:c>", 1, True),
        ("<urn:e>", 0, True),
    ]
    assert_rows_equal(
        records.select("record_id", "payload_bytes", "intact"),
        complete_records + [(None, 0, False)] * 2,
    )


def test_oversized_record_is_streamed_with_bounded_memory(tmp_path):
    block, n_blocks = bytes(1 << 16), 1024
    header = f"WARC/1.1\r\nContent-Length: {len(block) * n_blocks}\r\n\r\n".encode()
    tracemalloc.start()
    ((path, _),) = write_files(
        [Record(header, len(block) * n_blocks, [block] * n_blocks)],
        f"{tmp_path}/big",
        1 << 30,
        1,
    )
    n_bytes = sum(len(chunk.data) for chunk in read_file(path, len(block)))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_bytes == len(block) * n_blocks and peak_bytes < n_bytes / 16


def test_failed_write_leaves_no_archive_and_retries_are_idempotent(tmp_path):
    with pytest.raises(ValueError):
        list(write_files([Record(b"", 2, [b"x"])], f"{tmp_path}/part", 100, 1))
    assert not list(tmp_path.glob("part*"))
    for _ in range(2):
        list(write_files([Record(b"", 1, [b"x"])], f"{tmp_path}/part", 100, 1))
    assert len(list(tmp_path.glob("part*"))) == 1
