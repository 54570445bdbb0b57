import os

import pyarrow.parquet as pq
import pytest

from tasteweave.llm import queries, queries_sql
from tasteweave.llm.line_dedup import LineIndex, dedup_lines, hash_lines
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_native,
    assert_passed_through,
    query_duckdb_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df

SHARED_LINE = "Évery page of this site ends in one line"


def test_query_matches_sql(corpus):
    result = queries.deduplicated_lines(*corpus)
    assert_native(result)
    assert_rows_equal(
        result, query_duckdb_rows(corpus[1], queries_sql.DEDUPLICATED_LINES)
    )


@pytest.mark.parametrize("n_batches", [1, 3])
def test_dedup_keys_ignore_only_surrounding_whitespace_and_ascii_case(spark, n_batches):
    short_line = SHARED_LINE[:-1]
    lowercase_line = SHARED_LINE.lower()
    docs = [
        (-(2**63), f"a\n \t{SHARED_LINE.upper()}\x0b\x0c\r\n{short_line}"),
        (2, f"{SHARED_LINE}\n{SHARED_LINE}\n{short_line}\n"),
        (3, lowercase_line),
        (2**63 - 1, f"{SHARED_LINE}\n{short_line}\n{SHARED_LINE}"),
    ]
    deduplicated = dedup_lines(
        with_clashing_columns(make_df(spark, docs, DOCS_SCHEMA)),
        min_docs=3,
        n_batches=n_batches,
    ).collect()
    assert_passed_through(deduplicated)
    assert_rows_equal(
        [(row.text, row.n_lines, row.n_dropped) for row in deduplicated],
        [
            (f"a\n{short_line}", 3, 1),
            (f"{short_line}\n", 4, 2),
            (lowercase_line, 1, 0),
            (docs[3][1], 3, 0),
        ],
    )


def test_document_frequency_counts_distinct_non_null_ids(spark):
    docs = make_df(spark, [(1, SHARED_LINE)] * 3 + [(None, SHARED_LINE)], DOCS_SCHEMA)
    assert {
        row.n_dropped for row in dedup_lines(docs, min_docs=2, n_batches=1).collect()
    } == {0}
    assert_rows_equal(
        dedup_lines(docs, min_docs=1, n_batches=2).select("doc_id", "text"),
        [(1, SHARED_LINE)] * 3 + [(None, "")],
    )


def test_index_appends_batches_compacts_and_resumes(spark, tmp_path):
    def add_batch(batch: int) -> tuple[LineIndex, int]:
        docs = make_df(
            spark,
            [(100 - batch, f"{SHARED_LINE}\n{SHARED_LINE} number {batch}")],
            DOCS_SCHEMA,
        )
        index = LineIndex(
            spark, str(tmp_path / "line index"), min_docs=2, runs_per_level=2
        )
        index.add(hash_lines(docs), batch)
        return index, index.clean(docs, hash_lines(docs)).first().n_dropped

    steps = [add_batch(batch) for batch in (0, 0, 1, 2, 3)]
    assert [[run.level for run in index.runs] for index, _ in steps] == [
        [0],
        [0],
        [1],
        [1, 0],
        [2],
    ]
    assert [n_dropped for _, n_dropped in steps] == [0, 0, 1, 1, 1]

    os.mkdir(tmp_path / "line index/batches-4-4-level-0-buckets-4-0badf00d")
    index, _ = add_batch(4)
    oldest_run, newest_run = (
        pq.ParquetDataset(run.path.removeprefix("file:")) for run in index.runs
    )
    assert newest_run.read().num_rows == 1, "the settled line is anti-joined away"
    assert oldest_run.read().num_rows == 5
    for hashes in (
        pq.read_table(path)["line_hash"].to_pylist() for path in oldest_run.files
    ):
        assert hashes == sorted(hashes)
    assert [row.keeper for row in index.frequent().collect()] == [100]
