from collections import Counter

import corpus_pipeline
from tasteweave.llm.tables import read_table
from tasteweave.sources.scratch import materialize
from tests.llm.support import (
    assert_passed_through,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark, odd_corpus):
    docs = with_clashing_columns(read_table(spark, odd_corpus, "documents"))
    expected_dtypes = docs.dtypes
    input_ids = Counter(row.doc_id for row in docs.collect())
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, odd_corpus))
        rows = docs.collect()
        assert docs.dtypes == expected_dtypes
        assert_passed_through(rows)
        output_ids = Counter(row.doc_id for row in rows)
        dropped_by_stage[name], input_ids = input_ids - output_ids, output_ids

    assert dropped_by_stage == {
        "quality_rules": Counter([40, 41, 42, 43, 44, 48, None]),
        "line_dedup": Counter(),
        "simhash_near_dedup": Counter([0, 0, *range(50, 88)]),
        "benchmark_decontamination": Counter([46]),
    }
    assert [row.doc_id for row in rows if generate_text(1000, 12) in row.text] == [39]
    assert all(
        row.n_chars == len(row.text) for row in rows if row.doc_id in range(4, 90)
    )
    packed_chunks = corpus_pipeline.STAGES[-1][1](spark, docs, odd_corpus)
    assert (
        Counter(row.doc_id for row in packed_chunks.filter("start = 0").collect())
        == input_ids
    )


def test_run_packs_most_documents_in_typical_corpus(spark, small_dir):
    n_packed_docs = (
        corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().count()
    )
    assert 0.7 < n_packed_docs / len(read_table_rows(small_dir, "documents")) < 0.95


def test_run_on_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
