import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest
import xxhash

from tasteweave.llm import quality, queries
from tasteweave.llm.tables import read_table
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_native,
    assert_passed_through,
    generate_text,
    read_table_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows_equal, make_df, get_query_plan

NEUTRAL_MODEL = quality.NgramRatioModel([0])


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeated = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def ngram_buckets(text: str, n_buckets: int) -> list[int]:
    def hash_parts(*parts: bytes, seed: int = 42) -> int:
        for part in parts:
            seed = xxhash.xxh64_intdigest(part, seed)
        return seed

    word_hashes = [hash_parts(word.encode()) for word in split_words(text)]
    bigram_hashes = [
        hash_parts(a.to_bytes(8, "little"), b.to_bytes(8, "little"))
        for a, b in pairwise(word_hashes)
    ]
    punctuation_hashes = [
        hash_parts(run.encode())
        for run in re.findall(f"[{re.escape(string.punctuation)}]+", text)
    ]
    return [
        ngram_hash % n_buckets
        for ngram_hash in word_hashes + bigram_hashes + punctuation_hashes
    ]


def test_query_matches_reference_metrics(corpus):
    result = queries.document_quality(*corpus)
    assert_native(result)
    assert "Exchange" not in get_query_plan(result)
    rows = result.collect()
    docs = read_table_rows(corpus[1], "documents", "doc_id", "text")
    assert_rows_equal(
        [row[:7] for row in rows],
        [(doc_id, *reference_metrics(text)) for doc_id, text in docs],
    )
    assert all(row.kept == (not row.base_failed and row.score >= -0.3) for row in rows)


def test_metrics_handle_overlapping_repeats_and_unusual_whitespace(spark):
    rng = random.Random(2)
    separators = [*"     \t\n\n\x0b\x0c\r", "\xa0", "\x85", " \n \n"]
    texts = [
        "".join(
            rng.choice(["a", "a", "a", "😀#"]) + rng.choice(separators)
            for _ in range(n)
        )
        for n in range(120)
    ]
    scored = quality.evaluate_quality(
        with_clashing_columns(make_df(spark, enumerate(texts), DOCS_SCHEMA)),
        NEUTRAL_MODEL,
    ).collect()
    assert_passed_through(scored)
    for row in scored:
        assert tuple(
            row[name] for name in (*quality.QUALITY_METRICS, "base_failed")
        ) == reference_metrics(row.text)


def test_windows_differing_in_interior_words_are_not_repeats(spark):
    texts = [
        "a b c d e f g h x a b c D e f g h",
        "a b c d e f g h x a b c d e F g h",
        "a b c d e f g h " * 2,
    ]
    scored = quality.evaluate_quality(
        make_df(spark, enumerate(texts), DOCS_SCHEMA), NEUTRAL_MODEL
    )
    assert_rows_equal(
        scored.select("doc_id", "n_repeat_words"), [(0, 0), (1, 0), (2, 16)]
    )


def test_score_is_mean_log_ratio_of_target_to_raw_distribution(spark):
    texts = [generate_text(n, 40) + "!!" * (n > 5) for n in range(12)]
    docs = make_df(spark, enumerate(texts), DOCS_SCHEMA)
    model = quality.NgramRatioModel.fit(
        docs, docs.filter("doc_id < 4"), n_buckets=64, smoothing=1
    )
    raw_counts, target_counts = (
        Counter(bucket for text in subset for bucket in ngram_buckets(text, 64))
        for subset in (texts, texts[:4])
    )
    scale = target_counts.total() / raw_counts.total()
    log_ratios = {
        bucket: math.log((target_counts[bucket] + 1) / (n * scale + 1))
        for bucket, n in raw_counts.items()
    }
    for row in quality.evaluate_quality(docs, model).collect():
        buckets = ngram_buckets(row.text, 64)
        assert row.score == pytest.approx(
            sum(map(log_ratios.get, buckets)) / len(buckets), abs=1e-4
        )


@pytest.mark.parametrize("session", ["spark", "cramped"])
@pytest.mark.parametrize("n_texts, n_copies", [(12_000, 3), (1, 100_000)])
def test_duplicate_texts_do_not_change_model(request, session, n_texts, n_copies):
    def fit_model(copies: int) -> quality.NgramRatioModel:
        ids = request.getfixturevalue(session).range(-20, n_texts * copies)
        text_expr = f"if(id < 0, concat('trusted text ', id), concat('mirrored page ', id % {n_texts})) AS text"
        docs = ids.selectExpr("id AS doc_id", text_expr)
        return quality.NgramRatioModel.fit(
            docs, docs.filter("doc_id < 0"), n_buckets=64
        )

    assert fit_model(n_copies) == fit_model(1)


def test_predicts_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = quality.NgramRatioModel.fit(
        docs, quality.filter_trusted_labels(labels.filter("doc_id % 2 = 0"))
    )
    held_out = quality.evaluate_quality(docs, model).join(
        labels.filter("doc_id % 2 = 1 OR quality = 0"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in held_out.filter("NOT base_failed").collect()
    )
    assert confusion_matrix[1, False] == 0 and confusion_matrix[1, True] > 100
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]


def test_filter_without_trusted_text_applies_only_rules_and_leaves_rows_unchanged(
    spark,
):
    docs = make_df(
        spark,
        [(1, generate_text(1, 30), "mine"), (2, "short", "mine")],
        f"{DOCS_SCHEMA}, kept string",
    )
    assert_rows_equal(
        quality.filter_by_quality(
            docs, quality.NgramRatioModel.fit(docs, docs.limit(0))
        ),
        [(1, generate_text(1, 30), "mine")],
    )
