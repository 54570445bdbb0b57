import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tasteweave.llm import queries
from tasteweave.llm.language_id import (
    LanguageModel,
    LanguageSettings,
    iter_ngram_counts,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_passed_through,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import make_df, get_query_plan

LABELLED_SCHEMA = "lang string, text string"
SETTINGS = LanguageSettings(centroids_per_language=3, rounds=2, max_examples=40)
# Synthetic languages. The first uses two scripts, so a single centroid cannot represent it.
SCRIPTS = [("two", "abcdef"), ("two", "абвгде"), ("near", "defghi"), ("far", "αβγδεζ")]


def generate_random_words(alphabet: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(200)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_random_words(alphabet, seed))
        for lang, alphabet in SCRIPTS
        for seed in range(50)
    ]
    rows += [
        (None, "xyz"),
        ("no letters", "123 ?"),
        ("no text", None),
        ("no text", ""),
        *[rows[0]] * 300,
    ]
    return LanguageModel.fit(
        with_clashing_columns(make_df(spark, rows, LABELLED_SCHEMA)), SETTINGS
    )


def test_held_out_accuracy(spark, medium_dir):
    result = queries.document_languages(spark, medium_dir)
    assert "Exchange" not in get_query_plan(result)
    labels = {
        doc_id: lang
        for doc_id, lang in read_table_rows(medium_dir, "documents", "doc_id", "lang")
    }
    held_out = [row for row in result.collect() if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(str(n).encode()) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
    assert np.mean([row.rejected for row in held_out]) < 0.1


@pytest.mark.parametrize("folder", ["odd_corpus", "empty_corpus"])
def test_query_predicts_known_language_for_every_text_with_letters(
    cramped, request, folder
):
    data_dir = request.getfixturevalue(folder)
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = Counter(
        (doc_id, "xx" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in docs
    )
    rows = queries.document_languages(cramped, data_dir).collect()
    assert Counter((row.doc_id, row.lang_pred) for row in rows) == expected
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)


@pytest.mark.parametrize("longest", [1, 3, 5])
def test_ngram_counts_match_brute_force_across_chunks(longest):
    texts = [
        "Ab, AB! é",
        "",
        "1 2",
        "x",
        "ka lo. Mi  RENTU shavel é " * 9000,
        generate_text(2, 30),
    ]
    settings = LanguageSettings(longest_ngram=longest, bucket_bits=24)
    for row_slice, counts in iter_ngram_counts(pa.array(texts), settings):
        for text_idx, text in enumerate(texts[row_slice]):
            words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
            sizes = range(1, longest + 1)
            ngrams = (
                word[i : i + n]
                for word in words
                for n in sizes
                for i in range(len(word) - n + 1)
            )
            assert sorted(counts.value[counts.text_no == text_idx]) == sorted(
                Counter(filter(str.strip, ngrams)).values()
            )


def test_score_is_cosine_similarity_to_nearest_centroid(spark, model):
    texts = [generate_random_words(alphabet, 99) for _, alphabet in SCRIPTS]
    vectors = np.zeros((len(texts), len(model.idf)))
    for row_slice, counts in iter_ngram_counts(pa.array(texts), SETTINGS):
        vectors[row_slice][counts.text_no, counts.bucket] = (
            np.sqrt(counts.value) * model.idf[counts.bucket]
        )
    cosines = vectors @ model.centroids / np.linalg.norm(vectors, axis=1, keepdims=True)

    predictions = sorted(
        model.identify(make_df(spark, enumerate(texts), DOCS_SCHEMA)).collect()
    )
    assert model.languages == ["far", "near", "two"]
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)
    assert [row.nearest_language for row in predictions] == [
        lang for lang, _ in SCRIPTS
    ]
    assert [row.score for row in predictions] == pytest.approx(
        cosines.max(axis=1), abs=1e-5
    )
    assert min(row.score for row in predictions) > 0.85


def test_rejects_outliers_and_non_alphabetic_texts_and_preserves_other_columns(
    spark, model
):
    typical_text = " ".join(
        generate_random_words("defghi", seed) for seed in range(200)
    )
    texts = [
        typical_text,
        typical_text,
        generate_random_words("uvwxyα", 1),
        None,
        "",
        "12 ?! ́",
    ]
    docs = with_clashing_columns(
        make_df(spark, [(None, text) for text in texts], DOCS_SCHEMA)
    ).selectExpr("*", "7 AS score")
    predictions = model.identify(docs).collect()
    assert_passed_through(predictions)
    expected = (
        [("near", "near", False)] * 2
        + [("und", "far", True)]
        + [("und", "und", True)] * 3
    )
    assert [
        (row.language, row.nearest_language, row.rejected) for row in predictions
    ] == expected
    assert [row.score for row in predictions[3:]] == [0, 0, 0]


def test_fit_handles_no_labelled_examples_and_enforces_model_size_limit(spark):
    empty_model = LanguageModel.fit(make_df(spark, [(None, "words")], LABELLED_SCHEMA))
    assert empty_model.identify(make_df(spark, [(1, "words")], DOCS_SCHEMA)).first()[
        2:
    ] == ("und", "und", 0, True)
    with pytest.raises(ValueError, match="max_model_bytes"):
        LanguageModel.fit(
            make_df(spark, SCRIPTS, LABELLED_SCHEMA),
            replace(SETTINGS, max_model_bytes=2_000_000),
        )


def test_load_restores_saved_model_and_ignores_incomplete_save(spark, model, tmp_path):
    texts = [generate_random_words(alphabet, 900) for _, alphabet in SCRIPTS] + [
        generate_random_words("uvwxyz", 1),
        None,
        "42",
    ]
    docs = make_df(spark, enumerate(texts), DOCS_SCHEMA)
    model.save(spark, str(tmp_path))
    LanguageModel.fit(make_df(spark, [], LABELLED_SCHEMA)).save(spark, str(tmp_path))
    assert {
        row.language
        for row in LanguageModel.load(spark, str(tmp_path)).identify(docs).collect()
    } == {"und"}

    max(tmp_path.glob("*/_SUCCESS")).unlink()
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert loaded.settings == SETTINGS and np.array_equal(
        loaded.centroids, model.centroids
    )
    assert loaded.identify(docs).collect() == model.identify(docs).collect()
