import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import udf

from tasteweave.llm import queries
from tasteweave.llm.decontamination import (
    DecontaminationSettings,
    drop_contaminated,
    find_leaks,
)
from tasteweave.llm.hamming import find_candidate_pairs, find_near_pairs
from tasteweave.llm.leak_screen import BloomFilter, LeakPrefilter
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_passed_through,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df

ITEMS_SCHEMA = "item_id bigint, text string"
FIVE_WORD_SEARCH = DecontaminationSettings(
    shingle_words=5, min_similarity=0.8, radius=19
)


def reference_shingles(text: str | None, n_words: int) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(*(words[offset:] for offset in range(n_words))))


def shingle_weights(shingles: list[tuple[str, ...]]) -> Counter:
    return Counter(
        {
            shingle: n * sum(map(len, shingle))
            for shingle, n in Counter(shingles).items()
        }
    )


def brute_force_leaks(docs, items, search=DecontaminationSettings()) -> list[tuple]:
    """Return (doc_id, item_id, similarity) for each pair whose best window meets the similarity threshold.

    Only documents containing more than half of the item's shingle weight are considered.
    """
    candidates, items = [], [
        (item_id, reference_shingles(item, search.shingle_words))
        for item_id, item in set(items)
    ]
    items = [
        (item_id, len(shingles), shingle_weights(shingles))
        for item_id, shingles in items
    ]
    for doc_id, text in docs:
        shingles = reference_shingles(text, search.shingle_words)
        doc_weights = shingle_weights(shingles)
        for item_id, size, item_weights in items:
            if 2 * (item_weights & doc_weights).total() > item_weights.total():
                windows = (
                    shingle_weights(shingles[i : i + size])
                    for i in range(max(len(shingles) - size, 0) + 1)
                )
                candidates.append(
                    (
                        doc_id,
                        item_id,
                        max(
                            (window & item_weights).total()
                            / (window | item_weights).total()
                            for window in windows
                        ),
                    )
                )
    return [leak for leak in candidates if leak[2] >= search.min_similarity]


def run_leak_search(spark, texts, items, search=DecontaminationSettings()):
    return find_leaks(
        make_df(spark, enumerate(texts), DOCS_SCHEMA),
        make_df(spark, enumerate(items), ITEMS_SCHEMA),
        search,
    )


def select_similarities(leaks):
    return leaks.filter("whole_item").select("doc_id", "item_id", "similarity")


def test_query_matches_brute_force(corpus):
    docs, items = (
        [row[:2] for row in read_table_rows(corpus[1], name)]
        for name in ("documents", "benchmark")
    )
    assert_rows_equal(
        select_similarities(queries.benchmark_leaks(*corpus)),
        brute_force_leaks(docs, items),
    )


def test_edited_and_truncated_items_match_brute_force(spark):
    rng = random.Random(6)
    items = [
        generate_text(100 + n, n_words) for n, n_words in enumerate([5, 20, 60, 60, 90])
    ]
    texts = []
    for n in range(80):
        words = rng.choice(items).split()
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choice([[], ["changed"]])
        prefix = generate_text(n, rng.randrange(30))
        suffix = generate_text(n + 500, rng.randrange(30))
        texts.append(f"{prefix} {' | '.join(words).upper()}\n{suffix}")
    items += [generate_text(20, 50), generate_text(21, 70)]
    texts += [
        " ".join(item.split()[start:-n_trimmed])
        for item in items[-2:]
        for start in (0, 2)
        for n_trimmed in (1, 4, 25)
    ]
    expected = brute_force_leaks(enumerate(texts), enumerate(items), FIVE_WORD_SEARCH)
    assert (
        sum(similarity < 1 for *_, similarity in expected) > 18
        and sum(n >= 80 for n, *_ in expected) == 8
    )
    assert_rows_equal(
        select_similarities(run_leak_search(spark, texts, items, FIVE_WORD_SEARCH)),
        expected,
    )


def test_finds_items_with_one_changed_word(spark):
    rng = random.Random(1)
    items = [generate_text(n, 15 + n % 45) for n in range(200)]
    texts = []
    for n, words in enumerate(map(str.split, items)):
        words[rng.randrange(len(words))] = "other"
        texts.append(
            " ".join([generate_text(1000 + n, 10), *words, generate_text(2000 + n, 10)])
        )
    actual = {row[:2] for row in run_leak_search(spark, texts, items).collect()}
    expected = {
        leak[:2] for leak in brute_force_leaks(enumerate(texts), enumerate(items))
    }
    assert actual <= expected <= {(n, n) for n in range(200)}
    assert len(actual) >= max(0.95 * len(expected), 185)


@pytest.mark.parametrize("radius", [0, 3, 4, 15, 19])
def test_hamming_blocking_finds_exactly_the_pairs_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    probes = (
        fingerprints ^ np.packbits(rng.random((300, 64)) < radius / 64).view(np.uint64)
    )[:250]
    for left, right in ((probes, fingerprints), (fingerprints, probes)):
        distances = np.bitwise_count(left[:, None] ^ right)
        expected = [
            (i, j, distances[i, j]) for i, j in np.argwhere(distances <= radius)
        ]
        assert expected and sorted(find_near_pairs(left, right, radius)) == expected


def test_hamming_blocking_prunes_most_pairs():
    left, right = np.random.default_rng(0).integers(0, 2**64, (2, 1000), np.uint64)
    assert (
        sum(
            len(block)
            for *_, block in find_candidate_pairs(
                left, right, DecontaminationSettings().radius
            )
        )
        < 0.05 * 1000**2
    )


@pytest.mark.parametrize("search", [DecontaminationSettings(), FIVE_WORD_SEARCH])
def test_spans_handle_line_matches_document_boundaries_and_short_items(spark, search):
    long_line = generate_text(1, 12).rstrip(".,")
    short_line = generate_text(2, 8).rstrip(".,")
    short_items = ["zebra", "red okapi", "big blue\ngnu", "one small green tapir"]
    halves = long_line.split()[:6], long_line.split()[6:]
    texts = [f"😀 {long_line} {short_line}.", f"a {long_line} b", *short_items]
    texts += [f"so, {item.upper()}! {generate_text(3, 30)}" for item in short_items]
    texts += [
        short_line,
        *map(" ".join, halves),
        *[f"{item}s" for item in short_items],
        "big blue",
        "?!",
        "",
        None,
    ]
    expected = [
        (0, 0, 2, len(texts[0]) - 1, 0, 1.0, True, True),
        (1, 0, 2, len(long_line) + 2, 0, 1.0, False, True),
    ]
    for n, item in enumerate(short_items, 1):
        expected += [
            (1 + n, n, 0, len(item), 0, 1.0, True, True),
            (5 + n, n, 4, 4 + len(item), 0, 1.0, True, False),
        ]
    assert_rows_equal(
        run_leak_search(
            spark,
            texts,
            [f"{long_line}\n{short_line}", *short_items, "?!", "", None],
            search,
        ),
        expected,
    )


def test_common_word_item_drops_only_documents_it_mostly_covers(spark):
    docs = make_df(
        spark,
        [
            (1, f"{generate_text(1, 50)} in {generate_text(2, 50)}"),
            (2, "In."),
            (3, "inside"),
        ],
        DOCS_SCHEMA,
    )
    assert_rows_equal(
        drop_contaminated(docs, make_df(spark, [(1, "in")], ITEMS_SCHEMA)).select(
            "doc_id"
        ),
        [(1,), (3,)],
    )


def test_finds_item_across_chunk_boundary_in_text_of_benchmark_shingles(spark):
    filler = generate_text(3, 40)
    item = generate_text(4, 30).rstrip(".,")
    prefixes = [
        (f"{filler} " * 1200)[: 2**18 + shift] for shift in (-400, -len(item), -60, -1)
    ]
    leaks = run_leak_search(
        spark,
        [f"{text} {item} {filler * 9}" for text in prefixes],
        [f"{filler} {generate_text(5, 40)}", item],
    )
    expected = [
        (n, 1, len(text) + 1, len(text) + 1 + len(item))
        for n, text in enumerate(prefixes)
    ]
    assert_rows_equal(
        leaks.filter("similarity = 1").select("doc_id", "item_id", "start", "end"),
        expected,
    )


def test_prefilter_uses_bounded_memory_on_very_long_text():
    prefilter = LeakPrefilter(BloomFilter(np.zeros(1, np.uint64)), {2: [50]}, 0.75)
    text = f"{generate_text(1, 3000)} " * 1100
    assert len(text) > 20_000_000 and not list(prefilter.suspects(["warm up"]))
    tracemalloc.start()
    assert not list(prefilter.suspects([text]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 30_000_000


def test_tiling_with_saturated_bloom_filter_preserves_results_and_reads_corpus_once(
    cramped,
):
    items = [(n, generate_text(n, 20)) for n in range(5)] + [
        (None, generate_text(5, 20))
    ]
    contaminated = [
        (None if n == 2 else n, f"so {text} it goes")
        for n, (_, text) in enumerate(items)
    ]
    clean = [
        (None, generate_text(9, 50)),
        (1, generate_text(8, 50)),
        (1, generate_text(8, 50)),
        *[(7, None)] * 30,
    ]
    n_read = cramped.sparkContext.accumulator(0)
    count_reads = udf(lambda text: n_read.add(1) or text).asNondeterministic()
    docs = with_clashing_columns(make_df(cramped, contaminated + clean, DOCS_SCHEMA))
    benchmark = make_df(cramped, items, ITEMS_SCHEMA)
    search = DecontaminationSettings(filter_bytes=8, tile_bytes=2000)
    leaks = find_leaks(
        docs.withColumn("text", count_reads("text")), benchmark, search
    ).select("doc_id", "item_id")
    assert_rows_equal(
        leaks,
        [(doc_id, item_id) for (doc_id, _), (item_id, _) in zip(contaminated, items)],
    )
    assert n_read.value == len(contaminated + clean)
    decontaminated = drop_contaminated(docs, benchmark, search).collect()
    assert_passed_through(decontaminated)
    assert_rows_equal([row[:2] for row in decontaminated], clean)


@pytest.mark.parametrize("item_id", [7, None])
def test_reports_one_leak_per_item_id_and_document_row(spark, item_id):
    texts = [generate_text(n, 20) for n in range(4)]
    rows = [(1, " ".join(texts))] * 2 + [
        (None, f"so {' '.join(texts[::-1])}"),
        (None, f"and {texts[1]}"),
    ]
    benchmark = make_df(spark, [(item_id, text) for text in texts], ITEMS_SCHEMA)
    leaks = find_leaks(
        make_df(spark, rows, DOCS_SCHEMA),
        benchmark,
        DecontaminationSettings(tile_bytes=1500),
    )
    expected = [
        (1, item_id, 0),
        (1, item_id, 0),
        (None, item_id, 3),
        (None, item_id, 4),
    ]
    assert_rows_equal(leaks.select("doc_id", "item_id", "start"), expected)
