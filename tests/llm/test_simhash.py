import random
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tasteweave.llm import queries
from tasteweave.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    ascii_lower,
    assert_passed_through,
    generate_text,
    read_table_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows_equal, make_df


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def groups(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def near_pairs(fingerprints: Iterable[int], max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_query_matches_brute_force(corpus):
    docs = [
        (doc_id, fingerprint(text))
        for doc_id, text in read_table_rows(corpus[1], "documents", "doc_id", "text")
    ]
    fingerprints = [fp for _, fp in docs]
    components = groups(fingerprints, near_pairs(fingerprints, 2))
    docs_with_id = [(doc_id, fp) for doc_id, fp in docs if doc_id is not None]
    min_doc_ids = {
        fp: min(
            (doc_id for doc_id, other_fp in docs_with_id if other_fp in components[fp]),
            default=None,
        )
        for fp in fingerprints
    }
    expected = [(doc_id, f"{fp:016x}", min_doc_ids[fp]) for doc_id, fp in docs]
    assert_rows_equal(queries.near_duplicate_groups(*corpus), expected)


def test_fingerprints_match_reference_for_short_and_edge_case_texts(spark):
    texts = [
        None,
        "",
        " ",
        "One",
        "one TWO",
        "a\tb\x0bc",
        "a b c d",
        "É é\xa0K ẞ İ x",
        "a b a b a b a",
    ]
    actual = compute_fingerprints(make_df(spark, enumerate(texts), DOCS_SCHEMA)).select(
        "doc_id", "fingerprint"
    )
    assert_rows_equal(actual, enumerate(signed(fingerprint(text)) for text in texts))


@pytest.mark.parametrize(
    "max_distance, max_bucket",
    [(0, 32), (1, 2), (2, 1), (2, 6), (2, 1000), (3, 6), (4, 1000)],
)
def test_connected_components_match_brute_force_for_any_bucket_size(
    spark, max_distance, max_bucket
):
    rng = random.Random(7)
    fingerprints = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(20)]]
    for _ in range(250):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
    fingerprints = list(map(signed, fingerprints))
    fingerprints_df = make_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, max_distance, max_bucket
    ).collect()
    assert groups(fingerprints, edges) == groups(
        fingerprints, near_pairs(fingerprints, max_distance)
    )


def test_finds_edges_regardless_of_differing_bit_positions(spark):
    rng = random.Random(11)
    masks = [
        sum(1 << bit for bit in bits)
        for n in (1, 2)
        for bits in combinations(range(64), n)
    ]
    bases = [rng.getrandbits(64) for _ in masks]
    pairs = [
        tuple(sorted(map(signed, (base, base ^ mask))))
        for base, mask in zip(bases, masks)
    ]
    fingerprints_df = make_df(
        spark, [(fp,) for pair in pairs for fp in pair], "fingerprint bigint"
    )
    assert_rows_equal(find_near_duplicate_edges(fingerprints_df), pairs)


def test_keeps_exactly_one_row_per_near_duplicate_group(spark):
    long_text = generate_text(1, 4000)
    other_text = generate_text(2, 50)
    expected = [
        (2, long_text + " more", "a"),
        (None, other_text, "a"),
        (2, generate_text(3, 50), "a"),
        (8, None, "a"),
    ]
    duplicates = [
        (5, long_text, "a"),
        (None, long_text.replace("k", "K"), "a"),
        (2, long_text + " more", "b"),
        *expected[:2],
        (9, " ", "a"),
    ]
    docs = with_clashing_columns(
        make_df(spark, duplicates + expected, f"{DOCS_SCHEMA}, fingerprint string")
    )
    rows = drop_near_duplicates(docs).collect()
    assert_passed_through(rows)
    assert_rows_equal([row[:3] for row in rows], expected)
