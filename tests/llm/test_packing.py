import random
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tasteweave.llm import queries
from tasteweave.llm.packing import (
    PACKET_COST,
    DeficitRoundRobin,
    SchedulerNode,
    assemble_sequences,
    pack_documents,
)
from tasteweave.llm.tokens import Vocabulary
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def token_ids(vocabulary: Vocabulary, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def reference_token_order(schedule: DeficitRoundRobin) -> list[tuple[int, int]]:
    """Return the (queue, token) at each stream position, using the standard deficit round robin loop."""
    deficits = [0] * len(schedule.totals)
    sent = [0] * len(schedule.totals)
    stream = []
    while len(stream) < sum(schedule.totals):
        for queue, total in enumerate(schedule.totals):
            deficits[queue] += schedule.quanta[queue]
            while deficits[queue] >= PACKET_COST and sent[queue] < total:
                packet = range(
                    sent[queue], min(sent[queue] + schedule.packet_tokens, total)
                )
                stream += [(queue, token) for token in packet]
                deficits[queue], sent[queue] = (
                    deficits[queue] - PACKET_COST,
                    packet.stop,
                )
    return stream


@pytest.mark.parametrize("seed", range(25))
def test_closed_form_schedule_matches_reference_loop(seed):
    rng = random.Random(seed)
    queues = [
        [rng.randint(1, 60) for _ in range(rng.randint(1, 6))]
        for _ in range(rng.randint(1, 5))
    ] + [[]]
    weights = [rng.choice([1, 2, 7, 40]) for _ in queues]
    schedule = DeficitRoundRobin.of(
        list(map(sum, queues)), weights, rng.choice([8, 50]), rng.choice([1, 3, 16])
    )
    docs = [
        (queue, sum(sizes[:i]), size)
        for queue, sizes in enumerate(queues)
        for i, size in enumerate(sizes)
    ]
    rng.shuffle(docs)
    placements = [
        (position + offset, (docs[doc_idx][0], docs[doc_idx][1] + start + offset))
        for doc_idx, start, length, position in zip(
            *schedule.serve(*map(np.array, zip(*docs)))
        )
        for offset in range(length)
    ]
    assert sorted(placements) == list(enumerate(reference_token_order(schedule)))


@pytest.mark.parametrize("totals", [(1, 1), (3, 70), (64, 64), (201, 47), (90, 0)])
@pytest.mark.parametrize("packet", [1, 4, 16])
def test_scheduler_node_serves_side_with_larger_deficit(totals, packet):
    shares = np.array(totals) // packet
    deficits = np.zeros(2, int)
    stream = []
    for _ in range(shares.sum()):
        deficits += shares
        stream += [deficits.argmax()] * packet
        deficits[stream[-1]] -= shares.sum()
    stream = np.array(stream + [0] * (totals[0] % packet) + [1] * (totals[1] % packet))
    for side in (0, 1):
        node = SchedulerNode(*np.array([[side], *zip(totals)]))
        assert (
            node.turn(np.arange(totals[side]), packet).tolist()
            == np.flatnonzero(stream == side).tolist()
        )
        assert (
            node.sent(np.arange(len(stream)) + 1, packet).tolist()
            == np.cumsum(stream == side).tolist()
        )


def test_scheduler_node_is_exact_for_trillions_of_tokens():
    node = SchedulerNode(*np.array([[1], [7 * 10**13 + 5], [3 * 10**13 + 9]]))
    tokens = 29 * 10**12 + np.arange(100)
    assert (node.sent(node.turn(tokens, 16) + 1, 16) == tokens + 1).all()


@pytest.mark.parametrize("n_sources", [64, 65, 1000])
def test_sources_are_contiguous_within_a_sequence_for_any_source_count(
    spark, vocabulary, n_sources
):
    docs = [(n, generate_text(n, 30), f"site{n % n_sources}") for n in range(1000)]
    pieces = (
        pack_documents(
            make_df(spark, docs, DOCS_WITH_SOURCE_SCHEMA), vocabulary, window=2040
        )
        .orderBy("sequence_id", "offset")
        .collect()
    )
    run_keys = [
        key
        for key, _ in groupby(pieces, lambda piece: (piece.sequence_id, piece.source))
    ]
    assert len(run_keys) == len(set(run_keys))
    starts = np.cumsum([0, *(piece.length for piece in pieces)])
    assert [2040 * piece.sequence_id + piece.offset for piece in pieces] == starts[
        :-1
    ].tolist()
    assert starts[-1] == sum(
        map(len, token_ids(vocabulary, [text for _, text, _ in docs]))
    )


def test_query_packs_every_token_once_into_full_sequences(corpus, vocabulary):
    docs = read_table_rows(corpus[1], "documents", "doc_id", "text")
    ids_by_doc, remaining = {}, defaultdict(int)
    for (doc_id, _), ids in zip(
        docs, token_ids(vocabulary, [text for _, text in docs])
    ):
        ids_by_doc[doc_id, len(ids)] = np.array(ids, "<u4")
        remaining[doc_id, len(ids)] += np.ones(len(ids), int)

    position = 0
    for piece in sorted(
        queries.packed_pieces(*corpus).collect(),
        key=lambda piece: (piece.sequence_id, piece.offset),
    ):
        doc_key = (piece.doc_id, piece.doc_tokens)
        span = slice(piece.start, piece.start + piece.length)
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 2048
        ) and 0 < piece.length <= 2048 - piece.offset
        assert piece.ids_crc32 == zlib.crc32(ids_by_doc[doc_key][span])
        remaining[doc_key][span] -= 1
        position += piece.length
    assert not any(counts.any() for counts in remaining.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(5)
    vocabulary = Vocabulary.load(name)
    fragments = [
        *" \t\n\r\x0b\x0c\xa0\x1c\x85 ́\0\1'İe😀",
        "'s",
        "ΟΔΟΣ",
        "12",
        "?!",
        "<|endoftext|>",
    ]
    fragments += [" Word", " ÉTÉ", " \u0958", ". ", ", ", ".", "<|ENDOFTEXT|>"]
    texts = [
        None,
        "",
        "x" * 3000,
        *["".join(rng.choices(fragments, k=25)) for _ in range(300)],
    ]
    encoded = make_df(spark, enumerate(texts), DOCS_SCHEMA).select(
        "doc_id", vocabulary.encode(spark, col("text"))
    )
    actual = [
        np.frombuffer(ids, vocabulary.id_type).tolist()
        for _, ids in sorted(encoded.collect())
    ]
    assert actual == token_ids(vocabulary, texts)


def test_windows_match_target_weights_until_a_source_is_exhausted(
    spark, cramped, vocabulary
):
    docs = [
        (n, generate_text(n, 50), ["web", "books", "code", None][n % 4])
        for n in range(120)
    ]
    options = {
        "window": 100,
        "weights": {"web": 0.605, "books": 0.3, None: 0.095},
        "packet_tokens": 1,
    }
    pieces = pack_documents(
        make_df(spark, docs, DOCS_WITH_SOURCE_SCHEMA), vocabulary, **options
    ).collect()
    token_counts = defaultdict(Counter)
    for piece in pieces:
        token_counts[piece.sequence_id][
            piece.source if piece.source != "code" else None
        ] += piece.length
    n_mixed = (
        sum(source_counts["web"] > 0 for source_counts in token_counts.values()) - 2
    )
    for source, weight in options["weights"].items():
        counts = np.array(
            [token_counts[sequence_id][source] for sequence_id in range(n_mixed)]
        )
        assert n_mixed > 30 and np.abs(np.cumsum(counts - 100 * weight)).max() <= 2

    repartitioned = with_clashing_columns(
        make_df(cramped, docs[::-1], DOCS_WITH_SOURCE_SCHEMA)
    ).repartition(5)
    assert_rows_equal(pack_documents(repartitioned, vocabulary, **options), pieces)


def test_small_and_unweighted_sources_share_a_queue_without_losing_tokens(
    spark, vocabulary
):
    docs = [(n, generate_text(n, 10 + n), f"site{n}") for n in range(20)]
    n_tokens = sum(map(len, token_ids(vocabulary, [text for _, text, _ in docs])))
    for options in ({}, {"weights": {"site3": 1, "site4": 0, "absent": 5}}):
        pieces = pack_documents(
            make_df(spark, docs, DOCS_WITH_SOURCE_SCHEMA), vocabulary, **options
        )
        assert sum(piece.length for piece in pieces.collect()) == n_tokens


def test_windows_preserve_source_proportions_with_many_sources(
    spark, cramped, vocabulary
):
    docs = [
        (
            n,
            generate_text(n, 150),
            "web" if n >= 200 else f"site{n % 100}" if n else None,
        )
        for n in range(300)
    ]
    options = {"window": 1024, "packet_tokens": 4}
    pieces = pack_documents(
        make_df(spark, docs, DOCS_WITH_SOURCE_SCHEMA), vocabulary, **options
    ).collect()
    token_counts, ids_by_doc, position = defaultdict(Counter), defaultdict(list), 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 1024
        ) and piece.start == len(ids_by_doc[piece.doc_id])
        token_counts[piece.source][piece.sequence_id] += piece.length
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        position += piece.length
    assert [ids_by_doc[n] for n in range(300)] == token_ids(
        vocabulary, [text for _, text, _ in docs]
    )
    full_sequence_ids = range(position // 1024)
    max_error = max(
        abs(counts[sequence_id] - 1024 * counts.total() / position)
        for counts in token_counts.values()
        for sequence_id in full_sequence_ids
    )
    assert max_error <= 6 * options["packet_tokens"]
    assert_rows_equal(
        pack_documents(
            make_df(cramped, docs[::-1], DOCS_WITH_SOURCE_SCHEMA).repartition(5),
            vocabulary,
            **options,
        ),
        pieces,
    )


@pytest.mark.parametrize("n_words, n_pads", [(10, 5), (11, 0), (15, 0)])
def test_sequences_are_padded_unless_length_is_a_power_of_two(
    spark, vocabulary, n_words, n_pads
):
    text = " ".join("abcdefghijklmnop"[:n_words])
    sequences = assemble_sequences(
        pack_documents(
            make_df(spark, [(1, text, "web")], DOCS_WITH_SOURCE_SCHEMA),
            vocabulary,
            window=8,
        ),
        window=8,
        pad_id=258,
    )
    ids = np.frombuffer(b"".join(row.ids for row in sorted(sequences.collect())), "<u4")
    assert ids.tolist() == token_ids(vocabulary, [text])[0] + [258] * n_pads
