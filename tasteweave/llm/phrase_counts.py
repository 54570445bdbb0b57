"""Exact counts of all frequent phrases in a corpus, stored as `transducers` partitioned by prefix range.

Phrases are counted one length at a time. Each shard, a few megabytes of text, sorts its n-grams into an automaton
with one start state per range. The shuffle groups the automata by range, then they are merged and infrequent
phrases are pruned. A phrase is assigned to a range by the hash of its prefix (all but the last word).

An n-gram can be frequent only if its prefix and its suffix are (Berberich and Bedathur, EDBT 2013), so shards skip
all others. They check this against a bitmap of bounded size, whose false positives only add work.
Hashes are used only for partitioning and filtering: the automata store the actual words.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tasteweave.functions import aliased_columns
from tasteweave.functions.numeric import total
from tasteweave.llm.transducers import AUTOMATA_SCHEMA, CountTransducer, Paths
from tasteweave.llm.workers import SMALL_BATCH_CONF, ship_package, slice_by_size
from tasteweave.session import with_defaults
from tasteweave.settings import get_shuffle_partitions
from tasteweave.sources.scratch import materialize

# Stop bytes delimit phrases. Both stop bytes and blanks delimit words.
_STOPS, _BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_IS_STOP_BYTE = bytes(byte in _STOPS for byte in range(256))
_IS_WORD_BYTE = bytes(byte not in _STOPS + _BLANKS for byte in range(256))
_WORD_BYTE_PATTERN = b"[^" + re.escape(_STOPS + _BLANKS) + b"]"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MERGED_SCHEMA = f"{AUTOMATA_SCHEMA}, keys array<bigint>, n_all bigint"


@dataclass(frozen=True)
class ShardLimits:
    """Size limits that bound memory usage without affecting the counts.

    `range_ngrams` caps the planned n-gram occurrences per range, and therefore the distinct n-grams.
    """

    shard_bytes: int = 1 << 22
    range_ngrams: int = 4_000_000
    max_bitmap_bits: int = 28


@dataclass(frozen=True)
class PrefixRanges:
    """Partitioner that assigns phrases of one `length` to ranges by prefix hash.

    `crowded` holds the skewed prefixes that would each overflow a range. Their phrases are also partitioned by last word.
    There are no more skewed prefixes than ranges. The prefix of a unigram is just its language.
    """

    length: int
    n_ranges: int
    crowded: np.ndarray

    def paths(
        self,
        langs: pa.Array,
        words: pa.Array,
        columns: Sequence[np.ndarray],
        hashes=None,
    ) -> Paths:
        """Build a path with a count of 1 for each (language, words) sequence, prepending its range id."""
        hashes = hashes or (_hash_values(langs), _hash_values(words))
        prefix_hashes = _hash_sequences(hashes, columns[:-1])
        is_split = np.isin(prefix_hashes, self.crowded) | (self.length == 1)
        keys = np.where(
            is_split, _extend_keys(prefix_hashes, hashes[1][columns[-1]]), prefix_hashes
        )
        range_ids = ((keys >> 32) * np.uint64(self.n_ranges) >> 32).astype(np.int64)
        return Paths(
            langs, words, [range_ids, *columns], np.ones(len(range_ids), np.int64)
        )


@dataclass(frozen=True)
class CountedPhrases:
    """Materialized automata for the frequent phrases of one length, with one row per range and language.

    Rows without an automaton hold `n_all`, the total occurrences of all counted phrases, including infrequent ones.
    """

    ranges: PrefixRanges
    rows: DataFrame

    def totals(self) -> DataFrame:
        return self.rows.groupBy("lang").agg(*aliased_columns(n="sum(n_all)"))

    def phrases(self) -> DataFrame:
        """Return (lang, phrase, count) for every phrase."""

        def decode_phrases(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _paths_to_table(
                    CountTransducer.union(pa.table(batch)).paths()
                ).to_batches()

        return _cast_phrase_to_string(
            self._automata().mapInArrow(
                decode_phrases, "lang string, phrase binary, count bigint"
            )
        )

    def look_up(self, queries: DataFrame) -> DataFrame:
        """Return (lang, phrase, count) for the frequent phrases among the (lang, phrase) `queries` of this length.

        The queries are converted to acceptors over the same ranges, and each is composed with its range's counts.
        """
        ranges = self.ranges

        def build_acceptors(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                langs = batch["lang"].dictionary_encode()
                words = (
                    pc.split_pattern(batch["phrase"], b" ")
                    .flatten()
                    .dictionary_encode()
                )
                columns = [
                    langs.indices.to_numpy(),
                    *words.indices.to_numpy().reshape(-1, ranges.length).T,
                ]
                yield CountTransducer.of(
                    ranges.paths(langs.dictionary, words.dictionary, columns)
                ).rows()

        def compose_range(acceptor_rows: pa.Table, count_rows: pa.Table) -> pa.Table:
            if not len(acceptor_rows) or not len(count_rows):
                return pa.table({})
            return _paths_to_table(
                CountTransducer.union(acceptor_rows).compose(
                    CountTransducer.union(count_rows)
                )
            )

        acceptors = (
            queries.selectExpr("lang", "binary(phrase) AS phrase")
            .distinct()
            .mapInArrow(build_acceptors, AUTOMATA_SCHEMA)
        )
        cogrouped = acceptors.groupBy("range").cogroup(
            self._automata().groupBy("range")
        )
        return _cast_phrase_to_string(
            cogrouped.applyInArrow(
                compose_range, "lang string, phrase binary, count bigint"
            )
        )

    def _automata(self) -> DataFrame:
        return self.rows.filter("labels IS NOT NULL").drop("keys", "n_all")


def count_phrases(
    docs: DataFrame, max_words: int, min_count: int, limits: ShardLimits = ShardLimits()
) -> list[CountedPhrases]:
    """Count phrases of 1, 2, ... words that occur at least `min_count` times in one `lang` of the (lang, text) rows.

    Neither column may be null. The list ends at `max_words`, or with the first length that has no frequent phrase.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.selectExpr("lang", "binary(text) AS text")
    n_ngrams = docs.selectExpr(total("(length(text) + 1) DIV 2")).first()[0]
    counts_by_length = []
    bitmap = None
    skewed_prefixes = []
    with with_defaults(spark, SMALL_BATCH_CONF):
        for length in range(1, max_words + 1):
            n_ranges = max(
                math.ceil(n_ngrams / limits.range_ngrams), get_shuffle_partitions(spark)
            )
            ranges = PrefixRanges(
                length, n_ranges, np.array(skewed_prefixes, np.int64).view(np.uint64)
            )
            counts_by_length.append(
                _count_phrases_of_length(docs, ranges, bitmap, min_count, limits)
            )
            frequent = counts_by_length[-1].rows.selectExpr(
                "inline(arrays_zip(keys, counts)) AS (key, count)"
            )
            n_frequent, n_ngrams = frequent.selectExpr(
                "count(*)", total("count")
            ).first()
            if not n_frequent or length == max_words:
                break
            skewed_prefixes = [
                row.key
                for row in frequent.filter(f"count > {limits.range_ngrams}").collect()
            ]
            bitmap = _build_bitmap(
                frequent, min(n_frequent.bit_length() + 7, limits.max_bitmap_bits)
            )
    return counts_by_length


def _count_phrases_of_length(
    docs: DataFrame,
    ranges: PrefixRanges,
    bitmap: np.ndarray | None,
    min_count: int,
    limits: ShardLimits,
) -> CountedPhrases:
    bitmap_broadcast = docs.sparkSession.sparkContext.broadcast(bitmap)

    def build_shard_automata(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for langs, texts in _iter_shards(batches, ranges.length, limits.shard_bytes):
            yield CountTransducer.of(
                _extract_ngrams(langs, texts, ranges, bitmap_broadcast.value)
            ).rows()

    def merge_and_prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _prune_infrequent(
            _merge_automata_stream(batches, limits.shard_bytes).paths(), min_count
        ).to_batches()

    n_partitions = min(ranges.n_ranges, 8 * get_shuffle_partitions(docs.sparkSession))
    by_range = (
        docs.mapInArrow(build_shard_automata, AUTOMATA_SCHEMA)
        .repartition(n_partitions, "range")
        .groupBy("range")
    )
    rows = materialize(by_range.applyInArrow(merge_and_prune, _MERGED_SCHEMA))
    bitmap_broadcast.destroy()
    return CountedPhrases(ranges, rows)


def _iter_shards(
    batches: Iterable[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Yield (languages, texts) shards of about `shard_bytes` each.

    Longer texts are split at word boundaries. Each chunk overlaps the next by `length` - 1 words, so every n-gram
    is fully contained in exactly one chunk.
    """
    overlap_pattern = re.compile(
        b"(%s*)(?:[%s]+%s+){0,%d}"
        % (_WORD_BYTE_PATTERN, _BLANKS, _WORD_BYTE_PATTERN, length - 1)
    )
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), shard_bytes
        ):
            langs = batch["lang"][row_slice]
            texts = batch["text"][row_slice].to_pylist()
            start = 0
            while len(texts[0]) - start > shard_bytes:
                boundary = overlap_pattern.match(texts[0], start + shard_bytes)
                yield langs, [texts[0][start : boundary.end()]]
                start = boundary.end(1)
            yield langs, [texts[0][start:], *texts[1:]]


def _extract_ngrams(
    langs: pa.Array,
    texts: Sequence[bytes],
    ranges: PrefixRanges,
    bitmap: np.ndarray | None,
) -> Paths:
    """Extract a shard's n-gram occurrences, skipping those whose prefix or suffix is infrequent according to `bitmap`."""
    content = b".".join([b"", *texts, b""]).lower()
    in_word = np.frombuffer(content.translate(_IS_WORD_BYTE), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    word_starts = boundaries[::2] + 1
    offsets = np.append(0, np.cumsum(boundaries[1::2] - boundaries[::2])).astype(
        np.int32
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(content.translate(None, _STOPS + _BLANKS)),
    ]
    words = pa.Array.from_buffers(
        pa.binary(), len(word_starts), buffers
    ).dictionary_encode()
    langs = langs.dictionary_encode()
    n_words = np.diff(
        np.searchsorted(word_starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    )
    word_ids = words.indices.to_numpy()
    lang_ids = np.repeat(langs.indices.to_numpy(), n_words)
    hashes = _hash_values(langs.dictionary), _hash_values(words.dictionary)

    prefix_len, positions = ranges.length - 1, np.arange(
        max(len(word_ids) - ranges.length + 1, 0)
    )
    if prefix_len and len(positions):
        stop_offsets = np.flatnonzero(
            np.frombuffer(content.translate(_IS_STOP_BYTE), bool)
        )
        segment_ids = np.cumsum(
            np.bincount(np.searchsorted(word_starts, stop_offsets))
        )[:-1]
        keys = _hash_sequences(
            hashes,
            [
                lang_ids[: len(positions) + 1],
                *[word_ids[i : i + len(positions) + 1] for i in range(prefix_len)],
            ],
        )
        may_be_frequent = (
            bitmap[(keys >> 6).view(np.int64) & (len(bitmap) - 1)] >> (keys & 63) & 1
            != 0
        )
        positions = np.flatnonzero(
            may_be_frequent[:-1]
            & may_be_frequent[1:]
            & (segment_ids[:-prefix_len] == segment_ids[prefix_len:])
        )
    columns = [
        lang_ids[positions],
        *[word_ids[positions + offset] for offset in range(ranges.length)],
    ]
    return ranges.paths(langs.dictionary, words.dictionary, columns, hashes)


def _merge_automata_stream(
    batches: Iterable[pa.RecordBatch], min_buffer_bytes: int
) -> CountTransducer:
    """Merge buffered automata whenever they outgrow the running union, so memory scales with the distinct paths."""
    buffered, n_bytes, limit = [], 0, min_buffer_bytes
    for batch in batches:
        if n_bytes > limit:
            buffered = [
                CountTransducer.union(pa.Table.from_batches(buffered))
                .rows()
                .cast(batch.schema)
            ]
            n_bytes = buffered[0].nbytes
            limit = max(3 * buffered[0].nbytes, min_buffer_bytes)
        buffered.append(batch)
        n_bytes += batch.nbytes
    return CountTransducer.union(pa.Table.from_batches(buffered))


def _prune_infrequent(paths: Paths, min_count: int) -> pa.Table:
    """Drop phrases below `min_count` and return one range's `CountedPhrases` rows, with the remaining phrases' `keys`."""
    frequent = paths.take(paths.counts >= min_count)
    automata = pa.table(CountTransducer.of(frequent).rows())
    used_word_ids, remapped_ids = np.unique(frequent.columns[2:], return_inverse=True)
    keys = _hash_sequences(
        (_hash_values(paths.langs), _hash_values(paths.words.take(used_word_ids))),
        [frequent.columns[1], *remapped_ids],
    )
    offsets = automata["counts"].combine_chunks().offsets
    automata = automata.append_column(
        "keys", pa.ListArray.from_arrays(offsets, keys.view(np.int64))
    )
    n_all = np.zeros(len(paths.langs), np.int64)
    np.add.at(n_all, paths.columns[1], paths.counts)
    return pa.concat_tables(
        [automata, pa.table({"lang": paths.langs, "n_all": n_all})],
        promote_options="default",
    )


def _build_bitmap(frequent: DataFrame, n_bits: int) -> np.ndarray:
    """Build a bitmap of 2^`n_bits` bits, setting one per `key`. Only the aggregated 64-bit words are collected."""
    bitmap = np.zeros(1 << max(n_bits - 6, 0), np.int64)
    word_index = expr(f"shiftrightunsigned(key, 6) & {len(bitmap) - 1}")
    bitmap_words = (
        frequent.groupBy(word_index)
        .agg(expr("bit_or(shiftleft(1L, int(key & 63)))"))
        .toArrow()
    )
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return bitmap.view(np.uint64)


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(values),
    )


def _hash_sequences(
    hashes: tuple[np.ndarray, np.ndarray], columns: Sequence[np.ndarray]
) -> np.ndarray:
    """Hash each (language, words) sequence using the precomputed language and word `hashes`."""
    return reduce(
        _extend_keys,
        (hashes[1][column] for column in columns[1:]),
        hashes[0][columns[0]],
    )


def _extend_keys(keys: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return keys * _HASH_MULTIPLIER ^ word_hashes


def _paths_to_table(paths: Paths) -> pa.Table:
    return pa.table(
        {
            "lang": paths.langs.take(paths.columns[1]),
            "phrase": paths.phrases(),
            "count": paths.counts,
        }
    )


def _cast_phrase_to_string(phrases: DataFrame) -> DataFrame:
    return phrases.withColumn("phrase", col("phrase").cast("string"))
