"""Shuffle-free prefilter that finds the few spans of a corpus that could contain a benchmark passage.

A window's similarity to any passage of the same size is at most the fraction of its weight from shingles that occur
in such passages. A fixed-size Bloom filter can only overestimate that fraction, so a window rejected here would
also fail verification. A more saturated filter produces more false positives, but never false negatives.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tasteweave.llm.shingles import Shingles, extract_shingles
from tasteweave.llm.workers import slice_by_size, expand_counts

ANY_SIZE = 0
_CHARS_PER_BATCH = 1 << 18
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def compute_filter_keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute Bloom filter keys from shingle hashes, salted with the passage `size` in shingles or `ANY_SIZE`."""
    return hashes ^ np.uint64(size * _HASH_MULTIPLIER % (1 << 64))


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter over 64-bit keys. Each key sets two bits, one derived from each 32-bit half."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, max_bytes: int) -> "BloomFilter":
        """Build a filter from the `key` column. Executors set the bits, and only the final words are collected."""
        words = np.zeros(
            1 << min(n_keys.bit_length(), max(max_bytes // 8, 1).bit_length() - 1),
            np.int64,
        )
        bits = keys.selectExpr(
            "explode(array(key, shiftrightunsigned(key, 32))) AS bit"
        )
        word_idx = expr(f"shiftrightunsigned(bit, 6) & {len(words) - 1}")
        nonzero_words = (
            bits.groupBy(word_idx)
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
            .toArrow()
        )
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        maybe_present = self._is_set(keys)
        maybe_present[maybe_present] = self._is_set(keys[maybe_present] >> 32)
        return maybe_present

    def _is_set(self, bits: np.ndarray) -> np.ndarray:
        return (
            self.words.take((bits >> 6).view(np.int64) & (len(self.words) - 1))
            >> (bits & 63)
            & 1
            != 0
        )


@dataclass(frozen=True)
class LeakPrefilter:
    """Prefilter for windows that could match a benchmark passage.

    `sizes` maps the number of words per shingle to the passage lengths in shingles, sorted in ascending order.
    """

    known: BloomFilter
    sizes: Mapping[int, Sequence[int]]
    min_similarity: float

    def suspects(self, texts: Sequence[str]) -> Iterator[tuple[int, int, Shingles]]:
        """Yield (words per shingle, size, shingles) for each run of consecutive windows that pass the prefilter."""
        for rows in slice_by_size(
            np.array([len(text) + 1 for text in texts]), _CHARS_PER_BATCH
        ):
            for n_words, sizes in self.sizes.items():
                for shingles in _iter_shingle_chunks(
                    texts[rows], n_words, overlap=sizes[-1]
                ):
                    for size, run in self._runs(shingles, sizes):
                        yield n_words, size, run._replace(
                            text_no=run.text_no + rows.start
                        )

    def _surplus(self, shingles: Shingles, size: int) -> np.ndarray:
        """Return prefix sums of matched minus required weight. A window passes if its range sum is non-negative."""
        in_filter = self.known.may_hold(compute_filter_keys(shingles.hashes, size))
        scaled_threshold = int(self.min_similarity * 1024)
        return np.append(
            0, np.cumsum(shingles.weights * (1024 * in_filter - scaled_threshold))
        )

    def _runs(
        self, shingles: Shingles, sizes: Sequence[int]
    ) -> Iterator[tuple[int, Shingles]]:
        """Yield (size, shingles) for each run of consecutive passing windows.

        Per-size checks are limited to *islands*: contiguous spans covered by passing windows of any length.
        """
        surplus = self._surplus(shingles, ANY_SIZE)
        is_covered = (
            np.minimum.accumulate(surplus)[:-1]
            <= np.maximum.accumulate(surplus[::-1])[::-1][1:]
        )
        is_text_boundary = np.diff(shingles.text_no, prepend=-1, append=-1) != 0
        is_boundary = is_text_boundary | np.diff(
            is_covered, prepend=False, append=False
        )
        island_starts, island_ends = (
            np.flatnonzero(is_covered & is_boundary[:-1]),
            np.flatnonzero(is_covered & is_boundary[1:]) + 1,
        )
        max_sizes = np.where(
            is_text_boundary[island_starts] & is_text_boundary[island_ends],
            sizes[-1],
            island_ends - island_starts,
        )
        for size in sizes:
            island_starts, island_ends, max_sizes = (
                values[max_sizes >= size]
                for values in (island_starts, island_ends, max_sizes)
            )
            if not len(island_starts):
                return
            island_idx, offsets = expand_counts(island_ends - island_starts)
            candidates = shingles.take(island_starts[island_idx] + offsets)
            island_lengths = (island_ends - island_starts)[island_idx]
            starts = np.flatnonzero((offsets == 0) | (offsets + size <= island_lengths))
            ends, surplus = starts + np.minimum(
                island_lengths[starts], size
            ), self._surplus(candidates, size)
            starts, ends = (
                values[surplus[ends] >= surplus[starts]] for values in (starts, ends)
            )
            run_starts = np.flatnonzero(
                (np.diff(starts, prepend=-2) > 1) | (offsets[starts] == 0)
            )
            for run_start, run_end in zip(run_starts, [*run_starts[1:], len(starts)]):
                yield size, candidates.take(slice(starts[run_start], ends[run_end - 1]))


def _iter_shingle_chunks(
    texts: Sequence[str], n_words: int, overlap: int
) -> Iterator[Shingles]:
    """Yield the shingles of short texts in one batch, or of one long text in chunks sharing `overlap` shingles."""
    start, chunk_size = 0, _CHARS_PER_BATCH
    while start + chunk_size < len(texts[0]):
        # Drop the last shingle, since the chunk boundary may have truncated its final word.
        shingles = extract_shingles(
            [texts[0][start : start + chunk_size]], n_words
        ).take(slice(-1))
        if len(shingles.hashes) <= 2 * overlap:
            chunk_size *= 2
            continue
        yield shingles._replace(
            starts=shingles.starts + start, ends=shingles.ends + start
        )
        start += int(shingles.starts[-overlap])
    shingles = extract_shingles([texts[0][start:], *texts[1:]], n_words)
    yield shingles._replace(starts=shingles.starts + start, ends=shingles.ends + start)
