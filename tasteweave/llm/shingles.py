"""Vectorized hashing of word shingles for batches of texts, ignoring case, whitespace and punctuation."""

import sys
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

# SplitMix64 multipliers. They are odd, so their powers are never zero modulo 2**64.
_BASE, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Shingles(NamedTuple):
    """Parallel arrays with one entry per shingle, ordered by text and then by word position."""

    text_no: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, selector) -> "Shingles":
        return Shingles(*(values[selector] for values in self))

    def to_bytes(self) -> bytes:
        """Serialize the shingles of a single text in the format read by `from_bytes`."""
        return self.hashes.astype("<u8").tobytes() + np.array(self[2:], "<u4").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shingles":
        hashes = np.frombuffer(data, "<u8", len(data) // 20)
        weights_and_spans = (
            np.frombuffer(data, "<u4", offset=hashes.nbytes)
            .astype(np.int64)
            .reshape(3, -1)
        )
        return cls(np.zeros(len(hashes), np.int64), hashes, *weights_and_spans)

    def vote_sums(self) -> np.ndarray:
        """Return prefix sums of the weighted SimHash votes for each of the 64 bits. Row i covers the first i shingles."""
        bits = np.unpackbits(self.hashes.view(np.uint8)).reshape(-1, 64)
        sums = np.zeros((len(bits) + 1, 64), np.int64)
        np.cumsum(
            (2 * bits.view(np.int8) - 1) * self.weights[:, None], axis=0, out=sums[1:]
        )
        return sums


def compute_simhashes(
    vote_sums: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash fingerprint of each range of shingles, in constant time per range."""
    return np.packbits(vote_sums[ends] > vote_sums[starts]).view(np.uint64)


def extract_shingles(texts: Sequence[str], n_words: int) -> Shingles:
    """Extract every shingle of `n_words` words from each text, with its span in code points. Words are alphanumeric runs.

    A shingle's weight is the total length of its words, so sequences of short function words count less.
    """
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    code_points = _build_lowercase_table().take(
        np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    )
    in_word = code_points != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    text_no = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
    )

    powers = np.full(len(code_points), _BASE).cumprod()
    # Words use a polynomial hash. Dividing by the power at the word's start makes it position-independent.
    inverse_powers = powers[-starts] * np.uint64(
        pow(int(_BASE), -len(code_points), 1 << 64)
    )
    word_hashes = _mix_bits(
        np.add.reduceat(powers * code_points, starts) * inverse_powers
    )
    n_shingles = max(len(word_hashes) - n_words + 1, 0)
    hashes = np.zeros(n_shingles, np.uint64)
    weights = np.zeros(n_shingles, np.int64)
    word_lengths = ends - starts
    for offset in range(n_words):
        hashes = hashes * _BASE + word_hashes[offset : offset + n_shingles]
        weights += word_lengths[offset : offset + n_shingles]

    start_text_no = text_no[:n_shingles]
    end_text_no = text_no[n_words - 1 :]
    text_offsets = text_starts[start_text_no]
    shingles = Shingles(
        start_text_no,
        _mix_bits(hashes),
        weights,
        starts[:n_shingles] - text_offsets,
        ends[n_words - 1 :] - text_offsets,
    )
    return shingles.take(start_text_no == end_text_no)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalnum() else 0 for char in characters),
        np.uint32,
    )
