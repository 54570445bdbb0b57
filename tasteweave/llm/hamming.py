"""Hamming-radius search over 64-bit fingerprints using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints within `radius` differ by at most `radius // 4` bits in at least one of their four 16-bit blocks,
so probing each block up to that distance finds every pair. At a radius of 15, about one pair in 24 is compared.
"""

from collections.abc import Iterator

import numpy as np

from tasteweave.llm.workers import slice_by_size, expand_counts

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_BATCH_SIZE = 1 << 19


def find_near_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (left index, right index, Hamming distance) exactly once for each pair within `radius`."""
    for left_idx, right_idx, block in find_candidate_pairs(left, right, radius):
        diff_bits = left[left_idx] ^ right[right_idx]
        matches = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        block_distances = np.bitwise_count(
            diff_bits[matches].view(np.uint16).reshape(-1, _BLOCKS)
        )
        matches = matches[
            (block_distances <= radius // _BLOCKS).argmax(axis=1) == block[matches]
        ]
        yield from zip(
            left_idx[matches].tolist(),
            right_idx[matches].tolist(),
            np.bitwise_count(diff_bits[matches]).tolist(),
        )


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of (left index, right index, block) arrays for pairs within that block's radius.

    The index is built on the larger side and probed with the smaller one.
    """
    if len(left) > len(right):
        yield from (
            (left_idx, right_idx, block)
            for right_idx, left_idx, block in find_candidate_pairs(right, left, radius)
        )
        return
    flip_masks = np.flatnonzero(
        np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
    )
    probe_keys = _block_keys(left)
    index_keys = _block_keys(right)
    offsets = np.cumsum(
        np.bincount(index_keys + 1, minlength=_BLOCKS * _BLOCK_VALUES + 1)
    )
    postings = np.argsort(index_keys) // _BLOCKS
    for key_slice in slice_by_size(
        np.full(len(probe_keys), len(flip_masks)), _BATCH_SIZE
    ):
        probes = (probe_keys[key_slice, None] ^ flip_masks).ravel()
        n_hits = offsets[probes + 1] - offsets[probes]
        for probe_slice in slice_by_size(n_hits, _BATCH_SIZE):
            probe_idx, hit_idx = expand_counts(n_hits[probe_slice])
            left_indices, block = np.divmod(
                key_slice.start + (probe_slice.start + probe_idx) // len(flip_masks),
                _BLOCKS,
            )
            yield left_indices, postings[
                offsets[probes[probe_slice][probe_idx]] + hit_idx
            ], block


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    return (
        fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
        + _BLOCK_VALUES * np.arange(_BLOCKS)
    ).ravel()
