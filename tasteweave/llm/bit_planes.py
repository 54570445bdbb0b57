"""Exact arithmetic on integer vectors stored as bit planes.

Plane p of a vector holds bit p of each component, packed 64 components per word. Values use two's
complement, so plane p has weight 2^p, except for the last (sign) plane, which has weight -2^p. A dot product is
the sum, over all pairs of planes, of both weights times the popcount of the planes' bitwise AND.
"""

import numpy as np

WORD_BITS = 64


def pack_bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Pack int64 row vectors into an array indexed by (vector, plane, word), using as few planes as possible."""
    n_planes = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length() + 1
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % WORD_BITS)])
    bits = np.stack(
        [(padded >> plane).astype(np.uint8) & 1 for plane in range(n_planes)], axis=1
    )
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products of packed vectors, broadcasting over all axes except the trailing (plane, word)."""
    dtype = _overflow_safe_dtype(
        2 * max(left.shape[-2], right.shape[-2]), left.shape[-1] * WORD_BITS
    )
    right_weights = _plane_weights(right, dtype)
    total = 0
    for plane, weight in enumerate(_plane_weights(left, dtype)):
        popcounts = np.bitwise_count(left[..., plane, None, :] & right).sum(
            axis=-1, dtype=np.int64
        )
        total = total + weight * (popcounts.astype(dtype, copy=False) @ right_weights)
    return total


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute |x|^2 - 2 * dot(x, c) + |c|^2 for each packed vector x and each packed centroid c."""
    products = dot_products(vectors[:, None], centroids[None])
    vector_sq_norms, centroid_sq_norms = (
        dot_products(x, x).astype(products.dtype) for x in (vectors, centroids)
    )
    return vector_sq_norms[:, None] - 2 * products + centroid_sq_norms


def component_sums(vectors: np.ndarray) -> np.ndarray:
    """Return the element-wise sum of packed vectors, including padding."""
    dtype = _overflow_safe_dtype(vectors.shape[1], len(vectors))
    bit_counts = np.unpackbits(vectors.view(np.uint8), axis=-1, bitorder="little").sum(
        axis=0, dtype=np.int64
    )
    return _plane_weights(vectors, dtype) @ bit_counts.astype(dtype, copy=False)


def _plane_weights(vectors: np.ndarray, dtype: type) -> np.ndarray:
    n_planes = vectors.shape[-2]
    return np.array(
        [1 << plane for plane in range(n_planes - 1)] + [-1 << (n_planes - 1)], dtype
    )


def _overflow_safe_dtype(n_bits: int, n_terms: int) -> type:
    """Return int64 if summing `n_terms` values of `n_bits` bits cannot overflow it, otherwise object (Python ints)."""
    return np.int64 if n_bits + n_terms.bit_length() < 63 else object
