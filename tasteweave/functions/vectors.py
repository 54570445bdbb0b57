"""Vector arithmetic on short fixed-length arrays, unrolled to stay within whole-stage codegen."""

from collections.abc import Iterable, Sequence

from tasteweave.functions.numeric import is_finite


def array_of(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def components(vector: str, rank: int) -> list[str]:
    return [f"get({vector}, {index})" for index in range(rank)]


def is_valid_vector(vector: str, rank: int) -> str:
    """Build a predicate that is true if the array contains exactly `rank` finite numbers."""
    return f"(size({vector}) = {rank} AND {' AND '.join(map(is_finite, components(vector, rank)))})"


def dot(left: str, right: str, rank: int) -> str:
    products = [
        f"{x} * {y}" for x, y in zip(components(left, rank), components(right, rank))
    ]
    return f"({' + '.join(products)})"


def length(vector: str, rank: int) -> str:
    return f"sqrt({dot(vector, vector, rank)})"


def l2_normalize(vector: str, rank: int) -> str:
    """Scale the vector to unit L2 norm. A zero vector is left unchanged."""
    return array_of(
        f"coalesce(try_divide({x}, {length(vector, rank)}), 0)"
        for x in components(vector, rank)
    )


def z_order(coordinates: Sequence[str], bits: int) -> str:
    """Interleave the low `bits` bits of bigint coordinates into a locality-preserving Z-order key."""
    n_dims = len(coordinates)
    shifted_bits = [
        f"shiftleft({coordinate} & {1 << bit}, {bit * (n_dims - 1) + axis})"
        for bit in range(bits)
        for axis, coordinate in enumerate(coordinates)
    ]
    return f"({' | '.join(shifted_bits)})"
