"""Floating-point helpers for finiteness checks, zero tolerance and score comparison."""

# Bounds of the rating scale, used to clamp predictions. The minimum is 0, not one star.
MIN_RATING = 0.0
MAX_RATING = 5.0

# Floating-point sums depend on summation order. Differences below this tolerance are rounding error.
EPSILON = 1e-9


def is_finite(value: str) -> str:
    """Build a predicate that is false for null, NaN and both infinities. Spark sorts NaN above infinity."""
    return f"({value} IS NOT NULL AND {value} > double('-inf') AND {value} < double('inf'))"


def clamp(value: str, low: float = MIN_RATING, high: float = MAX_RATING) -> str:
    """Clamp `value` to [low, high], preserving nulls."""
    return f"CASE WHEN {value} > {high}D THEN {high}D WHEN {value} < {low}D THEN {low}D ELSE {value} END"


def snap_to_zero(value: str) -> str:
    return f"if(abs({value}) <= {EPSILON}, 0D, {value})"


def round_for_comparison(value: str) -> str:
    """Round to nine decimals so floating-point error cannot break a tie or cross a threshold. Never yields -0.0."""
    return f"(rint(({value}) * 1e9) / 1e9 + 0D)"


def pair_count(n: str) -> str:
    """Compute n(n-1)/2, which is exact as long as the result fits in a bigint."""
    return f"(CAST({n} AS decimal(19, 0)) * ({n} - 1) DIV 2)"


def total(value: str, where: str | None = None) -> str:
    """Sum `value`, optionally filtered by `where`. Yields 0 instead of null when no rows match."""
    return (
        f"coalesce(sum({value}) FILTER (WHERE {where}), 0)"
        if where
        else f"coalesce(sum({value}), 0)"
    )
