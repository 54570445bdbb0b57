"""Pearson correlation from sufficient statistics that can be aggregated incrementally and in any order.

Spark's built-in `corr` raises on a constant series in ANSI mode, does not support weights, and cannot be
updated with new observations.
"""

from collections.abc import Sequence
from itertools import combinations

# Contribution of one co-rated item to the sums when each side has a single `level` for it.
UNWEIGHTED_TERMS = {
    "n": "1",
    "x": "level_a",
    "y": "level_b",
    "xx": "level_a * level_a",
    "yy": "level_b * level_b",
    "xy": "level_a * level_b",
}

# Contribution of one co-rated item over the cross product of both sides' ratings. Each side supplies the count
# (`n_rows`), mean (`level`) and variance (`row_variance`) of its ratings, so the pairs are never materialized.
WEIGHTED_TERMS = {
    "n_terms": "1",
    "n": "n_rows_a * n_rows_b",
    "x": "n_rows_a * n_rows_b * level_a",
    "y": "n_rows_a * n_rows_b * level_b",
    "xx": "n_rows_a * n_rows_b * (level_a * level_a + row_variance_a)",
    "yy": "n_rows_a * n_rows_b * (level_b * level_b + row_variance_b)",
    "xy": "n_rows_a * n_rows_b * level_a * level_b",
}

# Upper bound on the relative rounding error that each term adds to a sum of squares.
_ERROR_PER_TERM = 2e-15


def correlation_from_sums(n_terms: str = "n") -> str:
    """Compute the correlation from the aggregated sums, or 0 if either side is constant or its squares overflow.

    A side is treated as constant when its variance is within the rounding error of summing `n_terms` terms.
    """
    scaled_var_x = "(n * xx - x * x)"
    scaled_var_y = "(n * yy - y * y)"
    tolerance = f"{_ERROR_PER_TERM} * {n_terms} * n"
    both_nonconstant = (
        f"{scaled_var_x} > {tolerance} * xx AND {scaled_var_y} > {tolerance} * yy"
    )
    return f"if({both_nonconstant}, nanvl((n * xy - x * y) / (sqrt({scaled_var_x}) * sqrt({scaled_var_y})), 0), 0)"


def correlation_from_values(x_values: Sequence[str], y_values: Sequence[str]) -> str:
    """Compute the correlation of two short sequences, skipping positions where `y_values` is null.

    Uses pairwise differences, which are exactly 0 for a constant sequence.
    """
    diffs = [
        (f"({x} - {u})", f"({y} - {v})")
        for (x, y), (u, v) in combinations(zip(x_values, y_values), 2)
    ]
    scaled_cov = " + ".join(f"coalesce({dx} * {dy}, 0)" for dx, dy in diffs)
    scaled_var_x = " + ".join(f"if({dy} IS NULL, 0, {dx} * {dx})" for dx, dy in diffs)
    scaled_var_y = " + ".join(f"coalesce({dy} * {dy}, 0)" for _, dy in diffs)
    return f"coalesce(nanvl(try_divide({scaled_cov}, sqrt({scaled_var_x}) * sqrt({scaled_var_y})), 0), 0)"
