"""Approximate nearest neighbors by cosine similarity, using Z-order curves (Zhang, Li and Jestes, EDBT 2012).

Normalized item vectors are sorted along several space-filling curves, each with a different random rotation,
and each item is compared with those just before and after it. The work per item is fixed, so dense regions
and duplicate vectors cost no more than sparse regions. Recall is high at the low ranks typical of rating
models and drops as rank grows; increase `num_curves` to improve it.
"""

import numpy as np
from pyspark.sql import DataFrame

from tasteweave.functions import pushdown_barrier, vectors
from tasteweave.functions.numeric import clamp
from tasteweave.operators.ordering import number_rows
from tasteweave.settings import estimate_task_count

_KEY_BITS = 62


def find_similar_items(
    items: DataFrame, rank: int = 3, k: int = 10, num_curves: int = 5, seed: int = 42
) -> DataFrame:
    """Return `k` approximate nearest neighbors per non-zero item vector, with their rank (`place`) and exact cosine."""
    if rank > _KEY_BITS:
        raise ValueError(f"vectors may have at most {_KEY_BITS} factors")
    nonzero_items = items.filter(f"{vectors.length('features', rank)} > 0")
    points = nonzero_items.selectExpr(
        "item_id", pushdown_barrier(direction=vectors.l2_normalize("features", rank))
    )
    num_tasks = estimate_task_count(
        items.sparkSession, 2 * k * num_curves * points.count()
    )
    numbered = number_rows(
        _compute_z_order_keys(points, rank, num_curves, seed),
        "curve",
        ["z", "item_id"],
        "step",
    )

    queries = numbered.selectExpr(
        "curve", f"step DIV {k} AS stretch", "step", "item_id", "direction"
    )
    neighbors = numbered.selectExpr(
        "curve",
        f"explode(sequence(step DIV {k} - 1, step DIV {k} + 1)) AS stretch",
        "step AS other_step",
        "item_id AS other_item_id",
        "direction AS other_direction",
    )
    candidates = (
        queries.repartition(num_tasks, "curve", "stretch")
        .join(neighbors, ["curve", "stretch"])
        .filter(f"abs(step - other_step) BETWEEN 1 AND {k}")
        .selectExpr(
            "*", f"{vectors.dot('direction', 'other_direction', rank)} AS cosine"
        )
        .selectExpr(
            "item_id", "other_item_id", f"{clamp('cosine', -1.0, 1.0)} AS similarity"
        )
    )
    # A neighbor found on several curves gets the same dense rank, so the top-k limit can be applied before the shuffle.
    dense_rank_expr = "dense_rank() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_item_id) AS place"
    return (
        candidates.selectExpr("item_id", dense_rank_expr, "other_item_id", "similarity")
        .filter(f"place <= {k}")
        .distinct()
    )


def _compute_z_order_keys(
    points: DataFrame, rank: int, num_curves: int, seed: int
) -> DataFrame:
    """Return one row per point and `curve`, with the point's Z-order key `z` on that curve."""
    bits_per_axis = min(_KEY_BITS // rank, 30)
    rotations = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(num_curves, rank, rank))
    ).Q
    rotations_expr = vectors.array_of(
        vectors.array_of(
            vectors.array_of(f"{value}D" for value in axis) for axis in rotation
        )
        for rotation in rotations
    )
    grid_exprs = {
        f"grid_{axis}": f"bigint(({vectors.dot('direction', f'turn[{axis}]', rank)} + 1) / 2 * {2**bits_per_axis - 1})"
        for axis in range(rank)
    }
    rotated = points.selectExpr(
        "*", f"posexplode({rotations_expr}) AS (curve, turn)"
    ).selectExpr("*", pushdown_barrier(**grid_exprs))
    return rotated.selectExpr(
        *points.columns,
        "curve",
        f"{vectors.z_order(list(grid_exprs), bits_per_axis)} AS z",
    )
