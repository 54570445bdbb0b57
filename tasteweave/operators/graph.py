"""Graph algorithms: connected components of similar users, and the k-core of the rating matrix."""

from itertools import cycle

from pyspark.sql import DataFrame, Observation

from tasteweave.functions import aliased_columns
from tasteweave.functions.numeric import round_for_comparison, total
from tasteweave.operators.matrix import RatingMatrix
from tasteweave.operators.ratings import ENTITY_KINDS, OTHER_KIND, select_entity_kind
from tasteweave.operators.similarity import symmetrize_pairs, build_encoded_graph
from tasteweave.operators.skew import fits_broadcast, lookup_join, lookup_join_both
from tasteweave.sources.scratch import IterationCheckpointer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected edges with bigint endpoints `a` and `b` and no self-loops.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018): each node is merged into the node with the
    lowest hash within two hops, and its edges are relabeled. Each iteration removes a constant fraction of
    the nodes, so even a long path needs only a logarithmic number of iterations.
    """
    edges = materialize(edges.selectExpr("a", "b"))
    contractions = []
    while not edges.isEmpty():
        mapping = _min_within_two_hops(edges, seed=len(contractions))
        contractions.append(mapping)
        a, b = (
            mapping.selectExpr(f"node AS {endpoint}", f"component AS new_{endpoint}")
            for endpoint in "ab"
        )
        relabeled = lookup_join_both(edges, a, b, on=("a", "b")).filter(
            "new_a != new_b"
        )
        edges = materialize(
            relabeled.selectExpr(
                "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
            ).distinct()
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for mapping in reversed(contractions):
        final_labels = materialize(
            labels.selectExpr("node AS component", "component AS final")
        )
        joined = lookup_join(mapping, final_labels, "component", "node", "left")
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _min_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = symmetrize_pairs(edges, node=("a", "b"), neighbor=("b", "a"))
    min_by_hash = aliased_columns(
        component=f"min_by(component, xxhash64(component, {seed}))"
    )
    one_hop = (
        adjacency.selectExpr("neighbor", "explode(array(a, b)) AS component")
        .groupBy("neighbor")
        .agg(*min_by_hash)
    )
    return materialize(
        lookup_join(adjacency, materialize(one_hop), "neighbor", "node")
        .groupBy("node")
        .agg(*min_by_hash)
    )


def find_taste_groups(
    ratings: DataFrame, min_shared: int = 5, min_weight: float = 0.9
) -> DataFrame:
    """Label each user with the smallest id and size of their component in the thresholded similarity graph."""
    matrix = RatingMatrix.of(ratings)
    edges = build_encoded_graph(matrix, min_shared).filter(
        f"{round_for_comparison('weight')} >= {min_weight}D"
    )
    users = select_entity_kind(matrix.members, "user", "code AS node").join(
        connected_components(edges), "node", "left"
    )
    users = materialize(
        users.selectExpr("user_id", "coalesce(component, node) AS component")
    )
    groups = users.groupBy("component").agg(
        *aliased_columns(group_id="min(user_id)", group_size="count(*)")
    )
    return lookup_join(users, materialize(groups), "component", "user_id").drop(
        "component"
    )


def rating_k_core(ratings: DataFrame, min_degree: int = 10) -> DataFrame:
    """Return (kind, id, degree) for the largest submatrix in which every entity has at least `min_degree` cells.

    Alternately prunes users and items below the threshold until none remain below it. Each iteration updates
    degrees incrementally, subtracting only the cells of the pruned entities. Whenever half of the checkpointed
    cells have been pruned, the rest are checkpointed again, so later iterations scan less data.
    """
    matrix = RatingMatrix.of(ratings)
    is_low_degree = f"degree < {min_degree}"
    remaining = {
        kind: matrix.codes_of(kind, "n_cells AS degree") for kind in ENTITY_KINDS
    }
    cells = matrix.cells.select(*ENTITY_KINDS)
    n_checkpointed = matrix.cells.count()
    checkpointer = IterationCheckpointer()

    for iteration, kind in enumerate(cycle(ENTITY_KINDS)):
        other_kind = OTHER_KIND[kind]
        pruned = remaining[kind].filter(is_low_degree)
        # Late iterations prune few entities. Materializing gives an accurate size estimate, which avoids shuffling the cells.
        pruned = pruned if fits_broadcast(pruned) else materialize(pruned)
        decrements = lookup_join(
            cells, pruned, kind, other_kind, "left_semi", matrix.hot_codes
        ).selectExpr(other_kind, "-1L")
        degrees = (
            remaining[other_kind]
            .union(decrements)
            .groupBy(other_kind)
            .agg(*aliased_columns(degree="sum(degree)"))
            .filter("degree > 0")
        )
        observation = Observation()
        remaining[kind] = remaining[kind].filter(f"NOT {is_low_degree}")
        remaining[other_kind] = materialize(
            degrees.observe(
                observation,
                *aliased_columns(
                    n_weak=f"count_if({is_low_degree})", n_cells=total("degree")
                ),
            )
        )
        if iteration and not observation.get["n_weak"]:
            return matrix.name_members(remaining["user"], remaining["item"])
        if 0 < 2 * observation.get["n_cells"] <= n_checkpointed:
            remaining_cells = lookup_join_both(
                cells,
                remaining["user"],
                remaining["item"],
                "left_semi",
                matrix.hot_codes,
                ENTITY_KINDS,
            )
            cells = checkpointer.store(remaining_cells)
            n_checkpointed = observation.get["n_cells"]
