from collections import defaultdict

from tasteweave.operators.graph import connected_components, rating_k_core
from tests.support import assert_rows_equal, make_df


def test_connected_components_of_long_chain_star_and_pair(cramped):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, leaf) for leaf in range(1001, 1100)]
        + [(2001, 2000)]
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(
        connected_components(make_df(cramped, edges, "a bigint, b bigint")).collect()
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(301)),
        list(range(1000, 1100)),
        [2000, 2001],
    ]


def test_k_core_prunes_entire_dangling_chain(spark):
    cycle = [(user, item, 1.0) for user in ("a", "b") for item in ("x", "i0")]
    chain = [(f"u{i}", f"i{i + offset}", 1.0) for i in range(5) for offset in (0, 1)]
    core = rating_k_core(make_df(spark, cycle + chain + chain), min_degree=2)
    assert_rows_equal(
        core, [("user", "a", 2), ("user", "b", 2), ("item", "x", 2), ("item", "i0", 2)]
    )


def test_k_core_can_be_empty(spark):
    assert rating_k_core(
        make_df(spark, [("a", "x", 1.0), ("a", "y", 1.0), ("b", "x", 1.0)]),
        min_degree=2,
    ).isEmpty()
