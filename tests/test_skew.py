from collections import Counter

import pytest

from tasteweave.operators.lists import user_profiles
from tasteweave.operators.matrix import RatingMatrix
from tasteweave.operators.ordering import number_rows, top_k
from tasteweave.operators.ratings import PAIR_KEY
from tasteweave.operators.similarity import sparse_similarity, find_strong_pairs
from tasteweave.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    lookup_join_both,
    lookup_join_composite_key,
    repeat_rows,
    tiled_join,
)
from tasteweave.operators.sweeps import SweepLayout
from tasteweave.queries.inputs import DataFolder
from tasteweave.settings import BLOCK_ROWS, get_shuffle_partitions
from tasteweave.sources.scratch import materialize
from tests.support import (
    assert_rows_equal,
    make_df,
    track_shuffled_pairs,
    get_query_plan,
)


def rows_per_partition(df):
    return Counter(row[0] for row in df.selectExpr("spark_partition_id()").collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(cramped, how):
    keys = ["hot"] * 200 + ["hot and unknown"] * 50 + ["cool", "unknown", None]
    df = make_df(
        cramped, [(key, i) for i, key in enumerate(keys)], "key string, number int"
    )
    lookup_df = make_df(
        cramped, [("hot", 1), ("cool", 2), ("unused", 3)], "key string, value int"
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, "key", "number", how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_lookup_spreads_hot_key_across_partitions(cramped):
    df = cramped.range(600).selectExpr("string(id DIV 1000) AS key", "id")
    lookup_df = make_df(cramped, [("0", 1), ("1", 2)], "key string, value int")
    assert len(rows_per_partition(df.join(lookup_df, "key"))) == 1
    assert len(rows_per_partition(lookup_join(df, lookup_df, "key", "id"))) > 1


def test_lookup_spreads_duplicate_pairs_across_partitions(cramped):
    duplicates_df = make_df(cramped, [("u", "i", 1.0)] * 600)
    users, items = (
        make_df(cramped, [(value,), ("other",)], f"{name} string")
        for name, value in zip(PAIR_KEY, "ui")
    )
    joined_df = lookup_join_both(duplicates_df, users, items, repeats=True)
    assert len(rows_per_partition(joined_df)) > 1
    assert_rows_equal(joined_df.select(duplicates_df.columns), duplicates_df.collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_spreads_hot_composite_key_across_partitions(cramped, how):
    df = cramped.range(603).selectExpr(
        "greatest(id - 599, 0) AS x", "id DIV 1000 + 1 AS y", "id"
    )
    lookup_df = make_df(
        cramped,
        [(0, 1, "hot"), (1, 1, "also hot"), (2, 1, "half hot")],
        "x bigint, y bigint, value string",
    )
    plain_df = df.join(lookup_df, ["x", "y"], how)
    salted_df = lookup_join_composite_key(df, lookup_df, ["x", "y"], "id", [0, 1], how)
    assert (
        max(rows_per_partition(salted_df).values())
        < 500
        < max(rows_per_partition(plain_df).values())
    )
    assert_rows_equal(salted_df, plain_df.collect())


def test_find_strong_pairs_shuffles_fewer_pairs_than_full_graph(cramped, monkeypatch):
    rows = [
        (f"u{user}", f"i{item}", float(user * item % 5))
        for user in range(40)
        for item in range(5)
    ]
    pair_counts = track_shuffled_pairs(monkeypatch)
    find_strong_pairs(make_df(cramped, rows))
    sparse_similarity(make_df(cramped, rows))
    assert 0 < 4 * pair_counts[0] <= pair_counts[1]


def test_find_hot_keys_returns_most_frequent_keys_up_to_partition_count(cramped):
    df = make_df(
        cramped, [(key,) for key in range(30) for _ in range(30 + key)], "key int"
    )
    assert find_hot_keys(df, "key") == list(
        range(29, 29 - get_shuffle_partitions(cramped), -1)
    )


def test_key_far_below_average_partition_size_is_not_hot(cramped):
    df = cramped.range(100_000).selectExpr(
        "CASE WHEN id < 100 THEN -1 WHEN id < 30000 THEN -2 ELSE id END AS key"
    )
    assert find_hot_keys(df, "key") == [-2]


def test_edge_case_dataset_has_hot_keys_and_items_exceeding_block_size(
    cramped, odd_dir
):
    matrix = RatingMatrix.of(DataFolder(cramped, odd_dir).train())
    assert {
        entity.kind
        for entity in matrix.members.collect()
        if entity.code in matrix.hot_codes
    } == {"user", "item"}
    assert matrix.max_raters > BLOCK_ROWS.of(cramped)


def test_fits_broadcast_respects_session_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    assert fits_broadcast(materialize(session.range(10)))
    assert not fits_broadcast(materialize(session.range(50_000)))


def test_tiled_join_matches_plain_join(cramped):
    keys = ["square", "tall", "wide", "left only", "right only", "small"]
    left, right = (
        make_df(
            cramped,
            [(key, i // 2) for key, n in zip(keys, sizes) for i in range(n)],
            f"key string, {name} int",
        )
        for name, sizes in (
            ("x", [40, 100, 1, 50, 0, 2]),
            ("y", [40, 2, 100, 0, 50, 3]),
        )
    )
    assert_rows_equal(
        tiled_join(left, right, ["key"], ("x", "y")), left.join(right, "key").collect()
    )


def test_tiled_join_balances_hot_key_across_partitions(cramped):
    left, right = (
        cramped.range(400).selectExpr("id DIV 1000 AS key", f"id AS {name}")
        for name in "xy"
    )
    partition_sizes = rows_per_partition(tiled_join(left, right, ["key"], ("x", "y")))
    assert partition_sizes.total() == 400 * 400
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def test_repeat_rows_handles_small_and_large_repeat_counts(cramped):
    counts = [("once", 1), ("one run", 25), ("a run and one", 26), ("many runs", 130)]
    repeated_df = repeat_rows(
        make_df(cramped, counts, "name string, times bigint"), "times"
    )
    assert Counter(row.name for row in repeated_df.collect()) == dict(counts)


def test_row_numbers_are_consecutive_across_partitions_and_reset_per_group(cramped):
    df = cramped.range(500).selectExpr(
        "if(id < 450, 'large', 'small') AS name", "-id AS value"
    )
    expected = [("large", i - 449, i) for i in range(450)]
    expected += [("small", i - 499, i) for i in range(50)]
    assert_rows_equal(number_rows(df, "name", ["value"], "number"), expected)


def test_top_k_limits_groups_before_the_shuffle(spark):
    top_df = top_k(
        spark.range(100).selectExpr("id DIV 50 AS half", "id"), "half", "id DESC", 2
    )
    assert "Partial" in get_query_plan(top_df)
    assert_rows_equal(top_df, [(0, 49, 1), (0, 48, 2), (1, 99, 1), (1, 98, 2)])


@pytest.mark.parametrize("hot", [[], [0]])
def test_sweep_layout_does_not_reshuffle_cells(cramped, hot):
    cells = materialize(
        cramped.range(100).selectExpr("id DIV 90 AS user", "id + 10 AS item")
    )
    with SweepLayout(cells, hot) as layout:
        joined_df = layout.attach(
            "user", make_df(cramped, [(0, 1.0), (1, 2.0)], "user bigint, value double")
        )
        assert "ENSURE_REQUIREMENTS" not in get_query_plan(joined_df)
        assert joined_df.count() == 100


@pytest.mark.parametrize("hot", [[], [0]])
def test_sweep_layout_broadcasts_values_only_within_threshold(spark, hot):
    cells = materialize(
        spark.range(100).selectExpr("id DIV 90 AS user", "id + 10 AS item")
    )
    values_df = make_df(spark, [(0, 1.0), (1, 2.0)], "user bigint, value double")
    with SweepLayout(cells, hot) as layout:
        narrow_df, wide_df = (
            layout.attach("user", values_df, row_width) for row_width in (1, 10**7)
        )
        assert "BroadcastHashJoin" in get_query_plan(
            narrow_df
        ) and "BroadcastHashJoin" not in get_query_plan(wide_df)
        assert_rows_equal(narrow_df, wide_df.collect())
        assert narrow_df.count() == 100


def test_large_user_profile_is_complete_and_sorted(cramped):
    rows = [("guest", f"i{i % 1100}", float(i % 3)) for i in range(3500)] + [
        ("quiet", "i1", 1.0)
    ]
    expected = [
        ("guest", 3500, sorted(row[1:] for row in rows[:-1])),
        ("quiet", 1, [("i1", 1.0)]),
    ]
    assert_rows_equal(user_profiles(make_df(cramped, rows)), expected)
