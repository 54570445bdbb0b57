"""Test that the Bloom filter has no false negatives, few false positives, and no effect on join results."""

import pytest

from tasteweave import settings
from tasteweave.operators.screen import KeyScreen, sparse_lookup
from tests.support import assert_rows_equal, make_df, get_query_plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, rejected_df = KeyScreen.of(spark.range(0, 100_000, 10)).split(
        spark.range(100_000), "id"
    )
    assert rejected_df.filter("id % 10 = 0").isEmpty()
    assert 10_000 <= candidates_df.count() == 100_000 - rejected_df.count() < 11_000


def test_empty_bloom_filter_rejects_all_rows(spark):
    candidates_df, rejected_df = KeyScreen.of(spark.range(0)).split(
        spark.range(100), "id"
    )
    assert (candidates_df.count(), rejected_df.count()) == (0, 100)


@pytest.mark.parametrize("n_words", [1, 4, 1000])
def test_sparse_lookup_matches_left_join_at_any_filter_saturation(spark, n_words):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(settings.BLOOM_FILTER_WORDS.key, str(n_words))
    rows = [(f"k{n % 400}", n) for n in range(500)] + [(None, -1), (None, -1), ("", -2)]
    values = {f"k{n}": n for n in range(0, 600, 7)} | {"": -5}
    lookup_df = make_df(session, [*values.items(), (None, 9)], "key string, value int")
    joined_df = sparse_lookup(
        make_df(session, rows, "key string, n int"), lookup_df, "key", "n"
    )
    assert ("Union" in get_query_plan(joined_df)) == (
        n_words > 1
    ), "a full screen reads the rows only once"
    assert_rows_equal(joined_df, [(key, n, values.get(key)) for key, n in rows])
