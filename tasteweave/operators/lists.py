"""Per-user and per-item lists, for export to systems that look up entities by key.

A hot key's entries are sorted and paginated across many tasks. However, a complete list is a single row,
so all its pages must ultimately fit in one row. No other operator depends on complete lists; if a list
may be too large for a row, use `collect_paged_lists` to get the individual pages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tasteweave.functions import aliased_columns
from tasteweave.operators.ordering import number_rows
from tasteweave.operators.ratings import PAIR_KEY
from tasteweave.operators.skew import find_hot_keys, lookup_join
from tasteweave.sources.scratch import materialize, with_row_ids


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Return each user's sorted (item_id, rating) entries, including duplicates."""
    lists = collect_sorted_lists(ratings.select(*PAIR_KEY, "rating"), "user_id")
    return lists.selectExpr(
        "user_id", "bigint(size(entries)) AS n_ratings", "entries AS ratings"
    )


def user_item_sets(ratings: DataFrame) -> DataFrame:
    """Return the sorted set of items that each user rated."""
    lists = collect_sorted_lists(ratings.select(PAIR_KEY), "user_id", distinct=True)
    return lists.selectExpr(
        "user_id", "bigint(size(entries)) AS n_items", "entries.item_id AS item_ids"
    )


def item_user_sets(ratings: DataFrame) -> DataFrame:
    """Build an inverted index from each item to the sorted set of users who rated it."""
    lists = collect_sorted_lists(ratings.select(PAIR_KEY), "item_id", distinct=True)
    return lists.selectExpr(
        "item_id", "bigint(size(entries)) AS n_users", "entries.user_id AS user_ids"
    )


def neighbor_lists(edges: DataFrame) -> DataFrame:
    """Convert a similarity graph to parallel arrays of neighbor ids and weights, keying each edge by its smaller id."""
    lists = collect_sorted_lists(
        materialize(edges.select("user_a", "user_b", "weight")), "user_a"
    )
    return lists.selectExpr(
        "user_a AS user_id",
        "entries.user_b AS neighbor_ids",
        "entries.weight AS weights",
    )


def collect_sorted_lists(
    df: DataFrame, key_col: str, distinct: bool = False
) -> DataFrame:
    """Group by `key_col` and collect the other columns into a sorted `entries` array."""
    hot_keys = find_hot_keys(df, key_col)
    df = df.distinct() if distinct else df
    if not hot_keys:
        return _collect_sorted_entries(df, [key_col])
    is_hot = col(key_col).isin(*hot_keys)
    merged_pages = aliased_columns(
        entries="flatten(sort_array(collect_list(struct(page, entries))).entries)"
    )
    hot_key_lists = (
        collect_paged_lists(df.filter(is_hot), key_col)
        .groupBy(key_col)
        .agg(*merged_pages)
    )
    return _collect_sorted_entries(df.filter(~is_hot), [key_col]).union(hot_key_lists)


def collect_paged_lists(
    df: DataFrame, key_col: str, page_size: int = 1000
) -> DataFrame:
    """Collect the non-key columns into sorted `entries` per key, split into pages numbered from 0."""
    value_cols = [name for name in df.columns if name != key_col]
    with_ids = with_row_ids(df.selectExpr("*", "0 AS whole"), "row")
    numbered = number_rows(with_ids, "whole", [key_col, *value_cols, "row"], "number")
    offsets = materialize(
        numbered.groupBy(key_col).agg(*aliased_columns(start="min(number)"))
    )
    page_expr = f"(number - start) DIV {page_size} AS page"
    return _collect_sorted_entries(
        lookup_join(numbered, offsets, key_col, "number").selectExpr(
            key_col, page_expr, *value_cols
        ),
        [key_col, "page"],
    )


def number_list_entries(df: DataFrame, key_col: str) -> DataFrame:
    """Add `place`, each row's 1-based sort position within its key. Intended for a few keys with any number of rows."""
    value_cols = [name for name in df.columns if name != key_col]
    numbered = number_rows(
        with_row_ids(df, "row"), key_col, [*value_cols, "row"], "number"
    )
    return numbered.selectExpr(key_col, "number + 1 AS place", *value_cols)


def _collect_sorted_entries(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    struct_fields = ", ".join(name for name in df.columns if name not in group_cols)
    return df.groupBy(*group_cols).agg(
        *aliased_columns(entries=f"sort_array(collect_list(struct({struct_fields})))")
    )
