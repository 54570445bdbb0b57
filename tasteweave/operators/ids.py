"""Dictionary encoding and decoding between user or item ids and dense integer indices.

A dictionary has the columns (kind, id, idx). Each kind is indexed from 0 in id order, so the same
ids always get the same indices.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tasteweave.functions import aliased_columns, quote_identifiers
from tasteweave.operators.ordering import number_rows
from tasteweave.operators.ratings import (
    ENTITY_KINDS,
    ENTITY_KEY,
    explode_by_entity,
    select_entity_kind,
)
from tasteweave.operators.skew import lookup_join_both

MAX_IDX = 2**31 - 1


def distinct_ids(ratings: DataFrame) -> DataFrame:
    """Return the distinct users and items as (kind, id)."""
    return explode_by_entity(ratings).distinct()


def build_id_dictionaries(ratings: DataFrame) -> DataFrame:
    """Build dictionaries for all ids in `ratings`. Evaluating the result fails if an index overflows 32 bits."""
    return number_rows(distinct_ids(ratings), "kind", ["id"], "number").selectExpr(
        *ENTITY_KEY, _cast_to_idx("number")
    )


def build_new_entries(dictionaries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build entries for ids in `ratings` missing from `dictionaries`, continuing from each kind's highest index."""
    new_ids = distinct_ids(ratings).join(dictionaries, ENTITY_KEY, "left_anti")
    max_idx_per_kind = dictionaries.groupBy("kind").agg(
        *aliased_columns(last_idx="max(idx)")
    )
    numbered = number_rows(new_ids, "kind", ["id"], "number").join(
        broadcast(max_idx_per_kind), "kind", "left"
    )
    return numbered.selectExpr(
        *ENTITY_KEY, _cast_to_idx("number + coalesce(last_idx, -1) + 1")
    )


def _cast_to_idx(expr: str) -> str:
    overflow_error = "raise_error('more ids of one kind than fit in 32 bits')"
    return f"int(if({expr} <= {MAX_IDX}, {expr}, {overflow_error})) AS idx"


def encode_ids(df: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Replace `user_id` and `item_id` with `user_idx` and `item_idx`. Rows with an unknown id are dropped."""
    return _map_id_columns(
        df, dictionaries, {"user_id": "user_idx", "item_id": "item_idx"}
    )


def decode_ids(df: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Map indices back to the original ids, reversing `encode_ids`."""
    return _map_id_columns(
        df, dictionaries, {"user_idx": "user_id", "item_idx": "item_id"}
    )


def _map_id_columns(
    df: DataFrame, dictionaries: DataFrame, column_mapping: dict[str, str]
) -> DataFrame:
    users, items = (
        select_entity_kind(dictionaries, kind, f"idx AS {kind}_idx")
        for kind in ENTITY_KINDS
    )
    joined = lookup_join_both(df, users, items, on=list(column_mapping), repeats=True)
    return joined.selectExpr(
        *quote_identifiers(column_mapping.get(name, name) for name in df.columns)
    )
