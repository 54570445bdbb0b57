"""DuckDB reference SQL for the similarity queries."""

from tasteweave.queries import shared_sql
from tasteweave.queries.shared_sql import (
    CELLS_CTE,
    TRAIN_CTE,
    USER_WEIGHTS_CTE,
    file_ratings_cte,
    build_query,
    weights,
)

_PANEL_CTE = file_ratings_cte("panel", "panel_lines")
_SELECT_PAIRS = "SELECT a AS user_a, b AS user_b, n_corated, weight FROM w WHERE a < b"


def _corated_ratings_sql(table: str) -> str:
    return f"""
    SELECT l.user_id AS user_a, r.user_id AS user_b, l.item_id, l.rating AS rating_a, r.rating AS rating_b
    FROM {table} l JOIN {table} r ON l.item_id = r.item_id AND l.user_id < r.user_id"""


USER_PAIRS = build_query(
    _PANEL_CTE,
    "users AS (SELECT DISTINCT user_id FROM panel)",
    select="SELECT l.user_id AS user_a, r.user_id AS user_b FROM users l JOIN users r ON l.user_id < r.user_id",
)

CORATED_RATINGS = build_query(
    TRAIN_CTE, CELLS_CTE, select=_corated_ratings_sql("cells")
)

CORATED_BAG = build_query(_PANEL_CTE, select=_corated_ratings_sql("panel"))

CORATED_MEANS = build_query(
    TRAIN_CTE,
    weights("w", "train"),
    select="SELECT a AS user_id, b AS other_user_id, n_corated AS n_matches, mean_a AS corated_mean FROM w",
)

PEARSON_SIMILARITY = build_query(TRAIN_CTE, USER_WEIGHTS_CTE, select=_SELECT_PAIRS)

SPARSE_SIMILARITY = f"{PEARSON_SIMILARITY} AND weight <> 0"

APPROX_STRONG_NEIGHBORS = (
    f"{PEARSON_SIMILARITY} AND n_corated >= 5 AND round(abs(weight), 9) >= 0.8"
)

NEIGHBOR_LISTS = build_query(
    TRAIN_CTE,
    USER_WEIGHTS_CTE,
    select="""
    SELECT a AS user_id, list(b ORDER BY b) AS neighbor_ids, list(weight ORDER BY b) AS weights
    FROM w WHERE a < b AND weight <> 0 GROUP BY a""",
)

TOP_NEIGHBORS = build_query(
    TRAIN_CTE, USER_WEIGHTS_CTE, shared_sql.TOP_NEIGHBORS_CTE, select="FROM nearest"
)

ITEM_SIMILARITY = build_query(
    TRAIN_CTE,
    CELLS_CTE,
    weights("w", "cells", of="item_id", over="user_id"),
    select="SELECT a AS item_a, b AS item_b, n_corated, weight FROM w WHERE a < b AND weight <> 0",
)

TASTE_GROUPS = build_query(
    TRAIN_CTE,
    USER_WEIGHTS_CTE,
    "links AS MATERIALIZED (SELECT a, b FROM w WHERE n_corated >= 5 AND round(weight, 9) >= 0.9)",
    """reached AS (
        SELECT DISTINCT user_id, user_id AS origin FROM train
        UNION SELECT b, origin FROM reached JOIN links ON a = user_id WHERE origin < b)""",
    select="""
    SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY user_id""",
)
