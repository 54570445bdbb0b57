"""DuckDB reference SQL for the matrix queries."""

from tasteweave.queries.shared_sql import (
    CELLS_CTE,
    MEANS_CTE,
    TEST_CTE,
    TRAIN_CTE,
    build_query,
)

_TRAIN_TEST_UNION_CTE = f"{TRAIN_CTE}, {TEST_CTE}, together AS (SELECT 'train' AS origin, * FROM train UNION ALL SELECT 'test', * FROM test)"
_IDS_CTE = "ids AS (SELECT 'user' AS kind, user_id AS id FROM together UNION SELECT 'item', item_id FROM together)"
_DICTIONARIES_CTE = "numbers AS (SELECT *, (row_number() OVER (PARTITION BY kind ORDER BY id) - 1)::INT AS idx FROM ids)"


def _quality_metrics_sql(origin: str) -> str:
    malformed_id_expr = " OR ".join(
        f"{name} = '' OR {name} LIKE ' %' OR {name} LIKE '% '"
        for name in ("user_id", "item_id")
    )
    conflicts_sql = f"SELECT 1 FROM {origin} GROUP BY user_id, item_id HAVING count(DISTINCT rating) > 1"
    return f"""
    SELECT '{origin}' AS origin, (SELECT count(*) FROM {origin}_ratings) AS n_rows,
           (SELECT count(*) FROM {origin}_ratings) - count(*) AS n_unusable,
           count(*) FILTER (rating NOT BETWEEN 0 AND 5) AS n_off_scale, count(*) FILTER ({malformed_id_expr}) AS n_odd_id,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {origin})) AS n_copies,
           (SELECT count(*) FROM ({conflicts_sql})) AS n_conflicts
    FROM {origin}"""


RATING_QUALITY_REPORT = build_query(
    TRAIN_CTE,
    TEST_CTE,
    select=f"{_quality_metrics_sql('train')} UNION ALL {_quality_metrics_sql('test')}",
)

MATRIX_SIZE_REPORT = build_query(
    TRAIN_CTE,
    "items AS (SELECT count(*) AS n, count(DISTINCT user_id) AS d FROM train GROUP BY item_id)",
    "users AS (SELECT count(DISTINCT user_id) AS n FROM train)",
    select="""
    SELECT coalesce(sum(n), 0)::BIGINT AS n_ratings, (SELECT n FROM users) AS n_users, count(*) AS n_items,
           coalesce(sum(d), 0)::BIGINT AS n_cells, (SELECT n * (n - 1) // 2 FROM users) AS n_pairs,
           coalesce(sum(d * (d - 1) // 2), 0)::BIGINT AS n_corated, coalesce(max(d), 0) AS max_raters
    FROM items""",
)

COLD_START_COVERAGE = build_query(
    TRAIN_CTE,
    TEST_CTE,
    CELLS_CTE,
    """placed AS (
        SELECT user_id, item_id, count(*) AS n,
               CASE WHEN cells.n_rows > 0 THEN 'seen_pair'
                    WHEN user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train) THEN 'known'
                    WHEN item_id IN (SELECT item_id FROM train) THEN 'new_user'
                    WHEN user_id IN (SELECT user_id FROM train) THEN 'new_item'
                    ELSE 'new_both' END AS situation
        FROM test LEFT JOIN cells USING (user_id, item_id) GROUP BY user_id, item_id, cells.n_rows)""",
    "situations AS (SELECT unnest(['seen_pair', 'known', 'new_user', 'new_item', 'new_both']) AS situation)",
    select="""
    SELECT situation, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_pairs
    FROM situations LEFT JOIN placed USING (situation) GROUP BY situation""",
)

REQUEST_PAIRS = build_query(
    TEST_CTE,
    select="SELECT user_id, item_id, count(*) AS n_rows FROM test GROUP BY ALL",
)

UNION_RATINGS = build_query(_TRAIN_TEST_UNION_CTE, select="FROM together")

RATING_CELLS = build_query(TRAIN_CTE, CELLS_CTE, select="FROM cells")

SORT_BY_KEY = f"{RATING_CELLS} ORDER BY user_id, item_id"

USER_MEANS = build_query(TRAIN_CTE, MEANS_CTE, select="FROM means")

USER_COUNTS = build_query(
    TRAIN_CTE,
    select="SELECT count(DISTINCT user_id) AS n_users, n_users * (n_users - 1) // 2 AS n_pairs FROM train",
)

_ENTRIES_EXPR = "list({'item_id': item_id, 'rating': rating} ORDER BY item_id, rating)"

USER_PROFILES = build_query(
    TRAIN_CTE,
    select=f"SELECT user_id, count(*) AS n_ratings, {_ENTRIES_EXPR} AS ratings FROM train GROUP BY user_id",
)

USER_PROFILE_PAGES = build_query(
    TRAIN_CTE,
    """paged AS (
        SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY item_id, rating) - 1) // 1000 AS page
        FROM train)""",
    select=f"SELECT user_id, page, {_ENTRIES_EXPR} AS entries FROM paged GROUP BY user_id, page",
)

USER_ITEM_SETS = build_query(
    TRAIN_CTE,
    CELLS_CTE,
    select="SELECT user_id, count(*) AS n_items, list(item_id ORDER BY item_id) AS item_ids FROM cells GROUP BY ALL",
)

ITEM_USER_SETS = build_query(
    TRAIN_CTE,
    CELLS_CTE,
    select="SELECT item_id, count(*) AS n_users, list(user_id ORDER BY user_id) AS user_ids FROM cells GROUP BY ALL",
)

RATING_CORE = build_query(
    TRAIN_CTE,
    CELLS_CTE,
    """peeled AS (
        SELECT 0 AS step, user_id, item_id FROM cells
        UNION ALL
        SELECT step + 1, user_id, item_id
        FROM (SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY item_id)) AS degree
              FROM peeled)
        QUALIFY degree >= 10 AND min(degree) OVER () < 10)""",
    "remaining AS (FROM peeled WHERE step = (SELECT max(step) FROM peeled))",
    """members AS (
        SELECT 'user' AS kind, user_id AS id, count(*) AS degree FROM remaining GROUP BY user_id
        UNION ALL SELECT 'item', item_id, count(*) FROM remaining GROUP BY item_id)""",
    select="FROM members WHERE (SELECT min(degree) FROM members) >= 10",
)

DISTINCT_IDS = build_query(_TRAIN_TEST_UNION_CTE, _IDS_CTE, select="FROM ids")

ID_DICTIONARIES = build_query(
    _TRAIN_TEST_UNION_CTE, _IDS_CTE, _DICTIONARIES_CTE, select="FROM numbers"
)

ENCODE_RATINGS = build_query(
    _TRAIN_TEST_UNION_CTE,
    _IDS_CTE,
    _DICTIONARIES_CTE,
    select="""
    SELECT origin, u.idx AS user_idx, i.idx AS item_idx, rating
    FROM together
    JOIN numbers u ON u.kind = 'user' AND u.id = user_id
    JOIN numbers i ON i.kind = 'item' AND i.id = item_id""",
)

DECODE_IDS = UNION_RATINGS
