"""DuckDB reference SQL for the deterministic matrix factorization queries."""

from tasteweave.queries.shared_sql import (
    DOT_PRODUCT_EXPR,
    REQUESTS_CTE,
    STORED_MODEL_CTE,
    TEST_CTE,
    TRAIN_CTE,
    snap_to_zero_sql,
    build_query,
)

_FACTOR_COLUMNS = ", ".join(
    f"{snap_to_zero_sql(name)} AS {name}" for name in ("f1", "f2", "f3")
)


def _refit_cte(name: str, group_key: str, fixed_factors: str, join_key: str) -> str:
    """Build CTEs that solve for three factors per `group_key` given `fixed_factors`, using the 3 x 3 adjugate."""
    return f"""
    {name}_system AS (
        SELECT {group_key}, count(*) AS n_ratings,
               sum(f1 * f1 + 0.3) AS a, sum(f1 * f2) AS b, sum(f1 * f3) AS c,
               sum(f2 * f2 + 0.3) AS d, sum(f2 * f3) AS e, sum(f3 * f3 + 0.3) AS f,
               sum(rating * f1) AS p, sum(rating * f2) AS q, sum(rating * f3) AS r
        FROM train JOIN {fixed_factors} USING ({join_key}) GROUP BY {group_key}),
    {name} AS MATERIALIZED (
        SELECT {group_key}, n_ratings, a * (d * f - e * e) + b * (c * e - b * f) + c * (b * e - c * d) AS det,
               (p * (d * f - e * e) + q * (c * e - b * f) + r * (b * e - c * d)) / det AS f1,
               (p * (c * e - b * f) + q * (a * f - c * c) + r * (b * c - a * e)) / det AS f2,
               (p * (b * e - c * d) + q * (b * c - a * e) + r * (a * d - b * b)) / det AS f3
        FROM {name}_system)"""


def _als_iteration_ctes(number: int) -> str:
    users_cte = _refit_cte(
        f"users_{number}", "user_id", f"items_{number - 1}", "item_id"
    )
    items_cte = _refit_cte(f"items_{number}", "item_id", f"users_{number}", "user_id")
    return f"{users_cte}, {items_cte}"


FACTOR_PREDICT = build_query(
    TEST_CTE,
    REQUESTS_CTE,
    STORED_MODEL_CTE,
    select=f"""
    SELECT user_id, item_id, {snap_to_zero_sql(DOT_PRODUCT_EXPR)} AS prediction
    FROM requests JOIN u USING (user_id) JOIN i USING (item_id)""",
)

FACTOR_RECOMMEND = build_query(
    TRAIN_CTE,
    STORED_MODEL_CTE,
    f"scored AS (SELECT user_id, item_id, round({DOT_PRODUCT_EXPR}, 9) AS score FROM u, i)",
    select="""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS place, item_id, score
    FROM scored ANTI JOIN train USING (user_id, item_id) QUALIFY place <= 10""",
)

RECOMMENDATION_HIT_RATE = build_query(
    TRAIN_CTE,
    TEST_CTE,
    STORED_MODEL_CTE,
    """liked AS (
        SELECT DISTINCT user_id, item_id FROM test SEMI JOIN u USING (user_id) SEMI JOIN i USING (item_id)
        ANTI JOIN train USING (user_id, item_id) WHERE rating >= 4)""",
    "judged AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY ALL)",
    "raters AS (SELECT item_id, count(DISTINCT user_id) AS n FROM train GROUP BY ALL)",
    f"""candidates AS (
        SELECT user_id, item_id, n_liked, round({DOT_PRODUCT_EXPR}, 9) AS score, coalesce(n, 0) AS popularity
        FROM judged JOIN u USING (user_id) CROSS JOIN i LEFT JOIN raters USING (item_id)
        ANTI JOIN train USING (user_id, item_id))""",
    "methods AS (FROM (VALUES ('factors'), ('popular')) methods(method))",
    """lists AS MATERIALIZED (
        FROM methods, candidates QUALIFY row_number() OVER (
            PARTITION BY method, user_id ORDER BY if(method = 'factors', score, popularity) DESC, item_id) <= 10)""",
    "marked AS (FROM lists LEFT JOIN (SELECT *, 1 AS hit FROM liked) USING (user_id, item_id))",
    select="""
    SELECT method, count(DISTINCT user_id) AS n_users, count(hit) AS n_hits, count(DISTINCT item_id) AS n_items,
           count(DISTINCT user_id) FILTER (hit = 1) / nullif(n_users, 0) AS hit_rate,
           sum(coalesce(hit, 0) / n_liked) / n_users AS recall, avg(popularity) AS mean_popularity
    FROM methods LEFT JOIN marked USING (method) GROUP BY method""",
)

FACTOR_FOLD_IN = build_query(
    TRAIN_CTE,
    STORED_MODEL_CTE,
    _refit_cte("users", "user_id", "i", "item_id"),
    select=f"SELECT user_id, n_ratings, {_FACTOR_COLUMNS} FROM users",
)

ALS_WARM_RESTART = build_query(
    TRAIN_CTE,
    STORED_MODEL_CTE,
    """items_0 AS (
        SELECT item_id, coalesce(f1, 0) AS f1, coalesce(f2, 0) AS f2, coalesce(f3, 0) AS f3
        FROM (SELECT DISTINCT item_id FROM train) LEFT JOIN i USING (item_id))""",
    *map(_als_iteration_ctes, range(1, 6)),
    select=f"""
    SELECT 'user' AS kind, user_id AS id, {_FACTOR_COLUMNS} FROM users_5
    UNION ALL SELECT 'item', item_id, {_FACTOR_COLUMNS} FROM items_5""",
)
