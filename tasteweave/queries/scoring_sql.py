"""DuckDB reference SQL for the scoring queries."""

from tasteweave.queries.shared_sql import (
    MEANS_CTE,
    REQUESTS_CTE,
    SCORES_CTE,
    TEST_CTE,
    TRAIN_CTE,
    clamp_sql,
    build_query,
)

_MATCHES_CTE = f"""{SCORES_CTE}, {TEST_CTE},
    matches AS (
        SELECT user_id, item_id, rating, score AS prediction, abs(rating - score) AS abs_error,
               pow(rating - score, 2) AS sq_error
        FROM scores JOIN test USING (user_id, item_id))"""
_BEST_SCORES_CTE = (
    "best AS (SELECT user_id, item_id, max(score) AS score FROM scores GROUP BY ALL)"
)
_GLOBAL_MEAN_CTE = "overall AS (SELECT coalesce(avg(rating), 0) AS g FROM train)"


def _bias_iteration_ctes(number: int) -> str:
    bias_expr = "sum(residual - bias) / (10 + count(*)) AS bias"
    return f"""
    items_{number} AS MATERIALIZED (
        SELECT item_id, {bias_expr} FROM centred JOIN users_{number - 1} USING (user_id) GROUP BY item_id),
    users_{number} AS MATERIALIZED (
        SELECT user_id, {bias_expr} FROM centred JOIN items_{number} USING (item_id) GROUP BY user_id)"""


def _baseline_errors_sql(name: str, prediction_expr: str) -> str:
    return f"""
    SELECT '{name}' AS baseline, count(*) AS n_scored, avg(abs(rating - coalesce({prediction_expr}, g))) AS mae,
           sqrt(avg(pow(rating - coalesce({prediction_expr}, g), 2))) AS rmse
    FROM guesses"""


CLAMP_PREDICTIONS = build_query(
    SCORES_CTE,
    select=f"SELECT user_id, item_id, {clamp_sql('score')} AS prediction FROM scores",
)

PREVIEW = build_query(
    SCORES_CTE,
    select="SELECT user_id, item_id, score AS prediction FROM scores ORDER BY ALL LIMIT 5",
)

FILL_COLD_START = build_query(
    TRAIN_CTE,
    TEST_CTE,
    SCORES_CTE,
    REQUESTS_CTE,
    MEANS_CTE,
    _BEST_SCORES_CTE,
    select=f"""
    SELECT user_id, item_id, {clamp_sql("coalesce(score, mean_rating, 0)")} AS prediction,
           CASE WHEN score IS NOT NULL THEN 'score' WHEN n_ratings > 0 THEN 'user_mean' ELSE 'unknown_user' END AS basis
    FROM requests LEFT JOIN best USING (user_id, item_id) LEFT JOIN means USING (user_id)""",
)

BIAS_BASELINE_PREDICT = build_query(
    TRAIN_CTE,
    TEST_CTE,
    REQUESTS_CTE,
    _GLOBAL_MEAN_CTE,
    "centred AS MATERIALIZED (SELECT user_id, item_id, rating - g AS residual FROM train, overall)",
    "users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM train)",
    *map(_bias_iteration_ctes, range(1, 11)),
    select=f"""
    SELECT user_id, item_id, {clamp_sql("g + coalesce(u.bias, 0) + coalesce(i.bias, 0)")} AS prediction
    FROM requests LEFT JOIN users_10 u USING (user_id) LEFT JOIN items_10 i USING (item_id), overall""",
)

BASELINE_ERRORS = build_query(
    TRAIN_CTE,
    TEST_CTE,
    MEANS_CTE,
    _GLOBAL_MEAN_CTE,
    "item_means AS (SELECT item_id, avg(rating) AS item_mean FROM train GROUP BY ALL)",
    "guesses AS (FROM test LEFT JOIN means USING (user_id) LEFT JOIN item_means USING (item_id), overall)",
    select=" UNION ALL ".join(
        [
            _baseline_errors_sql("global_mean", "g"),
            _baseline_errors_sql("user_mean", "mean_rating"),
            _baseline_errors_sql("item_mean", "item_mean"),
        ]
    ),
)

PREDICTION_ERRORS = build_query(_MATCHES_CTE, select="FROM matches")

ERROR_HISTOGRAM = build_query(
    _MATCHES_CTE,
    select="""
    SELECT k::INT AS bucket, format('>={} and <{}', k, k + 1) AS label, count(abs_error) AS n
    FROM range(5) buckets(k) LEFT JOIN matches ON floor(round(abs_error, 9)) = k GROUP BY k""",
)

ERROR_METRICS = build_query(
    _MATCHES_CTE,
    select="SELECT count(*) AS n_scored, avg(sq_error) AS mse, sqrt(mse) AS rmse FROM matches",
)

RANKING_QUALITY = build_query(
    _MATCHES_CTE,
    f"""pairs AS (
        SELECT user_id, item_id, max(prediction) AS score, {clamp_sql("max(rating)")} AS gain
        FROM matches GROUP BY ALL)""",
    """placed AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS place,
               row_number() OVER (PARTITION BY user_id ORDER BY gain DESC) AS ideal_place
        FROM pairs)""",
    select="""
    SELECT user_id, count(*) AS n_items,
           sum(gain / log2(place + 1)) FILTER (place <= 10)
               / nullif(sum(gain / log2(ideal_place + 1)) FILTER (ideal_place <= 10), 0) AS ndcg
    FROM placed GROUP BY user_id HAVING count(*) >= 2""",
)

POPULAR_RECOMMEND = build_query(
    TRAIN_CTE,
    TEST_CTE,
    "users AS (SELECT user_id FROM train UNION SELECT user_id FROM test)",
    "items AS (SELECT item_id, count(DISTINCT user_id) AS popularity FROM train GROUP BY ALL)",
    select="""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY popularity DESC, item_id)::INT AS place,
           item_id, popularity
    FROM users CROSS JOIN items ANTI JOIN train USING (user_id, item_id) QUALIFY place <= 10""",
)
