"""DuckDB reference SQL for the file queries."""

from tasteweave.queries.shared_sql import (
    HIGHER_ID_PREDICTIONS_CTE,
    SCORES_CTE,
    TRAIN_CTE,
    clamp_sql,
    file_ratings_cte,
    parsed_lines_cte,
    build_query,
    weights,
)

_TRAIN_CTE = file_ratings_cte("train", "train_lines")
_TEST_CTE = file_ratings_cte("test", "test_lines")
_UPLOADS_CTE = parsed_lines_cte("uploads", "upload_lines", "file_name")
_EXPORTABLE_CTE = r"exportable AS (FROM scores WHERE NOT regexp_matches(user_id || item_id, '[,\r\n]'))"
_SELECT_PREDICTIONS = "SELECT user_id, item_id, prediction FROM predicted"
_ERROR_BUCKET_COLUMNS = ", ".join(
    f"count(*) FILTER (floor(round(error, 9)) = {bucket}) AS err_{bucket}"
    for bucket in range(5)
)

USER_CF_JOB = build_query(
    _TRAIN_CTE, _TEST_CTE, HIGHER_ID_PREDICTIONS_CTE, select=_SELECT_PREDICTIONS
)

USER_CF_JOB_REPORT = build_query(
    _TRAIN_CTE,
    _TEST_CTE,
    HIGHER_ID_PREDICTIONS_CTE,
    "errors AS (SELECT abs(rating - prediction) AS error FROM test JOIN predicted USING (user_id, item_id))",
    select=f"""
    SELECT (SELECT count(*) * (count(*) - 1) // 2 FROM means) AS n_pairs, count(*) AS n_scored, {_ERROR_BUCKET_COLUMNS},
           sqrt(avg(error * error)) AS rmse
    FROM errors""",
)

DENSE_SIMILARITY_JOB = build_query(
    file_ratings_cte("panel", "panel_lines"),
    weights("w", "panel"),
    "users AS (SELECT DISTINCT user_id FROM panel)",
    select="""
    SELECT l.user_id AS user_a, r.user_id AS user_b, mean_a, mean_b, coalesce(weight, 0) AS weight
    FROM users l JOIN users r ON l.user_id < r.user_id LEFT JOIN w ON a = l.user_id AND b = r.user_id""",
)

DENSE_SIMILARITY_JOB_REPORT = build_query(
    file_ratings_cte("panel", "panel_lines"),
    select="""
    SELECT (SELECT count(DISTINCT user_id) FROM panel) AS n_users, user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY item_id, rating) AS place, item_id, rating
    FROM panel QUALIFY dense_rank() OVER (ORDER BY user_id) <= 2""",
)

HOLDOUT_SPLIT_JOB = build_query(
    TRAIN_CTE,
    r"history AS (FROM train WHERE NOT regexp_matches(user_id || item_id, '[,\r\n]'))",
    select="""
    SELECT if(dense_rank() OVER (PARTITION BY user_id ORDER BY sha256(user_id || ',' || item_id))
              <= count(DISTINCT item_id) OVER (PARTITION BY user_id) // 5, 'test', 'train') AS origin, *
    FROM history""",
)

READ_RATINGS = build_query(_TRAIN_CTE, select="FROM train")

DROP_HEADER = "SELECT line FROM train_lines WHERE line <> (SELECT arg_min(line, line_no) FROM train_lines)"

DROP_LINES_CONTAINING = (
    "SELECT line_no, line FROM train_lines WHERE NOT contains(line, 'user_id')"
)

_LEGACY_TRAIN_CTE = file_ratings_cte("train", f"({DROP_LINES_CONTAINING})")

READ_RATINGS_LEGACY_HEADER = build_query(_LEGACY_TRAIN_CTE, select="FROM train")

USER_CF_JOB_LEGACY_HEADER = build_query(
    _LEGACY_TRAIN_CTE, _TEST_CTE, HIGHER_ID_PREDICTIONS_CTE, select=_SELECT_PREDICTIONS
)

LOAD_UPLOADS_STRICT = build_query(
    _UPLOADS_CTE,
    select="""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_header) AS n_headers,
           count(reason) FILTER (NOT is_header) AS n_invalid, n_invalid = 0 AS accepted,
           CASE WHEN accepted THEN n_lines - n_headers ELSE 0 END AS n_loaded
    FROM uploads GROUP BY file_name""",
)

QUARANTINE_BAD_LINES = build_query(
    _UPLOADS_CTE,
    select="SELECT file_name, line_no, line, reason FROM uploads WHERE NOT is_header AND reason IS NOT NULL",
)

WRITE_PREDICTIONS_TEXT = build_query(
    SCORES_CTE,
    _EXPORTABLE_CTE,
    select="""
    SELECT row_number() OVER (ORDER BY user_id, item_id, score) AS line_no, user_id, item_id, score AS prediction
    FROM exportable""",
)

WRITE_PREDICTIONS_CSV = build_query(
    SCORES_CTE,
    _EXPORTABLE_CTE,
    select=f"""
    SELECT row_number() OVER (ORDER BY user_id, item_id) AS line_no, user_id, item_id,
           {clamp_sql("max(score)")} AS prediction
    FROM exportable GROUP BY user_id, item_id""",
)
