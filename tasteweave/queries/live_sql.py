"""DuckDB reference SQL for the incremental and streaming query results after all input is processed."""

from tasteweave.queries.shared_sql import (
    CELLS_CTE,
    DOT_PRODUCT_EXPR,
    EVENTS_CTE,
    HIGHER_ID_PREDICTIONS_CTE,
    STORED_MODEL_CTE,
    TRAIN_CTE,
    parsed_lines_cte,
    build_query,
    weights,
)

_LATEST_CTE = """
    latest AS (
        FROM rating_feed WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND (withdrawn OR isfinite(rating))
        QUALIFY row_number() OVER (
            PARTITION BY user_id, item_id ORDER BY coalesce(rated_at, received_at) DESC, event_id DESC) = 1)"""
_MERGED_CTE = f"""{TRAIN_CTE}, {CELLS_CTE}, {_LATEST_CTE},
    merged AS (
        SELECT user_id, item_id, rating, event_id FROM latest WHERE NOT withdrawn
        UNION ALL SELECT user_id, item_id, rating, NULL FROM cells ANTI JOIN latest USING (user_id, item_id))"""

MERGE_RATING_FEED = build_query(_MERGED_CTE, select="FROM merged")

EXTEND_ID_DICTIONARIES = build_query(
    TRAIN_CTE,
    EVENTS_CTE,
    """pairs AS (
        SELECT user_id, item_id, false AS in_feed FROM train UNION ALL SELECT user_id, item_id, true FROM rated)""",
    """ids AS (
        SELECT 'user' AS kind, user_id AS id, bool_and(in_feed) AS is_new FROM pairs GROUP BY user_id
        UNION ALL SELECT 'item', item_id, bool_and(in_feed) FROM pairs GROUP BY item_id)""",
    select="""
    SELECT kind, id, (row_number() OVER (PARTITION BY kind ORDER BY is_new, id) - 1)::INT AS idx, is_new FROM ids""",
)

REFRESH_SIMILARITY = build_query(
    _MERGED_CTE,
    weights("earlier", "cells"),
    weights("later", "merged"),
    select="""
    SELECT a AS user_a, b AS user_b, coalesce(earlier.weight, 0) AS old_weight, coalesce(later.weight, 0) AS new_weight
    FROM earlier FULL JOIN later USING (a, b) WHERE a < b AND abs(old_weight - new_weight) > 1e-6""",
)

STREAM_INGEST_UPLOADS = build_query(
    parsed_lines_cte("uploads", "upload_lines", "file_name"),
    select="SELECT file_name, user_id, item_id, rating FROM uploads WHERE NOT is_header AND reason IS NULL",
)

STREAM_LATEST_RATINGS = build_query(
    _LATEST_CTE,
    select="SELECT user_id, item_id, rating, event_id FROM latest WHERE NOT withdrawn",
)

STREAM_USER_MEANS = build_query(
    TRAIN_CTE,
    EVENTS_CTE,
    select="""
    SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM (SELECT user_id, rating FROM train UNION ALL SELECT user_id, rating FROM rated) GROUP BY user_id""",
)

STREAM_USER_CF_SCORING = build_query(
    TRAIN_CTE,
    EVENTS_CTE,
    "test AS (FROM rated)",
    HIGHER_ID_PREDICTIONS_CTE,
    select="SELECT event_id, user_id, item_id, rating, prediction FROM rated JOIN predicted USING (user_id, item_id)",
)

STREAM_DAILY_ERROR = build_query(
    EVENTS_CTE,
    STORED_MODEL_CTE,
    select=f"""
    SELECT make_timestamp(epoch_us(coalesce(rated_at, received_at)))::DATE AS rated_on, count(*) AS n_events,
           count({DOT_PRODUCT_EXPR}) AS n_scored, sqrt(avg(pow(rating - {DOT_PRODUCT_EXPR}, 2))) AS rmse
    FROM rated LEFT JOIN u USING (user_id) LEFT JOIN i USING (item_id) GROUP BY rated_on""",
)
