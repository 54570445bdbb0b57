"""DuckDB reference SQL for the neighborhood-based collaborative filtering queries."""

from tasteweave.queries.shared_sql import (
    CELLS_CTE,
    SIMILARITY_ORDER,
    HIGHER_ID_PREDICTIONS_CTE,
    MEANS_CTE,
    TEST_CTE,
    TOP_NEIGHBORS_CTE,
    TRAIN_CTE,
    USER_WEIGHTS_CTE,
    VOTES_CTE,
    clamp_sql,
    predictions,
    snap_to_zero_sql,
    build_query,
    valid_rows_cte,
)


def _build_prediction_query(votes_sql: str) -> str:
    select_sql = "SELECT user_id, item_id, prediction, n_voters FROM predicted"
    return build_query(
        TRAIN_CTE, TEST_CTE, VOTES_CTE, predictions(votes_sql), select=select_sql
    )


USER_CF = build_query(
    TRAIN_CTE,
    TEST_CTE,
    HIGHER_ID_PREDICTIONS_CTE,
    select="SELECT user_id, item_id, prediction FROM predicted",
)

APPROX_USER_CF = USER_CF

USER_CF_RESUMABLE = build_query(
    TRAIN_CTE,
    TEST_CTE,
    HIGHER_ID_PREDICTIONS_CTE,
    select="SELECT * EXCLUDE n_ratings FROM predicted",
)

USER_CF_ALL_NEIGHBORS = _build_prediction_query("FROM votes")

USER_CF_NEAREST_VOTERS = _build_prediction_query(
    f"""FROM votes WHERE weight > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY {SIMILARITY_ORDER}, voter_id) <= 20"""
)

USER_CF_CORATED_MEANS = _build_prediction_query(
    "SELECT * REPLACE (corated_deviation AS deviation) FROM votes"
)

USER_CF_EXPLAIN = build_query(
    TRAIN_CTE,
    TEST_CTE,
    VOTES_CTE,
    """shares AS (
        SELECT *, weight * deviation / sum(abs(weight)) OVER (PARTITION BY user_id, item_id) AS share
        FROM votes WHERE voter_id > user_id)""",
    f"moves AS (SELECT *, {snap_to_zero_sql('share')} AS contribution FROM shares)",
    select="""
    SELECT user_id, item_id,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY round(abs(contribution), 9) DESC, voter_id)::INT
               AS place,
           voter_id, weight, contribution
    FROM moves QUALIFY place <= 3""",
)

USER_CF_RECOMMEND = build_query(
    TRAIN_CTE,
    USER_WEIGHTS_CTE,
    MEANS_CTE,
    TOP_NEIGHBORS_CTE,
    """liked AS (
        SELECT n.user_id, item_id, sum(weight * (rating - mean_rating)) / sum(weight) AS shift, count(*) AS n_voters
        FROM nearest n JOIN cells c ON c.user_id = neighbor_id JOIN means m ON m.user_id = neighbor_id
        GROUP BY ALL HAVING count(*) >= 2)""",
    f"""candidates AS (
        SELECT user_id, item_id, {snap_to_zero_sql("mean_rating + shift")} AS score, n_voters
        FROM liked JOIN means USING (user_id) ANTI JOIN cells USING (user_id, item_id))""",
    select="""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT AS place,
           item_id, score, n_voters
    FROM candidates QUALIFY place <= 10""",
)

_SELECT_TRANSPOSED = "SELECT item_id AS user_id, t.user_id AS item_id"

ITEM_CF_PREDICT = build_query(
    valid_rows_cte("train", f"({_SELECT_TRANSPOSED}, rating FROM train_ratings t)"),
    valid_rows_cte("test", f"({_SELECT_TRANSPOSED}, rating FROM test_ratings t)"),
    VOTES_CTE,
    predictions("FROM votes"),
    select=f"{_SELECT_TRANSPOSED}, prediction, n_voters FROM predicted t",
)

USER_CF_ERROR_BY_ACTIVITY = build_query(
    TRAIN_CTE,
    TEST_CTE,
    HIGHER_ID_PREDICTIONS_CTE,
    select="""
    SELECT CASE WHEN n_ratings >= 100 THEN 100 WHEN n_ratings >= 20 THEN 20 WHEN n_ratings >= 5 THEN 5
                WHEN n_ratings >= 1 THEN 1 ELSE 0 END AS min_history,
           count(*) AS n_scored, count(*) FILTER (n_voters > 0) AS n_voted,
           sqrt(avg(pow(rating - prediction, 2))) AS rmse
    FROM test JOIN predicted USING (user_id, item_id) GROUP BY min_history""",
)

USER_CF_TUNING = build_query(
    TRAIN_CTE,
    TEST_CTE,
    VOTES_CTE,
    "grid AS (FROM (VALUES ('higher_id'), ('all')) modes(neighbors), (VALUES (2), (3), (5), (10)) bounds(min_shared))",
    """tally AS (
        SELECT neighbors, min_shared, user_id, item_id, sum(weight * deviation) / sum(abs(weight)) AS shift
        FROM grid JOIN votes ON n_corated >= min_shared AND (neighbors = 'all' OR voter_id > user_id) GROUP BY ALL)""",
    select=f"""
    SELECT neighbors, min_shared, count(shift) AS n_voted,
           sqrt(avg(pow(rating - {clamp_sql("coalesce(mean_rating + shift, mean_rating, 0)")}, 2))) AS rmse
    FROM grid LEFT JOIN test ON true LEFT JOIN means USING (user_id)
    LEFT JOIN tally USING (neighbors, min_shared, user_id, item_id)
    GROUP BY neighbors, min_shared""",
)

_PREDICTION_EXPR = clamp_sql(
    "mean_rating + coalesce(sum(o.weight * o.deviation) / sum(abs(o.weight)), 0)"
)

RATER_INFLUENCE = build_query(
    TRAIN_CTE,
    TEST_CTE,
    HIGHER_ID_PREDICTIONS_CTE,
    "cast_votes AS MATERIALIZED (FROM votes WHERE voter_id > user_id)",
    f"""recounted AS (
        SELECT v.user_id, v.item_id, v.voter_id, {_PREDICTION_EXPR} AS recount
        FROM cast_votes v JOIN means m ON m.user_id = v.user_id
        LEFT JOIN cast_votes o ON o.user_id = v.user_id AND o.item_id = v.item_id AND o.voter_id <> v.voter_id
        GROUP BY v.user_id, v.item_id, v.voter_id, mean_rating)""",
    select=f"""
    SELECT voter_id, count(*) AS n_votes, {snap_to_zero_sql("avg(abs(prediction - recount))")} AS mean_shift,
           {snap_to_zero_sql("sqrt(avg(pow(rating - prediction, 2)))")} AS rmse_with,
           {snap_to_zero_sql("sqrt(avg(pow(rating - recount, 2)))")} AS rmse_without
    FROM test JOIN predicted USING (user_id, item_id) JOIN recounted USING (user_id, item_id) GROUP BY voter_id""",
)

USER_CF_LEAVE_ONE_OUT = build_query(
    TRAIN_CTE,
    CELLS_CTE,
    MEANS_CTE,
    """shared AS MATERIALIZED (
        SELECT l.user_id, r.user_id AS voter_id, item_id, l.rating AS x, r.rating AS y
        FROM cells l JOIN cells r USING (item_id) WHERE l.user_id < r.user_id)""",
    """ballots AS (
        SELECT s.user_id, s.item_id, corr(rest.x, rest.y) AS weight, s.y - mean_rating AS deviation
        FROM shared s JOIN shared rest USING (user_id, voter_id) JOIN means m ON m.user_id = s.voter_id
        WHERE rest.item_id <> s.item_id GROUP BY s.user_id, s.item_id, s.voter_id, deviation
        HAVING min(rest.x) < max(rest.x) AND min(rest.y) < max(rest.y) AND abs(weight) > 1e-9)""",
    "totals AS (SELECT user_id, item_id, max(rating) AS best, sum(rating) AS s, count(*) AS n FROM train GROUP BY ALL)",
    """own AS (
        SELECT user_id, item_id, best AS rating, coalesce(sum(s) OVER rest / sum(n) OVER rest, 0) AS mean_rating
        FROM totals WINDOW rest AS (
            PARTITION BY user_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))""",
    select=f"""
    SELECT user_id, item_id, rating, {snap_to_zero_sql(_PREDICTION_EXPR)} AS prediction, count(o.weight) AS n_voters
    FROM own LEFT JOIN ballots o USING (user_id, item_id) GROUP BY user_id, item_id, rating, mean_rating""",
)
