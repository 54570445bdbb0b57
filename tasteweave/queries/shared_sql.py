"""Common table expressions (CTEs) shared by the queries' SQL statements.

They are written for clarity, with self-joins and two-pass statistics, and are independent of the
algorithms used in the Spark code.
"""


def build_query(*ctes: str, select: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def valid_rows_cte(name: str, table: str, value_col: str = "rating") -> str:
    return f"{name} AS (SELECT * FROM {table} WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite({value_col}))"


def snap_to_zero_sql(expr: str) -> str:
    return f"CASE WHEN abs({expr}) <= 1e-9 THEN 0::DOUBLE ELSE {expr} END"


def clamp_sql(expr: str) -> str:
    return f"least(5::DOUBLE, greatest(0::DOUBLE, {expr}))"


def parsed_lines_cte(name: str, lines_table: str, file_expr: str = "1") -> str:
    """Build CTEs that add is_header, typed fields and a rejection reason (NULL if valid) to each line."""
    return rf"""
    {name}_cut AS (
        SELECT *, string_split(rtrim(line, ','), ',') AS f,
               line = first_value(line) OVER (PARTITION BY {file_expr} ORDER BY line_no) AS is_header
        FROM {lines_table}),
    {name} AS (
        SELECT *, f[1] AS user_id, f[2] AS item_id,
               CASE WHEN regexp_full_match(f[3], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                    THEN try_cast(regexp_replace(f[3], '\s', '', 'g') AS DOUBLE) END AS rating,
               CASE WHEN len(f) < 3 THEN 'too_few_fields'
                    WHEN len(f) > 3 THEN 'too_many_fields'
                    WHEN NOT coalesce(isfinite(rating), false) THEN 'bad_rating' END AS reason
        FROM {name}_cut)"""


def file_ratings_cte(name: str, lines_table: str) -> str:
    valid_rows_sql = f"SELECT user_id, item_id, rating FROM {name}_parsed WHERE NOT is_header AND reason IS NULL"
    return f"{parsed_lines_cte(f'{name}_parsed', lines_table)}, {name} AS ({valid_rows_sql})"


def weights(name: str, table: str, of: str = "user_id", over: str = "item_id") -> str:
    """Build CTEs that compute the Pearson weight of each ordered pair of `of` values sharing an `over` value.

    The output columns are (a, b, n_corated, mean_a, mean_b, weight).
    """
    pearson = "sum((x - mx) * (y - my)) / sqrt(sum((x - mx) * (x - mx)) * sum((y - my) * (y - my)))"
    return f"""
    {name}_matches AS (
        SELECT l.{of} AS a, r.{of} AS b, l.rating AS x, r.rating AS y,
               avg(l.rating) OVER pair AS mx, avg(r.rating) OVER pair AS my
        FROM {table} l JOIN {table} r ON l.{over} = r.{over} AND l.{of} <> r.{of}
        WINDOW pair AS (PARTITION BY l.{of}, r.{of})),
    {name} AS MATERIALIZED (
        SELECT a, b, count(*) AS n_corated, avg(x) AS mean_a, avg(y) AS mean_b,
               CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN 0::DOUBLE ELSE {snap_to_zero_sql(pearson)} END AS weight
        FROM {name}_matches GROUP BY a, b)"""


def vectors(name: str, table: str) -> str:
    all_finite = " AND ".join(f"isfinite(features[{index}])" for index in (1, 2, 3))
    feature_cols = "features[1] AS f1, features[2] AS f2, features[3] AS f3"
    return f"{name} AS (SELECT *, {feature_cols} FROM {table} WHERE len(features) = 3 AND {all_finite})"


def predictions(votes_sql: str) -> str:
    """Build the `predicted` CTE, which applies the neighborhood formula to each test pair using `votes_sql`."""
    return f"""
    tally AS (
        SELECT user_id, item_id, sum(weight * deviation) / sum(abs(weight)) AS shift, count(*) AS n
        FROM ({votes_sql}) GROUP BY ALL),
    predicted AS (
        SELECT user_id, item_id, {snap_to_zero_sql(clamp_sql("coalesce(mean_rating + shift, mean_rating, 0)"))} AS prediction,
               coalesce(n, 0) AS n_voters, coalesce(n_ratings, 0) AS n_ratings,
               CASE WHEN n > 0 THEN 'voters' WHEN n_ratings > 0 THEN 'user_mean' ELSE 'unknown_user' END AS basis
        FROM requests LEFT JOIN means USING (user_id) LEFT JOIN tally USING (user_id, item_id))"""


TRAIN_CTE = valid_rows_cte("train", "train_ratings")
TEST_CTE = valid_rows_cte("test", "test_ratings")
SCORES_CTE = valid_rows_cte("scores", "outside_scores", "score")
EVENTS_CTE = valid_rows_cte(
    "rated", "(SELECT DISTINCT * FROM rating_feed WHERE NOT withdrawn)"
)
STORED_MODEL_CTE = f"{vectors('u', 'user_vectors')}, {vectors('i', 'item_vectors')}"
DOT_PRODUCT_EXPR = "(u.f1 * i.f1 + u.f2 * i.f2 + u.f3 * i.f3)"
REQUESTS_CTE = "requests AS (SELECT DISTINCT user_id, item_id FROM test)"
CELLS_CTE = "cells AS (SELECT user_id, item_id, max(rating) AS rating, count(*) AS n_rows FROM train GROUP BY ALL)"
MEANS_CTE = "means AS (SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM train GROUP BY ALL)"
USER_WEIGHTS_CTE = f"{CELLS_CTE}, {weights('w', 'cells')}"
SIMILARITY_ORDER = "round(weight, 9) DESC, n_corated DESC"
TOP_NEIGHBORS_CTE = f"""
    nearest AS (
        SELECT a AS user_id, row_number() OVER (PARTITION BY a ORDER BY {SIMILARITY_ORDER}, b)::INT AS place,
               b AS neighbor_id, n_corated, weight
        FROM w WHERE weight > 0 QUALIFY place <= 20)"""
VOTES_CTE = f"""{USER_WEIGHTS_CTE}, {MEANS_CTE}, {REQUESTS_CTE},
    votes AS (
        SELECT q.user_id, q.item_id, w.b AS voter_id, weight, n_corated,
               c.rating - m.mean_rating AS deviation, c.rating - w.mean_b AS corated_deviation
        FROM requests q
        JOIN w ON w.a = q.user_id AND weight <> 0
        JOIN cells c ON c.user_id = w.b AND c.item_id = q.item_id
        JOIN means m ON m.user_id = w.b)"""
HIGHER_ID_PREDICTIONS_CTE = (
    f"{VOTES_CTE}, {predictions('FROM votes WHERE voter_id > user_id')}"
)
