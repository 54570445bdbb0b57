"""Tests for the holdout split and the bootstrap confidence interval."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tasteweave.operators.significance import bootstrap_rmse_difference
from tasteweave.plans.validation import run_holdout_split
from tasteweave.queries import scoring
from tasteweave.queries.shared_sql import (
    DOT_PRODUCT_EXPR,
    SCORES_CTE,
    STORED_MODEL_CTE,
    TEST_CTE,
    build_query,
)
from tests.odd_tables import INVALID_ROWS
from tests.support import HEADER, assert_rows_equal, make_df, query_duckdb

SUMS_PER_USER = build_query(
    TEST_CTE,
    SCORES_CTE,
    STORED_MODEL_CTE,
    "best AS (SELECT user_id, item_id, max(score) AS score FROM scores GROUP BY ALL)",
    select=f"""
    SELECT count(*), sum(pow(rating - score, 2)), sum(pow(rating - {DOT_PRODUCT_EXPR}, 2))
    FROM test JOIN best USING (user_id, item_id) JOIN u USING (user_id) JOIN i USING (item_id) GROUP BY user_id""",
)


def test_split_holds_out_first_items_per_user_in_hash_order(cramped, tmp_path):
    items_per_user = {"guest": 903, "": 5, "four": 4, "#nine": 9, '﻿"ten" ': 10}
    rows = [
        (user, f"i{item}", item / 7)
        for user, n_items in items_per_user.items()
        for item in range(n_items)
    ]
    rows += [("guest", f"i{item}", 1e22) for item in range(20)] * 30
    invalid_rows = [
        *INVALID_ROWS,
        ("a,b", "i", 1.0),
        ("four", "two\nlines", 1.0),
        ("four", "\r", 1.0),
    ]
    digests = defaultdict(set)
    for user, item, _ in rows:
        digests[user].add((hashlib.sha256(f"{user},{item}".encode()).hexdigest(), item))
    held_out = {
        (user, item)
        for user, items in digests.items()
        for _, item in sorted(items)[: len(items) // 5]
    }

    split = run_holdout_split(
        make_df(cramped, rows + invalid_rows),
        str(tmp_path / "train"),
        str(tmp_path / "test"),
    )
    assert_rows_equal(
        split.rows, [("test" if row[:2] in held_out else "train", *row) for row in rows]
    )
    assert split.n_left_out == len(invalid_rows)
    parts = [
        part.read_text(encoding="utf-8").splitlines()
        for part in tmp_path.glob("*/part-*")
    ]
    assert len(parts) == 4 and all(
        lines[0] == HEADER and lines.count(HEADER) == 1 for lines in parts
    )


def test_split_writes_nothing_if_either_output_path_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        run_holdout_split(
            make_df(spark, [("u", "i", 1.0)]), str(tmp_path / "train"), str(tmp_path)
        )
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "session, folder", [("spark", "medium_dir"), ("cramped", "odd_dir")]
)
def test_confidence_interval_matches_user_level_bootstrap(request, session, folder):
    session, data_dir = map(request.getfixturevalue, (session, folder))
    user_sums = np.array(query_duckdb(data_dir, SUMS_PER_USER)[1])

    def compute_rmse_diff(user_weights):
        n, first_sse, second_sse = (user_weights @ user_sums).T
        return np.sqrt(first_sse / n) - np.sqrt(second_sse / n)

    resampled = compute_rmse_diff(
        np.random.default_rng(0).multinomial(
            len(user_sums), np.full(len(user_sums), 1 / len(user_sums)), 20_000
        )
    )
    row = scoring.rmse_gap_confidence(session, data_dir).first()
    assert row[:3] == (
        user_sums[:, 0].sum(),
        len(user_sums),
        pytest.approx(compute_rmse_diff(np.ones(len(user_sums)))),
    )
    assert 0.015 < np.mean(resampled < row.gap_low) < 0.04
    assert 0.015 < np.mean(resampled > row.gap_high) < 0.04
    assert scoring.rmse_gap_confidence(session, data_dir).first() == row


def test_bucketing_users_preserves_confidence_interval_width(spark):
    n_users = 100_000
    exprs = [
        "double(id % 3) AS wide",
        "1D AS narrow",
        "1 AS n_rows",
        "0D AS row_mean",
        "0D AS row_variance",
    ]
    interval_df = bootstrap_rmse_difference(
        spark.range(n_users).selectExpr("string(id) AS user_id", *exprs),
        "wide",
        "narrow",
        0.95,
        1000,
    )
    _, _, rmse_diff, low, high = interval_df.first()
    squared_errors = np.array([0, 1, 4])
    standard_error = (
        squared_errors.std() / np.sqrt(n_users) / (2 * np.sqrt(squared_errors.mean()))
    )
    assert low < rmse_diff < high
    assert high - low == pytest.approx(2 * 1.96 * standard_error, rel=0.1)
