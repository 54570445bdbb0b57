"""Test streaming recovery from a failure after a micro-batch is written but before its checkpoint commit."""

import math
import os
import uuid
from functools import partial
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tasteweave.operators import online
from tasteweave.operators.factors import FactorModel
from tasteweave.operators.ratings import ENTITY_KINDS, OTHER_KIND
from tasteweave.sources.stored import StoredTable
from tasteweave.sources.tables import SCHEMAS
from tasteweave.streaming import jobs
from tasteweave.streaming.feed import read_feed
from tests import examples
from tests.support import (
    FEED_SCHEMA,
    HEADER,
    RATINGS_SCHEMA,
    make_arrow_table,
    assert_rows_equal,
    make_event,
    make_df,
    write_lines,
)


def delete_last_commit(job_dir):
    commits_dir = job_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restarts(spark, tmp_path, start_job, *batches, stops=True):
    """Write each event batch, process it with `start_job(feed, job_dir)`, and return the final table.

    If `stops` is true, delete the last checkpoint commit after each run to force a replay on restart.
    """
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    input_dir.mkdir(parents=True)
    for events in batches:
        pq.write_table(
            make_arrow_table(events, FEED_SCHEMA), input_dir / f"{uuid.uuid4()}.parquet"
        )
        result = start_job(read_feed(spark, str(input_dir)), str(job_dir)).result()
        if stops:
            delete_last_commit(job_dir)
    return result


@pytest.fixture(scope="module")
def model(spark):
    users = make_df(
        spark, [("u", [1.0, 1.0, 0.0]), ("damaged", [1.0])], SCHEMAS["user_vectors"]
    )
    return FactorModel.of_vectors(
        users, make_df(spark, [("i", [1.0, 1.0, 1.0])], SCHEMAS["item_vectors"])
    )


def test_uploads_are_ingested_exactly_once_regardless_of_file_age(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    for name, mtime in (("a.csv", 1_700_000_000), ("b.csv", 1_600_000_000)):
        os.utime(
            write_lines(input_dir / name, HEADER, "u,i,1", "u,i", "u,i,1"),
            (mtime, mtime),
        )
        ratings = jobs.ingest_uploads(spark, str(input_dir), str(job_dir)).result()
        delete_last_commit(job_dir)
    assert_rows_equal(ratings, [("a.csv", "u", "i", 1.0), ("b.csv", "u", "i", 1.0)] * 2)
    quarantine = StoredTable(spark, f"{job_dir}/quarantine").read()
    assert_rows_equal(
        quarantine, [(name, 3, "u,i", "too_few_fields") for name in ("a.csv", "b.csv")]
    )


def test_stale_events_do_not_override_newer_updates_or_deletes(spark, tmp_path):
    latest_ratings = run_with_restarts(
        spark,
        tmp_path,
        jobs.keep_latest_ratings,
        [
            make_event(5, "u", "kept", 4.0, day=9),
            make_event(6, "u", "gone", None, day=9),
            make_event(7, "u", "x", 1.0),
        ],
        [
            make_event(8, "u", "kept", 1.0),
            make_event(9, "u", "gone", 5.0),
            make_event(10, "u", "x", None),
            make_event(2, "u", "tie", 2.0),
        ],
        [make_event(1, "u", "tie", 3.0), make_event(7, "u", "x", 1.0)],
    )
    assert_rows_equal(latest_ratings, [("u", "kept", 4.0, 5), ("u", "tie", 2.0, 2)])


def test_user_means_count_each_event_once(spark, tmp_path):
    history = make_df(spark, [("u", "i", 1.0), ("u", "i", 1.0), ("idle", "i", 2.0)])
    means = run_with_restarts(
        spark,
        tmp_path,
        lambda feed, job_dir: jobs.maintain_user_means(history, feed, job_dir),
        [make_event(1, "u", "i", 5.0, day=30), make_event(2, "u", "i", None)],
        [
            make_event(1, "u", "i", 5.0, day=30),
            make_event(3, "u", "i", 3.0),
            make_event(4, "new", "i", 4.0),
        ],
    )
    assert_rows_equal(means, [("u", 4, 2.5), ("idle", 1, 2.0), ("new", 1, 4.0)])


def test_scoring_builds_model_once_across_restarts(spark, tmp_path):
    events = [make_event(event_id, *row) for event_id, row in enumerate(examples.TEST)]
    predictions = run_with_restarts(
        spark,
        tmp_path,
        lambda feed, job_dir: jobs.score_with_neighbors(
            make_df(spark, examples.TRAIN), feed, job_dir
        ),
        events[:6],
        events[4:],
    )
    assert_rows_equal(
        predictions,
        [(event_id, *case[:4]) for event_id, case in enumerate(examples.CASES)],
    )
    assert len(StoredTable(spark, f"{tmp_path}/job/model/graph").versions) == 1


def test_late_events_are_aggregated_by_event_date(spark, tmp_path, model):
    daily_df = run_with_restarts(
        spark,
        tmp_path,
        lambda feed, job_dir: jobs.monitor_daily_error(model, feed, job_dir),
        [make_event(1, "u", "i", 3.0), make_event(2, "damaged", "i", 3.0, day=30)],
        [
            make_event(1, "u", "i", 3.0),
            make_event(3, "u", "i", 5.0),
            make_event(4, "u", "new", 1.0),
        ],
    )
    metrics_df = daily_df.selectExpr("string(rated_on)", "n_events", "n_scored", "rmse")
    assert_rows_equal(
        metrics_df, [("2024-03-01", 3, 2, math.sqrt(5)), ("2024-03-30", 1, 0, None)]
    )


def test_refresh_factors_predicts_before_updating_and_is_idempotent_on_replay(
    spark, tmp_path, model
):
    batches = [
        [make_event(i, "u", "i", 5.0), make_event(10 + i, "new", "other", 1.0)]
        for i in range(3)
    ]
    baseline_df, replayed_df = (
        run_with_restarts(
            spark,
            tmp_path / str(stops),
            lambda *args: jobs.refresh_factors(model, *args),
            *batches,
            stops=stops,
        )
        for stops in (False, True)
    )
    assert_rows_equal(replayed_df, baseline_df.collect())
    predictions = dict(baseline_df.select("event_id", "prediction").collect())
    assert 2.0 == predictions[0] < predictions[1] < predictions[2] < 5.0
    assert predictions[10] is None
    assert 1.0 < predictions[12] < predictions[11] < 2.0


def test_backlog_processing_matches_incremental_processing(spark, tmp_path, model):
    daily_batches = [
        [make_event(1, "new", "i", 1.0), make_event(2, "u", "i", 5.0)],
        [make_event(3, "u", "other", 2.0, day=2)],
    ]
    daily_batches += [
        [make_event(4, "new", "other", 3.0, day=5), make_event(5, "u", "i", 5.0, day=5)]
    ]
    start_job = partial(jobs.refresh_factors, model)
    incremental_df = run_with_restarts(
        spark, tmp_path / "in time", start_job, *daily_batches
    )
    backlog_rows = run_with_restarts(
        spark, tmp_path / "backlog", start_job, sum(reversed(daily_batches), [])
    ).collect()
    assert_rows_equal(incremental_df, backlog_rows)
    assert [
        row.event_id
        for row in sorted(backlog_rows)
        if row.prediction not in (None, 2.0)
    ] == [4, 5]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_online_updates_match_in_memory_recursive_least_squares(request, session):
    session = request.getfixturevalue(session)
    rng = np.random.default_rng(1)
    users = ["guest"] * 20 + [f"u{n}" for n in range(20)]
    items = [f"i{n}" for n in range(30)]
    days = [-1, 0, 2, 9, 10, 100]
    events = [
        (
            n,
            *(
                rng.choice(choices).item()
                for choices in (users, items, [1.0, 4.0, 5.0], days)
            ),
        )
        for n in range(90)
    ]
    initial_vectors = {
        (kind, f"{kind[0]}{n}"): rng.normal(1, 0.3, 3)
        for kind in ENTITY_KINDS
        for n in range(12)
    }
    mean_vectors = {
        kind: np.mean(
            [x for key, x in initial_vectors.items() if key[0] == kind], axis=0
        )
        for kind in ENTITY_KINDS
    }
    normal_equations = {
        key: [4 * np.eye(3), 4 * x] for key, x in initial_vectors.items()
    }
    expected = []

    def solve_vector(*key):
        return np.linalg.solve(
            *normal_equations.setdefault(key, [2 * np.eye(3), 2 * mean_vectors[key[0]]])
        )

    for day in days:
        day_events = [
            (n, {"user": user, "item": item}, rating)
            for n, user, item, rating, event_day in events
            if event_day == day
        ]
        for n, ids, _ in day_events:
            is_known = all(key in normal_equations for key in ids.items())
            expected.append(
                (
                    n,
                    (
                        float(
                            solve_vector("user", ids["user"])
                            @ solve_vector("item", ids["item"])
                        )
                        if is_known
                        else None
                    ),
                )
            )
        for (kind, other_kind), (_, ids, rating) in product(
            OTHER_KIND.items(), day_events
        ):
            _ = solve_vector(kind, ids[kind])
            y = solve_vector(other_kind, ids[other_kind])
            gram, moment = normal_equations[kind, ids[kind]]
            normal_equations[kind, ids[kind]] = [
                gram + np.outer(y, y),
                moment + rating * y,
            ]

    factor_rows = [(*key, x.tolist()) for key, x in initial_vectors.items()]
    initial_model = FactorModel.of_factors(
        make_df(session, factor_rows, "kind string, id string, features array<double>")
    )
    feed = make_df(session, events, f"event_id bigint, {RATINGS_SCHEMA}, step bigint")
    predictions, state = online.predict_and_update(
        online.build_initial_state(initial_model),
        feed,
        online.compute_mean_vectors(initial_model),
        3,
    )
    assert_rows_equal(predictions.select("event_id", "prediction"), expected)
    updated_keys = {key for row in events for key in zip(ENTITY_KINDS, row[1:3])}
    assert_rows_equal(
        state.select("kind", "id", "features"),
        [(*key, solve_vector(*key).tolist()) for key in updated_keys],
    )
