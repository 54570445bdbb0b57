"""Compare both leave-one-out audits with a brute-force reference that removes the rows and refits the model."""

from collections import defaultdict
from statistics import fmean

import pytest
from tasteweave.operators.others import sums_of_others
from tasteweave.plans.validation import run_cross_validation
from tests import examples
from tests.plain import ReferenceModel, root_mean_square
from tests.support import assert_rows_equal, make_df

MODES = [("spark", "all"), ("cramped", "higher_id")]


def influence_by_refitting(train, test, neighbors):
    model = ReferenceModel(train, neighbors)
    rows_by_voter = defaultdict(list)
    for user, item, rating in test:
        for voter in model.voters(user, item):
            rows_by_voter[voter].append((user, item, rating, model.predict(user, item)))
    for voter, rows in rows_by_voter.items():
        refit_model = ReferenceModel(
            [row for row in train if row[0] != voter], neighbors
        )
        comparisons = [
            (rating, before, refit_model.predict(user, item))
            for user, item, rating, before in rows
        ]
        rmses = (
            root_mean_square(row[0] - row[column] for row in comparisons)
            for column in (1, 2)
        )
        yield voter, len(rows), fmean(
            abs(before - after) for _, before, after in comparisons
        ), *rmses


def predictions_by_refitting(rows, neighbors="higher_id"):
    for user, user_ratings in ReferenceModel(rows).cells.items():
        for item, rating in user_ratings.items():
            refit_model = ReferenceModel(
                [row for row in rows if row[0] != user or row[1] != item], neighbors
            )
            yield user, item, rating, refit_model.predict(user, item), len(
                refit_model.voters(user, item)
            )


def test_cross_validation_reports_summary_and_largest_errors(spark, tmp_path):
    result = run_cross_validation(make_df(spark, examples.TRAIN), str(tmp_path))
    expected = list(predictions_by_refitting(examples.TRAIN))
    errors = sorted((abs(row[2] - row[3]) for row in expected), reverse=True)
    buckets = [
        sum(int(round(error, 9)) == bucket for error in errors) for bucket in range(5)
    ]
    assert_rows_equal(result.rows, expected)
    assert_rows_equal(
        result.summary, [(len(errors), *buckets, root_mean_square(errors))]
    )
    assert [
        abs(row.rating - row.prediction) for row in result.examples.collect()
    ] == pytest.approx(errors[:5])


@pytest.mark.parametrize("size, later_only", [("size", False), (None, True)])
def test_sums_of_others_across_blocks_ties_and_gaps(cramped, size, later_only):
    rows = [("large", i**2 // 40, i + 1, 200) for i in range(200)]
    rows += [("small", 3, 1, 2), ("small", 900, 2, 2), ("alone", 7, 5, 1)]

    def expected_sum(group, current_pos):
        group_rows = [(pos, value) for name, pos, value, _ in rows if name == group]
        return sum(
            value
            for pos, value in group_rows
            if pos > current_pos or (pos < current_pos and not later_only)
        )

    df = make_df(cramped, rows, "name string, at bigint, value bigint, size bigint")
    result = sums_of_others(df, ["name"], "at", {"rest": "value"}, size, later_only)
    assert_rows_equal(result, [(*row, expected_sum(*row[:2])) for row in rows])
