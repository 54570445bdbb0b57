"""Test recovery from executor loss, which drops shuffle files and cached blocks and reduces parallelism."""

import pytest
from tasteweave.operators.neighborhood import NeighborhoodModel
from tasteweave.operators.ratings import request_pairs
from tasteweave.operators.sweeps import SweepLayout
from tasteweave.queries.inputs import DataFolder
from tasteweave.sources.scratch import materialize
from tests import examples
from tests.support import assert_rows_equal, make_df


def simulate_executor_loss(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("session", ["spark", "cramped"], ids=["broadcast", "salted"])
def test_sweep_layout_preserves_rows_after_cache_loss_and_reduced_parallelism(
    request, monkeypatch, session
):
    spark = request.getfixturevalue(session)
    cells = materialize(
        spark.range(100).selectExpr("id DIV 90 AS user", "id + 10 AS item")
    )
    values = make_df(spark, [(0, 1.0), (1, 2.0)], "user bigint, value double")
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 16)
    with SweepLayout(cells, hot_codes=[0]) as layout:
        simulate_executor_loss(spark)
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
        assert layout.attach("user", values).count() == 100


def test_predictions_are_unchanged_after_executor_loss(cramped, odd_dir):
    train, test = DataFolder(cramped, odd_dir).train_and_test()
    predictions = NeighborhoodModel.fit(train).predict(request_pairs(test))
    expected = predictions.collect()
    simulate_executor_loss(cramped)
    assert_rows_equal(predictions, expected)
