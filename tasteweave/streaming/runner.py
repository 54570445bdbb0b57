"""Start streaming queries with exactly-once writes to stored tables.

After a restart, Spark replays a micro-batch with the same batch id. Writes are idempotent: each is
labeled with that id and skipped if the table already has the label.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tasteweave.session import with_defaults
from tasteweave.sources.scratch import materialize, scratch_scope

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that includes old files. By default, Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def start(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    interval: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, batch_label)` per micro-batch, checkpointed under `folder`.

    With a trigger `interval` such as "1 minute", the query runs until stopped; without one, it terminates
    after processing all available data. Each batch is passed through `prepare` and materialized first, so
    stateful operators run once per batch and `process_batch` can use adaptive query execution, which is
    unavailable in streaming queries.

    There is no watermark, so state grows with the feed. It is therefore stored off-heap in RocksDB unless
    the session configures another state store.
    """
    spark = stream.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(materialize(prepare(batch_df), spark), f"batch_{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with with_defaults(spark, _STATE_DEFAULTS):
        return writer.start(checkpointLocation=f"{folder}/progress")
