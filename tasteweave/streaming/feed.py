"""Parquet streaming source for the rating feed."""

from pyspark.sql import DataFrame, SparkSession

from tasteweave.settings import estimate_task_count
from tasteweave.sources.tables import FEED_SCHEMA
from tasteweave.streaming.runner import file_stream_reader


def read_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed events from the Parquet files that arrive in `folder`."""
    reader = file_stream_reader(spark).schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(feed: DataFrame, folder: str, n_batches: int = 3) -> DataFrame:
    """Replay a static feed as a stream in `n_batches` equal `received_at` windows, staged in a new `folder`.

    Use this to backfill or backtest a streaming job on historical data.
    """
    spark = feed.sparkSession
    received_seconds = "unix_seconds(received_at)"
    bound_exprs = [
        f"coalesce({agg_func}({received_seconds}), 0)" for agg_func in ("min", "max")
    ]
    min_ts, max_ts, n_events = feed.selectExpr(*bound_exprs, "count(*)").first()
    window_seconds = (max_ts - min_ts) // n_batches + 1
    files_per_batch = estimate_task_count(spark, n_events / n_batches)
    for start in range(min_ts, max_ts + 1, window_seconds):
        batch_df = feed.filter(
            f"{received_seconds} >= {start} AND {received_seconds} < {start + window_seconds}"
        )
        batch_df.repartition(files_per_batch).write.mode("append").parquet(folder)
    return read_feed(spark, folder, files_per_batch)
