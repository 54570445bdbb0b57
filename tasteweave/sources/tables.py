"""Schemas and a reader for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "user_id string, item_id string, rating double"
LINES_SCHEMA = "line_no bigint, line string"
FEED_SCHEMA = f"event_id bigint, {RATINGS_SCHEMA}, withdrawn boolean, rated_at timestamp, received_at timestamp"

SCHEMAS = {
    "train_ratings": RATINGS_SCHEMA,
    "test_ratings": RATINGS_SCHEMA,
    "train_lines": LINES_SCHEMA,
    "test_lines": LINES_SCHEMA,
    "panel_lines": LINES_SCHEMA,
    "upload_lines": f"file_name string, {LINES_SCHEMA}",
    "rating_feed": FEED_SCHEMA,
    "outside_scores": "user_id string, item_id string, score double",
    "user_vectors": "user_id string, features array<double>",
    "item_vectors": "item_id string, features array<double>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
