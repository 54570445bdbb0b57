"""Jobs that persist id dictionaries and the ratings encoded with them."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tasteweave.operators import ids
from tasteweave.sources.scratch import materialize
from tasteweave.sources.stored import StoredTable, publish


def store_dictionaries(ratings: DataFrame, path: str) -> DataFrame:
    """Rebuild the user and item id dictionaries from `ratings` and overwrite the table at `path`."""
    return publish(ids.build_id_dictionaries(ratings), path)


def extend_dictionaries(ratings: DataFrame, path: str) -> DataFrame:
    """Append new ids from `ratings` to the dictionaries at `path`, creating the table if needed.

    Existing indices never change. Returns all entries, with `is_new` true for those added by this call.
    """
    table = StoredTable(
        ratings.sparkSession, path, schema="kind string, id string, idx int"
    )
    existing_entries = table.read()
    new_entries = materialize(ids.build_new_entries(existing_entries, ratings))
    if not (table.exists() and new_entries.isEmpty()):
        table.append(new_entries)
    return existing_entries.withColumn("is_new", lit(False)).union(
        new_entries.withColumn("is_new", lit(True))
    )


def store_encoded(ratings: DataFrame, base_dir: str, extend: bool = False) -> DataFrame:
    """Overwrite the encoded ratings in `base_dir`, alongside their dictionaries, and return the stored rows.

    Ids are reindexed unless `extend` is set, which preserves the indices from earlier runs. The ratings are
    labelled with their dictionary version, so they can still be decoded after an interrupted run.
    """
    spark = ratings.sparkSession
    path = f"{base_dir}/dictionaries"
    dictionaries = (extend_dictionaries if extend else store_dictionaries)(
        ratings, path
    )
    table = StoredTable(spark, f"{base_dir}/ratings")
    label = f"{StoredTable(spark, path).versions[-1].number}_{uuid.uuid4().hex}"
    table.replace(ids.encode_ids(ratings, dictionaries), label)
    return table.read()


def load_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the ratings written by `store_encoded` and restore their original ids."""
    ratings_table = StoredTable(spark, f"{base_dir}/ratings")
    encoded = ratings_table.read()
    dictionaries = StoredTable(spark, f"{base_dir}/dictionaries")
    if version := ratings_table.last_label().partition("_")[0]:
        dictionaries = dictionaries.as_of(int(version))
    return ids.decode_ids(encoded, dictionaries.read())
