"""Queries that profile, reshape and encode the rating tables."""

from pyspark.sql import DataFrame, SparkSession

from tasteweave.operators import graph, ids, lists, ordering, profiling, ratings
from tasteweave.plans import encoding
from tasteweave.queries.inputs import DataFolder
from tasteweave.sources.scratch import scratch_path


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows, out-of-range ratings, malformed ids, duplicates and conflicts in train and test."""
    data = DataFolder(spark, data_dir)
    return profiling.quality_report(
        train=data.table("train_ratings"), test=data.table("test_ratings")
    )


def matrix_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact size of the train matrix and of the pairwise similarity workload."""
    return profiling.matrix_size(DataFolder(spark, data_dir).train())


def approx_matrix_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, item and cell counts in train, test and their union using sketches."""
    return profiling.estimate_matrix_sizes(
        *DataFolder(spark, data_dir).train_and_test()
    )


def approx_neighbor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users share a rated item with each user, using sketches."""
    return profiling.estimate_neighbor_counts(DataFolder(spark, data_dir).train())


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows and pairs by whether the pair, user or item appears in train."""
    return profiling.cold_start_coverage(*DataFolder(spark, data_dir).train_and_test())


def request_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-item pairs in test with their row counts."""
    return ratings.request_counts(DataFolder(spark, data_dir).test())


def union_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test rows, tagging each with its origin."""
    data = DataFolder(spark, data_dir)
    return ratings.union_ratings(train=data.train(), test=data.test())


def rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train matrix, keeping the highest rating for each user-item pair."""
    return ratings.rating_cells(DataFolder(spark, data_dir).train())


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the train matrix by user and item."""
    return ordering.sort_by_key(rating_cells(spark, data_dir))


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating for each user in train."""
    return ratings.user_means(DataFolder(spark, data_dir).train())


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and user pairs in train."""
    return ratings.user_counts(DataFolder(spark, data_dir).train())


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the full list of items and ratings for each user in train."""
    return lists.user_profiles(DataFolder(spark, data_dir).train())


def user_profile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect user profiles in pages of 1000 entries, for users with too many ratings to fit in one row."""
    return lists.collect_paged_lists(DataFolder(spark, data_dir).train(), "user_id")


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the set of items rated by each user in train."""
    return lists.user_item_sets(DataFolder(spark, data_dir).train())


def item_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the set of users who rated each item in train."""
    return lists.item_user_sets(DataFolder(spark, data_dir).train())


def rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and items in the rating graph's 10-core, where every node has degree at least 10."""
    return graph.rating_k_core(DataFolder(spark, data_dir).train())


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user and item ids across train and test."""
    return ids.distinct_ids(union_ratings(spark, data_dir))


def id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return dictionaries mapping the user and item ids in train and test to dense integer indices."""
    return encoding.store_dictionaries(
        union_ratings(spark, data_dir), scratch_path(spark, "dictionaries")
    )


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the train and test rows with ids encoded as dense integer indices."""
    return encoding.store_encoded(
        union_ratings(spark, data_dir), scratch_path(spark, "encoded")
    )


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the train and test rows with integer-encoded ids, then read them back and decode the ids."""
    encoded_dir = scratch_path(spark, "encoded")
    encoding.store_encoded(union_ratings(spark, data_dir), encoded_dir)
    return encoding.load_decoded(spark, encoded_dir)
