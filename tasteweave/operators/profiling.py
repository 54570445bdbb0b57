"""Data profiling reports to review before training a model."""

from pyspark.sql import DataFrame

from tasteweave.functions import aliased_columns, inline_rows
from tasteweave.functions.numeric import MAX_RATING, MIN_RATING, pair_count, total
from tasteweave.operators.ids import distinct_ids
from tasteweave.operators.ratings import (
    ENTITY_KINDS,
    ENTITY_KEY,
    PAIR_KEY,
    explode_by_entity,
    valid_row_predicate,
    select_entity_kind,
    request_counts,
    union_ratings,
)
from tasteweave.operators.skew import lookup_join, lookup_join_both
from tasteweave.sources.scratch import materialize

COVERAGE_CATEGORIES = ("seen_pair", "known", "new_user", "new_item", "new_both")

# HyperLogLog sketches have 2^bits registers and a standard error of about 1.04 / sqrt(2^bits).
_TABLE_SKETCH_BITS = 14
_ITEM_SKETCH_BITS = 11


def quality_report(**tables: DataFrame) -> DataFrame:
    """Return one row per raw table with counts of its invalid rows and its valid but suspect rows."""
    return union_ratings(
        **{origin: _compute_quality_metrics(df) for origin, df in tables.items()}
    )


def _compute_quality_metrics(df: DataFrame) -> DataFrame:
    rating_counts = df.groupBy(*PAIR_KEY, "rating").agg(
        *aliased_columns(copies="count(*)")
    )
    is_out_of_range = f"rating NOT BETWEEN {MIN_RATING} AND {MAX_RATING}"
    pair_stats = rating_counts.groupBy(
        *PAIR_KEY, *aliased_columns(usable=valid_row_predicate())
    ).agg(
        *aliased_columns(
            n="sum(copies)",
            n_distinct="count(*)",
            n_off=total("copies", is_out_of_range),
        )
    )
    has_malformed_id = " OR ".join(
        f"{name} = '' OR {name} != trim({name})" for name in PAIR_KEY
    )
    metrics = aliased_columns(
        n_rows=total("n"),
        n_unusable=total("n", "NOT usable"),
        n_off_scale=total("n_off", "usable"),
        n_odd_id=total("n", f"usable AND ({has_malformed_id})"),
        n_copies=total("n - n_distinct", "usable"),
        n_conflicts="count_if(usable AND n_distinct > 1)",
    )
    return pair_stats.agg(*metrics)


def matrix_size(ratings: DataFrame) -> DataFrame:
    """Return one row with the size of the rating matrix and of the resulting similarity workload."""
    cells = explode_by_entity(request_counts(ratings), "n_rows")
    entity_stats = cells.groupBy(ENTITY_KEY).agg(
        *aliased_columns(n_rows="sum(n_rows)", degree="count(*)")
    )
    is_item = "kind = 'item'"
    n_users = "count_if(kind = 'user')"
    metrics = aliased_columns(
        n_ratings=total("n_rows", is_item),
        n_users=n_users,
        n_items=f"count_if({is_item})",
        n_cells=total("degree", is_item),
        n_pairs=pair_count(n_users),
        n_corated=total(pair_count("degree"), is_item),
        max_raters=f"coalesce(max(degree) FILTER (WHERE {is_item}), 0)",
    )
    return entity_stats.agg(*metrics)


def estimate_matrix_sizes(train: DataFrame, test: DataFrame) -> DataFrame:
    """Estimate distinct users, items and cells for each table and their union ("both"), scanning each once."""
    keys_by_metric = {
        "n_users": "user_id",
        "n_items": "item_id",
        "n_cells": "user_id, item_id",
    }
    sketches = {
        name: f"hll_sketch_agg(xxhash64({keys}), {_TABLE_SKETCH_BITS})"
        for name, keys in keys_by_metric.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in keys_by_metric
    }
    train, test = (
        df.agg(*aliased_columns(n_ratings="count(*)", **sketches))
        for df in (train, test)
    )
    table_sketches = union_ratings(train=train, test=test)
    exploded = table_sketches.selectExpr(
        "explode(array(origin, 'both')) AS origin", "n_ratings", *keys_by_metric
    )
    return exploded.groupBy("origin").agg(
        *aliased_columns(n_ratings="sum(n_ratings)", **estimates)
    )


def estimate_neighbor_counts(ratings: DataFrame) -> DataFrame:
    """Return each user's `n_items` and the estimated number of other users who rated any of those items.

    Builds one bounded-size HyperLogLog sketch of raters per item, then merges the sketches per user. The
    cost is linear in the number of cells, regardless of item popularity.
    """
    cells = materialize(ratings.select(PAIR_KEY).distinct())
    sketches = cells.groupBy("item_id").agg(
        *aliased_columns(
            raters=f"hll_sketch_agg(xxhash64(user_id), {_ITEM_SKETCH_BITS})"
        )
    )
    metrics = aliased_columns(
        n_items="count(*)",
        reach="greatest(hll_sketch_estimate(hll_union_agg(raters)) - 1, 0)",
    )
    return (
        lookup_join(cells, materialize(sketches), "item_id", "user_id")
        .groupBy("user_id")
        .agg(*metrics)
    )


def cold_start_coverage(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count the test rows and pairs in each of `COVERAGE_CATEGORIES`, based on the ids and pairs seen in `train`."""
    train_ids = materialize(distinct_ids(train))
    users, items = (
        select_entity_kind(train_ids, kind, f"true AS known_{kind}")
        for kind in ENTITY_KINDS
    )
    train_pairs = train.selectExpr(*PAIR_KEY, "true AS seen").distinct()
    test_pairs = lookup_join_both(request_counts(test), users, items, "left").join(
        train_pairs, PAIR_KEY, "left"
    )
    categorized = test_pairs.selectExpr(
        "n_rows AS n",
        """CASE WHEN seen THEN 'seen_pair'
                WHEN known_user AND known_item THEN 'known'
                WHEN known_item THEN 'new_user'
                WHEN known_user THEN 'new_item'
                ELSE 'new_both' END AS found""",
    )
    category_rows = [
        {
            "situation": f"'{name}'",
            "n_rows": total("n", f"found = '{name}'"),
            "n_pairs": f"count_if(found = '{name}')",
        }
        for name in COVERAGE_CATEGORIES
    ]
    return categorized.selectExpr(inline_rows(*category_rows))
