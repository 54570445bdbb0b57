"""Partitioning by community (`circle`): users who rate similar items, e.g. in one town, and items with similar raters.

When partitioning by community, most vectors and lists are needed in only one or two tasks. Partitioning by entity
replicates them to nearly one task per rating. Communities only affect data locality, never results.
They are detected with a few iterations of label propagation (Raghavan et al., Physical Review E 76, 2007).
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from tasteweave.functions import aliased_columns, inline_rows
from tasteweave.operators.ratings import ENTITY_KINDS
from tasteweave.settings import (
    BLOCK_ROWS,
    CLUSTER_CELLS,
    HOT_KEY_ROWS,
    get_shuffle_partitions,
    estimate_task_count,
)
from tasteweave.sources.scratch import materialize

_MOST_ROWS_HELD = 2_000_000


def with_communities(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the community of each `code` as `circle`, given materialized cells with `user_rows` and `item_rows`.

    Hot-key entities span many communities, so each gets a singleton community identified by its code. In a small
    matrix, every entity gets a singleton community.
    """
    spark, n_cells = cells.sparkSession, cells.count()
    if n_cells <= CLUSTER_CELLS.of(spark):
        return members.selectExpr("*", "code AS circle")
    edges = cells.filter(
        f"greatest(user_rows, item_rows) <= {min(BLOCK_ROWS.of(spark), HOT_KEY_ROWS.of(spark))}"
    )
    max_edges = max(
        HOT_KEY_ROWS.of(spark), n_cells // (8 * get_shuffle_partitions(spark))
    )
    communities = _cut(
        materialize(_propagate_labels(edges, hash_join_task_count(spark, n_cells))),
        max_edges,
    )
    return members.join(communities, "code", "left").withColumn(
        "circle", expr("coalesce(circle, code)")
    )


def _argmax_expr(count: str, name: str) -> str:
    """Build an aggregate for the `name` with the highest `count`. Its hash breaks ties consistently across groups."""
    return f"max_by({name}, {count} + xxhash64({name}) / pow(2, 65))"


def _propagate_labels(edges: DataFrame, n_tasks: int) -> DataFrame:
    """Run label propagation and return (is_user, code, label, n_links).

    Each user's initial label is their most popular item. Items, users, then items again adopt the most common
    label among their neighbors. Labels are stored on the edges, so each step takes one shuffle and no join.
    """
    initial_label = (
        f"{_argmax_expr('item_rows', 'item')} OVER (PARTITION BY user) AS label"
    )
    edges = edges.repartition(n_tasks, "user").selectExpr(*ENTITY_KINDS, initial_label)
    for side in ("item", "user"):
        label_counts = edges.repartition(n_tasks, side).selectExpr(
            "*", f"count(*) OVER (PARTITION BY {side}, label) AS n"
        )
        edges = label_counts.selectExpr(
            *ENTITY_KINDS,
            f"{_argmax_expr('n', 'label')} OVER (PARTITION BY {side}) AS label",
        )
    endpoints = edges.selectExpr(
        inline_rows(
            {"is_user": "true", "code": "user"}, {"is_user": "false", "code": "item"}
        ),
        "label",
    )
    label_counts = endpoints.groupBy("is_user", "code", "label").agg(
        *aliased_columns(n="count(*)")
    )
    return label_counts.groupBy("is_user", "code").agg(
        *aliased_columns(label=_argmax_expr("n", "label"), n_links="sum(n)")
    )


def _cut(entity_labels: DataFrame, max_edges: int) -> DataFrame:
    """Return (code, circle), splitting labels with over `max_edges` edges by hash. Only a few can be that large."""
    keys = ["is_user", "label"]
    oversized_labels = (
        entity_labels.groupBy(keys)
        .agg(*aliased_columns(n_parts=f"ceil(sum(n_links) / {max_edges})"))
        .filter("n_parts > 1")
    )
    community_expr = "if(n_parts IS NULL, label, xxhash64(label, pmod(xxhash64(code), n_parts))) AS circle"
    return entity_labels.join(broadcast(oversized_labels), keys, "left").selectExpr(
        "code", community_expr
    )


def task_id_expr(home: str, n_tasks: int) -> str:
    return f"int(pmod(xxhash64({home}), {n_tasks}))"


def repartition_by_task(
    rows: DataFrame, n_tasks: int, home: str | None = None
) -> DataFrame:
    """Repartition by `task`, first deriving it with `task_id_expr` if the partition key column `home` is given.

    Downstream joins, aggregations and windows need no further shuffle as long as their keys include `task`.
    """
    with_task = (
        rows.withColumn("task", expr(task_id_expr(home, n_tasks))) if home else rows
    )
    return with_task.repartitionById(n_tasks, col("task"))


def colocated_lookup(
    partitioned: DataFrame,
    lookup: DataFrame,
    on: str,
    task_keys: DataFrame,
    n_tasks: int,
) -> DataFrame:
    """Join rows partitioned by `task` to a lookup table with unique keys, without reshuffling those rows.

    `task_keys` has the `task` and join key of every such row. Each lookup row is sent once to each task that needs it.
    """
    replicated = task_keys.select("task", on).distinct().join(lookup, on)
    return partitioned.join(
        repartition_by_task(replicated, n_tasks).hint("shuffle_hash"), ["task", on]
    )


def hash_join_task_count(spark: SparkSession, rows: float) -> int:
    """Return the number of tasks needed to fit `rows` rows in hash tables, which cannot spill to disk."""
    return max(
        estimate_task_count(spark, rows, _MOST_ROWS_HELD),
        math.ceil(rows / _MOST_ROWS_HELD),
    )
