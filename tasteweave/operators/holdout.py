"""Deterministic train/test split of a rating history, based only on the ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring, when

from tasteweave.functions import aliased_columns, quote_identifiers
from tasteweave.operators.skew import find_hot_keys, lookup_join
from tasteweave.sources.scratch import materialize, with_row_ids

_PAIR_DIGEST = "unhex(sha2(user_id || ',' || item_id, 256))"


def split_per_user(ratings: DataFrame, one_in: int = 5) -> DataFrame:
    """Add `origin`: "test" for 1 / `one_in` of each user's distinct items, rounded down, and "train" for the rest.

    Holds out the first items ordered by the SHA-256 of "user,item", so the split is independent of row order and
    ratings, and all rows of a pair land in the same split. Ids must not contain commas. To avoid skew, a hot user's
    items are ranked in blocks that share a digest prefix, and only the block sizes are processed in a single task.
    """
    if one_in < 2:
        raise ValueError(
            f"one_in must be at least 2, so that every test user stays in train, not {one_in}"
        )
    hashed = with_row_ids(ratings.selectExpr("*", f"{_PAIR_DIGEST} AS _digest"), "_row")
    pairs = materialize(hashed.select("user_id", "_digest").distinct())
    is_hot = col("user_id").isin(find_hot_keys(pairs, "user_id"))
    pairs_with_block = pairs.withColumn(
        "block", substring("_digest", 1, when(is_hot, 2).otherwise(0))
    )
    block_sizes = pairs_with_block.groupBy("user_id", "block").agg(
        *aliased_columns(size="count(*)")
    )
    n_items, running_total = (
        f"sum(size) OVER (PARTITION BY user_id {order_by})"
        for order_by in ("", "ORDER BY block")
    )
    quotas = block_sizes.selectExpr(
        "user_id",
        "block",
        f"{n_items} DIV {one_in} - ({running_total} - size) AS quota",
    )

    rank_expr = (
        "row_number() OVER (PARTITION BY user_id, block ORDER BY _digest) AS place"
    )
    ranked = pairs_with_block.join(
        quotas.filter("quota > 0"), ["user_id", "block"]
    ).selectExpr("*", rank_expr)
    held_out = materialize(
        ranked.filter("place <= quota").selectExpr("_digest", "'test' AS _origin")
    )
    labeled = lookup_join(hashed, held_out, "_digest", "_row", "left")
    return labeled.selectExpr(
        "coalesce(_origin, 'train') AS origin", *quote_identifiers(ratings.columns)
    )
