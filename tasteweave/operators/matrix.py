"""The integer-encoded rating matrix used by the expensive operators.

Pairwise aggregations and iterative algorithms shuffle ids repeatedly. Eight-byte codes make that several
times cheaper than strings, and the encoding preserves id order, so comparisons and tie-breaks are unchanged.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame

from tasteweave.functions import aliased_columns
from tasteweave.operators.circles import with_communities
from tasteweave.operators.ratings import (
    ENTITY_KINDS,
    ENTITY_KEY,
    OTHER_KIND,
    PAIR_KEY,
    explode_by_entity,
    cell_statistics,
    select_entity_kind,
)
from tasteweave.operators.skew import (
    fits_broadcast,
    collect_hot_key_counts,
    lookup_join,
    lookup_join_both,
)
from tasteweave.settings import HOT_KEY_ROWS
from tasteweave.sources.scratch import with_row_ids
from tasteweave.sources.stages import StageRunner, keep_for_this_run

BASE_RATING_EXPR = "rint(greatest(min(rating), least(max(rating), 0)))"


@dataclass(frozen=True)
class RatingMatrix:
    """Encoded users, items and cells, each stored once.

    `members` has one row per user and per item: kind, id, code, `circle` (its community), n_cells, n_ratings,
    mean_rating, `varies` (not all its cells are equal) and `base`. Users and items share one range of codes.
    The base is an integer near the entity's smallest-magnitude rating. It is subtracted from ratings
    before squaring, so that a large common offset does not cause a loss of precision.

    `cells` has the columns of `cell_statistics`, keyed by the codes `user` and `item`. Entity statistics needed
    downstream are denormalized into it to avoid a skewed join in each step. `circle` is the user's community.

    The other fields are planning statistics: the codes that need salted joins, the rater count of the most
    popular item, the approximate number of cell pairs sharing an item, and whether any entities share a community.
    """

    members: DataFrame
    cells: DataFrame
    hot_codes: list[int]
    max_raters: int
    n_matches: float
    has_circles: bool

    @classmethod
    def of(
        cls, ratings: DataFrame, run_stage: StageRunner = keep_for_this_run
    ) -> "RatingMatrix":
        codes = run_stage("codes", lambda: _assign_id_codes(ratings))
        cells = run_stage("cells", lambda: _cells(ratings, codes))
        entities = run_stage("means", lambda: _build_entity_stats(cells, codes))
        max_cells, max_raters, n_matches, has_communities = entities.selectExpr(
            "coalesce(max(n_cells), 0)",
            "coalesce(max(n_cells) FILTER (WHERE kind = 'item'), 0)",
            "coalesce(sum(n_cells / 2 * n_cells) FILTER (WHERE kind = 'item'), 0)",
            "count_if(circle != code) > 0",
        ).first()
        has_hot_keys = max_cells > HOT_KEY_ROWS.of(ratings.sparkSession)
        hot_codes = (
            [entity.code for entity in collect_hot_key_counts(entities, "n_cells")]
            if has_hot_keys
            else []
        )
        enriched_cells = run_stage(
            "coded_cells", lambda: _join_entity_stats(cells, entities, hot_codes)
        )
        return cls(
            entities, enriched_cells, hot_codes, max_raters, n_matches, has_communities
        )

    def codes_of(self, kind: str, *expressions: str) -> DataFrame:
        """Select the codes of one entity kind, aliased as `user` or `item`, along with `expressions`."""
        return self.members.filter(f"kind = '{kind}'").selectExpr(
            f"code AS {kind}", *expressions
        )

    def code_pairs(self, pairs: DataFrame) -> DataFrame:
        """Replace the ids of distinct pairs with `user`, `item`, `circle` and `item_circle`, dropping pairs with an unknown id."""
        users = select_entity_kind(self.members, "user", "code AS user", "circle")
        items = select_entity_kind(
            self.members, "item", "code AS item", "circle AS item_circle"
        )
        return lookup_join_both(pairs, users, items).drop(*PAIR_KEY)

    def name_members(
        self, users: DataFrame, items: DataFrame, *stat_cols: str
    ) -> DataFrame:
        """Decode rows keyed by the codes `user` and `item` into one table of (kind, id, *stat_cols, ...)."""
        combined = users.withColumnRenamed("user", "code").unionByName(
            items.withColumnRenamed("item", "code")
        )
        return (
            self.members.selectExpr(*ENTITY_KEY, "code", *stat_cols)
            .join(combined, "code")
            .drop("code")
        )

    def name_pairs(self, pairs: DataFrame, *stat_cols: str) -> DataFrame:
        """Add the decoded ids `user_a` and `user_b` to rows with the user codes `a` and `b`.

        Each `members` column in `stat_cols` is added too, with the suffixes `_a` and `_b`.
        """
        users = self.members.filter("kind = 'user'")
        a, b = (
            users.selectExpr(
                f"code AS {side}",
                f"id AS user_{side}",
                *[f"{name} AS {name}_{side}" for name in stat_cols],
            )
            for side in "ab"
        )
        return lookup_join_both(pairs, a, b, hot=self.hot_codes, on=("a", "b"))


def _assign_id_codes(ratings: DataFrame) -> DataFrame:
    ids = (
        explode_by_entity(ratings)
        .groupBy(ENTITY_KEY)
        .agg(*aliased_columns(n_ratings="count(*)"))
    )
    return ids.orderBy(ENTITY_KEY).selectExpr(
        "*", "monotonically_increasing_id() AS code"
    )


def _cells(ratings: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute `cell_statistics` keyed by code. If `codes` cannot be broadcast, join on id hashes to shrink the shuffle."""
    df, hot_entities = ratings.select(*PAIR_KEY, "rating"), []
    if not fits_broadcast(codes):
        seed = next(seed for seed in count() if _is_collision_free(codes, seed))
        codes = codes.select(
            "kind", *aliased_columns(id=_hash_expr("id", seed)), "code", "n_ratings"
        )
        df = df.select(
            *aliased_columns(**{name: _hash_expr(name, seed) for name in PAIR_KEY}),
            "rating",
        )
        hot_entities = collect_hot_key_counts(codes, "n_ratings")
    hot_ids = {
        kind: [entity.id for entity in hot_entities if entity.kind == kind]
        for kind in ENTITY_KINDS
    }
    # A pair can have too many duplicates for one task only if both its user and its item are hot keys.
    both_hot = all(hot_ids.values())
    df = with_row_ids(df, "_row") if both_hot else df
    # The aggregation reuses the last join's partitioning if that join is unsalted and its key is a grouping key.
    last_kind = "user" if hot_ids["item"] else "item"
    for kind in (OTHER_KIND[last_kind], last_kind):
        lookup = select_entity_kind(
            codes, kind, f"code AS {kind}", f"n_ratings AS {kind}_rows"
        )
        df = lookup_join(
            df,
            lookup,
            f"{kind}_id",
            "_row" if both_hot else f"{OTHER_KIND[kind]}_id",
            hot=hot_ids[kind],
        )
    partition_cols = [] if both_hot else [f"{last_kind}_id"]
    return cell_statistics(
        df, pair=[*partition_cols, *ENTITY_KINDS, "user_rows", "item_rows"]
    ).drop(*partition_cols)


def _hash_expr(column: str, seed: int) -> str:
    return f"xxhash64({seed}, {column})"


def _is_collision_free(codes: DataFrame, seed: int) -> bool:
    return (
        codes.groupBy("kind", *aliased_columns(key=_hash_expr("id", seed)))
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def _build_entity_stats(cells: DataFrame, codes: DataFrame) -> DataFrame:
    entity_aggs = aliased_columns(
        n_cells="count(*)",
        mean_rating="sum(n_rows * row_mean) / sum(n_rows)",
        varies="min(rating) < max(rating)",
        base=BASE_RATING_EXPR,
    )
    exploded = cells.selectExpr(
        "explode(array(user, item)) AS code", "rating", "n_rows", "row_mean"
    )
    return with_communities(
        codes.join(exploded.groupBy("code").agg(*entity_aggs), "code"), cells
    )


def _join_entity_stats(
    cells: DataFrame, entities: DataFrame, hot_codes: list[int]
) -> DataFrame:
    users = entities.filter("kind = 'user'").selectExpr(
        "code AS user",
        "mean_rating AS user_mean",
        "base AS user_base",
        "varies AS user_varies",
        "n_cells AS n_rated",
        "circle",
    )
    items = entities.filter("kind = 'item'").selectExpr(
        "code AS item", "n_cells AS n_raters", "circle AS item_circle"
    )
    return lookup_join_both(
        cells.drop("user_rows", "item_rows"),
        items,
        users,
        hot=hot_codes,
        on=("item", "user"),
    )
