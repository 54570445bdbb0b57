"""Latent factor model: the predicted rating is the dot product of a user vector and an item vector."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tasteweave.functions import quote_identifiers, vectors
from tasteweave.functions.numeric import snap_to_zero
from tasteweave.operators import ridge
from tasteweave.operators.circles import (
    colocated_lookup,
    task_id_expr,
    hash_join_task_count,
    repartition_by_task,
)
from tasteweave.operators.matrix import RatingMatrix
from tasteweave.operators.ratings import (
    ENTITY_KINDS,
    cell_statistics,
    select_entity_kind,
)
from tasteweave.operators.skew import (
    find_hot_keys,
    isin_predicate,
    lookup_join,
    lookup_join_both,
)


@dataclass(frozen=True)
class FactorModel:
    """`users` has (user_id, features) and `items` has (item_id, features), one row per id."""

    users: DataFrame
    items: DataFrame
    rank: int = 3

    @classmethod
    def of_vectors(
        cls, users: DataFrame, items: DataFrame, rank: int = 3
    ) -> "FactorModel":
        """Build a model from unvalidated tables. Ids with an invalid vector are treated as unknown."""
        return cls(
            filter_valid_vectors(users, rank), filter_valid_vectors(items, rank), rank
        )

    @classmethod
    def of_factors(cls, factors: DataFrame, rank: int = 3) -> "FactorModel":
        """Build a model from a single (kind, id, features) table, the format written by training."""
        return cls(
            select_entity_kind(factors, "user", "features"),
            select_entity_kind(factors, "item", "features"),
            rank,
        )

    def factors(self) -> DataFrame:
        users = self.users.selectExpr("'user' AS kind", "user_id AS id", "features")
        return users.union(self.items.selectExpr("'item'", "item_id", "features"))

    def predict(self, pairs: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Add the unclamped `prediction`. Rows with an unknown id are dropped, or get null with `keep_cold`."""
        users = self.users.selectExpr("user_id", "features AS user_features")
        items = self.items.selectExpr("item_id", "features AS item_features")
        joined = lookup_join_both(
            pairs, users, items, "left" if keep_cold else "inner", repeats=True
        )
        dot_product = vectors.dot("user_features", "item_features", self.rank)
        return joined.selectExpr(
            *quote_identifiers(pairs.columns),
            f"{snap_to_zero(dot_product)} AS prediction",
        )


def predict_by_community(
    matrix: RatingMatrix, models: Mapping[str, FactorModel], pairs: DataFrame
) -> DataFrame:
    """Add one prediction column per model, named after its key in `models`.

    `pairs` must be materialized with the codes and communities of `matrix`, and the models must cover all its entities.
    Pairs are shuffled once, without their vectors. A hot user's pairs are partitioned by item community instead.
    """
    num_tasks = hash_join_task_count(pairs.sparkSession, pairs.count() * len(models))
    partition_key = f"if({isin_predicate('circle', find_hot_keys(pairs, 'circle'))}, item_circle, circle)"
    pairs_with_task = pairs.selectExpr(
        "*", f"{task_id_expr(partition_key, num_tasks)} AS task"
    )
    partitioned = repartition_by_task(pairs_with_task, num_tasks)
    for kind in ENTITY_KINDS:
        lookup = matrix.codes_of(kind, f"id AS {kind}_id")
        for name, model in models.items():
            factors = model.users if kind == "user" else model.items
            lookup = lookup.join(
                factors.selectExpr(f"{kind}_id", f"features AS {kind}_{name}"),
                f"{kind}_id",
            )
        partitioned = colocated_lookup(
            partitioned, lookup.drop(f"{kind}_id"), kind, pairs_with_task, num_tasks
        )
    dot_products = {
        name: vectors.dot(f"user_{name}", f"item_{name}", model.rank)
        for name, model in models.items()
    }
    return partitioned.selectExpr(
        *pairs.columns,
        *[f"{snap_to_zero(expr)} AS {name}" for name, expr in dot_products.items()],
    )


def filter_valid_vectors(df: DataFrame, rank: int = 3) -> DataFrame:
    """Return the rows whose `features` contain exactly `rank` finite numbers."""
    return df.filter(vectors.is_valid_vector("features", rank))


def fold_in(
    ratings: DataFrame, items: DataFrame, rank: int = 3, reg: float = 0.3
) -> DataFrame:
    """Fit each user's `features` by ridge regression on fixed item vectors. `n_ratings` counts the usable rows."""
    valid_items = filter_valid_vectors(items, rank).select("item_id", "features")
    joined = lookup_join(cell_statistics(ratings), valid_items, "item_id", "user_id")
    return ridge.fit(joined, "user_id", rank, reg)


def factor_columns(rank: int = 3) -> list[str]:
    """Return SQL expressions that flatten `features` into the columns f1, f2, ..."""
    components = vectors.components("features", rank)
    return [
        f"{snap_to_zero(component)} AS f{i}"
        for i, component in enumerate(components, 1)
    ]
