"""Basic transformations of (user_id, item_id, rating) rows, which may contain duplicates.

Apart from `filter_valid_rows`, operators throughout the package expect rows without null ids or
non-finite values.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tasteweave.functions import aliased_columns, inline_rows
from tasteweave.functions.numeric import is_finite, pair_count

PAIR_KEY = ["user_id", "item_id"]
ENTITY_KEY = ["kind", "id"]
ENTITY_KINDS = ("user", "item")
OTHER_KIND = {"user": "item", "item": "user"}


def valid_row_predicate(value_col: str = "rating") -> str:
    return f"(user_id IS NOT NULL AND item_id IS NOT NULL AND {is_finite(value_col)})"


def filter_valid_rows(df: DataFrame, value_col: str = "rating") -> DataFrame:
    """Drop rows with a null id, or whose `value_col` is null, NaN or infinite."""
    return df.filter(valid_row_predicate(value_col))


def union_ratings(**tables: DataFrame) -> DataFrame:
    """Union the tables, keeping duplicates and adding each table's keyword name as the `origin` column."""
    tagged = [
        df.selectExpr(f"'{origin}' AS origin", "*") for origin, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged)


def transpose(df: DataFrame) -> DataFrame:
    """Swap users and items, which turns any user-based operator into its item-based equivalent."""
    return df.withColumns({"user_id": df["item_id"], "item_id": df["user_id"]})


def explode_by_entity(df: DataFrame, *columns: str) -> DataFrame:
    """Explode each row into two (kind, id, *columns) rows: one for its user and one for its item."""
    return df.selectExpr(
        inline_rows(
            *[{"kind": f"'{kind}'", "id": f"{kind}_id"} for kind in ENTITY_KINDS]
        ),
        *columns,
    )


def select_entity_kind(entities: DataFrame, kind: str, *expressions: str) -> DataFrame:
    """Filter a (kind, id, ...) table to users or items, selecting `user_id` or `item_id` plus `expressions`."""
    return entities.filter(f"kind = '{kind}'").selectExpr(
        f"id AS {kind}_id", *expressions
    )


def request_pairs(test: DataFrame, distinct: bool = True) -> DataFrame:
    """Return the (user, item) pairs to score. If `distinct` is false, return one pair per input row."""
    return test.select(PAIR_KEY).distinct() if distinct else test.select(PAIR_KEY)


def request_counts(test: DataFrame) -> DataFrame:
    """Count the rows for each distinct (user, item) pair."""
    return test.groupBy(PAIR_KEY).agg(*aliased_columns(n_rows="count(*)"))


def cell_statistics(
    ratings: DataFrame, keep: str = "max", pair: Sequence[str] = tuple(PAIR_KEY)
) -> DataFrame:
    """Return one row per `pair` with its max (or min) `rating` and the count, mean and variance of its ratings."""
    if keep not in ("max", "min"):
        raise ValueError(f"keep is 'max' or 'min', not {keep!r}")
    return ratings.groupBy(*pair).agg(
        *aliased_columns(
            rating=f"{keep}(rating)",
            n_rows="count(*)",
            row_mean="avg(rating)",
            row_variance="var_pop(rating)",
        )
    )


def rating_cells(ratings: DataFrame, keep: str = "max") -> DataFrame:
    """Deduplicate ratings into a sparse matrix with one `rating` per pair and its source row count, `n_rows`."""
    return cell_statistics(ratings, keep).drop("row_mean", "row_variance")


def user_means(ratings: DataFrame) -> DataFrame:
    """Return each user's rating count and mean rating, including duplicates."""
    return ratings.groupBy("user_id").agg(
        *aliased_columns(n_ratings="count(*)", mean_rating="avg(rating)")
    )


def user_counts(ratings: DataFrame) -> DataFrame:
    """Return one row with the number of users and of unordered user pairs, whether or not they share items."""
    users = ratings.selectExpr("count(DISTINCT user_id) AS n_users")
    return users.selectExpr("n_users", f"{pair_count('n_users')} AS n_pairs")
