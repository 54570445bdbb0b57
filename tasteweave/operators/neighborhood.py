"""Neighborhood-based collaborative filtering (Resnick et al., CSCW 1994).

    prediction(u, i) = mean(u) + sum(w(u, v) * (r(v, i) - mean(v))) / sum(|w(u, v)|)

The sums run over the *voters*: the users v who rated i and have a non-zero similarity weight with u. The
prediction falls back to the user's mean if there are no voters, and to 0 for an unknown user. It is clamped
to the rating scale.

`neighbors` controls which users may vote. With "higher_id", the default, each weight is used only by the user
with the smaller id. With "all" it is used by both, and results do not depend on the ordering of user ids.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tasteweave.functions import aliased_columns, quote_identifiers
from tasteweave.functions.numeric import clamp, round_for_comparison, snap_to_zero
from tasteweave.functions.vectors import array_of
from tasteweave.operators import stripes
from tasteweave.operators.circles import (
    task_id_expr,
    hash_join_task_count,
    repartition_by_task,
)
from tasteweave.operators.crowds import Crowds
from tasteweave.operators.matrix import RatingMatrix
from tasteweave.operators.ordering import top_k
from tasteweave.operators.overlap import count_hot_items
from tasteweave.operators.ratings import (
    PAIR_KEY,
    select_entity_kind,
    request_pairs,
    transpose,
)
from tasteweave.operators.screen import apply_bloom_filter
from tasteweave.operators.similarity import (
    SIMILARITY_ORDER,
    CORATED_MEAN_COLUMNS,
    symmetrize_pairs,
    build_encoded_graph,
)
from tasteweave.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    isin_predicate,
    lookup_join,
    lookup_join_both,
    lookup_join_composite_key,
    tiled_join,
)
from tasteweave.settings import BLOCK_ROWS, CLASS_ITEMS
from tasteweave.sources.scratch import materialize, with_row_ids
from tasteweave.sources.stages import StageRunner, keep_for_this_run

NEIGHBOR_FILTERS = {"higher_id": "voter > user", "all": "true"}
NEIGHBOR_MODES = tuple(NEIGHBOR_FILTERS)
_EDGE_METRIC_COLUMNS = ("weight", "n_corated")


@dataclass(frozen=True)
class VotingConfig:
    """Options for neighbor selection and mean-centering.

    `nearest` limits voting to that many of the most similar positively correlated raters. `corated_means`
    centers a vote on the voter's mean over the items co-rated with the user instead of their overall mean.
    """

    neighbors: str = "higher_id"
    nearest: int | None = None
    corated_means: bool = False

    def __post_init__(self):
        if self.neighbors not in NEIGHBOR_MODES:
            raise ValueError(
                f"neighbors is one of {NEIGHBOR_MODES}, not {self.neighbors!r}"
            )
        if self.nearest is not None and self.nearest < 1:
            raise ValueError(f"nearest must be positive: {self}")


@dataclass(frozen=True)
class NeighborhoodModel:
    """A rating matrix, its similarity graph, and each user's neighbor count for both neighbor modes."""

    matrix: RatingMatrix
    graph: DataFrame
    users: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        keep: StageRunner = keep_for_this_run,
        for_users: DataFrame | None = None,
        corated_means: bool = True,
    ) -> "NeighborhoodModel":
        """Fit the model to `ratings`.

        If `for_users` (a DataFrame with a `user_id` column) is given, only those users' edges are computed. For a
        small set this skips most of the pairwise aggregation, but the model must only be queried for those users.
        Disabling `corated_means` gives a smaller graph that supports every `VotingConfig` option except that one.
        """
        return cls.of_matrix(
            RatingMatrix.of(ratings, keep), keep, for_users, corated_means
        )

    @classmethod
    def of_matrix(
        cls,
        matrix: RatingMatrix,
        keep: StageRunner = keep_for_this_run,
        for_users: DataFrame | None = None,
        corated_means: bool = True,
    ) -> "NeighborhoodModel":
        target_users = (
            None if for_users is None else for_users.select("user_id").distinct()
        )
        stage_name, unused_cols = (
            ("graph", []) if corated_means else ("weights", CORATED_MEAN_COLUMNS)
        )
        graph = keep(
            stage_name,
            lambda: build_encoded_graph(matrix, touching=target_users).drop(
                *unused_cols
            ),
        )
        return cls(
            matrix,
            graph,
            keep("neighbor_counts", lambda: _users_with_degrees(matrix, graph)),
        )

    def predict(
        self,
        requests: DataFrame,
        voting: VotingConfig = VotingConfig(),
        distinct: bool = False,
    ) -> DataFrame:
        """Add `prediction`, `n_voters`, `basis` and the user's `n_ratings` to requests, deduplicated if `distinct`."""
        located = self.locate(requests, voting, distinct)
        return _build_predictions(
            located,
            self.tally(located, voting, partial(_aggregate_votes, voting=voting)),
            requests.columns,
        )

    def explain(
        self, requests: DataFrame, k: int = 3, neighbors: str = "higher_id"
    ) -> DataFrame:
        """Return the `k` most influential voters for each prediction, with their signed `contribution`."""
        voting = VotingConfig(neighbors)
        located = self.locate(requests, voting)
        votes = materialize(
            self.votes(located, voting).selectExpr(
                "request", "voter", "weight", "deviation"
            )
        )
        totals = materialize(
            votes.groupBy("request").agg(
                *aliased_columns(total_weight="sum(abs(weight))")
            )
        )
        contribution_expr = snap_to_zero("weight * deviation / total_weight")
        contributions = lookup_join(votes, totals, "request", "voter").selectExpr(
            "*", f"{contribution_expr} AS contribution"
        )
        top_votes = top_k(
            contributions,
            "request",
            f"{round_for_comparison('abs(contribution)')} DESC, voter",
            k,
        ).join(located, "request")
        voters = self.users.selectExpr("user AS voter", "user_id AS voter_id")
        with_ids = lookup_join(
            top_votes, voters, "voter", "request", hot=self.matrix.hot_codes
        )
        return with_ids.selectExpr(
            *PAIR_KEY, "place", "voter_id", "weight", "contribution"
        )

    def locate(
        self, requests: DataFrame, voting: VotingConfig, distinct: bool = False
    ) -> DataFrame:
        """Add a row id to each request, plus the codes and statistics of its user and item where known.

        With `distinct`, deduplication runs after the lookup joins have co-located duplicates, which avoids a shuffle.
        """
        n_neighbors_expr = f"n_{voting.neighbors} AS n_neighbors"
        users = self.users.selectExpr(
            "user_id", "user", "circle", "n_ratings", "mean_rating", n_neighbors_expr
        )
        items = select_entity_kind(
            self.matrix.members, "item", "code AS item", "n_cells AS n_raters"
        )
        enriched = lookup_join_both(requests, users, items, "left", repeats=distinct)
        return with_row_ids(enriched.distinct() if distinct else enriched, "request")

    def votes(
        self,
        located: DataFrame,
        voting: VotingConfig,
        metric_cols: Sequence[str] = _EDGE_METRIC_COLUMNS,
    ) -> DataFrame:
        """Return one row per `request` and `voter`, with `user`, the edge's `metric_cols` and `deviation`."""
        colocated_votes, fallback_votes = self.vote_parts(located, voting, metric_cols)
        return (
            fallback_votes
            if colocated_votes is None
            else colocated_votes.select(fallback_votes.columns).union(fallback_votes)
        )

    def tally(
        self,
        located: DataFrame,
        voting: VotingConfig,
        count: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> DataFrame:
        """Aggregate the votes per request using `count`, which takes the votes and the grouping columns."""
        colocated_votes, fallback_votes = self.vote_parts(located, voting)
        fallback_totals = count(fallback_votes, ["request"])
        return (
            fallback_totals
            if colocated_votes is None
            else count(colocated_votes, ["task", "request"])
            .drop("task")
            .unionByName(fallback_totals)
        )

    def vote_parts(
        self,
        located: DataFrame,
        voting: VotingConfig,
        metric_cols: Sequence[str] = _EDGE_METRIC_COLUMNS,
        passthrough_cols: Sequence[str] = (),
    ) -> tuple[DataFrame | None, DataFrame]:
        """Return the `votes` split by join strategy, as (co-located votes, fallback votes).

        Co-located votes are computed in a single `task` per request and include the request's `passthrough_cols`.
        That part is None if the matrix has no user clusters (`circle`).

        A voter is adjacent to both the user and the item. If users are clustered, requests without skewed keys are
        joined within their cluster's partition. A small batch of requests shuffles only the part of a large model
        that it needs.
        """
        raters, edges = self._links(voting, metric_cols)
        requested_nodes = located.selectExpr("explode(array(user, item)) AS node")
        node_filter = (
            requested_nodes
            if fits_broadcast(requested_nodes)
            and not fits_broadcast(_union_raters_and_edges(raters, edges))
            else None
        )
        if node_filter is not None:
            raters, edges = (
                links.join(broadcast(node_filter), "node", "left_semi")
                for links in (raters, edges)
            )
        requests = located.filter("n_neighbors > 0 AND n_raters > 0")
        if not self.matrix.has_circles:
            return None, self._walked_votes(
                _select_request_keys(requests),
                _union_raters_and_edges(raters, edges),
                _union_raters_and_edges(raters, edges),
                metric_cols,
            )

        hot_keys = [*self.matrix.hot_codes, *find_hot_keys(requests, "circle", "item")]
        fits_block = f"n_raters <= {BLOCK_ROWS.of(located.sparkSession)}"
        is_not_hot = f"NOT {isin_predicate('circle', hot_keys)}"
        regular_requests = (
            requests.filter(fits_block)
            .filter(is_not_hot)
            .select("request", "user", "item", "circle", *passthrough_cols)
        )
        colocated_votes = self._votes_in_circles(
            regular_requests,
            raters.filter(fits_block),
            node_filter,
            voting,
            metric_cols,
            hot_keys,
        )
        fallback_keys = _select_request_keys(
            requests.filter(f"NOT ({fits_block} AND {is_not_hot})")
        )
        endpoints = (
            materialize(fallback_keys.select(end).toDF("node").distinct())
            for end in ("node", "far_node")
        )
        scan_links, probe_links = (
            apply_bloom_filter(_union_raters_and_edges(raters, edges), nodes)
            for nodes in endpoints
        )
        return colocated_votes, self._walked_votes(
            fallback_keys, scan_links, probe_links, metric_cols
        )

    def _votes_in_circles(
        self,
        requests: DataFrame,
        raters: DataFrame,
        node_filter: DataFrame | None,
        voting: VotingConfig,
        metric_cols: Sequence[str],
        hot: Sequence[int],
    ) -> DataFrame:
        """Compute votes by co-locating each request and its item's rater array with the edges of its user's cluster."""
        n_tasks = hash_join_task_count(requests.sparkSession, 2 * self.graph.count())
        by_item = raters.withColumnRenamed("node", "item").repartition("item")
        rater_stripes = stripes.pack_stripes(by_item, ["item"], "voter", ["offset"])
        with_raters = lookup_join(requests, rater_stripes, "item", "request", hot=hot)
        candidates = repartition_by_task(with_raters, n_tasks, "circle").selectExpr(
            "*", "posexplode(partners) AS (slot, voter)"
        )
        pairs = candidates.filter(NEIGHBOR_FILTERS[voting.neighbors])
        pairs = pairs.selectExpr(
            "*", "least(user, voter) AS a", "greatest(user, voter) AS b"
        )
        edges = self._edges_in_circles(
            "ab" if voting.neighbors == "all" else "a", node_filter, hot, n_tasks
        )
        baseline_expr = (
            "if(voter = b, level_b, level_a)" if voting.corated_means else "0D"
        )
        return pairs.join(edges.hint("shuffle_hash"), ["task", "a", "b"]).selectExpr(
            "task",
            *requests.columns,
            "voter",
            *metric_cols,
            f"get(offset_list, slot) - {baseline_expr} AS deviation",
        )

    def _edges_in_circles(
        self, ends: str, node_filter: DataFrame | None, hot: Sequence[int], n_tasks: int
    ) -> DataFrame:
        """Replicate each edge to the `task` of each endpoint in `ends`, at most once per task.

        An endpoint is skipped if its cluster is in `hot`, or if `node_filter` is given and does not contain it.
        """
        edges, task_exprs = self.graph, []
        for end in ends:
            is_included = f"NOT {isin_predicate(f'circle_{end}', hot)}"
            if node_filter is not None:
                requested_nodes = node_filter.selectExpr(
                    f"node AS {end}", f"true AS {end}_asks"
                ).distinct()
                edges = edges.join(broadcast(requested_nodes), end, "left")
                is_included = f"{end}_asks AND {is_included}"
            task_exprs.append(
                f"if({is_included}, {task_id_expr(f'circle_{end}', n_tasks)}, NULL)"
            )
        replicated = edges.selectExpr(
            "*", f"explode(array_distinct({array_of(task_exprs)})) AS task"
        )
        return repartition_by_task(replicated.filter("task IS NOT NULL"), n_tasks)

    def _walked_votes(
        self,
        starts: DataFrame,
        scan_links: DataFrame,
        probe_links: DataFrame,
        metric_cols: Sequence[str],
    ) -> DataFrame:
        """Compute votes by scanning the shorter of each request's two adjacency lists and probing the other.

        This limits join fan-out for requests involving a very popular item or a very active user.
        """
        candidates = tiled_join(starts, scan_links, ["node"], ("request", "voter"))
        probe_links = probe_links.selectExpr(
            "voter",
            *[
                f"{name} AS far_{name}"
                for name in probe_links.columns
                if name != "voter"
            ],
        )
        return lookup_join_composite_key(
            candidates,
            probe_links,
            ["far_node", "voter"],
            "request",
            self.matrix.hot_codes,
        ).selectExpr(
            "request",
            "user",
            "voter",
            *[f"coalesce({name}, far_{name}) AS {name}" for name in metric_cols],
            "offset + far_offset AS deviation",
        )

    def _links(
        self, voting: VotingConfig, metric_cols: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the item-to-rater and user-to-neighbor links as (node, voter, ...) rows.

        The `offset` values of a voter's two links sum to that voter's rating deviation.
        """
        baseline_col = "user_base" if voting.corated_means else "user_mean"
        offsets = ("-level_b", "-level_a") if voting.corated_means else ("0D", "0D")
        directed_cols = {"node": ("a", "b"), "voter": ("b", "a"), "offset": offsets}
        if voting.neighbors == "all":
            edges = symmetrize_pairs(self.graph, **directed_cols)
        else:
            edges = self.graph.selectExpr(
                "*",
                *[f"{sources[0]} AS {name}" for name, sources in directed_cols.items()],
            )
        raters = self.matrix.cells.select(
            *aliased_columns(
                node="item", voter="user", offset=f"rating - {baseline_col}"
            ),
            "n_raters",
        )
        return raters, edges.select(*directed_cols, *metric_cols)


def _union_raters_and_edges(raters: DataFrame, edges: DataFrame) -> DataFrame:
    return raters.drop("n_raters").unionByName(edges, allowMissingColumns=True)


def _select_request_keys(requests: DataFrame) -> DataFrame:
    join_keys = aliased_columns(
        node="if(n_raters <= n_neighbors, item, user)",
        far_node="if(n_raters <= n_neighbors, user, item)",
    )
    return requests.select("request", "user", *join_keys)


def _aggregate_votes(
    votes: DataFrame, by: Sequence[str], voting: VotingConfig
) -> DataFrame:
    """Compute `shift` and `n_voters` per request. All votes for a request must share the same `by` values."""
    if voting.nearest:
        votes = top_k(
            votes.filter("weight > 0"),
            ", ".join(by),
            f"{SIMILARITY_ORDER}, voter",
            voting.nearest,
        )
    return votes.groupBy(*by).agg(
        *aliased_columns(shift=weighted_offset_expr(), n_voters="count(*)")
    )


def _build_predictions(
    located: DataFrame, vote_totals: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the request `columns` with predictions, given `shift` and `n_voters` for the requests that have votes."""
    return located.join(vote_totals, "request", "left").selectExpr(
        *quote_identifiers(columns),
        f"{prediction_expr('shift')} AS prediction",
        "coalesce(n_voters, 0) AS n_voters",
        "CASE WHEN n_voters > 0 THEN 'voters' WHEN n_ratings > 0 THEN 'user_mean' ELSE 'unknown_user' END AS basis",
        "coalesce(n_ratings, 0) AS n_ratings",
    )


def _users_with_degrees(matrix: RatingMatrix, graph: DataFrame) -> DataFrame:
    endpoints = symmetrize_pairs(graph, user=("a", "b"))
    degrees = endpoints.groupBy("user").agg(
        *aliased_columns(n_higher_id="count_if(user = a)", n_all="count(*)")
    )
    users = select_entity_kind(
        matrix.members, "user", "n_ratings", "mean_rating", "code AS user", "circle"
    )
    return users.join(degrees, "user", "left")


def weighted_offset_expr(counts: str = "true") -> str:
    """Return SQL for the weighted offset from the user's mean over votes matching `counts`, or null if none match."""
    return f"sum(weight * deviation) FILTER (WHERE {counts}) / sum(abs(weight)) FILTER (WHERE {counts})"


def prediction_expr(shift: str) -> str:
    """Return SQL for a located request's prediction, given its offset `shift` from the user's mean."""
    return snap_to_zero(clamp(f"coalesce(mean_rating + {shift}, mean_rating, 0)"))


def predict_on_demand(
    train: DataFrame,
    requests: DataFrame,
    voting: VotingConfig = VotingConfig(),
    matrix: RatingMatrix | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Return the same result as `NeighborhoodModel.predict`, building only the subgraph that `requests` need.

    If there are several hot items, their raters' votes are aggregated by class (see `crowds`), so the cost scales
    with requests and classes rather than user pairs. Pass `matrix` to reuse an existing rating matrix for `train`.
    """
    matrix = matrix or RatingMatrix.of(train)
    n_deferred = min(count_hot_items(matrix), CLASS_ITEMS.of(train.sparkSession))
    if n_deferred < 2:
        model = NeighborhoodModel.of_matrix(
            matrix, for_users=requests, corated_means=voting.corated_means
        )
        return model.predict(requests, voting, distinct)

    crowds = Crowds.of(matrix, n_deferred)
    edges = materialize(
        crowds.exceptions(touching=_select_smaller_user_set(matrix, requests))
    )
    exceptions = NeighborhoodModel(
        matrix, edges, materialize(_users_with_degrees(matrix, edges))
    )
    located = exceptions.locate(requests, voting, distinct)
    aggregate_fn = (
        _aggregate_nearest_class_votes if voting.nearest else _aggregate_all_class_votes
    )
    return _build_predictions(
        located, aggregate_fn(crowds, exceptions, located, voting), requests.columns
    )


def _aggregate_all_class_votes(
    crowds: Crowds,
    exceptions: NeighborhoodModel,
    located: DataFrame,
    voting: VotingConfig,
) -> DataFrame:
    """Aggregate class-level votes, replacing the class vote with the individual vote for each exception."""
    gap_expr = "if(voter > user, gap_b, gap_a)" if voting.corated_means else "0"
    corrections = exceptions.votes(
        located, voting, ["weight", "class_weight", "gap_a", "gap_b"]
    ).selectExpr(
        "request",
        f"(weight - class_weight) * deviation - class_weight * {gap_expr} AS pull",
        "abs(weight) - abs(class_weight) AS mass",
        "int(weight != 0) - int(class_weight != 0) AS n_voters",
    )
    votes = crowds.votes(
        located, voting.neighbors == "higher_id", voting.corated_means
    ).unionByName(corrections)
    aggregates = aliased_columns(
        shift="if(sum(n_voters) > 0, try_divide(sum(pull), sum(mass)), NULL)",
        n_voters="sum(n_voters)",
    )
    return votes.groupBy("request").agg(*aggregates)


def _aggregate_nearest_class_votes(
    crowds: Crowds,
    exceptions: NeighborhoodModel,
    located: DataFrame,
    voting: VotingConfig,
) -> DataFrame:
    """Aggregate the nearest voters, selected from the exceptions and the first members of the most similar classes."""
    exception_votes = materialize(exceptions.votes(located, voting).drop("user"))
    class_votes = crowds.nearest_votes(
        located,
        exception_votes,
        voting.nearest,
        voting.neighbors == "higher_id",
        voting.corated_means,
    )
    return _aggregate_votes(
        exception_votes.unionByName(class_votes), ["request"], voting
    )


def _select_smaller_user_set(matrix: RatingMatrix, requests: DataFrame) -> DataFrame:
    """Return the requesting users or the raters of the requested items, whichever set is smaller.

    Either is sufficient, because every vote uses an edge between the two sets.
    """
    requested_items = select_entity_kind(matrix.members, "item", "code AS item").join(
        requests.select("item_id").distinct(), "item_id"
    )
    cells = lookup_join(
        matrix.cells,
        materialize(requested_items.select("item")),
        "item",
        "user",
        "left_semi",
        matrix.hot_codes,
    )
    raters = matrix.codes_of("user", "id AS user_id").join(
        cells.select("user").distinct(), "user"
    )
    user_sets = [
        materialize(users.select("user_id").distinct()) for users in (requests, raters)
    ]
    return min(user_sets, key=lambda users: users.count())


def user_cf(
    train: DataFrame, test: DataFrame, voting: VotingConfig = VotingConfig()
) -> DataFrame:
    """Predict each distinct pair in `test` with user-based collaborative filtering."""
    return predict_on_demand(
        train, request_pairs(test, distinct=False), voting, distinct=True
    ).drop("n_ratings")


def predict_item_cf(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predict each distinct pair in `test` with item-based collaborative filtering."""
    return transpose(
        user_cf(transpose(train), transpose(test), VotingConfig("all"))
    ).drop("basis")
