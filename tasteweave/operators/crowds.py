"""Aggregate neighbor votes by equivalence class to avoid a quadratic number of user pairs on very popular items.

Each user's few most popular items are deferred (see `overlap`). Users with the same deferred items and rating
pattern form a *class*. If two users have no other items in common, their similarity weight depends only on
their classes, so a request needs just one aggregated vote per class among its item's raters.

Pairs that do have other items in common are *exceptions*. They are rare and are computed individually, each with
its true weight and the `class_weight` that it replaces. No vote is dropped or approximated.

For k-nearest-neighbor prediction, members of a class tie on similarity and are ordered by ID. A request then
only needs the first few members of its most similar classes.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from tasteweave.functions import pushdown_barrier, aliased_columns, pearson, inline_rows
from tasteweave.functions.numeric import clamp, round_for_comparison, snap_to_zero
from tasteweave.operators.matrix import RatingMatrix
from tasteweave.operators.others import sums_of_others
from tasteweave.operators.overlap import collect_deferred_cells
from tasteweave.operators.similarity import (
    SIMILARITY_ORDER,
    compute_pearson_sums,
    filter_eligible_cells,
    with_pearson_weight,
)
from tasteweave.operators.skew import lookup_join, tiled_join
from tasteweave.sources.scratch import materialize

_RATER_CLASS_KEY = ["item", "class"]


@dataclass(frozen=True)
class Crowds:
    """Equivalence classes of users with the same rating pattern on their deferred items.

    `profiles` has each user's `class` and, for each slot in `places`, a deferred item and its min-max normalized
    rating (level). Correlation is shift- and scale-invariant, so ratings (2, 4) and (4, 5) are the same pattern.
    The user's `low` and `span` reverse the normalization. Users whose deferred ratings are all equal have no
    profile, since those ratings alone give them no similarity weight.
    """

    matrix: RatingMatrix
    places: range
    profiles: DataFrame

    @classmethod
    def of(cls, matrix: RatingMatrix, n_deferred: int) -> "Crowds":
        """Build the user classes, deferring up to `n_deferred` items per user. `n_deferred` must be at least 2."""
        slots = range(1, n_deferred + 1)
        level_cols = ", ".join(f"level{slot}" for slot in slots)
        deferred = collect_deferred_cells(
            filter_eligible_cells(matrix), ["level"], slots
        )
        with_bounds = deferred.selectExpr(
            "*", f"least({level_cols}) AS low", f"greatest({level_cols}) AS high"
        ).filter("low < high")
        patterns = with_bounds.selectExpr(
            "user",
            "low",
            "high - low AS span",
            *[f"item{slot}" for slot in slots],
            *[f"(level{slot} - low) / (high - low) AS level{slot}" for slot in slots],
        )
        class_hash = (
            f"unhex(md5(concat_ws(' ', {', '.join(_pattern_columns(slots))}))) AS class"
        )
        return cls(matrix, slots, materialize(patterns.selectExpr("*", class_hash)))

    def exceptions(self, touching: DataFrame | None = None) -> DataFrame:
        """Return edges, as in `build_encoded_graph`, for pairs whose overlap is not fully captured by their classes.

        Zero-weight edges are included if they replace a nonzero class weight. Each edge also has its `class_weight`,
        plus `gap_a` and `gap_b`: each user's mean over all co-rated items minus their mean over the deferred ones.
        """
        sums = compute_pearson_sums(
            self.matrix,
            filter_eligible_cells(self.matrix),
            len(self.places) + 1,
            touching,
        )
        weighted_pairs = self._with_class_weight(
            with_pearson_weight(sums.filter("n >= 2"))
        )
        mean_cols = aliased_columns(level_a="x / n", level_b="y / n")
        gap_cols = aliased_columns(
            gap_a=f"x / n - {self._held_mean('mine')}",
            gap_b=f"y / n - {self._held_mean('theirs')}",
        )
        edges = weighted_pairs.filter("weight != 0 OR class_weight != 0")
        endpoint_cols = ["a", "b", "circle_a", "circle_b"]
        return edges.select(
            *endpoint_cols,
            "weight",
            "class_weight",
            *aliased_columns(n_corated="n"),
            *mean_cols,
            *gap_cols,
        )

    def votes(
        self, requests: DataFrame, later_only: bool, corated_means: bool = False
    ) -> DataFrame:
        """Return `pull`, `mass` and `n_voters` for each (request, user, item) and contributing class.

        `pull` sums weight * deviation and `mass` sums |weight| over the item's other raters in the class, or only
        those with a higher ID if `later_only` is set. Both are computed from cumulative sums ordered by user ID.
        """
        requests_and_raters = self._lined_up(requests, corated_means)
        sum_exprs = {
            "n_voters": "int(request IS NULL)",
            "offsets": "offset",
            "spans": "span",
        }
        class_sums = sums_of_others(
            materialize(requests_and_raters),
            _RATER_CLASS_KEY,
            "user",
            sum_exprs,
            later_only=later_only,
        )
        vote_cols = aliased_columns(
            pull="weight * (offsets - centre * spans)", mass="abs(weight) * n_voters"
        )
        return class_sums.filter("request IS NOT NULL AND n_voters > 0").select(
            "request", *vote_cols, "n_voters"
        )

    def nearest_votes(
        self,
        requests: DataFrame,
        exception_voters: DataFrame,
        k: int,
        later_only: bool,
        corated_means: bool = False,
    ) -> DataFrame:
        """Return (request, voter, weight, n_corated, deviation) rows covering each request's `k` nearest class voters.

        `exception_voters` has the (request, voter) pairs of the exceptions, which are scored separately and excluded
        here. A rater's `seat` is their zero-based rank by descending ID within their (item, class) group.
        """
        requests_and_raters = self._lined_up(requests, corated_means).filter(
            "request IS NULL OR weight > 0"
        )
        position = "user" if later_only else "if(request IS NULL, user, -1)"
        requests_and_raters = materialize(
            requests_and_raters.selectExpr("*", f"{position} AS position")
        )
        rank_exprs = {"seat": "int(request IS NULL)"}
        ranked = materialize(
            sums_of_others(
                requests_and_raters,
                _RATER_CLASS_KEY,
                "position",
                rank_exprs,
                later_only=True,
            )
        )
        raters = ranked.filter("request IS NULL").withColumnRenamed("user", "voter")
        raters = raters.select(*_RATER_CLASS_KEY, "seat", "voter", "offset", "span")

        excluded = exception_voters.select("request", "voter").join(
            requests.select("request", "item"), "request"
        )
        if not later_only:
            excluded = excluded.unionByName(
                requests.selectExpr("request", "user AS voter", "item").dropna()
            )
        excluded = tiled_join(
            materialize(excluded), raters, ["item", "voter"], ("request", "seat")
        )
        excluded = materialize(excluded.select("request", "class", "seat"))

        candidates = materialize(
            _expand_candidate_slots(ranked.filter("request IS NOT NULL"), excluded, k)
        )
        votes = tiled_join(
            candidates, raters, [*_RATER_CLASS_KEY, "seat"], ("request", "voter")
        )
        return votes.selectExpr(
            "request",
            "voter",
            "weight",
            "n_corated",
            "offset - centre * span AS deviation",
        )

    def _lined_up(self, requests: DataFrame, corated_means: bool) -> DataFrame:
        """Union the request-class pairs from `_polls` with the requested items' raters, whose `request` is null.

        A rater's deviation is `offset` - `centre` * `span`, where only `centre` comes from the request-class pair.
        It equals their rating minus their mean, which is taken over the co-rated items if `corated_means` is set.
        """
        hot_codes = self.matrix.hot_codes
        request_profiles = lookup_join(
            requests.select("request", "user", "item").dropna(),
            self.profiles,
            "user",
            "request",
        )
        request_profiles = materialize(request_profiles.drop("class", "low", "span"))
        requested_items = materialize(request_profiles.select("item").distinct())
        cells = lookup_join(
            self.matrix.cells, requested_items, "item", "user", "left_semi", hot_codes
        )
        offset, span = (
            ("rating - user_base - low", "span")
            if corated_means
            else ("rating - user_mean", "0D")
        )
        raters = lookup_join(cells, self.profiles, "user", "item", hot=hot_codes)
        pattern_cols = _pattern_columns(self.places)
        raters = materialize(
            raters.select(
                *_RATER_CLASS_KEY,
                *pattern_cols,
                "user",
                *aliased_columns(offset=offset, span=span),
            )
        )
        request_classes = self._polls(
            request_profiles,
            materialize(raters.select(*_RATER_CLASS_KEY, *pattern_cols).distinct()),
        )
        return request_classes.unionByName(
            raters.drop(*pattern_cols), allowMissingColumns=True
        )

    def _polls(self, request_profiles: DataFrame, classes: DataFrame) -> DataFrame:
        """Pair each request with every class of its item's raters that correlates with the requesting user.

        Joins on any two shared deferred items, then deduplicates by keeping the match on the first two. Each row
        has the `weight` over `n_corated` items, and the class's mean level over those items as `centre`.
        """
        item_pairs = inline_rows(
            *[
                {"first": f"item{j}", "second": f"item{k}"}
                for j, k in combinations(self.places, 2)
            ]
        )
        user_pattern_cols = [
            f"{name} AS mine_{name}" for name in _pattern_columns(self.places)
        ]
        exploded_requests = request_profiles.selectExpr(
            "request", "user", "item", item_pairs, *user_pattern_cols
        )
        join_inputs = (
            df.filter("second IS NOT NULL")
            for df in (exploded_requests, classes.selectExpr("*", item_pairs))
        )
        joined = tiled_join(
            *join_inputs, ["item", "first", "second"], ("request", "class")
        )

        when_clauses = " ".join(
            f"WHEN item{slot} THEN level{slot}" for slot in self.places
        )
        aligned_levels = {
            f"theirs_level{slot}": f"CASE mine_item{slot} {when_clauses} END"
            for slot in self.places
        }
        shared_items = [
            f"if(theirs_level{slot} IS NULL, NULL, mine_item{slot})"
            for slot in self.places
        ]
        remaining_items = [f"nullif({item}, first)" for item in shared_items]
        is_first_match = f"first = coalesce({', '.join(shared_items)}) AND second = coalesce({', '.join(remaining_items)})"
        weighted_pairs = self._with_class_weight(
            joined.selectExpr("*", pushdown_barrier(**aligned_levels)).filter(
                is_first_match
            )
        )
        similarity_cols = aliased_columns(
            weight="class_weight",
            n_corated=self._n_held_by_both,
            centre=self._held_mean("theirs"),
        )
        return weighted_pairs.filter("class_weight != 0").select(
            *_RATER_CLASS_KEY, "user", "request", *similarity_cols
        )

    @property
    def _n_held_by_both(self) -> str:
        return " + ".join(
            f"bigint(theirs_level{slot} IS NOT NULL)" for slot in self.places
        )

    def _held_mean(self, side: str) -> str:
        """Build SQL for the mean level of `side` ("mine" or "theirs") over shared deferred items, or 0 if none."""
        level_sum = " + ".join(
            f"if(theirs_level{slot} IS NULL, 0, {side}_level{slot})"
            for slot in self.places
        )
        return f"({level_sum}) / greatest({self._n_held_by_both}, 1)"

    def _with_class_weight(self, pairs: DataFrame) -> DataFrame:
        left_cols, right_cols = (
            [f"{side}_level{slot}" for slot in self.places]
            for side in ("mine", "theirs")
        )
        with_correlation = pairs.selectExpr(
            "*",
            pushdown_barrier(
                over_held=pearson.correlation_from_values(left_cols, right_cols)
            ),
        )
        return with_correlation.selectExpr(
            "*", f"{snap_to_zero(clamp('over_held', -1.0, 1.0))} AS class_weight"
        )


def _pattern_columns(slots: range) -> list[str]:
    return [f"{name}{slot}" for slot in slots for name in ("item", "level")]


def _expand_candidate_slots(
    request_classes: DataFrame, absent: DataFrame, k: int
) -> DataFrame:
    """Explode each request-class pair into the ranks below its `seat` that could hold a top-`k` neighbor.

    Each class supplies as many neighbors as are still needed after all more similar classes. Ranks listed in
    `absent` are excluded and do not count toward `k`.
    """
    excluded_counts = absent.groupBy("request", "class").agg(
        *aliased_columns(n_absent="count(*)")
    )
    request_classes = (
        request_classes.join(excluded_counts, ["request", "class"], "left")
        .fillna({"n_absent": 0})
        .filter("seat > n_absent")
    )
    n_cumulative = (
        f"sum(seat - n_absent) OVER (PARTITION BY request ORDER BY {SIMILARITY_ORDER})"
    )
    n_tied = f"sum(seat - n_absent) OVER (PARTITION BY request, {round_for_comparison('weight')}, n_corated)"
    top_classes = request_classes.selectExpr(
        "*", f"{k} - {n_cumulative} + {n_tied} AS n_wanted"
    ).filter("n_wanted > 0")
    rank_expr = (
        "explode(sequence(greatest(seat - n_wanted - n_absent, 0), seat - 1)) AS seat"
    )
    candidates = top_classes.selectExpr(
        "request", *_RATER_CLASS_KEY, "weight", "n_corated", "centre", rank_expr
    )
    return candidates.join(absent, ["request", "class", "seat"], "left_anti")
