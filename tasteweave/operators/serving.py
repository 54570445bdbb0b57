"""Serve small batches of requests from a large neighbourhood model without a full scan."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tasteweave.operators.ids import distinct_ids
from tasteweave.operators.neighborhood import NeighborhoodModel, VotingConfig
from tasteweave.operators.ratings import ENTITY_KEY
from tasteweave.operators.similarity import CORATED_MEAN_COLUMNS
from tasteweave.sources.stages import StageRunner, keep_for_this_run


@dataclass(frozen=True)
class ServedModel:
    """A model stored for data skipping: `cells` sorted by item, and `edges` by each endpoint used for lookups.

    Filtering on a few encoded ids then skips most Parquet pages. A batch with more than `max_members` distinct
    users and items would touch most pages anyway, so it scans the whole model. Predictions are the same either way.
    The sorted copies contain only the columns that `voting` requires.
    """

    model: NeighborhoodModel
    voting: VotingConfig
    cells: DataFrame
    edges: Mapping[str, DataFrame]
    max_members: int = 2000

    @classmethod
    def of(
        cls,
        model: NeighborhoodModel,
        voting: VotingConfig = VotingConfig(),
        run_stage: StageRunner = keep_for_this_run,
    ) -> "ServedModel":
        sort_orders = ["ab", "ba"] if voting.neighbors == "all" else ["ab"]
        projected_cells = model.matrix.cells.select(
            "item", "user", "rating", "user_mean", "user_base", "n_raters"
        )
        cells = run_stage(
            "cells_by_item", partial(projected_cells.orderBy, "item", "user")
        )
        graph = (
            model.graph
            if voting.corated_means
            else model.graph.drop(*CORATED_MEAN_COLUMNS)
        )
        stage_prefix = "graph_with_means" if voting.corated_means else "graph"
        edges = {
            src: run_stage(f"{stage_prefix}_by_{src}", partial(graph.orderBy, src, dst))
            for src, dst in sort_orders
        }
        return cls(model, voting, cells, edges)

    def predict(self, requests: DataFrame) -> DataFrame:
        """Return the same predictions as `NeighborhoodModel.predict` for `requests`."""
        return self.part_for(requests).predict(requests, self.voting)

    def part_for(self, requests: DataFrame) -> NeighborhoodModel:
        """Return a model containing at least the edges of the requested users and the cells of the requested items."""
        matrix = self.model.matrix
        requested_ids = distinct_ids(requests)
        if requested_ids.count() > self.max_members:
            return self.model
        known_entities = (
            matrix.members.join(broadcast(requested_ids), ENTITY_KEY, "left_semi")
            .select("code")
            .collect()
        )
        in_clause = (
            f"IN ({', '.join(str(entity.code) for entity in known_entities) or 'NULL'})"
        )
        graph = self.edges["a"].filter(f"a {in_clause}")
        if "b" in self.edges:
            graph = graph.unionByName(
                self.edges["b"].filter(f"b {in_clause} AND a NOT {in_clause}")
            )
        entities = matrix.members.filter(f"code {in_clause}")
        cells = self.cells.filter(f"item {in_clause}")
        users = self.model.users.filter(f"user {in_clause}")
        return NeighborhoodModel(
            replace(matrix, members=entities, cells=cells), graph, users
        )
