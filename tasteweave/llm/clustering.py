"""K-means on quantised embeddings, using integer arithmetic so results do not depend on partitioning or row order.

Vectors are packed into `bit_planes` once, which shrinks typical embeddings to about a fifth of their size, and
each iteration reads only the packed data. Each task assigns its vectors using AND and popcount, and emits one
partial sum per cluster. Vectors are never shuffled, so skewed cluster sizes are not a problem.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, from_json, get, lit

from tasteweave.functions import aliased_columns
from tasteweave.functions.numeric import is_finite
from tasteweave.llm import bit_planes
from tasteweave.llm.columns import isolate_passthrough_columns
from tasteweave.llm.workers import ship_package
from tasteweave.sources.scratch import materialize
from tasteweave.sources.stored import StoredTable

# Quantised components are clipped to this magnitude so that squared distances fit in 38 digits.
_MAX_COMPONENT = 2.0**53
_INTEGER_DECIMAL_TYPE = pa.decimal128(38, 0)
_DISTANCES_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class KMeansSettings:
    """K-means parameters. Each component x is quantised to the integer floor(`scale` * x).

    The initial centroids are the vectors with the smallest SHA-256 of "<seed>:<vec_id>", in hash order.
    """

    n_clusters: int = 16
    rounds: int = 3
    dimensions: int = 64
    scale: float = 64.0
    seed: int = 1

    def __post_init__(self):
        if (
            min(self.n_clusters, self.dimensions) < 1
            or self.rounds < 0
            or not self.scale > 0
        ):
            raise ValueError(f"sizes must be positive: {self}")

    def quantised(self, embeddings: pa.Array) -> np.ndarray:
        components = (
            embeddings.flatten().to_numpy().astype(float).reshape(-1, self.dimensions)
        )
        bound = _MAX_COMPONENT / self.scale
        return np.floor(components.clip(-bound, bound) * self.scale).astype(np.int64)


@dataclass(frozen=True)
class Codebook:
    """The model state needed to assign new batches: integer `centroids`, one per row, and `clustering` settings."""

    clustering: KMeansSettings
    centroids: np.ndarray

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Assign vectors to their nearest centroid as `cluster_vectors` does, in one pass without a shuffle.

        `vectors` may be a streaming DataFrame. An empty codebook gives every vector a null cluster and distance.
        """
        valid_df, restore_columns = _filter_valid_vectors(vectors, self.clustering)
        return _build_cluster_members(
            _with_bit_planes(valid_df, self.clustering), self.centroids, restore_columns
        )

    def refine(self, vectors: DataFrame) -> "Clusters":
        """Warm-start the `cluster_vectors` iterations from these centroids, preserving cluster ids."""
        valid_df, restore_columns = _filter_valid_vectors(vectors, self.clustering)
        packed_df = materialize(_with_bit_planes(valid_df, self.clustering))
        centroids = self.centroids
        for _ in range(self.clustering.rounds if len(centroids) else 0):
            centroids = _update_centroids(packed_df, centroids)
        return Clusters(
            self.clustering,
            centroids,
            materialize(_build_cluster_members(packed_df, centroids, restore_columns)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new version under `path`. If the write is interrupted, the previous version remains current."""
        components = pa.array([self.centroids.ravel()], pa.list_(pa.int64()))
        row = pa.table(
            {
                "clustering": [json.dumps(asdict(self.clustering))],
                "components": components,
            }
        )
        StoredTable(spark, path).replace(spark.createDataFrame(row))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Codebook":
        row = StoredTable(spark, path).read().first()
        settings = KMeansSettings(**json.loads(row.clustering))
        return Codebook(
            settings,
            np.array(row.components, np.int64).reshape(-1, settings.dimensions),
        )


@dataclass(frozen=True)
class Clusters(Codebook):
    """A fitted codebook and its materialized training rows (`members`), with their `cluster` and squared `distance`."""

    members: DataFrame

    def summary(self) -> DataFrame:
        """Return (cluster, n_vectors, cluster_inertia, centroid) for each non-empty cluster."""
        stats_df = self.members.groupBy("cluster").agg(
            *aliased_columns(n_vectors="count(*)", cluster_inertia="try_sum(distance)")
        )
        centroids = from_json(lit(str(self.centroids.tolist())), "array<array<bigint>>")
        return stats_df.withColumn("centroid", get(centroids, col("cluster")))


def cluster_vectors(
    vectors: DataFrame, settings: KMeansSettings = KMeansSettings()
) -> Clusters:
    """Run k-means on (vec_id, embedding) rows. The resulting `members` retain all columns except the embedding.

    Each iteration assigns every vector to the nearest centroid (lowest index on ties), then sets each centroid to
    the element-wise floor of its cluster mean. Empty clusters keep their centroid. A final assignment pass follows.

    Rows are dropped unless the embedding has exactly `dimensions` finite components. Duplicate rows each count.
    When selecting initial centroids, null ids sort last and duplicate ids are ordered by embedding. With fewer
    vectors than clusters there is one centroid per vector, and empty input produces empty output. Distances are
    decimals because they can exceed 64 bits, and quantised components are clipped to [-2^53, 2^53].
    """
    valid_df, _ = _filter_valid_vectors(vectors, settings)
    digest = expr(f"sha2('{settings.seed}:' || vec_id, 256)")
    seeds = (
        valid_df.orderBy(digest.asc_nulls_last(), "embedding")
        .select("embedding")
        .take(settings.n_clusters)
    )
    centroids = settings.quantised(
        pa.array([row.embedding for row in seeds], pa.list_(pa.float64()))
    )
    return Codebook(settings, centroids).refine(vectors)


def _filter_valid_vectors(
    vectors: DataFrame, settings: KMeansSettings
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Return the rows with a finite embedding of the expected size, and a function to restore passthrough columns."""
    isolated_df, restore_columns = isolate_passthrough_columns(
        vectors, "vec_id", "embedding"
    )
    finite_checks = [is_finite(f"array_{agg}(embedding)") for agg in ("min", "max")]
    size_checks = [
        f"size({array_expr}) = {settings.dimensions}"
        for array_expr in ("embedding", "array_compact(embedding)")
    ]
    return (
        isolated_df.filter(" AND ".join([*size_checks, *finite_checks])),
        restore_columns,
    )


def _build_cluster_members(
    packed_df: DataFrame,
    centroids: np.ndarray,
    restore_columns: Callable[..., DataFrame],
) -> DataFrame:
    return restore_columns(
        _assign_clusters(packed_df, centroids), "cluster", "distance"
    ).drop("embedding")


def _with_bit_planes(vectors: DataFrame, settings: KMeansSettings) -> DataFrame:
    """Replace each `embedding` with its flattened bit-plane words, least significant plane first."""
    ship_package(vectors.sparkSession)

    def pack_embeddings(embeddings: pa.Array) -> pa.Array:
        planes = bit_planes.pack_bit_planes(settings.quantised(embeddings))
        offsets = (
            np.arange(len(planes) + 1, dtype=np.int32)
            * planes.shape[1]
            * planes.shape[2]
        )
        return pa.ListArray.from_arrays(offsets, planes.view(np.int64).ravel())

    return vectors.withColumn(
        "embedding", arrow_udf(pack_embeddings, "array<bigint>")("embedding")
    )


def _nearest(
    packed_vectors: pa.Array, packed_centroids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (bit planes, nearest centroid indices, squared distances) for each batch of `packed_vectors`."""
    n_words = packed_centroids.shape[2]
    batch_size = max(_DISTANCES_PER_BATCH // max(len(packed_centroids), 1), 1)
    for start in range(0, len(packed_vectors), batch_size):
        batch = packed_vectors[start : start + batch_size]
        n_planes = batch.value_lengths().to_numpy() // n_words
        # Sign-extend vectors that have fewer planes than the others by repeating their last (sign) plane.
        plane_indices = np.minimum(np.arange(n_planes.max()), n_planes[:, None] - 1)
        flat_indices = (np.cumsum(n_planes) - n_planes)[:, None] + plane_indices
        planes = (
            batch.flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, n_words)[flat_indices]
        )
        distances = bit_planes.squared_distances(planes, packed_centroids)
        yield planes, distances.argmin(axis=1), distances.min(axis=1)


def _update_centroids(packed_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    n_clusters, dimensions = centroids.shape
    packed_centroids = bit_planes.pack_bit_planes(centroids)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_clusters, dimensions), object)
        counts = np.zeros((n_clusters, dimensions), np.int64)
        for batch in batches:
            for planes, cluster_ids, _ in _nearest(
                batch["embedding"], packed_centroids
            ):
                for cluster, count in zip(*np.unique(cluster_ids, return_counts=True)):
                    sums[cluster] += bit_planes.component_sums(
                        planes[cluster_ids == cluster]
                    )[:dimensions].astype(object)
                    counts[cluster] += count
        cell_indices = np.flatnonzero(counts)
        totals = pa.array(sums.ravel()[cell_indices].tolist(), _INTEGER_DECIMAL_TYPE)
        yield pa.record_batch(
            {
                "cell": cell_indices,
                "total": totals,
                "count": counts.ravel()[cell_indices],
            }
        )

    partial_sums_df = packed_df.select("embedding").mapInArrow(
        compute_partial_sums, "cell bigint, total decimal(38), count bigint"
    )
    floored_mean = aliased_columns(
        mean="(sum(total) - pmod(sum(total), sum(count))) DIV sum(count)"
    )
    means = partial_sums_df.groupBy("cell").agg(*floored_mean).toArrow()
    new_centroids = centroids.copy()
    new_centroids.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return new_centroids


def _assign_clusters(packed_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    packed_centroids = bit_planes.pack_bit_planes(centroids)

    def assign(packed_vectors: pa.Array) -> pa.Array:
        _, cluster_ids, distances = zip(*_nearest(packed_vectors, packed_centroids))
        cluster = pa.array(np.concatenate(cluster_ids), pa.int32())
        distance = pa.array(np.concatenate(distances).tolist(), _INTEGER_DECIMAL_TYPE)
        return pa.StructArray.from_arrays([cluster, distance], ["cluster", "distance"])

    result_schema = "struct<cluster: int, distance: decimal(38)>"
    assignment = (
        arrow_udf(assign, result_schema)("embedding")
        if len(centroids)
        else lit(None).cast(result_schema)
    )
    return packed_df.withColumn("found", assignment).select("*", "found.*")
