import hashlib
import math

import numpy as np
import pytest

from tasteweave.llm import bit_planes, queries, queries_sql
from tasteweave.llm.clustering import KMeansSettings, Codebook, cluster_vectors
from tests.llm.support import (
    assert_passed_through,
    query_duckdb_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, get_query_plan

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_kmeans(rows, settings):
    points = [
        (vec_id, [math.floor(settings.scale * x) for x in vector])
        for vec_id, vector in rows
    ]
    seeds = sorted(
        (n is None, hashlib.sha256(f"{settings.seed}:{n}".encode()).hexdigest(), x)
        for n, x in points
    )
    centroids = [x for *_, x in seeds[: settings.n_clusters]]

    def assign_cluster(x):
        return min(
            (sum((a - b) ** 2 for a, b in zip(x, c)), cluster)
            for cluster, c in enumerate(centroids)
        )[::-1]

    for _ in range(settings.rounds):
        groups = [
            [x for _, x in points if assign_cluster(x)[0] == cluster]
            for cluster in range(len(centroids))
        ]
        centroids = [
            [sum(xs) // len(xs) for xs in zip(*group)] or previous
            for group, previous in zip(groups, centroids)
        ]
    return [(vec_id, *assign_cluster(x)) for vec_id, x in points], centroids


def test_query_matches_sql(corpus):
    assert_rows_equal(
        queries.embedding_clusters(*corpus),
        query_duckdb_rows(corpus[1], queries_sql.EMBEDDING_CLUSTERS),
    )


@pytest.mark.parametrize("dimensions", [1, 64, 150])
@pytest.mark.parametrize(
    "bits, centroid_bits", [(0, 0), (6, 3), (26, 26), (27, 2), (2, 53)]
)
def test_popcounts_give_exact_distances_and_sums(dimensions, bits, centroid_bits):
    rng = np.random.default_rng(bits)
    vectors, centroids = (
        rng.integers(-(2**n), 2**n, (9, dimensions)) for n in (bits, centroid_bits)
    )
    vectors[0], centroids[0] = -(2**bits), 2**centroid_bits - 1
    packed = bit_planes.pack_bit_planes(vectors)
    exact = vectors.astype(object)
    assert packed.shape == (9, bits + 1, math.ceil(dimensions / 64))
    distances = bit_planes.squared_distances(
        packed, bit_planes.pack_bit_planes(centroids)
    )
    assert (
        distances.tolist() == ((exact[:, None] - centroids) ** 2).sum(axis=2).tolist()
    )
    assert (
        bit_planes.component_sums(packed)[:dimensions].tolist()
        == exact.sum(axis=0).tolist()
    )


def test_edge_cases_ties_and_large_components_match_reference_kmeans(spark):
    rng = np.random.default_rng(4)
    settings = KMeansSettings(n_clusters=6, rounds=2, dimensions=3, scale=4)
    rows = [(n, rng.normal(size=3).tolist()) for n in range(40)] + [
        (n, [0.5, -0.5, 0.0]) for n in range(40, 100)
    ]
    rows += [rows[0], (None, [1.0, 2.0, 3.0]), (3, [1e12, -1e12, 0.0])]
    invalid_vectors = [
        None,
        [],
        [1.0] * 4,
        [1.0, None, 1.0],
        [1.0, 1.0, None, 1.0],
        [math.nan, 0, 0],
        [0, -math.inf, 0],
    ]
    df = with_clashing_columns(
        make_df(spark, rows + list(enumerate(invalid_vectors)), VECTORS_SCHEMA)
    ).repartition(9)
    clusters, (expected, centroids) = cluster_vectors(df, settings), reference_kmeans(
        rows, settings
    )
    members = clusters.members.collect()
    assert_passed_through(members)
    assert_rows_equal(
        [(row.vec_id, row.cluster, int(row.distance)) for row in members], expected
    )
    assert clusters.centroids.tolist() == centroids
    assert all(
        row.centroid == centroids[row.cluster] for row in clusters.summary().collect()
    )


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [-0.01]), (2, [2.0])]
    settings = KMeansSettings(dimensions=1, rounds=1)
    members = cluster_vectors(make_df(spark, rows, VECTORS_SCHEMA), settings).members
    assert_rows_equal(
        members.selectExpr("vec_id", "cluster", "bigint(distance)"),
        reference_kmeans(rows, settings)[0],
    )


def test_saved_codebook_assigns_batches_and_streams_and_resumes_training(
    spark, tmp_path
):
    def select_assignments(df):
        return df.selectExpr("vec_id", "cluster", "bigint(distance)")

    rng = np.random.default_rng(7)
    path = str(tmp_path / "codebook")
    rows = [(n, rng.normal(size=70).tolist()) for n in range(60)]
    make_df(spark, [*rows, (60, None)], VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/vectors"
    )
    vectors = spark.read.parquet(f"{tmp_path}/vectors")
    one_round, two_rounds = (
        KMeansSettings(n_clusters=5, rounds=rounds, dimensions=70, scale=8)
        for rounds in (1, 2)
    )
    cluster_vectors(vectors, one_round).save(spark, path)
    codebook = Codebook.load(spark, path)
    expected = reference_kmeans(rows, one_round)[0]
    assert "Exchange" not in get_query_plan(codebook.assign(vectors))
    assert_rows_equal(select_assignments(codebook.assign(vectors)), expected)

    assigned_stream = codebook.assign(
        spark.readStream.schema(VECTORS_SCHEMA).parquet(f"{tmp_path}/vectors")
    )
    writer = assigned_stream.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/assigned").awaitTermination()
    assert_rows_equal(
        select_assignments(spark.read.parquet(f"{tmp_path}/assigned")), expected
    )
    assert_rows_equal(
        select_assignments(codebook.refine(vectors).members),
        reference_kmeans(rows, two_rounds)[0],
    )


def test_empty_codebook_assigns_null_clusters(spark, tmp_path):
    cluster_vectors(
        make_df(spark, [], VECTORS_SCHEMA), KMeansSettings(dimensions=1)
    ).save(spark, str(tmp_path))
    codebook = Codebook.load(spark, str(tmp_path))
    vectors = make_df(spark, [(1, [0.5])], VECTORS_SCHEMA)
    assert_rows_equal(codebook.assign(vectors), [(1, None, None)])
    assert_rows_equal(codebook.refine(vectors).members, [(1, None, None)])
