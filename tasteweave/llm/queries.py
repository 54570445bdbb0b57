"""Queries that run the corpus operators with their standard parameters on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat_ws, expr, sha2

from tasteweave.functions import aliased_columns
from tasteweave.llm import (
    clustering,
    collocations,
    decontamination,
    licenses,
    line_dedup,
    packing,
    quality,
    secret_scan,
    simhash,
    url_filter,
    warc,
)
from tasteweave.llm.language_id import LanguageModel
from tasteweave.llm.tables import read_table
from tasteweave.llm.tokens import Vocabulary
from tasteweave.sources.scratch import materialize, scratch_path

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines dropped from each document and a digest of the remaining text."""
    deduplicated = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using documents labelled as good as the trusted set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.NgramRatioModel.fit(
        docs, quality.filter_trusted_labels(read_table(spark, data_dir, "labels"))
    )
    return quality.evaluate_quality(docs, model).drop("text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licenses, and all of its notices as JSON."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    output_cols = aliased_columns(
        n_notices="bigint(size(notices))",
        licenses="array_join(licenses, ',')",
        notices="to_json(notices)",
    )
    return scanned.select("doc_id", *output_cols)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back each page's record."""
    archive_dir = scratch_path(spark, "archives")
    warc.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.parse_archived_pages(warc.read_chunks(spark, archive_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by the URL rules, falling back to host reputation."""
    return url_filter.filter_urls(
        read_table(spark, data_dir, "pages"),
        url_filter.create_rule_table(spark, URL_RULES),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of the credentials detected in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return secret_scan.build_span_report(secret_scan.scan_secrets(docs))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in packed 2048-token sequences that each preserve the source mix."""
    return packing.with_checksums(
        packing.pack_documents(
            read_table(spark, data_dir, "documents"), Vocabulary.load()
        )
    ).drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per benchmark item found in a document. Uncontaminated documents produce no rows."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% of documents that are not `held_out`."""
    held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = LanguageModel.fit(docs.filter("NOT held_out")).identify(
        docs.select("doc_id", "held_out", "text")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "nearest_language AS lang_pred", "score", "rejected"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to one of 16 clusters, with a centroid digest, distance and inertias (null on 64-bit overflow)."""
    clusters = clustering.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    summary = materialize(clusters.summary())
    inertia = summary.selectExpr("try_sum(cluster_inertia)").scalar()
    digest = sha2(concat_ws(",", col("centroid").cast("array<string>")), 256)
    cluster_stats = broadcast(
        summary.withColumns({"inertia": inertia, "centroid_sha256": digest})
    )
    metrics = [
        col(name).try_cast("bigint")
        for name in ("distance", "cluster_inertia", "inertia")
    ]
    return clusters.members.join(cluster_stats, "cluster").select(
        "vec_id", "cluster", *metrics, "centroid_sha256"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases of two to five words occurring at least 100 times."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))
