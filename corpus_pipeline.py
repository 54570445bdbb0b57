"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the columns of `docs`. See each stage's operator for how it handles nulls, duplicates and empty input.
`sf_dir` is a directory containing the Parquet tables `documents`, `labels` and `benchmark`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tasteweave.llm import decontamination, line_dedup, packing, quality, simhash
from tasteweave.llm.columns import isolate_passthrough_columns
from tasteweave.llm.tables import read_table
from tasteweave.llm.tokens import Vocabulary
from tasteweave.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive, or dissimilar to those labelled as good."""
    model = quality.NgramRatioModel.fit(
        docs, quality.filter_trusted_labels(read_table(spark, sf_dir, "labels"))
    )
    return quality.filter_by_quality(docs, model)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents, and recompute `n_chars` where the text changed."""
    isolated_df, restore_columns = isolate_passthrough_columns(
        docs, "doc_id", "text", "n_chars"
    )
    deduped_df = line_dedup.dedup_lines(isolated_df)
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", expr("if(n_dropped > 0, length(text), n_chars)")
        )
    return restore_columns(deduped_df)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (SimHash of three-word shingles, Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or a long line from one."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into chunks that pack into 2048-token sequences."""
    return packing.with_checksums(packing.pack_documents(docs, Vocabulary.load()))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
