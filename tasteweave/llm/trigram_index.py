"""An inverted index from byte trigrams to documents, built once and reused across pattern searches."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tasteweave.functions import pushdown_barrier, aliased_columns
from tasteweave.llm.trigram_query import TrigramQuery
from tasteweave.operators.skew import lookup_join
from tasteweave.sources.scratch import materialize

_POSTINGS_SCHEMA = "trigram int, block bigint, documents bigint"
# Each document maps to one bit in a block of 64 consecutive ids. Rows with duplicate or null ids share a
# bit and become candidates together, which can cause false positives but no false negatives.
_DOC_BLOCK = "shiftright(coalesce(bigint(doc_id), 0), 6)"
_DOC_BITMASK = "shiftleft(1L, int(coalesce(doc_id, 0) & 63))"
_CHUNK_BYTES = 1024


@dataclass(frozen=True)
class TrigramIndex:
    """Trigram index whose `postings` hold one `documents` bitmap per (trigram, block), so no trigram is a hot key."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "TrigramIndex":
        """Index every trigram of the lowercased texts and write to a new directory, sorting each file by trigram."""
        texts = docs.selectExpr(
            f"{_DOC_BLOCK} AS block",
            f"{_DOC_BITMASK} AS bit",
            pushdown_barrier(octets="binary(lower(text))"),
        )
        chunk_starts = (
            f"explode(sequence(1, length(octets) - 2, {_CHUNK_BYTES})) AS start"
        )
        chunks = texts.filter("length(octets) > 2").selectExpr("*", chunk_starts)
        chunks = chunks.selectExpr(
            "block", "bit", f"substring(octets, start, {_CHUNK_BYTES + 2}) AS piece"
        )
        positions = chunks.selectExpr(
            "*", "explode(sequence(1, length(piece) - 2)) AS at"
        )
        # A string key can use the hash aggregate's fast first-level map; a binary key cannot.
        trigrams = positions.selectExpr(
            "string(substring(piece, at, 3)) AS trigram", "block", "bit"
        )
        bitmaps = trigrams.groupBy("trigram", "block").agg(
            *aliased_columns(documents="bit_or(bit)")
        )
        postings = bitmaps.withColumn(
            "trigram", expr("int(conv(hex(trigram), 16, 10))")
        )
        postings.sortWithinPartitions("trigram").write.parquet(path, compression="zstd")
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TrigramIndex":
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def mark_candidates(
        self, docs: DataFrame, queries: Mapping[str, TrigramQuery]
    ) -> DataFrame:
        """Add a boolean candidate column per query to the indexed `docs`. Queries must not be `MATCH_ALL`.

        Only the postings for the queries' trigrams are read, and they are intersected block by block.
        """
        if not queries:
            return docs
        trigram_codes = sorted(
            {
                _encode_trigram(trigram)
                for query in queries.values()
                for trigram in query.trigrams()
            }
        )
        query_postings = self.postings.filter(col("trigram").isin(trigram_codes))
        blocks = query_postings.groupBy("block").agg(
            *aliased_columns(
                found="map_from_entries(collect_list(struct(trigram, documents)))"
            )
        )
        bitmaps = blocks.selectExpr(
            "block",
            pushdown_barrier(
                **{name: _bitmap_expr(query) for name, query in queries.items()}
            ),
        )
        hits = materialize(bitmaps.filter(f"{' | '.join(queries)} != 0"))
        joined = lookup_join(
            docs.withColumn("block", expr(_DOC_BLOCK)), hits, "block", "text", "left"
        )
        candidate_flags = {
            name: expr(f"(coalesce({name}, 0) & {_DOC_BITMASK}) != 0")
            for name in queries
        }
        return joined.withColumns(candidate_flags).drop("block")


def _encode_trigram(trigram: str) -> int:
    return int.from_bytes(trigram.encode(), "big")


def _bitmap_expr(term: TrigramQuery | str) -> str:
    if isinstance(term, TrigramQuery):
        return (
            "(" + f" {term.operator} ".join(sorted(map(_bitmap_expr, term.terms))) + ")"
        )
    return f"coalesce(found[{_encode_trigram(term)}], 0L)"
