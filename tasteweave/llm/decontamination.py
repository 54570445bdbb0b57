"""Benchmark decontamination: detect exact and near-duplicate benchmark items in training documents.

A sliding window of the item's length moves over each document one word at a time. Its SimHash is matched against
the item fingerprints with the multi-index lookup in `hamming`, which finds every fingerprint within the radius.
Candidates are then verified using the exact weighted Jaccard similarity of their shingles.

The corpus is scanned once regardless of benchmark size. The `leak_screen` prefilter keeps only spans in which a
window could reach the similarity threshold. These are compared with items of the same size in tiles, which bound
the size of both sides.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    expr,
    inline,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_type

from tasteweave.functions import aliased_columns
from tasteweave.llm.columns import isolate_passthrough_columns
from tasteweave.llm.hamming import find_near_pairs
from tasteweave.llm.leak_screen import (
    ANY_SIZE,
    BloomFilter,
    LeakPrefilter,
    compute_filter_keys,
)
from tasteweave.llm.shingles import Shingles, extract_shingles, compute_simhashes
from tasteweave.llm.workers import (
    SMALL_BATCH_CONF,
    decode_texts,
    ship_package,
    expand_counts,
)
from tasteweave.operators.skew import lookup_join
from tasteweave.session import with_defaults
from tasteweave.sources.scratch import materialize

_TILE_KEY = ["n_words", "size", "down", "across"]
_SHINGLE_FIELDS = [
    ("n_words", pa.int64()),
    ("size", pa.int64()),
    ("shingles", pa.binary()),
]
_CANDIDATE_TYPE = pa.struct(_SHINGLE_FIELDS)
_PASSAGE_TYPE = pa.struct(
    [
        *_SHINGLE_FIELDS,
        ("item_id", pa.int64()),
        ("whole_item", pa.bool_()),
        ("keys", pa.list_(pa.int64())),
    ]
)
_LOCATION_FIELDS = [
    (name, pa.int64())
    for name in ("row", "item_id", "start", "end", "distance", "passage_words")
]
_MATCH_TYPE = pa.struct(
    [*_LOCATION_FIELDS, ("similarity", pa.float64()), ("whole_item", pa.bool_())]
)
_TEXT_DIGEST = "unhex(md5(text))"


@dataclass(frozen=True)
class DecontaminationSettings:
    """Thresholds and memory limits for leak detection.

    Shingles default to two words because items are short and an edited word changes every shingle containing it.
    At that size, most 15-word items still reach `min_similarity` after one edit. A window at that similarity differs
    from its item in 11 of 64 bits on average, and an exact match in none. Lines of at least `min_line_words` words
    are also matched individually, since upstream cleaning may have removed the item's other lines. Passages shorter
    than `conclusive_words` can match by chance. `filter_bytes` and `tile_bytes` limit memory use and do not affect
    the result.
    """

    shingle_words: int = 2
    min_similarity: float = 0.75
    radius: int = 15
    min_line_words: int = 10
    conclusive_words: int = 8
    filter_bytes: int = 32 << 20
    tile_bytes: int = 4 << 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return (doc_id, item_id, start, end, distance, similarity, whole_item, conclusive) per item found in a row.

    The span is that of the best window, in code points. Whole-item matches rank above line matches, then by highest
    similarity, then by earliest position. A match is `conclusive` unless it is short and covers at most half of the
    document.

    Case, whitespace and punctuation are ignored, and texts are never truncated. A document shorter than an item is
    compared as a single window, and an item shorter than a shingle matches where all its words appear consecutively.
    Null texts and texts without words match nothing. Each row of `docs` is searched independently, including
    duplicates and rows with a null id, while items that share an id are treated as one. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    return _find_labeled_leaks(
        docs.select("doc_id", "text"), benchmark, search, "doc_id"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop the rows of `docs` that have a conclusive `find_leaks` match, leaving the rest unchanged."""
    df, restore = isolate_passthrough_columns(docs, "text")
    leaks = _find_labeled_leaks(
        df.select("text"), benchmark, search, f"{_TEXT_DIGEST} AS digest"
    )
    contaminated = materialize(leaks.filter("conclusive").select("digest").distinct())
    with_digest = df.withColumn("digest", expr(_TEXT_DIGEST))
    return restore(
        lookup_join(
            with_digest, contaminated, "digest", "to_json(struct(*))", "left_anti"
        )
    )


def _find_labeled_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationSettings,
    label_expr: str,
) -> DataFrame:
    """Return the output of `find_leaks`, identifying each document by the SQL expression `label_expr`."""
    spark = docs.sparkSession
    ship_package(spark)
    with with_defaults(spark, SMALL_BATCH_CONF):
        items = benchmark.select("item_id", "text").distinct()
        passages = materialize(
            items.mapInArrow(
                partial(_extract_passages, search=search),
                from_arrow_type(_PASSAGE_TYPE),
            )
        )
        prefiltered = _prefilter_documents(docs, _build_prefilter(passages, search))
        candidates = materialize(
            prefiltered.selectExpr(
                label_expr, "length(text) AS n_chars", "row", "found"
            )
        )

    def verify_tile(tile_runs: pa.Table, tile_passages: pa.Table) -> pa.Table:
        return pa.Table.from_struct_array(
            pa.array(_find_tile_matches(tile_runs, tile_passages, search), _MATCH_TYPE)
        )

    runs, passages = _replicate_to_tiles(
        candidates.select("row", inline("found")),
        passages.drop("keys"),
        search.tile_bytes,
    )
    matches = (
        runs.groupBy(_TILE_KEY)
        .cogroup(passages.groupBy(_TILE_KEY))
        .applyInArrow(verify_tile, from_arrow_type(_MATCH_TYPE))
    )
    sort_key = "struct(NOT whole_item, -similarity, start, end, distance, similarity, whole_item)"
    match_aggs = aliased_columns(
        best=f"min({sort_key})", n_words="max(passage_words)", span="max(end - start)"
    )
    leaks = matches.groupBy("row", "item_id").agg(*match_aggs).join(candidates, "row")
    best_match_cols = [
        f"best.{name}"
        for name in ("start", "end", "distance", "similarity", "whole_item")
    ]
    conclusive = (
        f"n_words >= {search.conclusive_words} OR 2 * span > n_chars AS conclusive"
    )
    return leaks.selectExpr(
        candidates.columns[0], "item_id", *best_match_cols, conclusive
    )


def _extract_passages(
    batches: Iterable[pa.RecordBatch], search: DecontaminationSettings
) -> Iterator[pa.RecordBatch]:
    """Yield passages for each item and its long lines. An item shorter than a shingle becomes one shorter shingle."""
    for batch in batches:
        rows = []
        for item_id, item in zip(
            batch["item_id"].to_pylist(), decode_texts(batch["text"])
        ):
            for text in [item, *item.split("\n")] if "\n" in item else [item]:
                n_words = len(extract_shingles([text], 1).hashes)
                if n_words >= (1 if text is item else max(search.min_line_words, 1)):
                    n_words = min(n_words, search.shingle_words)
                    shingles = extract_shingles([text], n_words)
                    keys = np.concatenate(
                        [
                            compute_filter_keys(shingles.hashes, size)
                            for size in (ANY_SIZE, len(shingles.hashes))
                        ]
                    )
                    rows.append(
                        (
                            n_words,
                            len(shingles.hashes),
                            shingles.to_bytes(),
                            item_id,
                            text is item,
                            keys.view(np.int64),
                        )
                    )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _PASSAGE_TYPE))


def _build_prefilter(
    passages: DataFrame, search: DecontaminationSettings
) -> LeakPrefilter:
    """Build the prefilter from the benchmark passages.

    Collecting the distinct sizes to the driver is safe: n distinct sizes require a benchmark of n^2/2 words.
    """
    sizes, n_keys = defaultdict(list), 0
    for n_words, size, count in sorted(
        passages.groupBy("n_words", "size").count().collect()
    ):
        sizes[n_words].append(size)
        n_keys += 2 * size * count
    bloom_filter = BloomFilter.of(
        passages.selectExpr("explode(keys) AS key"), n_keys, search.filter_bytes
    )
    return LeakPrefilter(bloom_filter, dict(sizes), search.min_similarity)


def _prefilter_documents(docs: DataFrame, prefilter: LeakPrefilter) -> DataFrame:
    """Keep documents with candidate runs, adding the runs as `found` and a unique id as `row`.

    Runs are deduplicated within each document, keeping the first occurrence.
    """
    broadcast_prefilter = docs.sparkSession.sparkContext.broadcast(prefilter)

    def find_candidates(texts: pa.Array) -> pa.Array:
        runs_by_text: list[dict] = [{} for _ in range(len(texts))]
        for n_words, size, run in broadcast_prefilter.value.suspects(
            decode_texts(texts)
        ):
            runs_by_text[run.text_no[0]].setdefault(
                (n_words, size, run.hashes.tobytes()), (n_words, size, run.to_bytes())
            )
        return pa.array(
            [list(runs.values()) for runs in runs_by_text], pa.list_(_CANDIDATE_TYPE)
        )

    # Marked as non-deterministic only to stop the filter below from evaluating the UDF a second time.
    candidates_udf = arrow_udf(
        find_candidates, from_arrow_type(pa.list_(_CANDIDATE_TYPE))
    ).asNondeterministic()
    return docs.withColumns(
        {"found": candidates_udf("text"), "row": monotonically_increasing_id()}
    ).filter("size(found) > 0")


def _replicate_to_tiles(
    runs: DataFrame, passages: DataFrame, tile_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Salt and replicate both sides so that every run shares a tile with every passage of its size.

    For each size, each side is hashed into partitions of about `tile_bytes`, and each partition is replicated
    across all partitions of the other side.
    """
    size_key = ["n_words", "size"]
    byte_sizes = runs.selectExpr(*size_key, "length(shingles) AS down", "0 AS across")
    byte_sizes = byte_sizes.union(
        passages.selectExpr(*size_key, "0", "length(shingles)")
    )
    n_partitions = aliased_columns(
        **{
            f"n_{axis}": f"ceil(sum({axis}) / {tile_bytes})"
            for axis in ("down", "across")
        }
    )
    grid = broadcast(
        materialize(
            byte_sizes.groupBy(size_key).agg(*n_partitions).filter("n_down > 0")
        )
    )

    def salt_and_replicate(
        df: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        salt = f"pmod(xxhash64({', '.join(df.columns)}), n_{salt_axis}) AS {salt_axis}"
        return df.join(grid, size_key).selectExpr(
            *df.columns,
            salt,
            f"explode(sequence(0, n_{replica_axis} - 1)) AS {replica_axis}",
        )

    return salt_and_replicate(runs, "down", "across"), salt_and_replicate(
        passages, "across", "down"
    )


def _find_tile_matches(
    runs: pa.Table, passages: pa.Table, search: DecontaminationSettings
) -> list[tuple]:
    """Return the most similar window per (run, passage) pair in a tile, subject to `radius` and `min_similarity`."""
    if not len(runs) or not len(passages):
        return []
    n_words = passages["n_words"][0].as_py()
    size = passages["size"][0].as_py()
    run_shingles, passage_shingles = (
        [Shingles.from_bytes(data) for data in side["shingles"].to_pylist()]
        for side in (runs, passages)
    )
    window_hashes, passage_hashes = (
        [_window_fingerprints(shingles, size) for shingles in side]
        for side in (run_shingles, passage_shingles)
    )
    window_runs, window_starts = expand_counts(np.array(list(map(len, window_hashes))))

    best_matches = {}
    for window_idx, passage_idx, distance in find_near_pairs(
        np.concatenate(window_hashes), np.concatenate(passage_hashes), search.radius
    ):
        run_idx, start = window_runs[window_idx], window_starts[window_idx]
        window = run_shingles[run_idx].take(slice(start, start + size))
        if (
            similarity := weighted_jaccard(window, passage_shingles[passage_idx])
        ) >= search.min_similarity:
            match = -similarity, int(window.starts[0]), int(window.ends[-1]), distance
            best_matches[run_idx, passage_idx] = min(
                best_matches.get((run_idx, passage_idx), match), match
            )
    row_ids, item_ids, is_whole_item = (
        column.to_pylist()
        for column in (runs["row"], passages["item_id"], passages["whole_item"])
    )
    return [
        (
            row_ids[run_idx],
            item_ids[passage_idx],
            *location,
            size + n_words - 1,
            -neg_similarity,
            is_whole_item[passage_idx],
        )
        for (run_idx, passage_idx), (neg_similarity, *location) in best_matches.items()
    ]


def _window_fingerprints(shingles: Shingles, size: int) -> np.ndarray:
    starts = np.arange(max(len(shingles.hashes) - size, 0) + 1)
    return compute_simhashes(
        shingles.vote_sums(), starts, np.minimum(starts + size, len(shingles.hashes))
    )


def weighted_jaccard(left: Shingles, right: Shingles) -> float:
    """Return the weighted Jaccard similarity of two shingle multisets: intersection weight over union weight."""
    left_counts, right_counts = (
        Counter(zip(side.hashes.tolist(), side.weights.tolist()))
        for side in (left, right)
    )
    intersection_weight = sum(
        weight * count for (_, weight), count in (left_counts & right_counts).items()
    )
    return intersection_weight / (
        int(left.weights.sum() + right.weights.sum()) - intersection_weight
    )
