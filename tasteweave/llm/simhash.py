"""Near-duplicate detection: finds documents whose 64-bit SimHash fingerprints are within a small Hamming distance."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr

from tasteweave.functions import aliased_columns
from tasteweave.llm.columns import (
    ROW_KEY,
    ascii_lower,
    isolate_passthrough_columns,
    split_words,
)
from tasteweave.llm.workers import SMALL_BATCH_CONF, ship_package, slice_by_size
from tasteweave.operators.graph import connected_components
from tasteweave.operators.screen import KeyScreen
from tasteweave.operators.skew import lookup_join
from tasteweave.session import with_defaults
from tasteweave.settings import get_shuffle_partitions
from tasteweave.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_OFFSET_BITS = 7
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_HASHES_PER_BATCH = 1 << 17


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (doc_id, row_key, fingerprint) per row, setting each bit that is set in over half of its shingle hashes.

    Shingles cover the full ASCII-lowercased text, include duplicates and are hashed with XXH64. A text shorter
    than `shingle_words` forms a single shingle. Null texts and texts without words get fingerprint 0.
    """
    ship_package(docs.sparkSession)
    lowercased = docs.selectExpr(
        "doc_id", f"{ROW_KEY} AS row_key", f"{ascii_lower('text')} AS text"
    )
    tokenized = lowercased.selectExpr(
        "doc_id", "row_key", f"{split_words('text')} AS words"
    )
    shingle = ", ".join(f"get(words, at + {offset})" for offset in range(shingle_words))
    starts = f"if(size(words) = 0, array(), sequence(0, greatest(size(words) - {shingle_words}, 0)))"
    hashes = expr(f"transform({starts}, at -> xxhash64(concat_ws(' ', {shingle})))")
    return tokenized.select(
        "doc_id",
        "row_key",
        arrow_udf(_majority_bits, "bigint")(hashes).alias("fingerprint"),
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Compute the bitwise majority of each row's hashes, using one histogram per byte position."""
    sizes = hashes.value_lengths().to_numpy()
    is_majority = np.zeros((len(hashes), 8, 8), bool)
    for batch in slice_by_size(sizes + 256, _HASHES_PER_BATCH):
        hash_bytes = (
            hashes[batch]
            .flatten()
            .to_numpy()
            .astype("<i8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)
        )
        n_bins = 256 * len(sizes[batch])
        bin_offsets = np.repeat(np.arange(0, n_bins, 256), sizes[batch])
        for byte in range(8):
            histograms = np.bincount(
                bin_offsets + hash_bytes[:, byte], minlength=n_bins
            ).reshape(-1, 256)
            is_majority[batch, byte] = (
                2 * (histograms @ _BYTE_TO_BITS) > sizes[batch, None]
            )
    return pa.array(np.packbits(is_majority, bitorder="little").view("<i8"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket: int = 32
) -> DataFrame:
    """Return edges (a, b) that put any two `fingerprint` values within `max_distance` bits in the same component.

    Fingerprints are split into `max_distance // 2 + 1` segments, so near duplicates differ by at most one bit
    in some segment and share the variant of that segment with this bit masked. Candidate pairs come from an
    equi-join on the variant and are verified by Hamming distance. Fingerprints are deduplicated first.

    Buckets with more than `max_bucket` fingerprints skip the quadratic self-join and use
    `_find_edges_via_midpoints` instead, which yields the same connected components.
    """
    width = -(-_FINGERPRINT_BITS // max(2, max_distance // 2 + 1))
    segments = _explode_segments(fingerprints.select("fingerprint").distinct(), width)
    members = materialize(
        segments.join(_find_shared_variants(segments, width), "segment").drop("segment")
    )

    small_buckets = members.filter(col("n_members") <= max_bucket)
    pairs = small_buckets.selectExpr("variant", "fingerprint AS a").join(
        small_buckets.selectExpr("variant", "fingerprint AS b"), "variant"
    )
    verified = pairs.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )
    large_bucket_members = (
        members.filter(col("n_members") > max_bucket).select("fingerprint").distinct()
    )
    return verified.union(
        _find_edges_via_midpoints(large_bucket_members, max_distance)
    ).distinct()


def _explode_segments(fingerprints: DataFrame, width: int) -> DataFrame:
    """Explode fingerprints into `width`-bit segments, each packed into a bigint with its bit offset."""
    offsets = fingerprints.selectExpr(
        "fingerprint",
        f"explode(sequence(0, {_FINGERPRINT_BITS - 1}, {width})) AS place",
    )
    bits = f"shiftrightunsigned(fingerprint, place) & {(1 << width) - 1}L"
    return offsets.selectExpr(
        "fingerprint", f"shiftleft({bits}, {_OFFSET_BITS}) + place AS segment"
    )


def _find_shared_variants(segments: DataFrame, width: int) -> DataFrame:
    """Return (segment, variant, n_members) for single-wildcard variants shared by multiple fingerprints.

    A wildcard in one half of a segment leaves the other half unchanged, so each segment is shuffled only twice,
    keyed by each half, and its variants are generated and matched within the partition. Regardless of skew, at
    most 65,536 distinct segments share a half. Identical segments share all variants, so the first is enough.
    """
    half = -(-width // 2)
    segment_counts = (
        segments.groupBy("segment")
        .count()
        .selectExpr("*", f"explode(array(0, {half})) AS open_from")
    )
    partition_key = expr(
        f"xxhash64(open_from, segment & ~shiftleft({(1 << half) - 1}L, {_OFFSET_BITS} + open_from))"
    )
    partitioned = segment_counts.withColumn("anchor", partition_key).repartition(
        get_shuffle_partitions(segments.sparkSession), "anchor"
    )
    wildcards = partitioned.selectExpr(
        "*",
        f"explode(sequence(open_from, least(open_from + {half}, {width}) - 1)) AS wildcard",
    )
    variants = wildcards.withColumn(
        "variant",
        expr(f"(segment & ~shiftleft(1L, {_OFFSET_BITS} + wildcard)) + wildcard"),
    )
    buckets = variants.groupBy("anchor", "wildcard", "variant").agg(
        *aliased_columns(
            n_members="sum(count)", low="min(segment)", high="max(segment)"
        )
    )
    shared = buckets.filter("low < high OR wildcard = 0 AND n_members > 1")
    return shared.selectExpr(
        "explode(array_distinct(array(low, high))) AS segment", "variant", "n_members"
    )


def _find_edges_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges by grouping on midpoints, the values within half of `max_distance` of a fingerprint.

    Two fingerprints are near duplicates iff some midpoint is within the inner radius of one and the outer
    radius of the other, so linking each group to one of its inner members connects it. Group size is bounded
    by the distance alone: at most 65 for a distance of two bits.
    """
    inner_radius = max_distance // 2
    outer_radius = max_distance - max_distance // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(outer_radius + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), n)
    ]
    masks_sql = ", ".join(
        f"{mask}L" for mask in np.array(flip_masks, np.uint64).view(np.int64)
    )
    neighbors = fingerprints.selectExpr(
        "fingerprint", f"explode(array({masks_sql})) AS flipped"
    )
    midpoint_groups = neighbors.groupBy(expr("fingerprint ^ flipped")).agg(
        *aliased_columns(
            a=f"min(fingerprint) FILTER (WHERE bit_count(flipped) <= {inner_radius})",
            rim="collect_list(fingerprint)",
        )
    )
    return midpoint_groups.filter("a IS NOT NULL").selectExpr(
        "a", "explode(array_remove(rim, a)) AS b"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, max_bucket: int = 32
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, labeling each connected component with its minimum doc_id.

    Null texts and texts without words are duplicates of each other. Duplicate rows each produce an output row,
    and a shared doc_id does not link two texts. Rows with a null doc_id are linked as usual; a component of
    only such rows has a null component_id. Other columns are ignored, and empty input gives an empty result.
    """
    members = _assign_components(docs, shingle_words, max_distance, max_bucket)
    component_ids = materialize(
        members.groupBy("component").agg(*aliased_columns(component_id="min(doc_id)"))
    )
    return lookup_join(members, component_ids, "component", "row_key").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, max_bucket: int = 32
) -> DataFrame:
    """Keep exactly one unchanged row per `find_near_duplicates` component: the lowest doc_id, nulls last.

    Ties on doc_id are broken by row content, and identical rows are deduplicated. Only texts that are
    candidates for removal are shuffled.
    """
    members = _assign_components(docs, shingle_words, max_distance, max_bucket)
    canonical_keys = members.groupBy("component").agg(
        *aliased_columns(row_key="min(struct(doc_id IS NULL, doc_id, row_key)).row_key")
    )
    canonical_keys = materialize(canonical_keys.select("row_key"))
    duplicate_keys = materialize(members.select("row_key").exceptAll(canonical_keys))
    rows, restore_columns = isolate_passthrough_columns(docs, "doc_id", "text")
    candidates, unaffected = KeyScreen.of(duplicate_keys).split(
        rows.withColumn("row_key", expr(ROW_KEY)), "row_key"
    )
    tiebreak_columns = ", ".join(name for name in rows.columns if name != "text")
    row_number = expr(
        f"row_number() OVER (PARTITION BY row_key ORDER BY to_json(struct({tiebreak_columns})))"
    )
    deduplicated = (
        candidates.join(canonical_keys, "row_key", "semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return restore_columns(unaffected.unionByName(deduplicated.drop("copy")))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return the `compute_fingerprints` output with a `component` label, which is one of the component's fingerprints."""
    with with_defaults(docs.sparkSession, SMALL_BATCH_CONF):
        fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, max_bucket)
    )
    joined = lookup_join(
        fingerprints,
        materialize(components.toDF("fingerprint", "component")),
        "fingerprint",
        "row_key",
        "left",
    )
    return materialize(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )
