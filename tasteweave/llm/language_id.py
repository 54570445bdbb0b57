"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as a unit vector of TF-IDF weights over its hashed character n-grams. A single mean vector
models a language poorly, since short and long texts, prose and menus lie far apart, so each language's examples
are clustered with spherical k-means (Dhillon and Modha, 2001). A text is assigned the language of the centroid with
the highest cosine similarity, and is *rejected* if it is farther from that centroid than the language's training
examples are.
"""

import json
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tasteweave.functions import aliased_columns
from tasteweave.llm.columns import isolate_passthrough_columns
from tasteweave.llm.workers import (
    SMALL_BATCH_CONF,
    decode_texts,
    ship_package,
    slice_by_size,
)
from tasteweave.operators.ordering import top_k
from tasteweave.session import with_defaults
from tasteweave.settings import get_shuffle_partitions
from tasteweave.sources.scratch import materialize
from tasteweave.sources.stored import StoredTable

UNDETERMINED = "und"
_HAS_LETTER = r"text RLIKE r'\p{L}'"
_CHARS_PER_BATCH = 1 << 16
# The text index and the bucket are packed into one 32-bit sort key.
_TEXTS_AT_ONCE, _BUCKET_BITS_FREE = 256, 24
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for feature extraction, clustering and rejection.

    Document frequencies are computed over all labeled texts. Centroids are fitted on at most `max_examples` distinct
    texts per language, sampled by hash. A language's radius is the `coverage` quantile of those examples' distances
    to their nearest centroid. The model is broadcast, so its size is capped by `max_model_bytes`.
    """

    longest_ngram: int = 3
    bucket_bits: int = 16
    centroids_per_language: int = 4
    rounds: int = 4
    max_examples: int = 1000
    coverage: float = 0.99
    max_model_bytes: int = 256 << 20

    def __post_init__(self):
        if (
            min(
                self.longest_ngram,
                self.centroids_per_language,
                self.max_examples,
                self.bucket_bits,
            )
            < 1
        ):
            raise ValueError(f"sizes must be positive: {self}")
        if self.bucket_bits > _BUCKET_BITS_FREE:
            raise ValueError(f"bucket_bits is at most {_BUCKET_BITS_FREE}")


class SparseFeatures(NamedTuple):
    """Sparse feature vectors for a batch of texts, in coordinate (COO) format and ordered by text."""

    text_no: np.ndarray
    bucket: np.ndarray
    value: np.ndarray


def iter_ngram_counts(
    texts: pa.Array, settings: LanguageSettings
) -> Iterator[tuple[slice, SparseFeatures]]:
    """Yield slices of `texts` with their n-gram counts. Long texts are processed in overlapping chunks."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy()
        + _CHARS_PER_BATCH // _TEXTS_AT_ONCE
    )
    for rows in slice_by_size(sizes, _CHARS_PER_BATCH):
        padded = [f" {text} " for text in decode_texts(texts[rows])]
        if len(padded[0]) <= _CHARS_PER_BATCH:
            yield rows, _count_ngrams(padded, settings)
            continue
        counts = np.zeros(1 << settings.bucket_bits, np.int64)
        for start in range(0, len(padded[0]), _CHARS_PER_BATCH):
            chunk_counts = _count_ngrams(
                [padded[0][start : start + _CHARS_PER_BATCH + settings.longest_ngram]],
                settings,
            )
            counts[chunk_counts.bucket] += chunk_counts.value
        buckets = np.flatnonzero(counts)
        yield rows, SparseFeatures(np.zeros_like(buckets), buckets, counts[buckets])


def _count_ngrams(texts: Sequence[str], settings: LanguageSettings) -> SparseFeatures:
    """Count n-grams that start in the first `_CHARS_PER_BATCH` characters and fit within a word and its boundaries."""
    letters = _build_lowercase_table().take(
        np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    )
    text_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << settings.bucket_bits,
        list(map(len, texts)),
    )
    is_letter, keys = letters != 0, []
    hashes = np.zeros(len(letters), np.uint32)
    in_word = is_letter
    for offset in range(min(settings.longest_ngram, len(letters))):
        hashes = (
            hashes[: len(letters) - offset] + letters[offset:] + 1
        ) * _GOLDEN_RATIO
        hashes ^= hashes >> 15
        if offset == 1:
            in_word = is_letter[:-1] | is_letter[1:]
        elif offset > 1:
            in_word = in_word[:-1] & is_letter[offset - 1 : -1]
        buckets = (hashes * _GOLDEN_RATIO) >> (32 - settings.bucket_bits)
        keys.append(
            (text_bits[: len(hashes)] | buckets)[:_CHARS_PER_BATCH][
                in_word[:_CHARS_PER_BATCH]
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    unique_keys = unique_keys.astype(np.int64)
    return SparseFeatures(
        unique_keys >> settings.bucket_bits,
        unique_keys & ((1 << settings.bucket_bits) - 1),
        counts,
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and combining marks to lowercase and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    lowercased = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0
        for char in characters
    )
    return np.fromiter(lowercased, np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    `centroids` has one row per bucket and one unit-norm column per centroid, with columns grouped by language.
    """

    settings: LanguageSettings
    languages: Sequence[str]
    idf: np.ndarray
    centroids: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(
        cls, labeled_docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> "LanguageModel":
        """Fit a model on the `text` and `lang` columns of `labeled_docs`.

        Rows with a null `lang` or no letters are ignored, as are other columns. Duplicate texts count as one
        example per language label. If there are no examples, the model has no languages.
        """
        spark = labeled_docs.sparkSession
        ship_package(spark)
        labeled_docs = labeled_docs.select("lang", "text").filter(
            f"lang IS NOT NULL AND {_HAS_LETTER}"
        )
        n_buckets = 1 << settings.bucket_bits
        n_clusters = settings.centroids_per_language
        examples, languages = _sample_examples(
            labeled_docs,
            settings,
            settings.max_model_bytes // (4 * n_buckets * n_clusters),
        )
        with with_defaults(spark, SMALL_BATCH_CONF):
            zero_centroids = np.zeros(
                (n_buckets, len(languages) * n_clusters), np.float32
            )
            model = cls(
                settings,
                languages,
                _compute_idf(labeled_docs, settings),
                zero_centroids,
                np.ones(len(languages)),
            )
            if not languages:
                return model
            model = model._recentred(top_k(examples, "language", "key", n_clusters))
            for _ in range(settings.rounds):
                model = model._recentred(examples)
            radius_agg = aliased_columns(
                radius=f"percentile(1 - score, {settings.coverage}D)"
            )
            radii = dict(
                model.identify(examples).groupBy("lang").agg(*radius_agg).collect()
            )
        return replace(
            model, radii=np.array([radii[language] for language in languages])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new model version under `path`. If the write is interrupted, the previous version stays current.

        There is one row per language with its radius and centroids, plus a null-language row with the settings
        and IDF weights.
        """
        by_language = (
            np.hsplit(self.centroids, len(self.languages)) if self.languages else []
        )
        columns = {
            "language": pa.array([None, *self.languages], pa.string()),
            "radius": pa.array([None, *self.radii], pa.float64()),
            "weights": pa.array(
                [part.ravel() for part in (self.idf, *by_language)],
                pa.list_(pa.float32()),
            ),
            "settings": [json.dumps(asdict(self.settings))]
            + [None] * len(self.languages),
        }
        StoredTable(spark, path).replace(spark.createDataFrame(pa.table(columns)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the latest model saved under `path`. Its predictions are identical to the original model's."""
        table = StoredTable(spark, path).read().orderBy("language").toArrow()
        settings = LanguageSettings(**json.loads(table["settings"][0].as_py()))
        idf, *by_language = (weights.values.to_numpy() for weights in table["weights"])
        columns = [
            np.zeros((len(idf), 0), np.float32),
            *[part.reshape(len(idf), -1) for part in by_language],
        ]
        return cls(
            settings,
            table["language"][1:].to_pylist(),
            idf,
            np.hstack(columns),
            table["radius"][1:].to_numpy(),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `language`, `nearest_language`, `score` (cosine similarity) and `rejected` columns to `docs`.

        `language` is the nearest language, or "und" if the text is rejected. If the text is null or has no letters,
        or the model has no languages, the nearest language is "und" with a score of 0. Ties are broken by language
        name. Each row is classified independently on its full text, so duplicates and null ids need no special
        handling. Other columns pass through, and empty input produces empty output.
        """
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict(texts: pa.Array) -> pa.Array:
            return broadcast_model.value._nearest(texts)

        predict_udf = arrow_udf(
            predict, "nearest_language string, score double, rejected boolean"
        )
        df, restore = isolate_passthrough_columns(docs, "text")
        valid_text = expr(f"if({_HAS_LETTER}, text, NULL)")
        predictions = df.withColumn("found", predict_udf(valid_text)).select(
            "*", "found.*"
        )
        language = expr(f"if(rejected, '{UNDETERMINED}', nearest_language)")
        return restore(
            predictions.withColumn("language", language),
            "language",
            "nearest_language",
            "score",
            "rejected",
        )

    def vectors(self, texts: pa.Array) -> Iterator[tuple[slice, SparseFeatures]]:
        """Yield slices of `texts` with their L2-normalized TF-IDF vectors.

        Term frequency is the square root of the count, so no single n-gram dominates and a vector's direction does
        not depend on text length.
        """
        for rows, counts in iter_ngram_counts(texts, self.settings):
            weights = np.sqrt(counts.value, dtype=np.float32) * self.idf[counts.bucket]
            norms = np.sqrt(
                np.bincount(counts.text_no, weights * weights), dtype=np.float32
            )
            yield rows, counts._replace(value=weights / norms[counts.text_no])

    def cosines(self, vectors: SparseFeatures, n_texts: int) -> np.ndarray:
        """Return the cosine similarity of each text to each centroid, indexed by (text, language, centroid)."""
        offsets = np.searchsorted(vectors.text_no, np.arange(n_texts + 1))
        text_slices = map(slice, offsets[:-1], offsets[1:])
        dot_products = [
            vectors.value[text_slice]
            @ self.centroids.take(vectors.bucket[text_slice], axis=0)
            for text_slice in text_slices
        ]
        return np.reshape(
            dot_products,
            (n_texts, len(self.languages), self.settings.centroids_per_language),
        )

    def _nearest(self, texts: pa.Array) -> pa.Array:
        nearest_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        for rows, vectors in self.vectors(texts) if self.languages else ():
            language_scores = self.cosines(vectors, rows.stop - rows.start).max(axis=2)
            nearest_idx[rows], scores[rows] = language_scores.argmax(
                axis=1
            ), language_scores.max(axis=1)
        nearest_idx[texts.is_null().to_numpy(zero_copy_only=False)] = len(
            self.languages
        )
        scores = scores.round(6).clip(0, 1)
        rejected = 1 - scores > np.append(self.radii, 0)[nearest_idx]
        labels = pa.array([*self.languages, UNDETERMINED]).take(nearest_idx)
        return pa.StructArray.from_arrays(
            [labels, scores, rejected], ["nearest_language", "score", "rejected"]
        )

    def _recentred(self, examples: DataFrame) -> "LanguageModel":
        """Run one k-means update, moving each centroid to the mean direction of its assigned examples.

        Within its language, an example is assigned to the centroid given by `place` if that column is present,
        and to the nearest one otherwise. Centroids of empty clusters are unchanged.
        """
        broadcast_model = examples.sparkSession.sparkContext.broadcast(self)
        n_centroids = self.centroids.shape[1]
        n_clusters = self.settings.centroids_per_language

        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = broadcast_model.value
            sums = np.zeros(model.centroids.size)
            for batch in batches:
                for rows, vectors in model.vectors(batch["text"]):
                    language = batch["language"][rows].to_numpy()
                    if "place" in batch.schema.names:
                        cluster = batch["place"][rows].to_numpy() - 1
                    else:
                        cluster = model.cosines(vectors, len(language))[
                            np.arange(len(language)), language
                        ].argmax(axis=1)
                    flat_indices = (
                        vectors.bucket * n_centroids
                        + (language * n_clusters + cluster)[vectors.text_no]
                    )
                    np.add.at(sums, flat_indices, vectors.value.astype(float))
            yield _to_sparse_batch(sums)

        sums = _aggregate_partial_sums(
            examples, compute_partial_sums, self.centroids.size
        ).reshape(self.centroids.shape)
        broadcast_model.destroy()
        norms = np.linalg.norm(sums, axis=0)
        return replace(
            self,
            centroids=np.divide(
                sums, norms, out=self.centroids.copy(), where=norms > 0
            ),
        )


def _sample_examples(
    labeled_docs: DataFrame, settings: LanguageSettings, max_languages: int
) -> tuple[DataFrame, list[str]]:
    """Return sampled (lang, language, key, text) rows and the sorted list of languages that `language` indexes.

    Each language's texts are hashed into `max_examples` buckets, and the minimum hash in each bucket is kept. This
    avoids moving all of a language's texts to one partition: only the sampled texts are shuffled.
    """
    keyed = labeled_docs.withColumn("key", xxhash64("text"))
    min_hashes = keyed.groupBy("lang", pmod("key", lit(settings.max_examples))).agg(
        *aliased_columns(key="min(key)")
    )
    sampled_keys = materialize(min_hashes.select("lang", "key"))
    languages = sorted(
        row.lang
        for row in sampled_keys.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"only {max_languages} languages fit in max_model_bytes; raise it, or lower bucket_bits"
        )
    sample = keyed.join(
        broadcast(sampled_keys), ["lang", "key"], "left_semi"
    ).distinct()
    language_idx = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    repartitioned = sample.withColumn("language", language_idx).repartition(
        get_shuffle_partitions(labeled_docs.sparkSession), "key"
    )
    return materialize(repartitioned), languages


def _compute_idf(labeled_docs: DataFrame, settings: LanguageSettings) -> np.ndarray:
    """Compute each bucket's smoothed inverse document frequency over all labeled texts."""
    n_buckets = 1 << settings.bucket_bits

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets + 1)
        for batch in batches:
            counts[-1] += len(batch)
            for _, features in iter_ngram_counts(batch["text"], settings):
                np.add.at(counts, features.bucket, 1.0)
        yield _to_sparse_batch(counts)

    counts = _aggregate_partial_sums(
        labeled_docs.select("text"), compute_partial_counts, n_buckets + 1
    )
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _to_sparse_batch(values: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(values)
    return pa.record_batch({"cell": indices, "value": values[indices]})


def _aggregate_partial_sums(
    df: DataFrame, partial_sum_fn: Callable, size: int
) -> np.ndarray:
    """Sum per-task arrays of length `size` element-wise in a shuffle, collecting only the result to the driver."""
    totals = (
        df.mapInArrow(partial_sum_fn, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    values = np.zeros(size)
    values[totals[0].to_numpy()] = totals[1].to_numpy()
    return values
