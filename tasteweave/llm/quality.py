"""Document quality filtering using heuristic rules and similarity to trusted text relative to the raw corpus.

The score is the log-likelihood ratio of two multinomials over hashed n-grams (Xie, Santurkar, Ma and Liang,
"Data Selection for Language Models via Importance Resampling", 2023), divided by the number of n-grams.
The n-grams are a text's word unigrams, word bigrams and punctuation runs.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    expr,
    from_json,
    greatest,
    inline_outer,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from tasteweave.functions import pushdown_barrier, aliased_columns
from tasteweave.llm.columns import isolate_passthrough_columns, split_words
from tasteweave.operators.screen import sparse_lookup
from tasteweave.sources.scratch import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_WINDOW_WORDS = 8
# Log ratios are quantized to integer multiples of this, so their sum is deterministic across machines.
_UNIT = 1e-4
# The weight of a text with no duplicates. Weights are integers for the same reason.
_FULL_WEIGHT = 1 << 16


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. `min_score` is in nats per n-gram: trusted-like text scores just above 0, junk far below."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = -0.3


@dataclass(frozen=True)
class NgramRatioModel:
    """Log ratio of each hash bucket's probability in trusted text to its probability in the raw corpus."""

    log_ratios: Sequence[int]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        n_buckets: int = 1 << 15,
        max_trusted: int = 100_000,
        smoothing: float = 5.0,
    ) -> "NgramRatioModel":
        """Fit the model on the n-gram counts of all `docs` and of those whose doc_id is in `trusted`.

        The target set is the `max_trusted` ids with the lowest hashes, at most. Duplicate texts share the weight
        of one document, so that heavily duplicated good text is not scored as junk. Duplicate counts are
        broadcast if they fit; otherwise only the potential duplicates are shuffled for the join.

        Raw counts are scaled to the target's total, and `smoothing` is added to both in each bucket, so
        low counts give a ratio near 1. With no trusted text (e.g. empty tables), every ratio is 1.
        A null text has no n-grams, and a document with a null id is counted but never trusted.
        """
        texts = docs.select("doc_id", "text", xxhash64("text").alias("content"))
        trusted_ids = (
            trusted.select("doc_id")
            .dropna()
            .distinct()
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_trusted)
        )
        duplicate_counts = materialize(
            texts.groupBy("content").count().filter("count > 1")
        )
        annotated = sparse_lookup(texts, duplicate_counts, "content", "doc_id")
        annotated = annotated.join(
            broadcast(trusted_ids.withColumn("trusted", lit(1))), "doc_id", "left"
        )
        tokens = _with_tokens(annotated).selectExpr(
            "trusted", "coalesce(count, 1) AS copies", "words", "marks"
        )
        grouped = _explode_ngrams(tokens).groupBy(
            pmod("ngram", lit(n_buckets)).alias("bucket"), "copies"
        )
        group_counts = grouped.agg(
            *aliased_columns(raw="count(*)", target="count(trusted)")
        )
        # Divide after aggregating, so integer division does not lose a group's weight when each copy's share is tiny.
        weighted_sums = {
            name: f"sum({name} * {_FULL_WEIGHT} div copies)"
            for name in ("raw", "target")
        }
        bucket_counts = (
            group_counts.groupBy("bucket")
            .agg(*aliased_columns(**weighted_sums))
            .collect()
        )

        scale = sum(row.target for row in bucket_counts) / max(
            1, sum(row.raw for row in bucket_counts)
        )
        log_ratios = [0] * n_buckets
        pseudocount = smoothing * _FULL_WEIGHT
        for bucket, raw, target in bucket_counts:
            log_ratios[bucket] = round(
                math.log((target + pseudocount) / (raw * scale + pseudocount)) / _UNIT
            )
        return cls(log_ratios)

    def score(self, *ngrams: Column) -> Column:
        """Return the mean log ratio over the given arrays of n-gram hashes, or 0 if they are all empty."""
        lookup_table = from_json(
            lit(json.dumps(list(self.log_ratios))), "array<bigint>"
        )
        n_buckets = lit(len(self.log_ratios))
        total = lit(0).cast("bigint")
        for hashes in ngrams:
            total = aggregate(
                hashes,
                total,
                lambda acc, ngram: acc + lookup_table[pmod(ngram, n_buckets)],
            )
        return total * _UNIT / greatest(sum(map(size, ngrams)), lit(1))


def evaluate_quality(
    docs: DataFrame, model: NgramRatioModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the `QUALITY_METRICS`, `base_failed`, `kept` and `score` columns to `docs` without a shuffle.

    `word_chars` counts the code points in words, `n_symbols` the characters #*$%&|<>, `n_dup_lines` the
    non-blank lines that duplicate an earlier line, and `n_repeat_words` the words in any repeated eight-word
    window. `base_failed` flags documents that are too short or too repetitive. Any other document is `kept` if
    its score is at least the threshold.

    Each row is evaluated independently on its full text, so null ids and duplicate rows need no special handling.
    Null or empty text has no words and fails. Other columns pass through, and empty input gives empty output.
    """
    df, restore = isolate_passthrough_columns(docs, "text")
    lines_expr = (
        r"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE r'\S') AS lines"
    )
    df = _with_repeats(_with_hashes(_with_tokens(df))).selectExpr("*", lines_expr)
    metrics = aliased_columns(
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        n_symbols="bigint(regexp_count(concat_ws('', marks), '[#*$%&|<>]'))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=_count_covered_words("repeats"),
    )
    score = model.score(
        col("unigrams"), col("bigrams"), expr("transform(marks, run -> xxhash64(run))")
    )
    # The generator stops downstream filters from inlining these expressions, and an outer one adds no inferred filter.
    df = df.select("*", array(struct(*metrics, score.alias("score"))).alias("figures"))
    df = df.select("*", inline_outer("figures"))
    failed = expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    df = df.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("score") >= rules.min_score)}
    )
    return restore(df, *QUALITY_METRICS, "base_failed", "kept", "score")


def filter_by_quality(
    docs: DataFrame, model: NgramRatioModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged."""
    df, restore = isolate_passthrough_columns(docs, "text")
    return restore(evaluate_quality(df, model, rules).filter("kept"))


def filter_trusted_labels(labels: DataFrame) -> DataFrame:
    """Return the labels that mark a document as high quality and do not flag it as toxic."""
    return labels.filter("quality = 1 AND NOT toxic <=> 1")


def _with_tokens(df: DataFrame) -> DataFrame:
    punctuation_expr = r"regexp_extract_all(coalesce(text, ''), r'\p{Punct}+', 0)"
    return df.selectExpr(
        "*", pushdown_barrier(words=split_words("text"), marks=punctuation_expr)
    )


def _explode_ngrams(tokens: DataFrame) -> DataFrame:
    """Return one row per `ngram` hash. Unlike lambdas, generators share codegen with the downstream aggregation."""
    pairs_expr = "inline(arrays_zip(concat(words, marks), slice(words, 2, size(words)))) AS (token, next_word)"
    hashed = (
        tokens.selectExpr("*", pairs_expr)
        .drop("words", "marks")
        .withColumn("unigram", xxhash64("token"))
    )
    ngrams_expr = "if(next_word IS NULL, array(unigram), array(unigram, xxhash64(unigram, xxhash64(next_word))))"
    return hashed.selectExpr("*", f"explode({ngrams_expr}) AS ngram")


def _with_hashes(tokens: DataFrame) -> DataFrame:
    """Add `unigrams` and `bigrams` array columns with the same word hashes as `_explode_ngrams`."""
    hashed = tokens.selectExpr(
        "*", "transform(words, word -> xxhash64(word)) AS unigrams"
    )
    return hashed.selectExpr("*", f"{_combine_hashes('unigrams', 1)} AS bigrams")


def _combine_hashes(hashes: str, offset: int) -> str:
    """Return SQL that combines each hash with the one `offset` positions later."""
    count = f"greatest(size({hashes}) - {offset}, 0)"
    return f"slice(zip_with({hashes}, slice({hashes}, {offset + 1}, {count}), (a, b) -> xxhash64(a, b)), 1, {count})"


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add `repeats`, the sorted start positions of the windows that occur more than once.

    Identical windows share their first two and last two words (`ends`). Full windows are hashed only for texts
    with duplicate `ends`, and sorted only for texts with duplicate window hashes.
    """
    df = df.selectExpr("*", f"{_combine_hashes('bigrams', _WINDOW_WORDS - 2)} AS ends")
    middle_bigrams = ", ".join(
        f"bigrams[at + {offset}]" for offset in range(2, _WINDOW_WORDS - 2, 2)
    )
    window_hashes = f"transform(ends, (hash, at) -> xxhash64(hash, {middle_bigrams}))"
    df = df.selectExpr(
        "*",
        f"if(size(array_distinct(ends)) < size(ends), {window_hashes}, array()) AS windows",
    )
    sorted_windows = "sort_array(transform(windows, (hash, at) -> named_struct('hash', hash, 'at', at)))"
    df = df.selectExpr(
        "*",
        f"if(size(array_distinct(windows)) < size(windows), {sorted_windows}, array()) AS ranked",
    )
    is_duplicate = "get(ranked, place - 1).hash <=> own.hash OR get(ranked, place + 1).hash <=> own.hash"
    return df.selectExpr(
        "*", f"sort_array(filter(ranked, (own, place) -> {is_duplicate}).at) AS repeats"
    )


def _count_covered_words(starts: str) -> str:
    """Return SQL that counts the words covered by the windows at the sorted `starts`, counting overlaps once."""
    increments = f"transform({starts}, (at, place) -> least(get({starts}, place + 1) - at, {_WINDOW_WORDS}))"
    return f"aggregate({increments}, 0L, (so_far, n) -> so_far + n)"
