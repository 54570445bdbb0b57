"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

A phrase's score is the minimum over all of its two-way splits. For a phrase that occurs a times among n words,
with a prefix and suffix that occur l and r times, a split scores floor(1000 * a * n / (l * r)). This is its
pointwise mutual information (PMI), expressed as a ratio in thousandths (Church and Hanks, 1990).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tasteweave.functions import aliased_columns, inline_rows
from tasteweave.llm.phrase_counts import CountedPhrases, ShardLimits, count_phrases
from tasteweave.llm.workers import SMALL_BATCH_CONF
from tasteweave.operators.ordering import materialize_top_k
from tasteweave.operators.skew import lookup_join
from tasteweave.session import with_defaults
from tasteweave.sources.scratch import materialize

_PHRASE_KEY = ["lang", "phrase"]


@dataclass(frozen=True)
class CollocationSettings:
    """Settings for collocation mining.

    Candidates have 2 to `max_words` words and occur at least `min_count` times in a language. A candidate is
    dropped as a fragment if a longer candidate containing it accounts for at least `fragment_percent` percent of
    its occurrences. At most `top` phrases are returned per language.
    """

    max_words: int = 5
    min_count: int = 100
    fragment_percent: int = 100
    top: int = 2000

    def __post_init__(self):
        if not 2 <= self.max_words <= 255 or min(self.min_count, self.top) < 1:
            raise ValueError(f"no phrase can be found by {self}")


def mine_collocations(
    docs: DataFrame,
    search: CollocationSettings = CollocationSettings(),
    limits: ShardLimits = ShardLimits(),
) -> DataFrame:
    """Return (lang, rank, phrase, a, l, r, n, score) for the top phrases per language, given (lang, text) rows.

    Only A to Z are lowercased. Words are delimited by spaces and tabs, and phrases never span a line break or any
    of ".,;:!?". All occurrences are counted regardless of text length, including overlapping ones and those in
    duplicate rows. If several splits share the minimum score, the first is reported. Ranking ties are broken by
    `a`, then by the phrase's bytes. Null text is treated as empty and a null language as "und". Other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select(
        *aliased_columns(lang="coalesce(lang, 'und')", text="coalesce(text, '')")
    )
    phrase_counts = count_phrases(texts, search.max_words, search.min_count, limits)
    with with_defaults(docs.sparkSession, SMALL_BATCH_CONF):
        by_length = [
            ngrams.phrases().selectExpr("*", f"{ngrams.ranges.length} AS n_words")
            for ngrams in phrase_counts
        ]
        frequent = reduce(DataFrame.union, by_length).withColumnRenamed("count", "a")
        candidates = materialize(frequent.filter("n_words > 1"))
        splits = _split_with_counts(
            _drop_subsumed_phrases(candidates, search.fragment_percent), phrase_counts
        )

    with_totals = lookup_join(
        splits, materialize(phrase_counts[0].totals()), "lang", "phrase"
    )
    score = "1000 * CAST(a AS decimal(38)) * n DIV (CAST(l AS decimal(38)) * r)"
    min_scores = with_totals.groupBy(*_PHRASE_KEY, "a", "n").agg(
        *aliased_columns(cut=f"min(struct({score} AS score, k, l, r))")
    )
    top_phrases = materialize_top_k(
        min_scores.select("*", "cut.*").drop("cut"),
        "lang",
        "score DESC, a DESC, phrase",
        search.top,
    )
    return top_phrases.selectExpr(
        "lang", "bigint(place) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _drop_subsumed_phrases(candidates: DataFrame, fragment_percent: int) -> DataFrame:
    """Drop candidates for which one longer candidate covers at least `fragment_percent` percent of occurrences.

    Counts never increase as a phrase grows, so only candidates that are one word longer need to be checked.
    """
    subphrase_exprs = ", ".join(
        f"substring_index(phrase, ' ', {count_expr})"
        for count_expr in ("n_words - 1", "1 - n_words")
    )
    subphrases = candidates.filter("n_words > 2").selectExpr(
        "lang", f"explode(array({subphrase_exprs})) AS phrase", "a"
    )
    parent_counts = subphrases.groupBy(_PHRASE_KEY).agg(
        *aliased_columns(around="max(a)")
    )
    return candidates.join(parent_counts, _PHRASE_KEY, "left").filter(
        f"around IS NULL OR 100 * around < {fragment_percent} * a"
    )


def _split_with_counts(
    candidates: DataFrame, phrase_counts: Sequence[CountedPhrases]
) -> DataFrame:
    """Return one row per candidate and split after `k` words, with the prefix count `l` and suffix count `r`."""
    prefix = {
        "is_first": "true",
        "part": "substring_index(phrase, ' ', k)",
        "length": "k",
    }
    suffix = {
        "is_first": "false",
        "part": "substring_index(phrase, ' ', k - n_words)",
        "length": "n_words - k",
    }
    splits = candidates.selectExpr("*", "explode(sequence(1, n_words - 1)) AS k")
    parts = materialize(
        splits.selectExpr(*_PHRASE_KEY, "a", "k", inline_rows(prefix, suffix))
    )
    lookup_keys = parts.selectExpr("lang", "part AS phrase", "length")
    matched = reduce(
        DataFrame.union,
        [
            ngrams.look_up(lookup_keys.filter(f"length = {ngrams.ranges.length}"))
            for ngrams in phrase_counts
        ],
    )

    counts = materialize(matched.selectExpr("phrase || ':' || lang AS entry", "count"))
    part_counts = lookup_join(
        parts.selectExpr("*", "part || ':' || lang AS entry"), counts, "entry", "phrase"
    )
    count_aggs = aliased_columns(
        l="max(count) FILTER (WHERE is_first)",
        r="max(count) FILTER (WHERE NOT is_first)",
    )
    return part_counts.groupBy(*_PHRASE_KEY, "a", "k").agg(*count_aggs)
