"""Filter out non-matching rows before a join, to avoid shuffling a whole table for a few join keys.

Uses a blocked Bloom filter (Putze et al., WEA 2007): each key sets three bits of one 64-bit word. The words
form a small table that is built by one aggregation and probed by a broadcast join, all inside the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from tasteweave.functions import aliased_columns
from tasteweave.operators.skew import fits_broadcast, lookup_join
from tasteweave.settings import BLOOM_FILTER_WORDS

# The false positive rate is under 1% at 4 keys per word, and nearly 50% at 32.
_PLANNED_KEYS_PER_WORD = 4
_MOST_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class KeyScreen:
    """A Bloom filter with no false negatives and few false positives. If `words` is None, every key passes."""

    words: DataFrame | None
    n_words: int

    @classmethod
    def of(cls, keys: DataFrame) -> "KeyScreen":
        """Build a Bloom filter from `keys`, which is read more than once and so should be materialized.

        The filter has at most `screenWords` words, which bounds the broadcast size. If the keys would saturate
        it, a no-op filter that passes every key is returned instead.
        """
        n_keys = keys.count()
        n_words = min(
            n_keys // _PLANNED_KEYS_PER_WORD + 1,
            BLOOM_FILTER_WORDS.of(keys.sparkSession),
        )
        if n_keys > n_words * _MOST_KEYS_PER_WORD:
            return cls(None, n_words)
        probes = _with_bloom_probe(keys, keys.columns, n_words)
        return cls(
            probes.groupBy("_word").agg(*aliased_columns(_set_bits="bit_or(_bits)")),
            n_words,
        )

    def flag(self, df: DataFrame, on: Sequence[str], flag_col: str) -> DataFrame:
        """Add `flag_col`, false only if the key in `on` is definitely absent. Column types must match the keys'."""
        if self.words is None:
            return df.withColumn(flag_col, lit(True))
        probed = _with_bloom_probe(df, on, self.n_words).join(
            broadcast(self.words), "_word", "left"
        )
        return probed.withColumn(flag_col, expr("(_set_bits & _bits) <=> _bits")).drop(
            "_word", "_bits", "_set_bits"
        )

    def split(self, df: DataFrame, *on: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches. Each result scans `df` separately."""
        flagged = self.flag(df, on, "_passes")
        return flagged.filter("_passes").drop("_passes"), flagged.filter(
            "NOT _passes"
        ).drop("_passes")


def _with_bloom_probe(df: DataFrame, on: Sequence[str], n_words: int) -> DataFrame:
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    probe_cols = aliased_columns(
        _word=f"shiftrightunsigned(_hash, 18) % {n_words}", _bits=bitmask
    )
    return df.withColumn("_hash", xxhash64(*on)).select("*", *probe_cols).drop("_hash")


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` to rows matching the materialized `keys`, without shuffling it. False positives may remain."""
    if fits_broadcast(keys):
        return df.join(broadcast(keys), keys.columns, "left_semi")
    return KeyScreen.of(keys).split(df, *keys.columns)[0]


def sparse_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    salt_col: str,
    hot: Sequence | None = None,
) -> DataFrame:
    """Run a left `lookup_join` for wide rows with a low match rate, shuffling only the possible matches."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, "left")
    candidates, unmatched = KeyScreen.of(lookup_df.select(on)).split(df, on)
    return lookup_join(candidates, lookup_df, on, salt_col, "left", hot).unionByName(
        unmatched, allowMissingColumns=True
    )
