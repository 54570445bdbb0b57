"""SQL expression builders for text, and helpers for an operator's passthrough columns."""

import string
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Whitespace is the space character plus U+0009 to U+000D, written here as SQL string escapes.
_NON_SPACE_WHITESPACE = (r"\t", r"\n", r"\u000B", r"\u000C", r"\r")

# Non-null key that distinguishes documents even when their ids are null or duplicated.
ROW_KEY = "concat_ws(':', doc_id, xxhash64(text))"


def strip_whitespace(text: str) -> str:
    return f"btrim({text}, ' {''.join(_NON_SPACE_WHITESPACE)}')"


def ascii_lower(text: str) -> str:
    """Lowercase only A to Z in `text`. Pure ASCII input uses the much faster `lower`."""
    translated = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"if(length({text}) = octet_length({text}), lower({text}), {translated})"


def split_words(text: str) -> str:
    """Split `text` on whitespace; null gives an empty array. Using a single-character delimiter avoids a regex."""
    normalized = f"coalesce({text}, '')"
    for whitespace in _NON_SPACE_WHITESPACE:
        normalized = f"replace({normalized}, '{whitespace}', ' ')"
    return f"array_remove(split({normalized}, ' '), '')"


def prefix_sums(array_expr: str) -> str:
    """Compute the prefix sums of a non-empty array by recursive doubling. Appending one at a time is quadratic."""
    stride = "shiftleft(1, step)"
    scan_step = f"transform(sums, (own, at) -> own + if(at >= {stride}, sums[at - {stride}], 0))"
    return f"aggregate(sequence(0, int(log2(size({array_expr})))), {array_expr}, (sums, step) -> {scan_step})"


def isolate_passthrough_columns(
    df: DataFrame, *input_cols: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Rename all columns except `input_cols` to avoid collisions with an operator's intermediate columns.

    Also returns `restore(result_df, *output_cols)`, which selects the original columns under their original names,
    followed by `output_cols`. An output column replaces an original column of the same name.
    """
    aliases = [
        name if name in input_cols else f"_passed_{i}"
        for i, name in enumerate(df.columns)
    ]

    def restore(result_df: DataFrame, *output_cols: str) -> DataFrame:
        passthrough_cols = [
            col(alias).alias(name)
            for alias, name in zip(aliases, df.columns)
            if name.lower() not in output_cols
        ]
        return result_df.select(*passthrough_cols, *output_cols)

    return df.toDF(*aliases), restore
