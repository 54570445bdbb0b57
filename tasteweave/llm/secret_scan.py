"""Detect passwords, keys and tokens in documents, using a trigram index to skip most regex evaluations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from tasteweave.llm.columns import prefix_sums, isolate_passthrough_columns
from tasteweave.llm.trigram_index import TrigramIndex
from tasteweave.llm.trigram_query import MATCH_ALL, build_trigram_query
from tasteweave.sources.scratch import scratch_path


@dataclass(frozen=True)
class SecretRule:
    """Rule that extracts capture `group` from each leftmost non-overlapping match, if it is at least `min_length` long.

    The pattern must not match the empty string, and the group must end where the match does. With `whole_match`,
    the span also includes the matched text before the secret, such as the name it is assigned to.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", 1, 3),
)

# Spark returns matches without offsets, so end offsets are computed as prefix sums of the gap and match lengths.
_STRIDES = (
    "transform(rule.matches, (match, at) -> length(rule.gaps[at]) + length(match))"
)
_VALUE_START = "stop - length(rule.secrets[at])"
_START = f"if(rule.whole_match, stop - length(rule.matches[at]), {_VALUE_START})"
_SPAN = f"""named_struct(
    'start', {_START}, 'rule_no', rule.rule_no, 'end', stop, 'kind', rule.kind, 'value_start', {_VALUE_START})"""
_SPANS = f"""filter(
    transform({prefix_sums(_STRIDES)}, (stop, at) -> {_SPAN}),
    span -> span.end - span.value_start >= rule.min_length)"""


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: TrigramIndex | None = None,
) -> DataFrame:
    """Add `secrets` to `docs`: a sorted array of (start, rule_no, end, kind, value_start) structs.

    Offsets are in code points. A span runs from `start` to `end`, and the secret itself begins at `value_start`.

    Each rule runs on the documents that satisfy its trigram query, or on all documents if it has no required
    trigrams. Pass an `index` of the same documents to reuse it; otherwise one is built.

    Null or empty text has no secrets, and long texts are scanned in full. Every row gets its own result, including
    duplicates and rows with a null id. Other columns pass through, and empty input gives empty output.
    """
    index = index or TrigramIndex.build(
        docs, scratch_path(docs.sparkSession, "trigrams")
    )
    queries = {
        f"candidate_{rule_no}": build_trigram_query(rule.pattern)
        for rule_no, rule in enumerate(rules)
    }
    indexed_queries = {
        name: query for name, query in queries.items() if query != MATCH_ALL
    }
    df, restore = isolate_passthrough_columns(docs, "doc_id", "text")
    df = index.mark_candidates(df, indexed_queries)

    candidate_flags = [
        col(name) if name in indexed_queries else lit(True) for name in queries
    ]
    matches = array(
        *[
            _split_on_matches(rule_no, rule, candidate_flags[rule_no])
            for rule_no, rule in enumerate(rules)
        ]
    )
    secrets = expr(
        f"sort_array(flatten(transform(array_compact(found), rule -> {_SPANS})))"
    )
    return restore(
        df.withColumn("found", matches).withColumn("secrets", secrets), "secrets"
    )


def _split_on_matches(rule_no: int, rule: SecretRule, is_candidate: Column) -> Column:
    """Split the text into a rule's matches and the gaps between them, or return null if nothing matches."""
    pattern = lit(rule.pattern)
    parts = struct(
        lit(rule_no).alias("rule_no"),
        lit(rule.kind).alias("kind"),
        lit(rule.min_length).alias("min_length"),
        lit(rule.whole_match).alias("whole_match"),
        split("text", pattern).alias("gaps"),
        regexp_extract_all("text", pattern, 0).alias("matches"),
        regexp_extract_all("text", pattern, rule.group).alias("secrets"),
    )
    return when(is_candidate & rlike("text", pattern), parts)


def redact_secrets(scanned: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace the secrets that `scan_secrets` found in `text` with `mask`, merging overlapping spans."""
    df, restore = isolate_passthrough_columns(scanned, "text", "secrets")
    df = df.selectExpr(
        "*",
        "sort_array(secrets.value_start) AS starts",
        "sort_array(secrets.end) AS ends",
    )
    # With starts and ends sorted independently, any gap from one end to the next start contains no secret.
    candidate_gaps = (
        "arrays_zip(array_prepend(ends, 0), array_append(starts, length(text)))"
    )
    gaps = f"filter(cast({candidate_gaps} AS array<struct<first: int, last: int>>), gap -> gap.first <= gap.last)"
    unmasked_parts = expr(
        f"transform({gaps}, gap -> substring(text, gap.first + 1, gap.last - gap.first))"
    )
    return restore(
        df.withColumn(
            "text", when(col("text").isNotNull(), array_join(unmasked_parts, mask))
        )
    )


def build_span_report(
    scanned: DataFrame, base_rules: Sequence[SecretRule] = BASE_RULES
) -> DataFrame:
    """Return each document's secret count per base kind, a digest of those spans, and all spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in base_rules]
    counts = [
        size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds
    ]
    digest = sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256")
    return scanned.select(
        "doc_id", *counts, digest, format_spans(col("secrets")).alias("spans")
    )
