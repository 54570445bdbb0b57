"""Allow or block pages using explicit URL rules, falling back to host reputation from the link graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    expr,
    inline,
    lit,
    size,
    split,
    struct,
)

from tasteweave.functions import aliased_columns
from tasteweave.llm.columns import ascii_lower
from tasteweave.llm.link_graph import (
    HOST,
    PropagationSettings,
    extract_host_links,
    compute_host_reputation,
)
from tasteweave.operators.skew import lookup_join
from tasteweave.sources.scratch import materialize

# Hostname keywords that indicate gambling, adult, pharma, spam and advertising sites.
BLOCKED_WORDS = tuple(
    "casino poker bets betting porn xxx adult escort pills viagra spam warez ads".split()
)
_PATH = "regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)')"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (verdict, domain, path) rules. Read long lists from files instead."""
    rows = array(*[struct(*map(lit, rule)) for rule in rules])
    return spark.range(1).select(
        inline(
            rows.cast("array<struct<verdict: string, domain: string, path: string>>")
        )
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) per page, with null rule and verdict if no rule matches.

    A rule matches by path prefix on its domain and all subdomains. The longest rule takes precedence, then the
    longer domain, then "block". Rules are joined to distinct hosts, so this scales to millions of rules.
    """
    parsed_urls = materialize(
        pages.selectExpr("page_id", f"{HOST} AS host", f"{_PATH} AS path")
    )
    rules = rules.select(
        "verdict", *aliased_columns(domain=ascii_lower("domain")), "path"
    ).dropna()
    ranked_rule = "struct(length(domain || path), length(domain), verdict, path, domain || path AS name)"
    rules_by_domain = materialize(
        rules.groupBy("domain").agg(
            *aliased_columns(rules=f"collect_set({ranked_rule})")
        )
    )
    max_labels = (
        rules_by_domain.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    )

    suffixes = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    domains = (
        parsed_urls.select("host")
        .distinct()
        .selectExpr("host", f"explode({suffixes}) AS domain")
    )
    matched_domains = lookup_join(domains, rules_by_domain, "domain", "host")
    rules_by_host = materialize(
        matched_domains.groupBy("host").agg(
            *aliased_columns(rules="flatten(collect_list(rules))")
        )
    )
    best_rule = expr("array_max(filter(rules, rule -> startswith(path, rule.path)))")
    rule_results = lookup_join(
        parsed_urls, rules_by_host, "host", "page_id, path", "left"
    ).withColumn("best", best_rule)
    return rule_results.selectExpr(
        "page_id", "host", "path", "best.name AS rule", "best.verdict"
    )


def derive_seed_hosts(
    rule_results: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Derive (host, trusted) seeds for use when no curated list is available.

    A host is a blocked seed if its name contains a blocked word or the rules block most of its pages.
    Otherwise it is a trusted seed if the rules allow more of its pages than they block.
    """
    counts = aliased_columns(
        n_pages="count(*)",
        n_allowed="count_if(verdict = 'allow')",
        n_blocked="count_if(verdict = 'block')",
    )
    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_words))
    )
    is_blocked = has_blocked_word | expr("2 * n_blocked > n_pages")
    seeds = (
        rule_results.groupBy("host")
        .agg(*counts)
        .filter(is_blocked | expr("n_allowed > n_blocked"))
    )
    return seeds.select("host", (~is_blocked).alias("trusted"))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, trust, distrust) for each (page_id, url, html) row.

    If no rule matches, the verdict comes from running `compute_host_reputation` on the HTML links, starting from
    the (host, trusted) `seeds` (default: `derive_seed_hosts`). Hosts not reachable from any seed are allowed.

    A URL that is null or lacks "://" has an empty host and path, and null HTML has no links. HTML is never
    truncated. Every input row produces an output row, including duplicates and null ids, and links are
    deduplicated. Rules containing nulls and extra columns are ignored. Empty input gives an empty result.
    """
    rule_results = materialize(apply_rules(pages, rules))
    seeds = materialize(derive_seed_hosts(rule_results) if seeds is None else seeds)
    reputation = compute_host_reputation(
        extract_host_links(pages),
        seeds.filter("trusted"),
        seeds.filter("NOT trusted"),
        propagation,
    )
    result_columns = aliased_columns(
        verdict="coalesce(verdict, if(blocked, 'block', 'allow'))",
        trust="coalesce(trust, 0D)",
        distrust="coalesce(distrust, 0D)",
    )
    joined = lookup_join(
        rule_results, materialize(reputation), "host", "page_id, path", "left"
    )
    return joined.select("page_id", "host", "path", "rule", *result_columns)
