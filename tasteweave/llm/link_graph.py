"""Host-level link graph extraction and trust/distrust propagation (TrustRank and Anti-TrustRank)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    lit,
    regexp_extract_all,
)

from tasteweave.functions import aliased_columns
from tasteweave.functions.numeric import total
from tasteweave.llm.columns import ascii_lower
from tasteweave.operators.skew import Salting, find_hot_keys, lookup_join
from tasteweave.session import (
    create_fixed_partition_session,
    rebind_to_session,
    run_concurrently,
)
from tasteweave.settings import get_shuffle_partitions, estimate_task_count
from tasteweave.sources.scratch import IterationCheckpointer, materialize

HOST = ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)')")
_LINK_HOST_PATTERN = r"""(?i)<a\s(?![^<>]*\bnofollow\b)[^<>]*?\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
_STEPS_PER_JOB = 8


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for score propagation and host blocking.

    Every seed starts with a mass of 1, so scores and thresholds are independent of graph size. A host is blocked
    if its distrust is at least `min_distrust` and exceeds `distrust_ratio` times its trust. Propagation stops
    once the total (L1) error across all hosts is at most `tolerance`.
    """

    damping: float = 0.85
    tolerance: float = 1e-6
    min_distrust: float = 1e-3
    distrust_ratio: float = 1.0

    def __post_init__(self):
        if not 0 <= self.damping < 1 or not self.tolerance > 0:
            raise ValueError(f"scores would never settle under {self}")


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct (source, target) host pairs from anchor tags, excluding self-links and nofollow links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINK_HOST_PATTERN)))
    links = pages.select(expr(HOST).alias("source"), explode(targets).alias("target"))
    return (
        links.withColumn("target", expr(ascii_lower("target")))
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def personalised_pagerank(
    links: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Return (host, score) for hosts reachable from `seeds` via distinct `links`, with total error within `tolerance`.

    Each iteration splits every host's damped score evenly across its outgoing links and adds the seeds' restart
    scores. Scores increase monotonically, and each increment is at most `damping` times the previous one, which
    bounds the remaining error. Links are partitioned once, with hot keys salted, and contributions are
    pre-aggregated before the shuffle.
    """
    spark, n_links = links.sparkSession, links.count()
    restart_scores = materialize(
        seeds.select("host").dropna().distinct().withColumn("score", lit(1.0 - damping))
    )
    if not n_links:
        return restart_scores
    n_partitions = estimate_task_count(spark, n_links)
    salting = Salting(
        "source", find_hot_keys(links, "source"), get_shuffle_partitions(spark)
    )
    loop_session = create_fixed_partition_session(spark, n_partitions)
    link_weights = materialize(
        links.groupBy("source").agg(*aliased_columns(share=f"{damping}D / count(*)"))
    )
    weighted_links = rebind_to_session(
        lookup_join(links, link_weights, "source", "target", hot=salting.hot),
        loop_session,
    )
    salted_links = (
        salting.spread(weighted_links, "target")
        .repartition(n_partitions, *salting.keys)
        .persist()
    )
    scores = restart_scores = rebind_to_session(restart_scores, loop_session).persist()
    checkpointer = IterationCheckpointer()
    mass = 0
    decay = damping**_STEPS_PER_JOB
    try:
        while True:
            for _ in range(_STEPS_PER_JOB):
                source_scores = salting.replicate(scores.toDF("source", "score")).hint(
                    "shuffle_hash"
                )
                contribs = salted_links.join(source_scores, salting.keys).selectExpr(
                    "target AS host", "score * share AS score"
                )
                scores = (
                    contribs.union(restart_scores)
                    .groupBy("host")
                    .agg(*aliased_columns(score="sum(score)"))
                )
            scores = checkpointer.store(scores)
            prev_mass, mass = (
                mass,
                scores.selectExpr(total("CAST(score AS decimal(38, 24))")).first()[0],
            )
            if float(mass - prev_mass) * decay / (1 - decay) <= tolerance:
                return rebind_to_session(scores, spark)
    finally:
        salted_links.unpersist()
        restart_scores.unpersist()


def compute_host_reputation(
    links: DataFrame,
    trusted: DataFrame,
    blocked: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return (host, trust, distrust, blocked) for every host reachable from a seed.

    Trust propagates forward along links from `trusted` hosts (Gyöngyi, Garcia-Molina and Pedersen, 2004), and
    distrust propagates backward from `blocked` hosts to the hosts that link to them (Krishnan and Raj, 2006).
    """
    links = materialize(links.select("source", "target").dropna().distinct())
    pagerank_args = settings.damping, settings.tolerance
    trust, distrust = run_concurrently(
        links.sparkSession,
        lambda: personalised_pagerank(links, trusted, *pagerank_args),
        lambda: personalised_pagerank(
            links.toDF("target", "source"), blocked, *pagerank_args
        ),
    )
    combined = trust.selectExpr("host", "score AS trust", "0D AS distrust")
    combined = combined.union(
        distrust.selectExpr("host", "0D AS trust", "score AS distrust")
    )
    scores = combined.groupBy("host").agg(
        *aliased_columns(
            trust="round(sum(trust), 12)", distrust="round(sum(distrust), 12)"
        )
    )
    exceeds_ratio = col("distrust") > settings.distrust_ratio * col("trust")
    return scores.withColumn(
        "blocked", exceeds_ratio & (col("distrust") >= settings.min_distrust)
    )
