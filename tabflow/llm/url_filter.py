"""Filter pages by URL rules and host reputation, without running any Python on the executors.

Trust propagates from trusted hosts along links, as personalised PageRank (Gyongyi et al., 2004). Distrust propagates
from blocked hosts along reversed links, to the hosts that link to them (Krishnan and Raj, 2006).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.staging import StagingArea

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_HREF_HOST_PATTERN = r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:[a-z][a-z0-9+.-]*+:)?//([^/?#"'\s<>]++)"""


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on ``host`` and all its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"a rule needs a host, and {ALLOW!r} or {BLOCK!r} as its verdict"
            )

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return F.concat(F.lit("."), host).endswith(
            _ascii_lower(F.lit(f".{self.host}"))
        ) & path.startswith(self.path)


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for reputation propagation.

    Attributes:
        damping: Fraction of its score that a host propagates. A seed of weight 1 retains ``1 - damping``.
        steps: Maximum number of iterations, and therefore of hops that a score propagates.
        tolerance: Propagation stops early once no score changes by more than this.
        threshold: A host is blocked if its distrust exceeds its trust by at least this.
        link_subdomains: Whether a host and its parent domain count as linking to each other.
    """

    damping: float = 0.85
    steps: int = 20
    tolerance: float = 1e-3
    threshold: float = 0.1
    link_subdomains: bool = True


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Assign each page a verdict using the longest matching rule, falling back to host reputation.

    A host's trust and distrust seed weights are the fractions of its pages that the rules allow and block.

    Args:
        pages: Pages with ``page_id``, ``url`` and ``html``. Other columns are ignored, regardless of their names.
        seeds: Additional seeds, such as a large blocklist, with ``host``, ``verdict`` and ``weight`` (1 means certain).

    Returns:
        One row per row of ``pages``, including duplicates: ``page_id``, ``host``, ``path``, ``rule`` (null if none
        matches), ``verdict``, and the host's ``trust`` and ``distrust``. Empty input returns no rows.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path follows
    it up to ``?`` or ``#``. If the URL is null or lacks ``://``, both are empty and the page is allowed. Block rules
    win ties between rules of equal length. A null or empty ``html`` has no links; long HTML is never truncated.
    """
    url = F.coalesce("url", F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed_pages = pages.select(
        "page_id", host.alias("host"), path.alias("path"), "html"
    )
    pages_with_rule = parsed_pages.withColumn("ruling", _match_rule(rules)).select(
        "page_id", "host", "path", "ruling.*"
    )

    with StagingArea() as staging:
        fractions = [
            F.avg(F.col("verdict").eqNullSafe(label).cast("double")).alias(label)
            for label in (ALLOW, BLOCK)
        ]
        seed_weights = (
            pages_with_rule.groupBy("host")
            .agg(*fractions)
            .unpivot("host", [ALLOW, BLOCK], "verdict", "weight")
        )
        if seeds is not None:
            seed_weights = seed_weights.union(
                seeds.select(_ascii_lower(F.col("host")), "verdict", "weight")
            )
        links = staging.store(
            extract_host_links(parsed_pages, propagation.link_subdomains)
        )
        reputation = compute_host_reputation(links, seed_weights, propagation)

    scored_pages = pages_with_rule.join(reputation, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    reputation_verdict = F.when(
        F.col("distrust") - F.col("trust") >= propagation.threshold, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("verdict", reputation_verdict).alias("verdict")
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def extract_host_links(pages: DataFrame, link_subdomains: bool = True) -> DataFrame:
    """Extract distinct ``(source, target)`` links between different hosts from pages with ``host`` and ``html``."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_HREF_HOST_PATTERN), 1)
    )
    links = pages.select(
        F.col("host").alias("source"), F.explode(targets).alias("target")
    )
    links = links.withColumn("target", _ascii_lower(F.col("target")))
    if link_subdomains:
        # Top-level domains do not count as parents, and IP addresses have no parent.
        parent = F.regexp_extract("host", r"^[^.]++\.(.+\.[^.\d][^.]*+)$", 1)
        parent_links = pages.select("host").distinct().withColumn("parent", parent)
        links = links.union(parent_links).union(parent_links.select("parent", "host"))
    return links.filter("source != target AND source != '' AND target != ''").distinct()


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from ``seeds`` over the distinct ``links``.

    Both scores propagate in the same iterations. A host splits its score evenly across its links; dangling hosts
    propagate nothing. A seed of weight 1 is certain and receives no score of the opposite verdict.
    """
    forward_edges = links.select(
        F.lit(ALLOW).alias("verdict"), F.col("source").alias("host"), "target"
    )
    edges = forward_edges.union(links.select(F.lit(BLOCK), "target", "source"))
    node_keys = ["verdict", "host"]
    damping = propagation.damping
    with StagingArea() as staging:
        seeds = (
            seeds.filter("weight > 0 AND host != ''")
            .groupBy(*node_keys)
            .agg(F.max("weight").alias("weight"))
        )
        seeds = staging.store(seeds)
        opposite_verdict = F.when(F.col("verdict") == ALLOW, BLOCK).otherwise(ALLOW)
        excluded_targets = seeds.filter("weight >= 1").select(
            opposite_verdict.alias("verdict"), F.col("host").alias("target")
        )
        edge_weights = staging.store(
            edges.groupBy(*node_keys).agg((damping / F.count("*")).alias("share"))
        )
        edges = staging.store(
            edges.join(edge_weights, node_keys).join(
                excluded_targets, ["verdict", "target"], "left_anti"
            )
        )
        initial_scores = seeds.select(
            *node_keys, (F.col("weight") * (1 - damping)).alias("score")
        )
        # Each iteration only needs to propagate the score delta from the previous iteration.
        scores = staging.store(initial_scores.withColumn("gain", F.col("score")))
        for _ in range(propagation.steps):
            if scores.filter(F.col("gain") > propagation.tolerance).isEmpty():
                break
            delta = F.col("gain") * F.col("share")
            contributions = edges.join(scores.filter("gain > 0"), node_keys).select(
                "verdict", "target", delta, delta
            )
            grouped = (
                scores.withColumn("gain", F.lit(0.0))
                .union(contributions)
                .groupBy(*node_keys)
            )
            updated_scores = staging.store(
                grouped.agg(F.sum("score").alias("score"), F.sum("gain").alias("gain"))
            )
            staging.release(scores)
            scores = updated_scores
        trust, distrust = (
            F.expr(f"sum(if(verdict = '{label}', score, 0))")
            for label in (ALLOW, BLOCK)
        )
        return staging.result(
            scores.groupBy("host").agg(trust.alias("trust"), distrust.alias("distrust"))
        )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the highest-priority ``rule`` matching the ``host`` and ``path`` columns, and its ``verdict``."""
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    )
    cases = (
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in ranked_rules
    )
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
