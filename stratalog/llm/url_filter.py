"""Classify URLs by rules, falling back to trust and distrust scores propagated over the host link graph.

Trust propagates from trusted hosts along outgoing links. Distrust propagates from blocked hosts in reverse, to the
hosts that link to them. Both are personalised PageRank, computed together. No Python runs on the executors.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalog.functions.rows import union_by_name
from stratalog.llm.scratch import ScratchSpace, Stored, store

ALLOW, BLOCK = "allow", "block"

# Hostname terms that indicate gambling, adult, pharmacy and other spam sites.
SPAM_TERMS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_ANCHOR_PATTERN = r"""(?i)<a\s[^<>]*?(?<=\s)href\s*=\s*["']?\s*(?:https?:)?//[^<>]*"""
_HREF_HOST_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"']*)"""
_NOFOLLOW_PATTERN = r"""(?i)\srel\s*=\s*(?:["'][^"']*)?\b(?:nofollow|sponsored|ugc)\b"""


class Rule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation.

    Each host propagates a `damping` fraction of the score it receives. Iteration stops once neither walk propagates
    more than `tolerance` in total in one iteration.

    Every seed starts with a score of 1, so the scale doesn't depend on the size of the graph. A host is blocked if
    its distrust is at least `min_distrust` and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 0.001
    min_distrust: float = 0.05


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each page (`page_id`, `url`, `html`), returning `host`, `path`, `rule`, `verdict`, `trust`, `distrust`.

    The longest matching rule applies, with ties going to blocking rules. If no rule matches, a host in `seeds`
    (`host`, `verdict`) gets its seed verdict, and any other is classified by its scores on the pages' link graph.

    A URL that is null or has no `://` gets an empty host and path and is allowed, as is a host that no seed reaches.
    Null HTML yields no links. Duplicate rows get identical results, and duplicate links count once.
    Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    scores = host_scores(extract_host_links(pages), seeds, config)
    parsed_urls = pages.select(
        "page_id", _extract_host(), _extract_url_part(r"[^/?#]*([^?#]*)").alias("path")
    )
    scored_urls = scores.join_from(
        parsed_urls.withColumn("fit", _longest_matching_rule(rules)),
        ["host"],
        "left",
        ["page_id", "path"],
    )
    return scored_urls.fillna(0.0, ["trust", "distrust"]).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", "verdict", F.lit(ALLOW)).alias("verdict"),
        "trust",
        "distrust",
    )


def derive_seed_hosts(
    pages: DataFrame, rules: Sequence[Rule], blocked_terms: Sequence[str] = SPAM_TERMS
) -> DataFrame:
    """Derive seeds when no curated list exists: hosts that contain a blocked term, or else match a host-wide rule."""
    terms_pattern = "|".join(map(re.escape, blocked_terms)) or "(?!)"
    term_verdict = F.when(
        F.col("host").rlike(f"(?<![a-z])(?:{terms_pattern})(?![a-z])"), BLOCK
    )
    rule_verdict = _longest_matching_rule(
        [rule for rule in rules if rule.path in ("", "/")]
    )["verdict"]
    root_urls = pages.select(_extract_host(), F.lit("/").alias("path")).distinct()
    return root_urls.select(
        "host", F.coalesce(term_verdict, rule_verdict).alias("verdict")
    ).dropna()


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct cross-host links (`source`, `target`), excluding nofollow, sponsored and ugc links."""
    anchors = F.filter(
        F.regexp_extract_all("html", F.lit(_ANCHOR_PATTERN), 0),
        lambda anchor: ~anchor.rlike(_NOFOLLOW_PATTERN),
    )
    targets = F.array_distinct(
        F.transform(
            anchors,
            lambda anchor: _ascii_lower(
                F.regexp_extract(anchor, _HREF_HOST_PATTERN, 1)
            ),
        )
    )
    links = pages.select(
        _extract_host().alias("source"), F.explode(targets).alias("target")
    )
    return links.where("source != target AND source != '' AND target != ''").distinct()


def host_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> Stored:
    """Compute `trust`, `distrust` and `verdict` for each `host` that is a seed or is reached from one.

    Each iteration propagates only the score received in the previous one. Dangling hosts propagate nothing.
    """
    if not (0 <= config.damping < 1 and config.tolerance > 0):
        raise ValueError(
            "scores settle only with a damping below 1 and a tolerance above 0"
        )
    forward_edges = links.selectExpr(
        f"'{ALLOW}' AS walk", "source AS host", "target AS next"
    )
    reverse_edges = links.selectExpr(
        f"'{BLOCK}' AS walk", "target AS host", "source AS next"
    )
    node_keys = ["walk", "host"]
    seed_score = F.lit(1.0)
    # Individually negligible contributions can accumulate at one host, so only their sum bounds the remaining error.
    residual = F.greatest(
        *(
            F.sum(F.when(F.col("walk") == walk, F.col("arrived")))
            for walk in (ALLOW, BLOCK)
        )
    )
    with ScratchSpace(links.sparkSession, "propagation") as scratch:
        edges = scratch.write(forward_edges.union(reverse_edges))
        out_degrees = scratch.write(edges.rows.groupBy(node_keys).count())
        seed_nodes = (
            seeds.select(F.col("verdict").alias("walk"), "host").dropna().distinct()
        )
        state = scratch.write(
            seed_nodes.withColumns(
                {"seeded": seed_score, "score": seed_score, "arrived": seed_score}
            ),
            moving=residual,
        )
        while edges.count and (state.totals["moving"] or 0) > config.tolerance:
            contribution = (config.damping * F.col("arrived") / F.col("count")).alias(
                "share"
            )
            contributions = scratch.write(
                out_degrees.join_from(
                    state.rows.where("arrived > 0"), node_keys
                ).select(*node_keys, contribution)
            )
            edge_contributions = contributions.join_from(
                edges.rows, node_keys, spread_by=["next"]
            )
            incoming = edge_contributions.selectExpr(
                "walk",
                "next AS host",
                "0D AS seeded",
                "share AS score",
                "share AS arrived",
            )
            grouped = union_by_name(
                state.rows.withColumn("arrived", F.lit(0.0)), incoming
            ).groupBy(node_keys)
            totals = (
                F.sum(name).alias(name) for name in ("seeded", "score", "arrived")
            )
            state = scratch.write(grouped.agg(*totals), moving=residual)
            scratch.keep_only(edges.rows, out_degrees.rows, state.rows)
        return store(_classify_hosts(state.rows, config.min_distrust), "host-scores")


def _classify_hosts(state: DataFrame, min_distrust: float) -> DataFrame:
    def sum_for_walk(column: str, walk: str) -> Column:
        return F.sum(F.when(F.col("walk") == walk, F.col(column)).otherwise(0.0))

    trust = sum_for_walk("score", ALLOW)
    distrust = sum_for_walk("score", BLOCK)
    is_distrusted = (
        (sum_for_walk("seeded", ALLOW) == 0)
        & (distrust >= min_distrust)
        & (distrust > trust)
    )
    verdict = F.when(
        (sum_for_walk("seeded", BLOCK) > 0) | is_distrusted, BLOCK
    ).otherwise(ALLOW)
    return state.groupBy("host").agg(
        trust.alias("trust"), distrust.alias("distrust"), verdict.alias("verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_url_part(pattern_after_scheme: str) -> Column:
    return F.regexp_extract(
        F.coalesce("url", F.lit("")), f"://{pattern_after_scheme}", 1
    )


def _extract_host() -> Column:
    return _ascii_lower(_extract_url_part("([^/?#]*)")).alias("host")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
