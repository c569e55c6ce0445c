"""Classify URLs by explicit rules, falling back to trust and distrust scores propagated over the host link graph."""

import math
from collections.abc import Sequence
from contextlib import closing
from typing import Literal, NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmill.distributed.scratch import discard, scratch_scope
from hearthmill.errors import InputError
from hearthmill.functions.literals import complex_literal
from hearthmill.llm.frames import (
    ascii_lower,
    broadcast_if_small,
    bind_once,
    null_to_empty,
    pack_columns,
    stored,
    unpack_columns,
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Comments and scripts match without capturing a host, so that links inside them are skipped.
_LINK_HOST_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
    r"""|<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?(?:[a-z][a-z0-9+.-]*+:)?//([^/?#"'\s<>]+)"""
)
_SENDER = ["kind", "host"]
_LANE = ["kind", "host", "lane"]
_LINKS_PER_LANE = 100_000
_LINKS_PER_TASK = 2_000_000
# Iterations per query plan, after which the scores are materialized and checked for convergence.
_HOPS_PER_STEP = 6


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or any of its subdomains whose path starts with `path`."""

    host: str
    path: str
    verdict: Literal["allow", "block"]


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    min_distrust: float = 0.05,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `trust` and `distrust` to `pages`, which must have `url` and `html`.

    The longest matching rule applies, and block rules win ties. A host is a trust seed if rules allow most of its
    pages, and a distrust seed if they block most. A page with no matching rule is blocked if its host's distrust
    is at least `min_distrust` and exceeds its trust, and is allowed otherwise.

    A null URL, or one without "://", has an empty host and path. It is excluded from the graph and allowed.
    Null html has no links, and html is never truncated. Duplicate rows count as separate pages and are preserved.
    Existing columns with the same names are overwritten, and an empty input gives an empty result.
    """
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_pages = pack_columns(pages, host=ascii_lower(host), path=path).withColumn(
        "rule", _longest_matching_rule(rules)
    )
    pages_with_host = parsed_pages.filter("host != ''")

    def has_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("rule.verdict") == verdict) > F.count("*")

    seed_kind = F.when(has_majority("allow"), "trust").when(
        has_majority("block"), "distrust"
    )
    seeds = (
        pages_with_host.groupBy("host")
        .agg(seed_kind.alias("kind"))
        .filter("kind IS NOT NULL")
    )
    with scratch_scope(pages.sparkSession) as keep:
        scores = keep(
            propagate_trust(
                host_links(pages_with_host.select("host", "row.html")),
                seeds,
                damping,
                tolerance,
            )
        )

    trust = F.coalesce("trust", F.lit(0.0))
    distrust = F.coalesce("distrust", F.lit(0.0))
    link_verdict = F.when(
        (distrust >= min_distrust) & (distrust > trust), "block"
    ).otherwise("allow")
    return unpack_columns(
        parsed_pages.join(broadcast_if_small(scores), "host", "left"),
        {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": F.concat("rule.host", "rule.path"),
            "verdict": F.coalesce("rule.verdict", link_verdict),
            "trust": trust,
            "distrust": distrust,
        },
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (`source`, `target`) edges from each page's `host` to the other hosts its `html` links to."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN)))
    links = pages.select(
        F.col("host").alias("source"), F.explode(targets).alias("target")
    )
    return (
        links.withColumn("target", ascii_lower(F.col("target")))
        .filter("target NOT IN ('', source)")
        .distinct()
    )


class LinkGraph:
    """Forward and reverse edges, partitioned once by sending host so that iterations do not reshuffle them.

    To avoid skew, the edges of a high-degree host are salted into buckets (`lane`) of about `lane_links` edges, and
    its score is replicated to each bucket. The partitioned edges are cached, and lost partitions are recomputed from
    a materialized table.
    """

    def __init__(self, links: DataFrame, lane_links: int = _LINKS_PER_LANE):
        edges = stored(
            links.selectExpr(
                "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, next)"
            ),
            "host-links",
        )
        num_salts = F.ceil(F.col("count") / lane_links)
        degrees = stored(
            edges.groupBy(*_SENDER).count().withColumn("lanes", num_salts),
            "host-degrees",
        )
        self._hubs = broadcast_if_small(degrees.filter("lanes > 1").drop("count"))
        self.size = edges.count()

        salt = F.expr("pmod(xxhash64(next), coalesce(lanes, 1))")
        salted_edges = edges.join(self._hubs, _SENDER, "left").withColumn("lane", salt)
        with_degree = salted_edges.join(
            self._in_lanes(degrees.drop("lanes")), _LANE
        ).select(*_LANE, "next", "count")
        num_partitions = max(
            math.ceil(self.size / _LINKS_PER_TASK),
            links.sparkSession.sparkContext.defaultParallelism,
        )
        self.links = (
            with_degree.repartition(num_partitions, *_LANE)
            .sortWithinPartitions(*_LANE)
            .persist(StorageLevel.DISK_ONLY)
        )

    def passed_on(self, scores: DataFrame, damping: float) -> DataFrame:
        """Return each edge's contribution to its target: the sending host's `mass` times `damping`, over its out-degree."""
        scored_edges = self.links.join(self._in_lanes(scores), _LANE)
        return scored_edges.select(
            "kind",
            F.col("next").alias("host"),
            (damping * F.expr("mass / count")).alias("mass"),
        )

    def close(self) -> None:
        self.links.unpersist()

    def _in_lanes(self, hosts: DataFrame) -> DataFrame:
        salt = F.expr("explode(sequence(0, coalesce(lanes, 1) - 1))")
        return (
            hosts.join(self._hubs, _SENDER, "left")
            .withColumn("lane", salt)
            .drop("lanes")
        )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Run personalised PageRank from `seeds` (`host`, `kind`), propagating `trust` along links and `distrust` in reverse.

    Each seed starts with a score of 1, and each host distributes `damping` of its score evenly over its edges. Scores
    are not normalised, so thresholds are independent of graph size. The total added per iteration decays by a factor
    of `damping` or faster, so iteration stops once the remaining ones could add at most `tolerance` to any host's
    score. This bound holds for any number of seeds, and the iteration count grows at most logarithmically with it.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise InputError("damping must be from 0 to below 1, and tolerance positive.")
    scores = seed_scores = stored(
        seeds.select(*_SENDER, F.lit(1.0).alias("mass")), "seeds"
    )
    with closing(LinkGraph(links)) as graph:
        total_mass, error_bound, decay = (
            seed_scores.count(),
            math.inf,
            damping**_HOPS_PER_STEP,
        )
        while graph.size and total_mass and error_bound > tolerance:
            previous_scores = scores
            for _ in range(_HOPS_PER_STEP):
                contributions = seed_scores.union(graph.passed_on(scores, damping))
                scores = contributions.groupBy(*_SENDER).agg(
                    F.sum("mass").alias("mass")
                )
            scores = stored(scores, "host-scores")
            if previous_scores is not seed_scores:
                discard(previous_scores)
            delta = scores.agg(F.sum("mass")).first()[0] - total_mass
            total_mass, error_bound = total_mass + delta, delta * decay / (1 - decay)
    return stored(
        scores.groupBy("host")
        .pivot("kind", ["trust", "distrust"])
        .sum("mass")
        .fillna(0.0),
        "host-ranks",
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    rule_array = complex_literal(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<host: string, path: string, verdict: string>>",
    )

    def find_first_match(dotted_host: Column) -> Column:
        def is_match(rule: Column) -> Column:
            return dotted_host.endswith(F.concat(F.lit("."), rule["host"])) & F.col(
                "path"
            ).startswith(rule["path"])

        return F.get(F.filter(rule_array, is_match), 0)

    return bind_once(F.concat(F.lit("."), "host"), find_first_match)
