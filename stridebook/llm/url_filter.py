"""Filter pages with URL allow/block rules, falling back to link-based host trust scores when no rule matches.

The rules provide the seed scores: a host's initial trust is the fraction of its pages that rules allow, and its
initial distrust is the fraction they block. Trust propagates along links by personalised PageRank, since good sites
link to good sites (Gyöngyi et al., "Combating Web Spam with TrustRank", VLDB 2004). Distrust propagates in reverse,
since a site controls its outbound links but not its inbound links (Krishnan and Raj, "Anti-Trust Rank", AIRWeb 2006).
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from stridebook.llm.staging import stage
from stridebook.operators.keyed import union_all
from stridebook.operators.lookup import lookup_join
from stridebook.session import shuffle_partitions

ALLOW = "allow"
BLOCK = "block"

# Captures the host of an anchor's absolute or scheme-relative URL. Relative URLs point to the page's own host.
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)
_LINKS_PER_LIST = 10_000
# The (source, destination) link columns along which each score type propagates.
_PROPAGATION_DIRECTIONS = {"trust": ("host", "to"), "distrust": ("to", "host")}


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings and blocking thresholds. A fully allowed or blocked host has a seed score of 1.

    Attributes:
        damping: fraction of a host's score that is propagated to its neighbours.
        tolerance: propagation stops once at most this fraction of each seed score can remain to be propagated.
        min_distrust: minimum distrust score required to block a host.
        distrust_ratio: a host is blocked only if its distrust also exceeds this multiple of its trust.
    """

    damping: float = 0.85
    tolerance: float = 0.001
    min_distrust: float = 0.1
    distrust_ratio: float = 2.0

    def __post_init__(self) -> None:
        if not (0 < self.damping < 1 and 0 < self.tolerance < 1):
            raise ValueError("damping and tolerance must lie between 0 and 1")

    @property
    def steps(self) -> int:
        """Maximum number of iterations. It is independent of the graph, so unrelated hosts cannot affect a score."""
        return math.ceil(math.log(self.tolerance, self.damping))


def classify_pages(
    pages: DataFrame, rules: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Allow or block each row of `pages` (`page_id`, `url`, `html`), given `rules` (`host`, `path`, `verdict`).

    A rule matches its host and all subdomains when its path is a prefix of the URL path. The longest match takes
    precedence, with ties resolved in favour of blocking. If no rule matches, the host's scores determine the verdict.
    Returns `page_id`, `host`, `path`, `rule` (host and path; null if unmatched), `verdict`, and the host's `trust`
    and `distrust` for each row.

    The host is the text after the first `://` up to `/`, `?` or `#`, with A-Z lower-cased. A URL that is null or has
    no `://` gets an empty host and path, is excluded from the graph, and is allowed. Null html has no links; html is
    never truncated. Ids may be null or duplicated: every row is classified. A null rule path is treated as empty.
    Rules without a host or a valid verdict are ignored, as are extra columns. Empty input produces empty output.
    """
    parsed_pages = stage(_parse_urls(pages))
    pages_with_rules = stage(_match_rules(parsed_pages.drop("linked"), rules))
    has_host = col("host") != ""
    seeds = (
        pages_with_rules.filter(has_host)
        .groupBy("host")
        .agg(
            _verdict_ratio(ALLOW).alias("trust"),
            _verdict_ratio(BLOCK).alias("distrust"),
        )
    )
    host_scores = compute_host_trust(
        seeds,
        parsed_pages.filter(has_host).select("host", explode("linked").alias("to")),
        config,
    )

    scored_pages = lookup_join(
        pages_with_rules, host_scores, "host", spread_by="page_id"
    ).fillna({"trust": 0.0, "distrust": 0.0})
    distrust = col("distrust")
    is_distrusted = (distrust >= config.min_distrust) & (
        distrust > config.distrust_ratio * col("trust")
    )
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
        "verdict"
    )
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def compute_host_trust(
    seeds: DataFrame, links: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Propagate `seeds` (`host`, `trust`, `distrust`) over `links` (`host`, `to`), omitting hosts with no score."""

    # Each host gets one node per score type, so trust and distrust propagate in the same iterations.
    def build_node_id(score_type: Column, host: str) -> Column:
        return concat(score_type, lit(":"), host)

    distinct_links = stage(
        links.select("host", "to").filter(col("host") != col("to")).distinct()
    )
    edges = union_all(
        distinct_links.select(
            *[build_node_id(lit(name), endpoint) for endpoint in endpoints]
        ).toDF("node", "to")
        for name, endpoints in _PROPAGATION_DIRECTIONS.items()
    )
    seed_scores = seeds.unpivot(
        "host", list(_PROPAGATION_DIRECTIONS), "kind", "score"
    ).filter(col("score") > 0)
    seed_scores = stage(
        seed_scores.select(build_node_id(col("kind"), "host").alias("node"), "score")
    )

    node_parts = split("node", ":", 2)
    score_aggs = [
        F.sum(when(node_parts[0] == name, col("score")).otherwise(0.0)).alias(name)
        for name in _PROPAGATION_DIRECTIONS
    ]
    return stage(
        personalised_pagerank(edges, seed_scores, config)
        .groupBy(node_parts[1].alias("host"))
        .agg(*score_aggs)
    )


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig
) -> DataFrame:
    """Compute each `node`'s `score`: its seed plus its in-neighbours' damped scores, each divided by their out-degree.

    This equals personalised PageRank up to a constant factor. Each iteration propagates only the previous iteration's
    score deltas and is staged to shared storage. Edges are shuffled once into adjacency lists of bounded size, so a
    high-degree node is split across many tasks. After that, only scores are shuffled, with map-side aggregation.
    """
    degree = count("*")
    degrees = stage(
        edges.groupBy("node").agg(
            degree.alias("degree"), ceil(degree / _LINKS_PER_LIST).alias("lists")
        )
    )
    bucketed_edges = lookup_join(edges, degrees, "node", spread_by="to").withColumn(
        "list", pmod(xxhash64("to"), col("lists"))
    )
    adjacency_lists = stage(
        bucketed_edges.groupBy("node", "list").agg(collect_list("to").alias("targets"))
    )

    score_deltas = [seeds]
    list_id = explode(sequence(lit(0), col("lists") - 1)).alias("list")
    score_per_edge = (config.damping * col("score") / col("degree")).alias("score")
    # If an executor is lost, its cached partitions are recomputed from the staged adjacency lists.
    adjacency_lists = adjacency_lists.repartition(
        shuffle_partitions(edges.sparkSession), "node", "list"
    ).persist()
    try:
        while len(score_deltas) <= config.steps and not score_deltas[-1].isEmpty():
            outgoing_scores = (
                score_deltas[-1]
                .join(degrees, "node")
                .select("node", list_id, score_per_edge)
            )
            contributions = outgoing_scores.join(
                adjacency_lists, ["node", "list"]
            ).select(explode("targets").alias("node"), "score")
            score_deltas.append(stage(_sum_scores_by_node(contributions)))
    finally:
        adjacency_lists.unpersist()
    return _sum_scores_by_node(union_all(score_deltas))


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    linked_hosts = regexp_extract_all(
        col("html").cast("string"), lit(_LINK_HOST_PATTERN)
    )
    return pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
        array_distinct(transform(linked_hosts, _ascii_lower)).alias("linked"),
    )


def _match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule` and its `verdict`. Matching domains once per host scales to millions of rules."""
    domain = _ascii_lower(col("host"))
    prefix = coalesce("path", lit(""))
    rule_name = concat(domain, prefix)
    rule_struct = struct(
        length(rule_name).alias("length"),
        "verdict",
        rule_name.alias("name"),
        prefix.alias("prefix"),
    )
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    rules_by_domain = stage(
        valid_rules.groupBy(domain.alias("domain")).agg(
            collect_set(rule_struct).alias("rules")
        )
    )

    max_depth = rules_by_domain.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    host_suffixes = array_distinct(
        array(
            *[substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)]
        )
    )
    domains = (
        pages.select("host").distinct().withColumn("domain", explode(host_suffixes))
    )
    matched_domains = lookup_join(
        domains, rules_by_domain, "domain", spread_by="host"
    ).filter(col("rules").isNotNull())
    rules_by_host = stage(
        matched_domains.groupBy("host").agg(
            flatten(collect_list("rules")).alias("rules")
        )
    )

    best_match = array_max(
        F.filter("rules", lambda rule: startswith("path", rule["prefix"]))
    ).alias("best")
    pages_with_rules = lookup_join(
        pages, rules_by_host, "host", spread_by="page_id"
    ).select(*pages.columns, best_match)
    return pages_with_rules.select(
        *pages.columns, col("best.name").alias("rule"), "best.verdict"
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _verdict_ratio(verdict: str) -> Column:
    return count_if(col("verdict") == verdict) / count("*")


def _sum_scores_by_node(scores: DataFrame) -> DataFrame:
    return scores.groupBy("node").agg(F.sum("score").alias("score"))
