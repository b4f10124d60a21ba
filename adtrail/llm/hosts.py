"""Judging web pages by rules and by their hosts' place in the link graph.

Rules name a host, its subdomains and a path; the longest rule that fits decides.  For all other
pages the host decides: trust spreads from hosts with allowed pages along links (personalised
PageRank), distrust from hosts with blocked pages against them, and a host most of whose rank
is distrust is blocked.

A URL that is null or has no ``://`` has an empty host and path.  Pages without HTML or links
still count for their host.  Hosts that neither kind of rank reaches are allowed.  Repeated rows
stay repeated; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.common import stored, table

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
FOLLOW = 0.85  # the share of its rank that a host passes on
TOLERANCE = 0.01  # the share of rank still on its way when the rounds end
ROUNDS_PER_TABLE = 5
BLOCKING_SHARE = 0.6  # a host with more than this share of distrust is blocked
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The host of each absolute link in a page.
LINK_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER),
                      F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest rule that fits as ``struct(verdict, rule)``, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(
            slash + rule_path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"),
                                      F.lit(rule).alias("rule"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``(src, dst, links)``: how many links lead from one host to another."""
    found = F.explode(F.regexp_extract_all("html", F.lit(LINK_HOST), F.lit(1)))
    return (pages.select(F.col("host").alias("src"), found.alias("link"))
            .select("src", F.translate("link", UPPER, LOWER).alias("dst"))
            .filter("src <> '' and src <> dst")
            .groupBy("src", "dst").agg(F.count("*").alias("links")))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``(kind, host, rank)`` after rank has spread from ``seeds`` ``(kind, host, seed)``.

    ``links`` are ``(src, dst, links)``; each kind of rank follows the links of its kind
    ``(kind, src, dst, share)``.  Rank at hosts without onward links ends there.
    """
    ranks = seeds.select("kind", "host", F.col("seed").alias("rank"))
    if links.isEmpty():
        return ranks

    forward = links.select(F.lit("trust").alias("kind"), "src", "dst", "links")
    backward = links.select(F.lit("distrust"), F.col("dst"), F.col("src"), "links")
    flows = forward.union(backward)
    totals = flows.groupBy("kind", "src").agg(F.sum("links").alias("total"))
    flows = stored(flows.join(totals, ["kind", "src"]).select(
        "kind", F.col("src").alias("host"), "dst", (F.col("links") / F.col("total")).alias("share")),
        "host-flows")
    base = seeds.select("kind", "host", (F.col("seed") * (1 - FOLLOW)).alias("rank"))
    for turn in range(math.ceil(math.log(TOLERANCE) / math.log(FOLLOW))):
        passed = flows.join(ranks, ["kind", "host"]).select(
            "kind", F.col("dst").alias("host"), (F.col("rank") * F.col("share") * FOLLOW).alias("rank"))
        ranks = passed.union(base).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if turn % ROUNDS_PER_TABLE == ROUNDS_PER_TABLE - 1:
            ranks = stored(ranks, "host-ranks")
    return ranks


def judge(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each page."""
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"),
                          path_of(F.col("url")).alias("path"), "html")
    placed = placed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))

    ruled = placed.filter("fit is not null").groupBy(
        F.when(F.col("fit.verdict") == "allow", "trust").otherwise("distrust").alias("kind"),
        "host").agg(F.count("*").cast("double").alias("seed"))
    seeds = stored(ruled, "host-seeds")
    ranks = spread(seeds, stored(host_links(placed), "host-links"))
    distrust = F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0.0))
    blocked = stored(ranks.groupBy("host").agg((distrust / F.sum("rank")).alias("share"))
                     .filter(F.col("share") > BLOCKING_SHARE)
                     .select("host", F.lit("block").alias("by_host")), "blocked-hosts")
    return (placed.drop("html").join(blocked, "host", "left")
            .select("page_id", "host", "path", "fit.rule",
                    F.coalesce("fit.verdict", "by_host", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every stored page."""
    return judge(table(spark, tables_dir, "pages"))
