"""URL filter: prefix rules, and trust that spreads over links between hosts for pages that no rule names.

A rule names a host, all its subdomains and a path prefix. Where several fit a page, the longest decides. Hosts then form
a graph: an edge for each host that a page links to, and edges in both directions between a host and the domain above
it, unless anyone can register names there. Trust starts at hosts with pages that rules allow and follows the links (personalised PageRank). Distrust starts at
hosts with blocked pages and runs against the links, since a host answers for what it links to. A page without a rule
is blocked if its host's distrust exceeds its trust.

Everything is DataFrame work: links are pre-aggregated by host pair before any shuffle, and iterations only touch hosts.
Null URLs and URLs without ``://`` have an empty host and path; such pages fit no rule and are allowed, as are pages of
hosts that neither score reaches. Null pages have no links. Repeated rows are judged alike, each for itself.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.storage import materialize

#: (verdict, host, path prefix)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
DAMPING = 0.85
#: Scores have settled once a round of steps moves less than this part of them.
TOLERANCE = 1e-4
STEPS_PER_TABLE = 8
#: Top-level domains, and the names below a country's under which anyone can register.
PUBLIC_SUFFIX = r"^([^.]*|(ac|co|com|edu|go|gob|gov|mil|ne|net|nom|or|org)\.[a-z]{2})$"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct of ``rule`` (host and path) and ``verdict`` of the longest rule that fits, else null."""
    by_length = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(
        *(
            F.when(
                ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix),
                F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")),
            )
            for verdict, name, prefix in by_length
        )
    )


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``n_links`` between different hosts: links in pages, and each host with its domain."""
    linked = pages.select(
        url_host(F.col("url")).alias("source"),
        F.explode(F.regexp_extract_all(F.col("html"), F.lit(LINKED_HOST), 1)).alias("target"),
    ).select("source", lower_ascii(F.col("target")).alias("target"))
    labels = F.split("host", r"\.")
    domains = (
        pages.select(url_host(F.col("url")).alias("host"))
        .distinct()
        .select(F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), 
                                      lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("source"))
        .distinct()
        .select("source", F.regexp_extract("source", r"^[^.]*\.([^.]*\..*)$", 1).alias("target"))
    )
    domains = domains.filter(~F.col("target").rlike(PUBLIC_SUFFIX))
    above = domains.unionByName(domains.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return (
        linked.unionByName(above)
        .filter((F.col("source") != F.col("target")) & (F.col("source") != "") & (F.col("target") != ""))
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("n_links"))
    )


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` once they have settled.

    ``seeds`` has ``host``, ``trust`` and ``distrust``, the restart weights; each sums to one or zero. Both scores move
    in the same joins. A host without onward links gives its score to nobody.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("host"), "n_links")
    ways = ways.unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("giver"), F.col("source").alias("host"), "n_links")
    )
    totals = ways.groupBy("kind", "giver").agg(F.sum("n_links").alias("total"))
    shares = materialize(
        ways.join(totals, ["kind", "giver"]).select("kind", "giver", "host", (F.col("n_links") / F.col("total")).alias("share")),
        "shares",
    )
    start = materialize(
        seeds.unpivot("host", ["trust", "distrust"], "kind", "score").filter("score > 0").select("kind", "host", "score"),
        "seeds",
    )
    restart = start.withColumn("score", F.col("score") * (1 - damping))
    scores, moved = start, 1.0
    while moved > tolerance:
        before = scores
        for _ in range(STEPS_PER_TABLE):
            given = (
                scores.withColumnRenamed("host", "giver")
                .join(shares, ["kind", "giver"])
                .select("kind", "host", (F.col("score") * F.col("share") * damping).alias("score"))
            )
            scores = given.unionByName(restart).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = materialize(scores, "scores")
        change = scores.unionByName(before.withColumn("score", -F.col("score"))).groupBy("kind", "host").agg(F.sum("score").alias("by"))
        moved = change.agg(F.sum(F.abs("by"))).first()[0] or 0.0
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page, with its host's two scores."""
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).withColumn(
        "ruled", longest_rule(F.col("host"), F.col("path"), rules)
    )
    share = lambda verdict: F.count(F.when(F.col("ruled.verdict") == verdict, 1))
    counts = materialize(
        judged.filter("ruled is not null").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")),
        "ruled",
    )
    allowed, blocked = counts.agg(F.sum("allowed"), F.sum("blocked")).first()
    seeds = counts.select(
        "host",
        (F.col("allowed") / F.lit(float(allowed or 1))).alias("trust"),
        (F.col("blocked") / F.lit(float(blocked or 1))).alias("distrust"),
    )
    scores = materialize(spread(host_links(pages), seeds), "trust")
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("ruled.rule").alias("rule"),
        F.coalesce(F.col("ruled.verdict"), by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for the URL of every row of ``pages``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
