"""URL verdicts from rules, and from links where no rule fits.

Rules allow or block a host with its subdomains below a path.  For hosts that
no rule decides, trust spreads from hosts with allowed pages along links, and
distrust from hosts with blocked pages against them: who links to a blocked
host is suspect.  Both are personalised PageRanks over the edges between hosts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?(//[^\s"'<>]+)"""


class Rule(NamedTuple):
    """``host`` with its subdomains, below ``path``, is ``allow`` or ``block``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """From the first ``://`` up to the path, query or fragment, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, HOST_AND_PATH, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def fitting_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null if none fits."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links between different hosts: ``source``, ``target``.

    Links relative to their page stay on its host and say nothing here.
    """
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("link"))
    return (links.select("source", url_host(F.concat(F.lit(":"), "link")).alias("target"))
            .where("source != target and source != '' and target != ''").distinct())


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Personalised PageRank of trust and distrust.

    ``links`` has ``source`` and ``target``; ``seeds`` has ``kind`` (trust or
    distrust), ``host`` and ``weight``.  Trust follows the links, distrust runs
    against them.  Returns ``kind, host, rank`` for the hosts reached.  All
    ranks together sum to 1 at most, so those of both kinds compare: little
    distrust in all stays little.  Ends when four more rounds reach no new host
    and change the ranks by less than ``tolerance`` in sum.
    """
    arrows = F.array(F.struct(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next")),
                     F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next")))
    edges = links.select(F.explode(arrows).alias("e")).select("e.*")
    edges = saved(edges.join(edges.groupBy("kind", "host").agg(F.count("*").alias("n")), ["kind", "host"]), "links")
    total = seeds.agg(F.sum("weight").alias("total"))
    start = saved(seeds.crossJoin(F.broadcast(total))  # one row
                  .select("kind", "host", (F.col("weight") / F.col("total")).alias("rank")), "seeds")
    ranks = home = start.withColumn("rank", F.col("rank") * (1 - damping))
    while True:
        before = ranks.withColumnRenamed("rank", "old")
        for _ in range(4):
            moved = edges.join(ranks, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("rank") * damping / F.col("n")).alias("rank"))
            ranks = moved.unionByName(home).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = saved(ranks, "ranks")
        # ranks only grow, so no host is lost on the way
        reached, change = ranks.join(before, ["kind", "host"], "left").agg(
            F.count_if(F.col("old").isNull()), F.sum(F.col("rank") - F.coalesce("old", F.lit(0.0)))).first()
        if not reached and (change or 0.0) < tolerance:
            return ranks


def judge_urls(pages: DataFrame, rules: Sequence[Rule], ratio: float = 1.0) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``pages``.

    ``pages`` holds ``page_id``, ``url`` and ``html``.  Where no rule fits, a host
    is blocked if its distrust exceeds ``ratio`` times its trust.  Both start at
    the hosts with pages that a rule blocks or allows, by the share of such
    pages; a host that neither reaches is allowed.  A null url, or one without
    ``://``, has an empty host and path.  Repeated rows are judged each.
    """
    own = pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    own = own.withColumn("fit", fitting_rule(rules, F.col("host"), F.col("path")))
    # A host with both allowed and blocked pages is a seed of both kinds.
    shares = own.groupBy("host").agg(*[F.avg(F.coalesce(F.col("fit.verdict") == v, F.lit(False)).cast("int")).alias(v)
                                       for v in ("allow", "block")])
    seeds = shares.selectExpr("host", "stack(2, 'trust', allow, 'distrust', block) as (kind, weight)").where("weight > 0")
    ranks = spread(host_links(own), seeds)
    by_host = ranks.groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
                                          for kind in ("trust", "distrust")])
    judged = own.drop("html").join(by_host, "host", "left").fillna(0.0, ["trust", "distrust"])
    found = F.when(F.col("distrust") > ratio * F.col("trust"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", found).alias("verdict"), "trust", "distrust")
