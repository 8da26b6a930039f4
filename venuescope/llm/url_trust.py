"""Judging web pages by URL rules, and by their host's place in the link graph where no rule fits.

Trust starts at hosts with allowed pages and flows along links (personalised
PageRank). Distrust starts at hosts whose pages are mostly blocked and flows
against links, to those who point there. A host that receives more distrust
than trust is blocked.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.llm.frequent import join_counted
from venuescope.storage import checkpoint_root

DAMPING = 0.85
#: Trust and distrust are spread until so little is added to the scores of all hosts together.
TOLERANCE = 1e-6
#: Rounds whose plans run as one job; more make the plan long, fewer cost a job each.
ROUNDS_PER_JOB = 4
_LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path up to a query or fragment; both empty without ``://``."""
    parts = r"(?s)://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(text, parts, 1), string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(text, parts, 2))


def _domains(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _links(pages: DataFrame) -> DataFrame:
    """``source`` and ``target`` hosts and ``n``, the number of links from one to the other in ``pages(host, html)``."""
    return (pages.select("host", F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1))).alias("t"))
            .select(F.col("host").alias("source"), F.translate("t", string.ascii_uppercase, string.ascii_lowercase).alias("target"))
            .where("source <> '' AND source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")).checkpoint())


def spread(seeds: DataFrame, links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of ``seeds(kind, host, seed)`` over ``links(kind, source, target, n)``, for each kind apart.

    Returns ``kind``, ``host`` and ``score``. The scores of a kind add up to 1 at most, less what
    ends at hosts without links. They only ever grow, by a fixed factor less each round, so
    once a job adds less than ``tolerance`` to all of them, no more than about that is missing.
    """
    out = links.groupBy("kind", "source").agg(F.sum("n").alias("all_n"))
    shares = links.join(out, ["kind", "source"]).select("kind", "source", "target", (F.col("n") / F.col("all_n")).alias("share")).checkpoint()
    total = seeds.groupBy("kind").agg(F.sum("seed").alias("total"))
    start = seeds.join(total, "kind").select("kind", "host", ((1 - DAMPING) * F.col("seed") / F.col("total")).alias("score")).checkpoint()
    scores, before, now = start, 0.0, _sum(start)
    while now - before > tolerance:
        for _ in range(ROUNDS_PER_JOB):
            moved = (scores.withColumnRenamed("host", "source").join(shares, ["kind", "source"])
                     .select("kind", F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score")))
            scores = moved.unionByName(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = scores.checkpoint()
        before, now = now, _sum(scores)
    return scores


def _sum(scores: DataFrame) -> float:
    return scores.agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]


def judge(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Give every row of ``pages(page_id, url, html)`` a verdict, ``allow`` or ``block``.

    ``rules`` are pairs such as ``("example.org/news/", "block")``. A rule fits its host
    and all subdomains if the URL's path starts with the rule's; the longest that fits
    decides. Without one, the host decides: ``block`` if its ``distrust`` exceeds
    its ``trust``. Hosts that neither reaches, and URLs that are null or have no
    ``://``, are allowed. Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict``, ``trust`` and ``distrust``. Repeated rows are judged alike, other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path")).checkpoint()
    table = spark.createDataFrame([(rule.partition("/")[0], "/" + rule.partition("/")[2], rule, verdict) for rule, verdict in rules],
                                  "domain string, start string, rule string, verdict string")
    # The rules that may fit a host, longest first. One row per host, so they are joined before they meet the pages.
    hosts = split.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    fitting = (hosts.select("host", F.explode(_domains(F.col("host"))).alias("domain")).join(table, "domain").groupBy("host")
               .agg(F.sort_array(F.collect_list(F.struct(F.length("rule").alias("size"), "start", "rule", "verdict")), False).alias("rules")))
    fits = F.filter("rules", lambda r: F.col("path").startswith(r["start"]))
    ruled = (join_counted(split, hosts.join(fitting, "host", "left"), "host", "pages").withColumn("fit", F.get(fits, 0))
             .select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("ruled")).checkpoint())

    counted = ruled.groupBy("host").agg(*[F.count_if(F.col("ruled") == v).alias(v) for v in ("allow", "block")],
                                        F.count(F.lit(1)).alias("pages"))
    distrusted = F.col("block") * 2 > F.col("pages")
    kind = F.when(distrusted, "distrust").when(F.col("allow") > 0, "trust")
    seeds = counted.select(kind.alias("kind"), "host", F.when(distrusted, F.col("block")).otherwise(F.col("allow")).alias("seed")).where("kind IS NOT NULL AND host <> ''")
    links = _links(pages.select(host.alias("host"), "html"))
    graph = links.withColumn("kind", F.lit("trust")).unionByName(
        links.select(F.col("target").alias("source"), F.col("source").alias("target"), "n", F.lit("distrust").alias("kind")))
    scores = (spread(seeds, graph).groupBy("host").agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]))
    of_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return join_counted(ruled, counted.select("host", "pages").join(scores, "host", "left"), "host", "pages").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", of_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
