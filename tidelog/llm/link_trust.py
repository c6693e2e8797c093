"""Judges web pages by url rules and by whom their host links to.

Rules decide the pages that they fit.  For the others, trust and distrust
spread from the hosts that the rules know over the graph of links between
hosts.  Trust follows links from hosts with allowed pages (personalised
PageRank); distrust follows them backwards from hosts with blocked pages, so
that it reaches those who link there.  Distrust counts by the share of a host's
own links that lead to it: one bad link among many does little harm, and it does
not matter how many other hosts link there too.  A host is blocked if its
distrust is at least ``BLOCK_FROM`` and above its trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.saved import saved

FOLLOW = 0.85
BLOCK_FROM = 0.3
#: Rounds between two looks at how much the scores still change, and the change at
#: which they count as settled.  As a round passes on less than it got, they settle.
ROUNDS, SETTLED = 5, 1e-3
RULES = ("block net/", "allow example.net/en/", "block example.com/de/", "allow org/fr/")
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; then the path up to ``?``, ``#`` or the end.  Both are
    empty for NULL and for a url without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``verdict host/path``) that fits, else NULL.  A
    rule fits its host and all hosts below it if the path starts with its own."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r.split(" ", 1)[1]), r)):
        name, _, start = rule.split(" ", 1)[1].partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _spread(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """``host, trust, distrust`` from ``hosts (host, allowed, blocked)``, the
    shares of pages that rules decide, and distinct ``links (source, target)``."""
    out = links.groupBy("source").agg(F.count("*").alias("out"))
    links = saved(links.join(out, "source"))
    known = links.select(F.explode(F.array("source", "target")).alias("host")).distinct()
    seeds = saved(hosts.join(known, "host", "full").na.fill(0.0, ["allowed", "blocked"]))
    scores = seeds.select("host", F.col("allowed").alias("trust"), F.col("blocked").alias("distrust"))
    while True:
        before = scores
        for _ in range(ROUNDS):
            forward = links.join(scores, links["source"] == scores["host"]).select(
                F.col("target").alias("host"), (F.col("trust") / F.col("out")).alias("trust"), F.lit(0.0).alias("distrust"))
            back = links.join(scores, links["target"] == scores["host"]).select(
                F.col("source").alias("host"), F.lit(0.0).alias("trust"), (F.col("distrust") / F.col("out")).alias("distrust"))
            got = forward.unionByName(back).groupBy("host").agg(F.sum("trust").alias("t"), F.sum("distrust").alias("d"))
            scores = seeds.join(got, "host", "left").select(
                "host", (F.col("allowed") + FOLLOW * F.coalesce("t", F.lit(0.0))).alias("trust"),
                (F.col("blocked") + FOLLOW * F.coalesce("d", F.lit(0.0))).alias("distrust"))
        scores = saved(scores)
        old = before.select("host", F.col("trust").alias("t"), F.col("distrust").alias("d"))
        change = scores.join(old, "host").agg(F.max(F.greatest(F.abs(F.col("trust") - F.col("t")), F.abs(F.col("distrust") - F.col("d"))))).first()[0]
        if not change or change < SETTLED:
            return scores


def _without_pages(links: DataFrame, hosts: DataFrame, rules: Sequence[str]) -> DataFrame:
    """``host, allowed, blocked`` of link targets that have no pages here, by
    the rules for whole hosts."""
    found = links.select(F.col("target").alias("host")).distinct().join(hosts, "host", "left_anti")
    found = found.withColumn("found", matching_rule(F.col("host"), F.lit("/"), rules)).where("found IS NOT NULL")
    return found.select("host", *(F.col("found").startswith(v).cast("double").alias(f"{v}ed") for v in ("allow", "block")))


def judge(pages: DataFrame, rules: Sequence[str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for each row of
    ``pages (page_id, url, html)``.

    ``rules`` is a short list, as a person writes it.  Scores count a host's own
    share of allowed or blocked pages as 1 at most, plus what links bring.
    A linked host without pages counts as 1 if a rule covers all of it.
    Links of a host to itself do not count, nor do several between two hosts.
    A page without a host that no rule fits is allowed.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumn("found", rule)
    share = lambda verdict: F.avg(F.coalesce(F.col("found").startswith(verdict + " "), F.lit(False)).cast("double"))
    hosts = judged.where("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    targets = F.explode(F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1))))
    links = pages.select(host.alias("source"), targets.alias("target")).withColumn("target", F.translate("target", _UPPER, _LOWER))
    links = saved(links.where("source != '' AND source != target").distinct())
    scores = hosts.select("host", F.col("allowed").alias("trust"), F.col("blocked").alias("distrust")) if links.isEmpty() else _spread(
        hosts.unionByName(_without_pages(links, hosts, rules)), links)
    method = F.when((F.col("distrust") >= BLOCK_FROM) & (F.col("distrust") > F.col("trust")), "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", F.substring_index("found", " ", -1).alias("rule"),
        F.coalesce(F.substring_index("found", " ", 1), method).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """The verdict on every one of the ``pages``."""
    return judge(spark.read.parquet(f"{sf_dir}/pages.parquet"))
