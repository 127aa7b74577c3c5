"""Which pages to read: rules for some hosts, and links for all others.

Hosts that rules allow give trust to the hosts they link to; hosts that rules
block give distrust to the hosts that link to them. Both spread over the graph of
links between hosts as in personalised PageRank: each host keeps a part of what
reaches it and passes the rest on. All of it is plain DataFrame work.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.staging import stage

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
#: The host of a link to another site; links within a site name none.
LINKED_HOST = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | F.endswith(host, F.lit(f".{self.host}"))) & F.startswith(path, F.lit(self.path))


def by_rule(rules: Sequence[Rule], host: Column, path: Column, value: str) -> Column:
    """``text`` or ``verdict`` of the longest rule that fits (of equal ones, the longest host, then the first); null if none does."""
    found = F.lit(None).cast("string")
    for rule in reversed(sorted(rules, key=lambda r: (-len(r.text), -len(r.host)))):
        found = F.when(rule.fits(host, path), F.lit(getattr(rule, value))).otherwise(found)
    return found


def judged(pages: DataFrame, rules: Sequence[Rule], url_col: str) -> DataFrame:
    """Add host, path and what the rules say; a null url, or one without ``://``, has neither host nor path."""
    part = lambda i: F.coalesce(F.regexp_extract(url_col, HOST_AND_PATH, i), F.lit(""))
    found = pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})
    host, path = F.col("host"), F.col("path")
    return found.withColumns({"rule": by_rule(rules, host, path, "text"), "ruled": by_rule(rules, host, path, "verdict")})


def spread(seeds: DataFrame, links: DataFrame, passed: float, least: float) -> DataFrame:
    """Spread ``mass`` of the seeds (kind, host, mass) along ``links`` (kind, host, to, share).

    A host keeps ``1 - passed`` of what reaches it and passes on the rest, to each
    linked host its share. Only what is under way moves in a round, so hosts that
    nothing reaches cost nothing; it ends when less than ``least`` of all mass is
    left, at the latest after log(least) / log(passed) rounds.
    """
    amount = lambda df: df.agg(F.sum("mass")).first()[0] or 0.0
    moving, kept = seeds, []
    enough = least * amount(seeds)
    while amount(moving) > enough:
        kept.append(moving.withColumn("mass", F.col("mass") * (1 - passed)))
        sent = moving.join(links, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("mass") * F.col("share") * passed).alias("mass"))
        moving = stage(sent.groupBy("kind", "host").agg(F.sum("mass").alias("mass")), "moving")
    kept.append(moving)
    return reduce(DataFrame.unionByName, kept).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_col: str = "url",
    html_col: str = "html",
    passed: float = 0.85,
    least: float = 0.001,
    blocked_share: float = 0.5,
) -> DataFrame:
    """Add host, path, rule, verdict, trust and distrust to ``pages``, replacing columns of these names.

    Where no rule fits, the host decides. It starts with one unit of trust for each
    of its pages that a rule allows, and one of distrust for each that a rule blocks.
    After spreading, distrust less trust is set against what the host would have if
    all its pages were blocked and no links existed: above ``blocked_share``, its other
    pages are blocked. Hosts that nothing reaches are allowed, and so are pages
    without a url. Null html has no links. An empty table gives no rows.

    ``rules`` is a short list written by people: it becomes one expression, so a page
    costs no join. Only one row for each pair of linked hosts is shuffled.
    """
    names = ("host", "path", "rule", "verdict", "trust", "distrust")
    own = {f"own_{i}": c for i, c in enumerate(pages.columns) if c not in names}
    found = judged(pages.select(F.col(url_col).alias("url"), F.col(html_col).alias("html")), rules, "url")

    to = F.explode(F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1), lambda h: F.translate(h, UPPER, LOWER))))
    pairs = found.where("host != ''").select("host", to.alias("to")).where("host != to").groupBy("host", "to").count()
    pairs = stage(pairs, "links")
    ways = pairs.select(F.lit("trust").alias("kind"), "host", "to", "count").unionByName(pairs.select(F.lit("distrust").alias("kind"), F.col("to").alias("host"), F.col("host").alias("to"), "count"))
    total = ways.groupBy("kind", "host").agg(F.sum("count").alias("all"))
    links = stage(ways.join(total, ["kind", "host"]).select("kind", "host", "to", (F.col("count") / F.col("all")).alias("share")), "links")

    hosts = found.where("host != ''").groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("ruled") == "allow").alias("trust"), F.count_if(F.col("ruled") == "block").alias("distrust"))
    hosts = stage(hosts, "hosts")
    seeds = hosts.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "mass")).where("mass > 0").withColumn("mass", F.col("mass").cast("double"))
    mass = spread(seeds, links, passed, least)
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0)).alias(kind)
    reached = mass.groupBy("host").agg(of("trust"), of("distrust"))
    full = blocked_share * (1 - passed) * F.col("pages")
    verdicts = hosts.select("host", "pages").join(reached, "host", "left").select(
        F.col("host").alias("judged_host"), F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"), F.coalesce(F.col("distrust") - F.col("trust") > full, F.lit(False)).alias("shunned")
    )
    verdicts = stage(verdicts, "verdicts")

    rows = judged(pages.select(F.col(url_col).alias("url"), *[F.col(c).alias(k) for k, c in own.items()]), rules, "url").join(verdicts, F.col("host") == F.col("judged_host"), "left")
    verdict = F.coalesce("ruled", F.when(F.col("shunned"), F.lit("block")).otherwise(F.lit("allow")))
    return rows.select(*[F.col(k).alias(c) for k, c in own.items()], "host", "path", "rule", verdict.alias("verdict"), F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
