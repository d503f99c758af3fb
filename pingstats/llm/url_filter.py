"""Judging URLs by rules and by the reputation of their hosts.

A rule is a host and a path, such as ``example.com/en/``. It fits its host and all subdomains
when the URL's path starts with its own; the longest fitting rule decides. URLs without a rule
are judged by how labelled pages of their host turned out. Hosts have few labelled pages, so
each host's share of bad pages is shrunk towards its registered domain's, that towards its
suffix's, and that towards the overall share, with beta-binomial priors whose strength follows
from how much the members of a level differ. A host is blocked when even the lower bound of
its share's posterior is above ``MOST_BAD``.

URLs that are null or hold no ``://`` have an empty host and path and are judged as that host.
Hosts without labelled pages get their domain's, suffix's or the overall share, which has the
widest bound. With no outcomes at all, nothing but rules blocks. Repeated pages are judged alike.
"""

from __future__ import annotations

import string
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BAD = 0.5
#: One-sided 95% bound.
BOUND_DEVIATIONS = 1.645
#: Common public suffixes of two labels, under which anyone can register a domain.
TWO_LABEL_SUFFIXES = (
    "ac.jp ac.uk co.id co.il co.in co.jp co.ke co.kr co.nz co.th co.uk co.za com.ar com.au com.br com.cn com.co com.eg com.hk "
    "com.mx com.my com.ng com.pe com.ph com.pk com.sg com.tr com.tw com.ua com.vn edu.au edu.cn gov.au gov.br gov.cn gov.in "
    "gov.uk ne.jp net.au net.br net.cn or.jp or.kr org.au org.br org.cn org.nz org.uk"
).split()

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    found = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of some hand-written rules (rule to verdict) that fits, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        domain = (host == name) | host.endswith("." + name)
        fits.append(F.when(domain & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _levels(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add the suffix, which is the host's last label or one of ``suffixes``, and the registered domain, one label more."""
    two = F.substring_index("host", ".", -2)
    long = two.isin(*suffixes) if suffixes else F.lit(False)
    return hosts.withColumn("domain", F.when(long, F.substring_index("host", ".", -3)).otherwise(two)).withColumn(
        "suffix", F.when(long, two).otherwise(F.substring_index("host", ".", -1))
    )


def _strength(members: DataFrame) -> float:
    """Prior strength, in pages, by the method of moments over members with (bad, pages)."""
    row = members.where("pages > 0").agg(
        F.sum("bad").alias("bad"), F.sum("pages").alias("pages"), F.count(F.lit(1)).alias("n"),
        F.sum(F.col("bad") * F.col("bad") / F.col("pages")).alias("squares"), F.sum(F.col("pages") ** 2).alias("pages2"),
    ).first()
    if not row["pages"] or row["n"] < 2:
        return 10.0
    mean = row["bad"] / row["pages"]
    within = mean * (1 - mean)
    spread = row["squares"] - row["pages"] * mean**2 - (row["n"] - 1) * within
    scale = row["pages"] - row["pages2"] / row["pages"] - (row["n"] - 1)
    between = spread / scale if scale > 0 else 0.0
    return min(1000.0, max(2.0, within / between - 1)) if between > 0 else 1000.0


def host_reputation(hosts: DataFrame, outcomes: DataFrame, suffixes: Collection[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """(host, bad_share, bad_bound) of every distinct host, from ``outcomes`` (host, bad as 0 or 1)."""
    counts = _levels(outcomes.groupBy("host").agg(F.sum("bad").alias("bad"), F.count("bad").alias("pages")), suffixes).checkpoint()
    whole = counts.agg(F.sum("bad"), F.sum("pages")).first()
    pages = whole[1] or 0
    found = _levels(hosts.select("host").distinct(), suffixes)
    found = found.withColumn("share", F.lit((whole[0] or 0) / pages if pages else 0.0))
    for level in ("suffix", "domain", "host"):
        members = counts.groupBy(level).agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))
        prior = F.lit(_strength(members))
        found = found.join(members, level, "left").fillna(0, ["bad", "pages"])
        weight = F.col("pages") + prior
        found = found.withColumn("share", (F.col("bad") + prior * F.col("share")) / weight).withColumn("weight", weight)
        found = found.drop("bad", "pages")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return found.select("host", F.col("share").alias("bad_share"), (F.col("share") - BOUND_DEVIATIONS * deviation).alias("bad_bound"))


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: dict[str, str],
    key: str = "page_id",
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """(key, host, path, rule, verdict) of each page; ``outcomes`` has (url, bad as 0 or 1).

    ``suffixes`` are the public suffixes of two labels. Adaptive execution splits the pages of a busy host."""
    rows = pages.select(key, host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    known = host_reputation(rows, outcomes.select(host(F.col("url")).alias("host"), "bad"), suffixes)
    rows = rows.withColumn("rule", longest_rule(rules, F.col("host"), F.col("path"))).join(known, "host", "left")
    own = F.when(F.col("bad_bound") > MOST_BAD, "block").otherwise("allow")
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()), own)
    return rows.select(key, "host", "path", "rule", by_rule.alias("verdict"))
