"""Allow or block pages by rules, and by the reputation of their host where no rule fits.

Reputation is learned from labelled page outcomes. The share of bad pages under a
suffix is shrunk towards that of all pages, that of a registered domain towards
its suffix, and that of a host towards its domain: each level is the beta prior of
the next, as strong as the spread between its members suggests. A host is blocked
only if the lower bound of its posterior is above the limit, so a few bad pages do
not condemn it and a host never seen before is judged by its domain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored

#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br",
                      "com.cn", "com.mx", "com.tr", "com.tw", "gov.uk", "ne.jp", "or.jp", "org.au", "org.uk")
BAD_SHARE = 0.5    # of a host's pages
DEVIATIONS = 1.0   # below the posterior mean at which the bound lies
LEVELS = ("suffix", "domain", "host")


def url_part(url: Column, group: int) -> Column:
    """Group 1 is the host as written, group 2 the path; empty if the url is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))


def host_of(url: Column) -> Column:
    """The host with A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(url_part(url, 1), upper, upper.lower())


def path_of(url: Column) -> Column:
    return url_part(url, 2)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest fitting rule, else null.

    A rule ``(verdict, host, path)`` fits its host and all subdomains, for paths
    that start with its own. Of equally long rules the one named first decides.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(reversed(rules), key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        fitting = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                        F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def with_levels(hosts: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and the public ``suffix`` of ``host``."""
    last_two = F.substring_index("host", ".", -2)
    deep = last_two.isin(*TWO_LABEL_SUFFIXES)
    return hosts.withColumn("suffix", F.when(deep, last_two).otherwise(F.substring_index("host", ".", -1))).withColumn(
        "domain", F.when(deep, F.substring_index("host", ".", -3)).otherwise(last_two))


def strength(groups: DataFrame) -> float:
    """How many pages a level's prior is worth, from the spread of the ``bad`` shares of its members
    (method of moments for the beta-binomial). Members that differ no more than chance give the
    strongest prior allowed."""
    n, bad = F.sum("pages"), F.sum("bad")
    facts = groups.agg(n, bad, F.count("*"), F.sum(F.pow("pages", F.lit(2))),
                       F.sum(F.pow("bad", F.lit(2)) / F.col("pages"))).first()
    pages, bad, members, squares, spread = (float(x or 0) for x in facts)
    share = bad / pages if pages else 0.0
    room = pages - squares / pages if pages else 0.0
    chance = share * (1 - share)
    between = (spread - pages * share ** 2 - (members - 1) * chance) / room if room > 0 else 0.0
    return min(max(chance / between - 1, 1.0), 100.0) if between > 0 else 100.0


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For each row of ``hosts``, the posterior share of bad pages: ``host, bad_share, bad_at_least``.

    ``outcomes`` has one row per labelled page, ``host`` and ``bad`` (boolean); rows
    with a null in either are ignored. Without any, all hosts stand at one half
    with a bound below the limit.
    """
    labelled = outcomes.where("host IS NOT NULL AND bad IS NOT NULL")
    counts = stored(with_levels(labelled.groupBy("host").agg(
        F.count("*").alias("pages"), F.sum(F.col("bad").cast("long")).alias("bad"))), "page-outcomes")
    total = counts.agg(F.sum("bad"), F.sum("pages")).first()
    judged = with_levels(hosts).withColumn("bad_share", F.lit(((total[0] or 0) + 1) / ((total[1] or 0) + 2)))
    for level in LEVELS:
        members = counts.groupBy(level).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        prior = strength(members)
        pages, bad = F.coalesce("pages", F.lit(0)), F.coalesce("bad", F.lit(0))
        judged = (judged.join(members, level, "left").withColumn("weight", pages + prior)
                  .withColumn("bad_share", (bad + F.col("bad_share") * prior) / F.col("weight")).drop("pages", "bad"))
    spread = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("weight") + 1))
    return judged.select("host", "bad_share", (F.col("bad_share") - DEVIATIONS * spread).alias("bad_at_least"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_share`` for every row of ``pages`` (``page_id, url``).

    The longest fitting rule decides; without one the page is blocked if its
    host's reputation is bad beyond doubt, and allowed otherwise.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    reputation = host_reputation(split.select("host").distinct(), outcomes)
    ruled = split.withColumn("ruled", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.when(F.col("bad_at_least") > BAD_SHARE, "block").otherwise("allow")
    return ruled.join(reputation, "host").select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", verdict).alias("verdict"), "bad_share")
