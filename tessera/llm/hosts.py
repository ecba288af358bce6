"""URL filtering by explicit rules, and by the reputation of hosts where no rule applies.

A host's share of good pages is estimated from its labelled pages and, as far as these are few,
from its registered domain, that domain's suffix and the whole crawl: each level's estimate is
the prior mean of the next in a beta-binomial model. A host is allowed when the lower bound of
its posterior share reaches a threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.skew import lookup
from tessera.session import cut_lineage

#: Second-level names under which country domains register names, as in ``example.co.uk``.
SECOND_LEVEL = "ac|co|com|edu|gov|net|org"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host in small letters and the path of a URL; both empty for null or without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def apply_rules(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """``(size, rule, verdict)`` of the longest rule that fits, or null.

    A rule is a verdict and a host with a path, like ``("block", "example.com/en/")``. It fits
    that host and its subdomains where the path begins with the rule's.
    """
    def fit(verdict: str, rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        return F.when(fits, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))

    return reduce(lambda a, b: F.when(a.isNull() | (b["size"] > a["size"]), b).otherwise(a), [fit(*r) for r in rules])


def shrink(rows: DataFrame, prior: Column) -> DataFrame:
    """``rows(n, good)`` plus ``share``: their shares of good pages, drawn towards ``prior``, and ``weight``.

    ``weight`` is the prior's worth in pages, from the spread of the shares beyond what chance gives.
    """
    rows = rows.withColumn("_prior", prior)
    chance = F.col("_prior") * (1 - F.col("_prior"))
    seen = F.sum("n")
    one = rows.filter("n > 0").agg(
        (F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("_prior"), F.lit(2))) / seen).alias("spread"),
        (F.sum(chance) / seen).alias("noise"), (F.sum(F.col("n") * chance) / seen).alias("most"))
    weight = F.least(F.greatest((F.col("most") - F.col("noise")) / F.greatest(F.col("spread") - F.col("noise"), F.lit(1e-6)) - 1, F.lit(1.0)), F.lit(1000.0))
    return (rows.crossJoin(F.broadcast(one.select(F.coalesce(weight, F.lit(1.0)).alias("weight"))))
            .withColumn("share", (F.col("good") + F.col("weight") * F.col("_prior")) / (F.col("n") + F.col("weight")))
            .drop("_prior"))


def reputation(pages: DataFrame, deviations: float = 1.64) -> DataFrame:
    """``host, pages, n, good, share, bound`` per host of ``pages(host, good)``; ``good`` is null for unlabelled pages."""
    tld = F.substring_index("host", ".", -1)
    suffix = F.when(F.col("host").rlike(rf"(^|\.)({SECOND_LEVEL})\.[a-z]{{2}}$"), F.substring_index("host", ".", -2)).otherwise(tld)
    dots = F.length(F.regexp_replace("suffix", r"[^.]", ""))
    domain = F.when(dots > 0, F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2))
    counts = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    hosts = cut_lineage(pages.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
        .withColumn("suffix", suffix).withColumn("domain", domain))
    everything = hosts.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("top"))
    # There are some thousands of public suffixes at most, so they are broadcast.
    suffixes = shrink(hosts.groupBy("suffix").agg(*counts).crossJoin(F.broadcast(everything)), F.col("top"))
    domains = hosts.groupBy("domain", "suffix").agg(*counts).join(
        F.broadcast(suffixes.select("suffix", F.col("share").alias("above"))), "suffix")
    domains = shrink(domains, F.col("above")).select("domain", "suffix", F.col("share").alias("own"))
    judged = shrink(hosts.join(domains, ["domain", "suffix"]), F.col("own"))
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("weight") + 1))
    return judged.select("host", "pages", "n", "good", "share", (F.col("share") - deviations * error).alias("bound"))


def judge_urls(pages: DataFrame, id: str, url: str, good: Column, rules: list[tuple[str, str]],
               least: float = 0.5) -> DataFrame:
    """``id, host, path, rule, verdict, bound`` per page; ``good`` labels a page 1, 0 or null."""
    host, path = host_and_path(url)
    rows = cut_lineage(pages.select(F.col(id).alias(id), host.alias("host"), path.alias("path"), good.cast("int").alias("good")))
    hosts = cut_lineage(reputation(rows)).select("host", "pages", "bound")
    rule = apply_rules(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bound") >= least, "allow").otherwise("block")
    return (lookup(rows, hosts, "host", "pages", id).withColumn("_rule", rule)
            .select(id, "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", by_host).alias("verdict"), "bound"))
