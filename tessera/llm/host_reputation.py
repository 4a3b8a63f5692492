"""Filter urls by rules, and by the reputation of their host where no rule fits.

Pages that a rule decides are labelled outcomes.  A host's share of allowed pages is shrunk towards
its registered domain's, that towards its suffix's, and that towards the whole table's, with
beta-binomial priors.  Each level's prior strength comes from how much the shares differ there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.graph import put_back, saved, set_apart

#: (host, path, verdict)
Rules = list[tuple[str, str, str]]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _matched(rules: Rules) -> Column:
    """The longest rule that fits ``host`` and its subdomains and the start of ``path``, as a struct."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shrunk(groups: DataFrame, least: float = 2.0, most: float = 1000.0) -> DataFrame:
    """Add ``mean`` and ``variance`` of each group's share good / n, around its own ``prior`` (mean, variance).

    The prior's strength m is fitted by moments: a group's squared distance from its prior has the
    mean p(1-p)/n * (1 + (n-1)/(m+1)), which summed over groups gives m.  What is uncertain about the
    prior stays uncertain in groups with few outcomes of their own.
    """
    p, n = F.col("prior.mean"), F.col("n")
    chance = p * (1 - p)
    sums = groups.where("n > 1").agg(
        F.sum(n * F.pow(F.col("good") / n - p, 2) - chance).alias("extra"), F.sum(chance * (n - 1)).alias("room")).first()
    m = most if sums.extra is None or sums.extra <= 0 else min(most, max(least, sums.room / sums.extra - 1))
    mean = (F.col("good") + p * m) / (n + m)
    return groups.withColumns({"mean": mean, "variance": mean * (1 - mean) / (n + m + 1) + F.pow(m / (n + m), 2) * F.col("prior.variance")})


def host_reputations(labelled: DataFrame) -> DataFrame:
    """Posterior of each host: (host, mean, upper), from rows (host, good) with good 0, 1 or null for unlabelled.

    ``upper`` lies two posterior standard deviations above the mean.  The registered domain is the
    host's last two labels and the suffix its last one.  Without any label every mean is one half.
    """
    hosts = saved(labelled.groupBy("host").agg(F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.count("good").alias("n"))
                  .withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)}), "host-outcomes")
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    base = (total.good + 1) / (total.n + 2) if total.n else 0.5
    counts = F.sum("good").alias("good"), F.sum("n").alias("n")
    posterior = F.struct("mean", "variance").alias("prior")
    whole = F.struct(F.lit(float(base)).alias("mean"), F.lit(0.0).alias("variance"))
    suffixes = saved(_shrunk(hosts.groupBy("suffix").agg(*counts).withColumn("prior", whole)), "suffix-reputation")
    domains = hosts.groupBy("domain", "suffix").agg(*counts).join(suffixes.select("suffix", posterior), "suffix")
    domains = saved(_shrunk(domains), "domain-reputation")
    ranked = _shrunk(hosts.join(domains.select("domain", posterior), "domain"))
    return ranked.select("host", "mean", F.least(F.lit(1.0), F.col("mean") + 2 * F.sqrt("variance")).alias("upper"))


def filter_urls(pages: DataFrame, rules: Rules, least_good: float = 0.5) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to every row of ``pages`` (url and others).

    The longest fitting rule decides.  Other pages are blocked only if even the upper bound of their
    host's share of allowed pages is below ``least_good``.  Null urls and urls without ``://`` have an
    empty host, which is judged like any other.  Columns of these names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    parts = set_apart(pages, "url").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}).withColumn("_match", _matched(rules))
    good = (F.col("_match.verdict") == "allow").cast("int")
    reputation = saved(host_reputations(parts.select("host", good.alias("good"))), "host-reputation")
    judged = F.when(F.col("upper") < least_good, "block").otherwise("allow")
    return parts.join(reputation, "host", "left").select(
        *put_back(pages.columns, "url"), "host", "path", F.col("_match.rule").alias("rule"),
        F.coalesce("_match.verdict", judged).alias("verdict"))
