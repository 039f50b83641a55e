"""URL filter: curated rules first, then an empirical-Bayes reputation of the host.

Pages that a rule judges are the labelled outcomes. Their share of good pages
is estimated per suffix, registered domain and host; each level is a
beta-binomial whose prior is the level above it, so a host with few labelled
pages stays close to its domain, and a domain to its suffix, the more so the less
such hosts and domains differ. A page without a
rule is blocked when even the upper bound of its host's posterior is low.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.llm.license_scan import LOWER, UPPER


class UrlRule(NamedTuple):
    """``site`` is ``host/path``: it fits the host, its subdomains, and paths that start with its path."""

    verdict: str
    site: str


RULES = [
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
]
#: Suffixes of two labels under which names are registered; all others have one.
SECOND_LEVEL_SUFFIX = r"^(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    known = F.coalesce(F.contains(url, F.lit("://")), F.lit(False))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.when(known, host).otherwise(""), F.when(known, path).otherwise("")


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as ``host/path``, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule.site), rule.site)):
        rule_host, _, rest = rule.site.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit("/" + rest))
        found = F.when(fits, F.lit(rule.site)).otherwise(found)
    return found


def _domains(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host name; a port or user name is left out."""
    labels = F.split(F.regexp_replace(F.regexp_replace(host, "^.*@", ""), r":\d*$", ""), r"\.")
    last_two = F.array_join(F.slice(F.concat(F.array(F.lit(""), F.lit("")), labels), -2, 2), ".")
    n = F.when(last_two.rlike(SECOND_LEVEL_SUFFIX), 2).otherwise(1)
    tail = lambda k: F.array_join(F.slice(labels, -F.least(k, F.size(labels)), F.least(k, F.size(labels))), ".")
    return tail(n + 1), tail(n)


def prior_strength(groups: DataFrame, parent: str, default: float) -> DataFrame:
    """Prior weight, in pages, for ``groups`` of the same ``parent``, as one row ``strength``.

    It is small where the shares of good pages differ more than chance explains,
    from 1 to 1,000, and ``default`` where no parent has two labelled groups.
    """
    parents = groups.where("n > 0").groupBy(parent).agg(
        F.sum("good").alias("good"), F.sum("n").alias("n"), F.count("*").alias("k"),
        F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("good") * F.col("good") / F.col("n")).alias("explained"))
    share = F.col("good") / F.col("n")
    chance, free = share * (1 - share), F.when(F.col("k") > 1, F.col("n") - F.col("squares") / F.col("n")).otherwise(0.0)
    excess = F.when(F.col("k") > 1, F.col("explained") - F.col("good") * share - (F.col("k") - 1) * chance).otherwise(0.0)
    sums = parents.agg(F.sum(free).alias("free"), F.sum(free * chance).alias("chance"), F.sum(excess).alias("excess"))
    estimate = F.when(F.col("excess") > 0, F.greatest(F.lit(1.0), F.least(F.lit(1000.0), F.try_divide("chance", "excess") - 1))).otherwise(1000.0)
    return sums.select(F.when(F.col("free") > 0, estimate).otherwise(F.lit(default)).alias("strength"))


def host_reputation(outcomes: DataFrame, strength: float = 4.0, z: float = 1.645) -> DataFrame:
    """Posterior share of good pages per host: ``mean``, ``lower`` and ``upper`` bound.

    ``outcomes`` has ``host`` and ``good`` (1, 0, or null for unlabelled
    pages). A host's prior comes from the other hosts of its domain, theirs from
    the other domains of its suffix, and so on; its own pages count once. How much
    a prior weighs is estimated per level (``strength`` pages where the labels do
    not tell), but never more than the pages behind it. With no labelled page at
    all the share is one half.
    """
    domain, suffix = _domains(F.col("host"))
    hosts = (
        outcomes.groupBy("host").agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("n"))
        .select("host", F.struct(suffix.alias("suffix"), domain.alias("domain")).alias("domain"), suffix.alias("suffix"), F.lit(1).alias("all"), "good", "n")
    )
    levels = ["all", "suffix", "domain", "host"]
    joined = hosts
    mean, behind = F.lit(0.5), F.lit(strength)
    for parent, child in zip(levels, levels[1:]):
        groups = hosts.groupBy(parent, child).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        totals = groups.groupBy(parent).agg(F.sum("good").alias(f"{parent}_good"), F.sum("n").alias(f"{parent}_n"))
        # The strength is one row.
        weight = prior_strength(groups, parent, strength).withColumnRenamed("strength", f"{child}_strength")
        joined = joined.join(totals, parent).crossJoin(F.broadcast(weight))
    for parent, child in zip(levels, levels[1:]):
        weight = F.lit(strength) if parent == "all" else F.least(F.col(f"{parent}_strength"), behind)
        others = F.col(f"{parent}_n") - F.col("n")
        mean = (F.col(f"{parent}_good") - F.col("good") + weight * mean) / (others + weight)
        behind = others + weight
        # Kept as columns, so that each level is computed once.
        joined = joined.withColumns({f"{parent}_mean": mean, f"{parent}_behind": behind})
        mean, behind = F.col(f"{parent}_mean"), F.col(f"{parent}_behind")
    weight = F.least(F.col("host_strength"), behind)
    posterior = joined.withColumn("weight", weight + F.col("n")).withColumn("mean", (F.col("good") + weight * mean) / F.col("weight"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return posterior.select(
        "host", "mean", F.greatest(F.lit(0.0), F.col("mean") - z * deviation).alias("lower"),
        F.least(F.lit(1.0), F.col("mean") + z * deviation).alias("upper"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: list[UrlRule] | None = None,
               least_share: float = 0.5) -> DataFrame:
    """Allow or block every page by its URL, one row per input row.

    The longest fitting rule decides; without one the page is blocked when the
    upper posterior bound of its host is below ``least_share``. A null URL or
    one without ``://`` has an empty host and path and is judged like any
    other host. Repeated rows are judged alike; other columns are ignored.
    """
    rule_list = RULES if rules is None else rules
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rule_list))
    allowed = [rule.site for rule in rule_list if rule.verdict == "allow"]
    by_rule = F.when(F.col("rule").isin(allowed), "allow").when(F.col("rule").isNotNull(), "block")
    judged = ruled.withColumn("by_rule", by_rule)
    reputation = host_reputation(judged.select("host", F.when(F.col("by_rule") == "allow", 1).when(F.col("by_rule") == "block", 0).alias("good")))
    by_host = F.when(F.col("upper") < least_share, "block").otherwise("allow")
    return judged.join(reputation, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("by_rule", by_host).alias("verdict"),
        F.col("mean").alias("host_mean"), F.col("lower").alias("host_lower"), F.col("upper").alias("host_upper"))
