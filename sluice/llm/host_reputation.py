"""URL filters by host reputation, after fixed rules.

Labelled pages say which hosts serve bad pages, but most hosts have few of them.
So each host's share of bad pages is shrunk towards that of its registered
domain, the domain's towards that of its suffix, and the suffix's towards that
of all pages, each by a beta-binomial prior whose strength is estimated from how
much the shares on that level differ. A host is blocked if even the lower bound
of its share's posterior is too high. A host without labelled pages is judged by
its registered domain, or else by its suffix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import staged

# A host is blocked when its share of bad pages is above this with a certainty
# of about 95 per cent (one-sided).
MAX_BAD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645

# Second-level names under which domains are registered, as in "co.uk".
SHARED_SECOND_LEVELS = ["ac", "co", "com", "edu", "gov", "net", "or", "org"]


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z
    in lower case; empty for null and for urls without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host's end to the next ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The last label, or the last two under a country's shared second level."""
    shared = "|".join(SHARED_SECOND_LEVELS)
    return F.regexp_extract(host, rf"(?:^|\.)((?:(?:{shared})\.(?=[a-z]{{2}}$))?[^.]*)$", 1)


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and the label before it."""
    shared = "|".join(SHARED_SECOND_LEVELS)
    return F.regexp_extract(host, rf"((?:[^.]*\.)?(?:(?:{shared})\.(?=[a-z]{{2}}$))?[^.]*)$", 1)


def first_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest ``(verdict, host/path)`` rule that fits, as a struct, or null.

    A rule fits its host and all subdomains where the path starts with its path.
    """
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _strength(level: DataFrame, prior: Column) -> float:
    """How many pages a prior is worth for the keys of ``level (pages, bad)``.

    It follows from the moments of their shares: the more these scatter around
    the prior beyond what chance gives, the less it is worth, but one page at least.
    """
    scatter = (F.col("bad") / F.col("pages") - prior) ** 2 / (prior * (1 - prior))
    total, keys, pages = level.where("pages > 1").agg(
        F.sum(scatter * F.col("pages")), F.count(F.lit(1)), F.sum("pages")).first()
    if not keys:
        return 10.0
    # Chance adds about 1 for each key, correlation within keys the rest.
    correlation = (total - keys) / max(1, pages - keys)
    return 1 / min(max(correlation, 1e-3), 0.5) - 1


def reputations(outcomes: DataFrame) -> DataFrame:
    """``(level, name, pages, bad, mean, lower)`` for each host, registered domain
    and suffix (the ``level``) of ``outcomes (host, bad)``.

    ``bad`` is true or false for each labelled page, or for as many as a column
    ``pages`` says; null hosts and outcomes are left out. ``lower`` is the lower
    bound of the posterior share of bad pages: of the host itself, or of a further
    host of the domain or suffix, which may differ from those seen.
    No page counts twice: a host's prior comes from the other hosts of its domain,
    and a domain's from the other domains of its suffix.
    """
    counted = F.col("pages") if "pages" in outcomes.columns else F.lit(1)
    hosts = (outcomes.dropna().groupBy("host")
             .agg(F.sum(counted).alias("pages"), F.sum(F.when(F.col("bad"), counted).otherwise(0)).alias("bad"))
             .withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("host"))))

    def totals(key: str) -> DataFrame:
        return hosts.groupBy(key).agg(F.sum("pages").alias(f"{key}_pages"), F.sum("bad").alias(f"{key}_bad"))

    def mean(prior: Column, strength: float, bad: Column, pages: Column) -> Column:
        return F.greatest(F.lit(1e-3), F.least(F.lit(0.999), (prior * strength + bad) / (strength + pages)))

    c = F.col
    known = staged(hosts.join(totals("domain"), "domain").join(totals("suffix"), "suffix"), "hosts")
    bad, pages = known.agg(F.sum("bad"), F.sum("pages")).first()
    overall = F.lit(min(max((bad or 0) / max(1, pages or 0), 1e-3), 0.999))
    suffixes = totals("suffix").select(c("suffix").alias("name"), c("suffix_pages").alias("pages"),
                                       c("suffix_bad").alias("bad"), overall.alias("prior"))
    suffix_strength = _strength(suffixes, overall)
    by_suffix = mean(overall, suffix_strength, c("suffix_bad") - c("domain_bad"),
                     c("suffix_pages") - c("domain_pages"))
    domains = known.withColumn("prior", by_suffix).groupBy(c("domain").alias("name")).agg(
        F.first("domain_pages").alias("pages"), F.first("domain_bad").alias("bad"), F.first("prior").alias("prior"))
    domain_strength = _strength(domains, c("prior"))
    by_domain = mean(by_suffix, domain_strength, c("domain_bad") - c("bad"), c("domain_pages") - c("pages"))
    own = known.select(c("host").alias("name"), "pages", "bad", by_domain.alias("prior"))
    host_strength = _strength(own, c("prior"))

    def posterior(level: str, rows: DataFrame, strength: float, below: list[float]) -> DataFrame:
        # The variance of a share is mean * (1 - mean) but for a part that each
        # level leaves: n / (n + 1) where its prior is worth n pages.
        left = (c("pages") + strength) / (c("pages") + strength + 1)
        for n in below:
            left = left * (n / (n + 1))
        rows = rows.withColumn("mean", mean(c("prior"), strength, c("bad"), c("pages")))
        spread = F.sqrt(c("mean") * (1 - c("mean")) * (1 - left))
        return rows.select(F.lit(level).alias("level"), "name", "pages", "bad", "mean", F.greatest(
            F.lit(0.0), c("mean") - BOUND_DEVIATIONS * spread).alias("lower"))

    return (posterior("host", own, host_strength, [])
            .unionByName(posterior("domain", domains, domain_strength, [host_strength]))
            .unionByName(posterior("suffix", suffixes, suffix_strength, [domain_strength, host_strength])))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]],
               url_col: str = "url", max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``; columns of these names are replaced.

    The longest fitting rule decides; elsewhere the host's reputation does, or that
    of the nearest level above it with labelled pages. Hosts without any are allowed.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    judged = pages.drop("host", "path", "rule", "verdict").withColumn("host", host).withColumn("path", path)
    judged = judged.withColumn("__rule", first_rule(F.col("host"), F.col("path"), rules))
    known = staged(reputations(outcomes), "reputations")
    hosts = judged.select("host").distinct().withColumn("domain", domain_of(F.col("host"))).withColumn(
        "suffix", suffix_of(F.col("host")))
    for level in ("host", "domain", "suffix"):
        hosts = hosts.join(known.where(F.col("level") == level).select(
            F.col("name").alias(level), (F.col("lower") > max_bad_share).alias(f"bad_{level}")), level, "left")
    # Once written, a short list is known to be short, and pages need not be dealt out by host.
    blocked = staged(hosts.where(F.coalesce("bad_host", "bad_domain", "bad_suffix")).select(
        "host", F.lit("block").alias("__by_host")), "blocked-hosts")
    return judged.join(blocked, "host", "left").select(
        *[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")], "host", "path",
        F.col("__rule.rule").alias("rule"),
        F.coalesce("__rule.verdict", "__by_host", F.lit("allow")).alias("verdict"))
