"""URL filters: site and pattern rules, found by their rarest word.

Every rule names words that any URL it fits must hold. How often each word occurs in the URLs decides under which
one a rule is filed. A URL fetches the rules filed under its own words, and only those run their regular expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources.tables import read_table


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path (``sites`` only) or in the lower-cased URL; ``words`` occur in each match."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    site: bool = False


def site_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for a host, all its subdomains, and paths that start with ``path``."""
    words = tuple(re.findall(r"[a-z0-9]+", host))  # the path's last word may run on in a URL
    return UrlRule(host + path, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", words, site=True)


SITE_RULES = [
    site_rule("com", "/", "allow"),
    site_rule("example.com", "/en/", "block"),
    site_rule("www.example.com", "/en/", "allow"),
    site_rule("net", "/es/", "block"),
    site_rule("net", "/fr/", "block"),
]
#: Pages that hold no prose worth keeping.
PATTERN_RULES = [
    UrlRule("login page", "block", r"/(?:wp-)?login(?:\.php)?(?:[/?#]|$)", ("login",)),
    UrlRule("shopping cart", "block", r"/cart(?:[/?#]|$)", ("cart",)),
    UrlRule("site search", "block", r"/search/?\?(?:q|s|query)=", ("search",)),
    UrlRule("advertising host", "block", r"://(?:[^/]*\.)?ads\.[^/]+", ("ads",)),
    UrlRule("online casino", "block", r"[./-]online-casino[./-]", ("online", "casino")),
    UrlRule("torrent", "block", r"\.torrent(?:[?#]|$)", ("torrent",)),
]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, lower-cased; else empty."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: list[UrlRule]) -> DataFrame:
    """A short list of rules as a table; it becomes part of the query's plan, so keep long lists in a stored table."""
    rows = [
        F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("rule_verdict"), F.lit(r.pattern).alias("pattern"), F.array(*map(F.lit, r.words)).alias("words"), F.lit(r.site).alias("site"))
        for r in rules
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Host, path, rule and verdict of every page.

    ``rules`` may be any number of rows ``name``, ``rule_verdict``, ``pattern``, ``words`` and ``site``, which mean what they
    do in :class:`UrlRule`; names are unique, and a rule without words never fits. By default the rules of this module apply.
    The longest site rule that fits decides. Without one, a page is blocked if any pattern rule fits, else allowed.
    Each distinct URL is judged once, so repeated URLs cost little. A null URL, or one without ``://``, has an
    empty host and path and fits no site rule.
    """
    if rules is None:
        rules = rule_table(pages.sparkSession, [*SITE_RULES, *PATTERN_RULES])
    urls = pages.where(F.col("url").isNotNull()).select("url").distinct()
    words = urls.select("url", F.explode(F.array_distinct(F.split(F.lower("url"), "[^a-z0-9]+"))).alias("word"))
    wanted = rules.select("name", F.explode("words").alias("word"))
    counts = words.join(wanted.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("n"))
    rarest = (
        wanted.join(counts, "word", "left")
        .groupBy("name").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "word")).alias("_least"))
        .select("name", F.col("_least.word").alias("word"))
    )
    filed = rules.drop("words").join(rarest, "name")
    site = F.concat(host_of(F.col("url")), path_of(F.col("url")))
    fits = F.when(F.col("site"), F.regexp_like(site, F.col("pattern"))).otherwise(F.regexp_like(F.lower("url"), F.col("pattern")))
    length = F.when(F.col("site"), F.length("name"))
    judged = (
        words.join(filed, "word").where(fits).groupBy("url")
        .agg(
            F.max(F.struct(length.alias("size"), F.when(F.col("site"), F.col("name")).alias("rule"), "rule_verdict")).alias("_best"),
            F.bool_or(~F.col("site") & (F.col("rule_verdict") == "block")).alias("_blocked"),
        )
    )
    verdict = F.when(F.col("_best.rule").isNotNull(), F.col("_best.rule_verdict")).when(F.col("_blocked"), "block").otherwise("allow")
    return pages.select("page_id", "url").join(judged, "url", "left").select(
        "page_id",
        F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"),
        F.coalesce(path_of(F.col("url")), F.lit("")).alias("path"),
        F.col("_best.rule").alias("rule"),
        verdict.alias("verdict"),
    )


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages"))
