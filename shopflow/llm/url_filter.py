"""Filter URLs by many pattern rules, running only the patterns that could match.

Each rule is a regular expression with the literal tokens that every match contains, and is filed
under the rarest of them. A URL looks up its own tokens and tries only the rules found there.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN_BREAKS = "[./-]+"

#: Words in a host name that mark advert, gambling, adult or spam sites.
BLOCKED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "tracker")


def url_host(url: Column) -> Column:
    """Lower-cased host after the first `://`; empty for null or without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_rules(spark: SparkSession, addresses: Iterable[tuple[str, str]],
              host_words: Iterable[str] = BLOCKED_HOST_WORDS) -> DataFrame:
    """Rules as rows: rule, verdict, pattern, tokens, rank.

    `addresses` are (verdict, "host/path") pairs: such a rule fits its host, all subdomains, and
    paths that start with its own. `host_words` block hosts that hold one of the words; they rank
    below every address and carry no rule text.
    """
    given = spark.createDataFrame(list(addresses), "verdict string, rule string")
    host = F.substring_index("rule", "/", 1)
    path = F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)")
    quoted = F.regexp_replace("rule", r"([^A-Za-z0-9/])", r"\\$1")
    # The last piece of a path may be cut short by the rule, so it is no whole token.
    whole = F.split(F.concat(host, F.regexp_replace(path, r"[^./-]*$", "")), TOKEN_BREAKS)
    exact = given.select(
        "rule", "verdict", F.concat(F.lit(r"^(?:[^/]*\.)?"), quoted).alias("pattern"),
        F.array_remove(whole, "").alias("tokens"), F.length("rule").alias("rank"))
    words = spark.createDataFrame([(w,) for w in host_words], "word string").select(
        F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"),
        F.concat(F.lit(r"^(?:[^/]*[.-])?"), "word", F.lit(r"(?:[.-]|/|$)")).alias("pattern"),
        F.array("word").alias("tokens"), F.lit(0).alias("rank"))
    return exact.unionByName(words)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow",
               url: str = "url") -> DataFrame:
    """`pages` plus host, path, rule and verdict; the rule of the highest rank wins.

    Distinct addresses are judged once, so repeated URLs cost nothing and every page keeps its row.
    A URL that is null or has no `://` has an empty host and path, and gets the verdict `otherwise`.
    """
    named = pages.select(*(pages[c].alias(f"_in{i}") for i, c in enumerate(pages.columns)),
                         url_host(pages[url]).alias("host"), url_path(pages[url]).alias("path"))
    addresses = named.select("host", "path").distinct()
    tokens = addresses.withColumn("token", F.explode(F.array_distinct(
        F.split(F.concat("host", "path"), TOKEN_BREAKS)))).where("token <> ''")
    literals = rules.withColumn("token", F.explode("tokens"))
    seen = tokens.join(literals.select("token").distinct(), "token", "left_semi").groupBy(
        "token").agg(F.count("*").alias("n"))
    index = (
        literals.join(seen, "token", "left")
        .groupBy("pattern", "rule", "verdict", "rank")
        .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token"))
    )
    tried = tokens.join(index, "token").where(
        F.rlike(F.concat("host", "path"), F.col("pattern")))
    best = tried.groupBy("host", "path").agg(
        F.max(F.struct("rank", "rule", "verdict")).alias("best"))
    out = named.join(best, ["host", "path"], "left")
    return out.select(*(F.col(f"_in{i}").alias(c) for i, c in enumerate(pages.columns)
                        if c not in ("host", "path", "rule", "verdict")),
                      "host", "path", F.col("best.rule").alias("rule"),
                      F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
