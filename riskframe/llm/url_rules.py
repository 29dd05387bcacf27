"""Judge URLs by pattern rules, running few regular expressions for each.

Every rule names the literal tokens that a matching URL must contain, and is filed
under the one that is rarest among the URLs. The tokens of a URL fetch the rules filed
under them, and only those are tried.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.text import ascii_lower, saved

NOT_TOKEN = "[^A-Za-z0-9]+"
RULE = "rule string, verdict string, pattern string, literals array<string>, rank int"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.split(text, NOT_TOKEN))


def _rules(spark: SparkSession, rows: Iterable[tuple[str, ...]], *names: str) -> DataFrame:
    """A small table from values in the code, built inside Spark."""
    values = [F.struct(*(F.lit(value).alias(name) for name, value in zip(names, row))) for row in rows]
    return spark.range(1).select(F.inline(F.array(*values)))


def prefix_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules ``(verdict, "host/path")`` that fit a host, its subdomains and the paths that start so.

    Of several that fit, the longest wins; of equally long ones, that with the longer host.
    """
    site = F.concat(F.lit("."), F.col("rule"))
    quoted = F.regexp_replace(F.col("rule"), r"([^A-Za-z0-9/])", r"\\$1")
    return _rules(spark, rules, "verdict", "rule").select(
        "rule",
        "verdict",
        F.concat(F.lit(r"^[^/]*\."), quoted, F.when(F.contains("rule", F.lit("/")), "").otherwise("(/|$)")).alias("pattern"),
        # A rule's path may end inside a token of the URL, so its last token is no literal.
        _tokens(F.when(F.contains("rule", F.lit("/")), F.regexp_replace(site, "[A-Za-z0-9]+$", "")).otherwise(site)).alias(
            "literals"
        ),
        (1_000_000 + 1000 * F.length("rule") + F.instr("rule", "/")).cast("int").alias("rank"),
    )


def host_pattern_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules ``(verdict, word, pattern)`` that fit hosts with such words between dots or hyphens.

    ``pattern`` is a regular expression for one or more whole words, and ``word`` is one that
    every match has. Prefix rules go before.
    """
    return _rules(spark, rules, "verdict", "word", "words").select(
        F.lit(None).cast("string").alias("rule"),
        "verdict",
        F.concat(F.lit(r"^[^/]*[.-]("), F.col("words"), F.lit(r")([.-]|/|$)")).alias("pattern"),
        F.array("word").alias("literals"),
        F.length("words").alias("rank"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row of ``pages``.

    ``rules`` has the columns of ``RULE``; ``pattern`` is matched against a dot, the host
    and the path. The rule of the highest ``rank`` wins, then the first by name. Without
    a rule the verdict is ``default``. Null urls, and those without ``://``, have an empty
    host and path. Equal sites are judged once. Columns of ``pages`` with the added names
    are replaced.
    """
    judged = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}
    )
    site = F.concat(F.lit("."), "host", "path")
    # Every URL also has the empty token, which fetches rules without a literal.
    asked = judged.select(site.alias("site")).distinct()
    asked = asked.select("site", F.explode(F.array_union(_tokens(F.col("site")), F.array(F.lit("")))).alias("token"))

    literals = rules.select("*", F.explode_outer(F.array_remove("literals", "")).alias("literal"))
    wanted = literals.select(F.col("literal").alias("token")).where("token is not null").distinct()
    seen = asked.join(wanted, "token", "left_semi").groupBy("token").count().withColumnRenamed("token", "literal")
    filed = (
        literals.join(seen, "literal", "left")
        .groupBy("rule", "verdict", "pattern", "rank")
        .agg(F.min_by(F.coalesce("literal", F.lit("")), F.struct(F.coalesce("count", F.lit(0)), "literal")).alias("token"))
    )
    best = saved(
        asked.join(filed, "token")
        .where("site rlike pattern")
        .groupBy("site")
        .agg(F.min(F.struct(-F.col("rank"), "rule", "verdict")).alias("best"))
    )
    return (
        judged.withColumn("_site", site)
        .join(best.withColumnRenamed("site", "_site"), "_site", "left")
        .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))})
        .drop("_site", "best")
    )
