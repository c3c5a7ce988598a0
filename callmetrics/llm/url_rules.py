"""Judge URLs by a list of host and path rules.

The lookup follows the way browsers check addresses against large lists. Each
URL is expanded into expressions, one per host suffix and path prefix; each
expression is hashed; a short piece of the hash finds candidate rules by an
equi-join, and the full digest confirms them. Only hashes are shuffled, and
the list may be as large as a table.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.llm.storage import read_table

#: Host, path and verdict. A rule covers its host with all subdomains, and the paths that start with its path.
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Hexadecimal digits of a digest that the join compares first: 32 bits.
SHORT_DIGITS = 8


def split_url(url):
    """Host and path columns of ``url``: the host runs from the first ``://``
    to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; the path from
    there to ``?``, ``#`` or the end. Both are empty without ``://``."""
    rest = F.when(url.contains("://"), F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    raw_host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(raw_host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(raw_host, string.ascii_uppercase, string.ascii_lowercase), path


def judge(urls: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``, one row per
    row of the input; input columns of those names are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest fitting rule
    wins; among equally long ones the longer host, then ``block``. A URL that
    no rule fits, and a null or malformed one, gets a null rule and
    ``default``. Rules with a null field are ignored, repeated rules count
    once, and an empty list leaves every URL at ``default``.
    """
    host, path = split_url(F.col(url_column))
    parts = urls.withColumns({"__host": host, "__path": path}).drop("host", "path", "rule", "verdict")

    digest = F.sha2(F.col("expression"), 256)
    listed = (
        rules.select(F.lower("host").alias("host"), "path", "verdict")
        .dropna()
        .distinct()
        .withColumn("expression", F.concat_ws(" ", "host", "path"))
        .select(
            F.substring(digest, 1, SHORT_DIGITS).alias("short"),
            digest.alias("digest"),
            F.struct(
                (F.length("host") + F.length("path")).alias("length"),
                F.length("host").alias("host_length"),
                (F.col("verdict") == "block").alias("blocks"),
                F.concat("host", "path").alias("rule"),
                "verdict",
            ).alias("found"),
        )
    )
    # Path prefixes are needed only at the lengths that rules have.
    lengths = rules.agg(F.sort_array(F.collect_set(F.length("path"))).alias("lengths"))

    labels = F.split("__host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = F.transform(
        F.filter("lengths", lambda n: n <= F.length("__path")), lambda n: F.substring(F.col("__path"), F.lit(1), n)
    )
    expressions = (
        parts.select("__host", "__path")
        .where(F.col("__host") != "")
        .distinct()
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("lengths", lengths.scalar())
        .withColumn("prefix", F.explode(prefixes))
        .withColumn("expression", F.concat_ws(" ", "suffix", "prefix"))
        .select("__host", "__path", F.substring(digest, 1, SHORT_DIGITS).alias("short"), digest.alias("full"))
    )
    best = (
        expressions.join(listed, "short")
        .where(F.col("full") == F.col("digest"))
        .groupBy("__host", "__path")
        .agg(F.max("found").alias("__found"))
    )
    # URLs without a host fit no rule; in the join they would all meet under one key.
    without_host = parts.where(F.coalesce("__host", F.lit("")) == "").join(best.where("false"), ["__host", "__path"], "left")
    return (
        parts.where(F.col("__host") != "").join(best, ["__host", "__path"], "left").unionByName(without_host)
        .withColumns({
            "host": F.col("__host"),
            "path": F.col("__path"),
            "rule": F.col("__found.rule"),
            "verdict": F.coalesce("__found.verdict", F.lit(default)),
        })
        .drop("__host", "__path", "__found")
    )


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's host and path, the site rule that fits it and the verdict."""
    rows = [F.struct(*(F.lit(x).alias(c) for x, c in zip(rule, ("host", "path", "verdict"), strict=True))) for rule in SITE_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
