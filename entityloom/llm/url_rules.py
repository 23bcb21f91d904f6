"""Allow and block rules for URLs, matched through hashed host and path expressions.

Every URL is expanded into the host suffixes and path prefixes that some rule could name. Expressions meet rules by an
equi-join on the first hex digits of their digests, the full digests confirm each meeting, and the longest rule wins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 8


def url_host(url: str | Column) -> Column:
    """What stands behind the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(_behind_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a URL without ``://``."""
    return F.regexp_extract(_behind_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _behind_scheme(url: str | Column) -> Column:
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    return F.when(F.contains(url, F.lit("://")), url.substr(F.length(F.substring_index(url, "://", 1)) + 4, F.length(url))).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per distinct URL of ``pages``: ``url, host, path, rule, verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and every subdomain when the URL's path starts
    with the rule's. The longest fitting rule decides (of equally long ones the longer host, then 'block'); without one
    ``rule`` is null and the verdict is ``default``. Rules without a host fit nothing. The expansion follows the rules:
    one row on the driver holds the distinct lengths of their paths, which a URL's length bounds.
    """
    rules = rules.filter("host != ''").select(
        "host", F.coalesce("path", F.lit("")).alias("path"), "verdict"
    )
    shape = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")
    ).first()
    urls = pages.select(F.col(url_col).alias("url")).distinct().select("url", url_host("url").alias("host"), url_path("url").alias("path"))
    suffixes = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in range(1, (shape["labels"] or 0) + 1)]))
    prefixes = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(shape["lengths"])])
    expressions = (
        urls.filter("host != ''")
        .select("url", F.explode(suffixes.cast("array<string>")).alias("suffix"), F.array_compact(prefixes.cast("array<string>")).alias("prefixes"))
        .select("url", F.explode(F.transform("prefixes", lambda p: F.concat("suffix", p))).alias("expression"))
    )
    asked = expressions.select("url", F.sha2("expression", 256).alias("digest")).withColumn("short", F.substring("digest", 1, SHORT))
    known = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict", F.sha2(F.concat("host", "path"), 256).alias("full")
    ).withColumn("short", F.substring("full", 1, SHORT))
    best = (
        asked.join(known, "short")
        .filter("digest = full")
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule"), "host_length", "verdict", "rule")).alias("best"))
        .select(F.col("url").alias("judged"), "best.rule", "best.verdict")
    )
    return urls.join(best, F.col("url") == F.col("judged"), "left").select(
        "url", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def filter_pages(pages: DataFrame, rules: DataFrame, key: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """``key, host, path, rule, verdict`` for every row of ``pages``; a null URL has an empty host and path."""
    judged = judge_urls(pages, rules, url_col, default).withColumnRenamed("url", "_url")
    rows = pages.select(F.col(key), F.col(url_col).alias("_own"))
    return rows.join(judged, F.col("_own").eqNullSafe(F.col("_url"))).select(key, "host", "path", "rule", "verdict")
