"""URL filter: fixed host and path rules, then association rules mined from labels.

FP-growth finds combinations of URL tokens that go with bad pages. Rules that
pass the support and confidence limits form an inverted index from token to
rule; a URL is blocked if it holds every token of a rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD = "label=bad"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for null or without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column | str) -> Column:
    """Distinct tokens in order: words of the host, path segments without
    digits and names of query fields, each marked with where it stands."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    parts = F.concat(
        F.transform(F.split(url_host(url), "[.-]"), lambda t: F.concat(F.lit("host:"), t)),
        F.transform(F.split(url_path(url), "/"), lambda t: F.concat(F.lit("path:"), t)),
        F.transform(F.split(query, "&"), lambda t: F.concat(F.lit("query:"), F.substring_index(t, "=", 1))),
    )
    return F.array_sort(F.array_distinct(F.filter(parts, lambda t: ~t.rlike(r":$|^path:.*\d"))))


def mine_url_rules(
    labelled: DataFrame, least_support: float = 0.005, least_pages: int = 20, least_confidence: float = 0.6
) -> DataFrame:
    """Rules ``(rule_id, tokens, confidence, support)`` from ``labelled(url,
    bad)``: URLs that hold all ``tokens`` were bad in a share ``confidence``.

    A rule needs ``least_pages`` bad pages and the share ``least_support`` of
    all labelled ones. Null labels are left out; without labels there are no
    rules.
    """
    baskets = labelled.dropna(subset=["bad"]).select(
        F.concat(url_tokens("url"), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array())).alias("items")
    )
    n = baskets.count()
    support = min(1.0, max(least_support, least_pages / max(n, 1)))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=least_confidence).fit(baskets)
    rules = model.associationRules.filter(F.col("consequent") == F.array(F.lit(BAD)))
    tokens = F.array_sort("antecedent")
    return rules.select(F.xxhash64(tokens).alias("rule_id"), tokens.alias("tokens"), "confidence", "support")


def _fixed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule ``(verdict, host, path)`` that fits, as a struct."""
    found = F.lit(None)
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, rule).otherwise(found)
    return found


def judge_urls(pages: DataFrame, fixed: Sequence[tuple[str, str, str]], mined: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, the fixed ``rule`` that fits (the
    longest, else null), the ``mined_rule`` of highest confidence (its tokens)
    and the ``verdict``: the fixed rule's, else ``block`` if a mined rule fits,
    else ``allow``. A null URL has no tokens and is allowed.

    Each different set of tokens is looked up once, so a host with a third of
    all pages costs no more than another.
    """
    index = mined.select(
        "rule_id", "confidence", "support", F.size("tokens").alias("n"), F.explode("tokens").alias("token"),
        F.array_join("tokens", " ").alias("mined_rule"),
    )
    sets = pages.select(url_tokens("url").alias("url_tokens")).distinct()
    hits = (
        sets.select("url_tokens", F.explode("url_tokens").alias("token"))
        .join(index, "token")
        .groupBy("url_tokens", "rule_id", "n", "confidence", "support", "mined_rule")
        .agg(F.count("*").alias("found"))
        .filter("found = n")
        .groupBy("url_tokens")
        .agg(F.max(F.struct("confidence", "support", "mined_rule")).alias("best"))
        .select("url_tokens", F.col("best.mined_rule").alias("mined_rule"))
    )
    added = ["host", "path", "rule", "mined_rule", "verdict", "url_tokens", "fixed"]
    judged = (
        pages.drop(*added)
        .withColumns({"host": url_host("url"), "path": url_path("url"), "url_tokens": url_tokens("url")})
        .withColumn("fixed", _fixed_rule(F.col("host"), F.col("path"), fixed))
        .join(hits, "url_tokens", "left")
    )
    method = F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow")
    return judged.withColumns(
        {"rule": F.col("fixed.rule"), "verdict": F.coalesce("fixed.verdict", method)}
    ).drop("url_tokens", "fixed")
