"""Keyword classifier: flag a text when one of its words is a list entry.

Matching is by whole word after lowercasing. People maintain keyword lists, so
a list fits the driver; its entries are inlined as a hash set (``IN`` becomes
``InSet``) and every row is tested without a shuffle. Batch jobs match longer
lists with an exploded-token join instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.text import word_tokens

# Largest list that batch jobs inline into the plan; bigger ones are joined.
MAX_INLINE_ENTRIES = 20_000


def list_entries(lexicon: DataFrame, list_name: str) -> list[str]:
    """All entries of one list, in order."""
    one = lexicon.filter(F.col("list_name") == list_name).select("word").distinct()
    return sorted(r.word for r in one.collect())


def flag_column(tokens: Column, entries: list[str]) -> Column:
    """1 when some token is an entry, else 0; an empty list flags nothing."""
    if not entries:
        return F.lit(0)
    return F.coalesce(F.exists(tokens, lambda t: t.isin(entries)), F.lit(False)).cast("int")


def keyword_predict(df: DataFrame, lexicon: DataFrame, list_name: str = "core",
                    text_col: str = "text", key: str = "comment_id",
                    out: str = "prediction") -> DataFrame:
    """Append ``prediction`` to ``df`` using the words of ``text_col``.

    The text is lowercased first, so callers may pass cleaned or raw text.
    ``key`` must identify rows; it is only used for lists too large to inline.
    """
    tokens = word_tokens(F.lower(F.col(text_col)))
    words = lexicon.filter(F.col("list_name") == list_name).select("word")
    if words.distinct().count() > MAX_INLINE_ENTRIES:
        return flag_by_join(df, words, tokens, key, out)
    return df.withColumn(out, flag_column(tokens, list_entries(lexicon, list_name)))


def flag_by_join(df: DataFrame, words: DataFrame, tokens: Column, key: str,
                 out: str = "prediction") -> DataFrame:
    """Large-list path: explode each row's distinct tokens and semi-join the list.

    Only matching keys are shuffled (de-duplicated map-side); they are joined
    back to ``df`` on ``key``.
    """
    hits = (
        df.select(key, F.explode(tokens).alias("word"))
        .join(words.distinct(), "word", "left_semi")
        .select(key)
        .distinct()
        .withColumn(out, F.lit(1))
    )
    return df.join(hits, key, "left").fillna({out: 0})
