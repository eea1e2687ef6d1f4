"""Keyword lists: raw lines to sets of lowercase entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.text import strip_space
from tocsin.session import path_exists

# The built-in list used for a requested list that has no lines at all.
FALLBACK_WORDS = ["stupid", "idiot", "hate", "kill", "dumb", "ugly", "trash"]

DEFAULT_LISTS = ("core", "extended")


def load_lexicon(lines: DataFrame, lists: Sequence[str] | None = DEFAULT_LISTS) -> DataFrame:
    """``(list_name, word)``: one row per list and distinct entry.

    Each line is stripped of whitespace at both ends, then lowercased; lines
    then empty or starting with ``#`` are dropped. Entries with inner spaces or
    punctuation are kept although they can never match a single word. A
    requested list without any line gets :data:`FALLBACK_WORDS`; a list whose
    lines are all dropped yields no rows. ``lists=None`` takes every list
    present in ``lines``.
    """
    spark = lines.sparkSession
    if lists is not None:
        lines = lines.filter(F.col("list_name").isin(list(lists)))
    entries = (
        lines.select("list_name", F.lower(strip_space("line")).alias("word"))
        .filter((F.col("word") != "") & ~F.col("word").startswith("#"))
        .distinct()
    )
    if lists is None:
        return entries
    requested = spark.createDataFrame([(name,) for name in lists], "list_name string")
    present = lines.select("list_name").distinct()
    missing = requested.join(present, "list_name", "left_anti")
    fallback = missing.select(
        "list_name", F.explode(F.array(*[F.lit(w) for w in FALLBACK_WORDS])).alias("word")
    )
    return entries.unionByName(fallback)


def fallback_lexicon(spark, list_name: str = "fallback") -> DataFrame:
    """The built-in list as ``(list_name, word)`` rows."""
    return spark.createDataFrame([(list_name, w) for w in FALLBACK_WORDS], "list_name string, word string")


def read_lexicon_file(spark, path: str, list_name: str) -> DataFrame:
    """Raw lines of a keyword-list text file as ``(list_name, line_no, line)``.

    A missing file gives no lines, so :func:`load_lexicon` falls back to the
    built-in list for it; an existing but empty file also gives no lines but
    is not replaced (its list has no entries and flags nothing). Lines are
    numbered from 1 in file order.
    """
    schema = "list_name string, line_no int, line string"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    # Keyword lists are small files: each is read whole so lines keep their order.
    numbered = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line")
    )
    return numbered.select(
        F.lit(list_name).alias("list_name"), (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def load_lexicon_files(spark, paths: dict[str, str]) -> DataFrame:
    """``(list_name, word)`` for keyword-list files given as ``{list_name: path}``.

    Lists whose file is missing get the built-in fallback; an empty file
    yields an empty list.
    """
    present = [read_lexicon_file(spark, p, name) for name, p in paths.items()]
    lines = present[0]
    for more in present[1:]:
        lines = lines.unionByName(more)
    found = {r.list_name for r in lines.select("list_name").distinct().collect()}
    existing = [name for name, p in paths.items() if path_exists(spark, p)]
    entries = load_lexicon(lines, list(paths))
    # A list whose file exists but holds no line at all keeps zero entries.
    empty_files = [n for n in existing if n not in found]
    if empty_files:
        entries = entries.filter(~F.col("list_name").isin(empty_files))
    return entries
