"""Column expressions for comment text: cleaning, word tokens and n-gram terms.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen on the executors. Java regular expressions treat ``\\w`` and ``\\s``
as ASCII only, so the Unicode classes are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace: U+0009-U+000D, U+001C-U+001F, U+0020, U+0085 and the Unicode
# separator categories (Zs, Zl, Zp). U+200B (a format character) is not in it.
SPACE_CLASS = r"[\t-\r\x1c-\x20\x85\p{Z}]"

# Word characters: letters, numbers and underscore. Combining marks, emoji,
# apostrophes and hyphens separate words.
WORD_CLASS = r"[\p{L}\p{N}_]"

# A web address: a scheme or "www." followed by non-space characters. It is
# applied after whitespace has been collapsed to single spaces.
URL_PATTERN = r"(?:https?://|www\.)[^ ]+"


def clean_text(col: Column | str) -> Column:
    """Null to '', full Unicode lowercase, whitespace runs to one space,
    web addresses deleted, spaces trimmed at both ends.

    The address is removed after collapsing whitespace, so a mid-text address
    leaves two spaces; the function is therefore not idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.lower(F.coalesce(c, F.lit("")))
    text = F.regexp_replace(text, SPACE_CLASS + "+", " ")
    text = F.regexp_replace(text, URL_PATTERN, "")
    return F.trim(text)


def strip_space(col: Column | str) -> Column:
    """Remove whitespace (as in :data:`SPACE_CLASS`) at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{SPACE_CLASS}+|{SPACE_CLASS}+$", "")


def words(col: Column | str) -> Column:
    """All words of an (already lowercased) text, in order, with repeats."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(WORD_CLASS + "+"), 0)


def word_tokens(col: Column | str) -> Column:
    """Distinct lowercase words of a text, ascending by code point; never null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_sort(F.array_distinct(words(F.lower(F.coalesce(c, F.lit(""))))))


def term_tokens(col: Column | str) -> Column:
    """Lowercased tokens of two or more word characters, left to right."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(WORD_CLASS + "{2,}"), 0)


def unigrams_and_bigrams(tokens: Column) -> Column:
    """Unigrams followed by bigrams of adjacent tokens joined by one space."""
    n = F.size(tokens)
    bigrams = F.when(
        n >= 2,
        F.zip_with(
            F.slice(tokens, 1, n - 1),
            F.slice(tokens, 2, n - 1),
            lambda a, b: F.concat(a, F.lit(" "), b),
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(tokens, bigrams)


def text_length(col: Column | str) -> Column:
    """Number of Unicode code points."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(c)
