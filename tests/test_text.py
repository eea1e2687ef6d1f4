"""Text rules: cleaning, word tokens and n-gram terms.

Cleaning is checked on hand-made strings with their expected results, tokens
and terms against Python's Unicode-aware word pattern.
"""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tocsin.functions.text import clean_text, term_tokens, unigrams_and_bigrams, word_tokens
from tocsin.sources.tables import read_comments


def py_tokens(text):
    return sorted(set(re.findall(r"\w+", (text or "").lower())))


def py_terms(text):
    toks = re.findall(r"\w{2,}", (text or "").lower())
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


# Raw text and what cleaning makes of it.
CLEANED = {
    None: "",
    "": "",
    "   ": "",
    "Hello   World": "hello world",
    "Tabs\tand\nnew\r\nlines\x0bvertical": "tabs and new lines vertical",
    "no\u00a0break\u3000ideo\u0085nel": "no break ideo nel",
    "zero\u200bwidth stays": "zero\u200bwidth stays",
    "see https://example.org/x?y=1 now": "see  now",
    "www.example.com at start": "at start",
    "awww.so cute": "a cute",
    "mid http://a.b/c  end": "mid  end",
    "HTTP://UPPER.example stays? no": "stays? no",
    "\u00c9COLE Stra\u00dfe": "\u00e9cole stra\u00dfe",
    "idiot's idiots idiot_x idiot": "idiot's idiots idiot_x idiot",
    'He said ""hi"" \\': 'he said ""hi"" \\',
    "emoji \U0001f600 here \ufb01 ligature": "emoji \U0001f600 here \ufb01 ligature",
    "a b cc d ee": "a b cc d ee",
}
CASES = list(CLEANED)


def _eval(spark, expr_fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r.o for r in df.select("i", expr_fn(F.col("t")).alias("o")).orderBy("i").collect()]


def test_clean_text(spark):
    assert dict(zip(CASES, _eval(spark, clean_text, CASES))) == CLEANED


def test_word_tokens_match_python_rule(spark):
    assert _eval(spark, word_tokens, CASES) == [py_tokens(v) for v in CASES]


def test_word_tokens_whole_words(spark):
    toks = _eval(spark, word_tokens, ["idiot's idiots idiot_x"])[0]
    assert "idiot" in toks and "idiots" in toks and "idiot_x" in toks and "s" in toks


def test_terms_match_python_rule(spark):
    got = _eval(spark, lambda c: unigrams_and_bigrams(term_tokens(c)), CASES)
    assert got == [py_terms(v) for v in CASES]


def test_terms_short_inputs(spark):
    got = _eval(spark, lambda c: unigrams_and_bigrams(term_tokens(c)), ["", "a", "ab", "ab c de"])
    assert got == [[], [], ["ab"], ["ab", "de", "ab de"]]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_rules_over_every_comment(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = (
        read_comments(spark, folder)
        .select(
            "comment_text",
            clean_text("comment_text").alias("clean"),
            word_tokens(clean_text("comment_text")).alias("tokens"),
        )
        .collect()
    )
    assert len(rows) > 100
    bad_tokens = [r.comment_text for r in rows if r.tokens != py_tokens(r.clean)]
    assert not bad_tokens, bad_tokens[:3]
    assert not [r.clean for r in rows if r.clean != r.clean.strip(" ") or "\n" in r.clean]
