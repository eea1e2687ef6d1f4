"""URL rules, main text, quality model and rules, source mixing and WARC fixity."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from made_documents import documents, empty
from tocsin.llm.boosted_trees import fit_boosted_trees
from tocsin.llm.divergence_rules import divergence_verdicts, js_distance
from tocsin.llm.main_text import extract_main_text, main_text
from tocsin.llm.quality_model import fit_quality_model, quality_score
from tocsin.llm.queries import URL_RULES, held_out
from tocsin.llm.source_mix import capped_shares, mix_sources, repeated
from tocsin.llm.url_filter import judge_urls, mine_url_rules
from tocsin.llm.warc_fixity import locate_damage, warc_records
from tocsin.session import fresh_folder


def test_url_rules(spark):
    pages = spark.createDataFrame(
        [
            (1, "http://WWW.Example.com/en/1?x=1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
            (2, "https://m.example.com/en/1#a", "m.example.com", "/en/1", "example.com/en/", "block"),
            (3, "https://shop.com", "shop.com", "", None, "allow"),
            (4, "https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
            (5, "x://net/fr/", "net", "/fr/", "net/fr/", "block"),
            (6, "no scheme net/fr/", "", "", None, "allow"),
            (7, None, "", "", None, "allow"),
            (8, "http://cheap-pills.org/a/b?ref=1", "cheap-pills.org", "/a/b", None, "block"),
            (9, "http://cheap-flights.org/a/b", "cheap-flights.org", "/a/b", None, "allow"),
        ],
        "page_id int, url string, want_host string, want_path string, want_rule string, want string",
    )
    labelled = [(f"http://{i}.cheap-pills.org/x/{i}", True) for i in range(30)]
    labelled += [(f"http://{i}.cheap-boats.org/x/{i}", False) for i in range(60)] + [(None, None)]
    mined = mine_url_rules(spark.createDataFrame(labelled, "url string, bad boolean"))
    assert all("host:pills" in r.tokens and r.confidence == 1.0 for r in mined.collect()) and mined.count()
    for r in judge_urls(pages, URL_RULES, mined).collect():
        assert (r.host, r.path, r.rule, r.verdict) == (r.want_host, r.want_path, r.want_rule, r.want), r.page_id
    assert mine_url_rules(spark.createDataFrame([], "url string, bad boolean")).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><p>Site name</p></header><nav><ul><li>Home<li>News</ul></nav><script>var a = "</p>";</script>
<div class="cookie-notice"><div>We use cookies</div> OK</div><!-- <p>old</p> -->
<article><h1>Tom &amp; Ann</h1><p>First   <b>bold</b>
line</p><div class="ad">Buy</div><p>x &lt; y<br>z<p>End.</article>
<section id="comments"><p>A reader writes a comment that is long enough to look like the text of an article, really.</p></section>
<form><label>Mail</label></form><footer>&copy; 2024</footer></body></html>"""


def test_main_text(spark):
    assert main_text(PAGE) == "Tom & Ann\nFirst bold line\nx < y z\nEnd."
    assert main_text("plain &eacute; text") == "plain é text"
    assert main_text(None) == main_text("") == main_text("<nav>a</nav>") == ""
    long = "<p>" + "word " * 60_000 + "</p>"
    assert len(main_text(long)) == 5 * 60_000 - 1
    far = "<div>Home</div><aside>x</aside><p>" + "A long line of article text. " * 9 + "</p><p>Short.</p>"
    assert main_text(far).startswith("A long line") and main_text(far).endswith("Short.")
    pages = spark.createDataFrame([(PAGE,), (None,)], "html string")
    assert [r[0] for r in pages.select(extract_main_text("html")).collect()] == [main_text(PAGE), ""]


STORY = "<p>" + "The river rose over the old stone bridge in the night. " * 3 + "</p><p>Nobody was hurt.</p>"
TOLD = main_text(STORY)


@pytest.mark.parametrize(
    "html, want",
    [
        # no names tell what is what
        (f"<div><div><a href=/>Home</a></div><div><a href=/n>News</a></div></div><div><h1>Flood</h1>{STORY}</div><div>Imprint</div>", "Flood\n" + TOLD),
        (f"<div>Home</div><div>News</div><div>Sport</div><div>Travel</div><div>{TOLD.split(chr(10))[0]}</div>", TOLD.split("\n")[0]),
        (f"<div><h1>Flood</h1></div><div>{STORY}<div><p>A quote.</p></div>{STORY}</div>", f"Flood\n{TOLD}\nA quote.\n{TOLD}"),
        # names on what holds the article
        (f'<div class="layout with-sidebar"><div class="sidebar left">Old news</div>{STORY}</div>', TOLD),
        (f'<div class="entry comments-closed">{STORY}</div><div id="comments">{STORY}</div>', TOLD),
        (f'<form><div class="widget"><article>{STORY}<section class="social history">{STORY}</section></article></div></form>', f"{TOLD}\n{TOLD}"),
        (f'<article>{STORY}<div class="ad top">{STORY}</div></article><div class="comments"><article>{STORY}</article></div>', TOLD),
    ],
)
def test_main_text_without_telling_names(html, want):
    assert main_text(f"<html><body>{html}</body></html>") == want


def test_boosted_trees_learn_and_take_odd_input():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(3000, 5))
    labels = ((rows[:, 1] > 0.3) ^ (rows[:, 3] > 0)).astype(float)
    model = fit_boosted_trees(rows[:2000], labels[:2000])
    assert ((model.predict(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95
    assert fit_boosted_trees(rows[:0], labels[:0]).predict(rows[:2]).tolist() == [0.5, 0.5]
    assert fit_boosted_trees(np.ones((9, 2)), np.ones(9)).predict(np.ones((0, 2))).shape == (0,)


def test_quality_model_on_held_out_documents(spark, documents, empty):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    stored, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality_model(stored, labels.filter(~held_out("doc_id")))
    rest = stored.join(labels.filter(held_out("doc_id")), "doc_id").select("quality", quality_score(model).alias("score"))
    right = [(r.score >= 0.3) == (r.quality == 1) for r in rest.collect()]
    assert sum(right) / len(right) > 0.97
    scores = [r[0] for r in documents.select(quality_score(model)).collect()]
    assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores)
    assert fit_quality_model(empty, labels).base == 0.0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated_at = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated_at)


def test_quality_rules(spark, documents, empty):
    odd = [(900, "a b c d e a b c d e f\nx\n\nx\n \n", "en"), (901, "## ** " * 200, "en"), (902, "w " * 5, None), (903, "## " * 200, "zz")]
    table = documents.select("doc_id", "text", "lang").union(spark.createDataFrame(odd, "doc_id long, text string, lang string"))
    got = divergence_verdicts(table).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted((str(r.doc_id), *[r[n] for n in names]) for r in got) == sorted((str(r.doc_id), *plain_counts(r.text)) for r in table.collect())
    assert {r.doc_id for r in got if r.diverges} == {2, 901}  # all capitals, and symbols
    assert divergence_verdicts(empty).count() == 0


def test_js_distance(spark):
    a, b = [3.0, 1.0, 0.0], [1.0, 1.0, 2.0]
    p, q = np.array(a) / 4, np.array(b) / 4
    m = (p + q) / 2
    want = math.sqrt(sum(x * math.log2(x / y) / 2 for v in (p, q) for x, y in zip(v, m) if x))
    row = spark.createDataFrame([(a, b)], "a array<double>, b array<double>").select(js_distance(F.col("a"), F.col("b")), js_distance(F.col("a"), F.col("a"))).first()
    assert row[0] == pytest.approx(want) and row[1] == 0


def test_capped_shares():
    assert capped_shares([10, 10, 10], [1, 2, 3], 3) == [5, 10, 15]
    assert capped_shares([1, 100, 19], [1, 1, 2], 3) == [3, 60, 57]
    assert capped_shares([1, 109], [1, 0], 3) == [3, 0]
    assert capped_shares([], [], 3) == []


def test_source_mix(documents, empty):
    mixed = mix_sources(documents).collect()
    assert len(mixed) == documents.count()
    for source in ("a", "b", "c"):
        own = [r for r in mixed if r.source == source]
        taken = sum(r.mix_size * r.mix_copies for r in own)
        assert abs(taken - own[0].mix_target) <= max(r.mix_size for r in own)
        assert own[0].mix_source_size == sum(r.mix_size for r in own)
    assert max(r.mix_copies for r in mixed) <= 3
    again = mix_sources(documents.repartition(5)).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))
    mix = repeated(mix_sources(documents))
    assert mix.columns == documents.columns and mix.count() == sum(r.mix_copies for r in mixed)
    assert mix_sources(empty).count() == 0


def record(i, version="1.0", body=None, headers=None):
    """A WARC record made up for the test."""
    headers = f"WARC-Record-ID: <urn:{i}>\r\n" if headers is None else headers
    return f"WARC/{version}\r\n{headers}\r\n{body or f'body {i}'}" + "é" * 3000 * (i % 7)


def write_replica(spark, changes, version="1.0", n=400):
    """A file of records, some deliberately left out, added to or corrupted."""
    values = [(i, v) for i in range(n) for v in changes.get(i, [record(i, version)])]
    path = fresh_folder(spark, "warc")
    rows = spark.createDataFrame(values, "i int, value string").coalesce(1).sortWithinPartitions("i")
    rows.select("value").write.option("lineSep", "\r\n\r\n").text(path)
    return path, b"".join(value.encode() + b"\r\n\r\n" for _, value in values)


@pytest.mark.parametrize("version", ["1.0", "1.1"])
def test_warc_records_are_read_in_splits(spark, version):
    folder, data = write_replica(spark, {}, version)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300000")
    try:
        found = warc_records(spark, folder).orderBy("offset").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert [r.record_id for r in found] == [f"<urn:{i}>" for i in range(400)]
    for i, r in enumerate(found):
        assert data[r.offset :].startswith(f"WARC/{version}\r\nWARC-Record-ID: <urn:{i}>".encode())
        assert r.digest == hashlib.sha256(record(i, version).encode()[7:]).hexdigest()


def test_damage_is_located_by_record(spark):
    original = warc_records(spark, write_replica(spark, {})[0])
    longer, shorter = record(203, body="one longer body"), record(90, body="b")
    cases = [
        ({}, []),
        ({203: [longer]}, [("<urn:203>", "changed")]),
        ({90: [shorter]}, [("<urn:90>", "changed")]),
        ({0: []}, [("<urn:0>", "missing")]),
        ({200: [record(200), record(1000)]}, [("<urn:1000>", "added")]),
        ({200: [record(200), record(200)]}, [("<urn:200>", "added")]),  # repeated
        ({7: [record(7, headers="")]}, [("", "added"), ("<urn:7>", "missing")]),  # lost its id
        ({i: [] for i in range(100, 300)}, [(f"<urn:{i}>", "missing") for i in range(100, 300)]),
    ]
    for changes, want in cases:
        found = locate_damage(original, warc_records(spark, write_replica(spark, changes)[0])).collect()
        assert sorted((r.record_id, r.damage) for r in found) == want
    assert locate_damage(original.limit(0), original.limit(0)).count() == 0
    assert locate_damage(original, original.limit(0)).count() == 400
