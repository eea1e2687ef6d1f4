"""Labels, keyword lists, keyword flags, CSV exports, samples and splits."""

from __future__ import annotations

import csv
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from tocsin.functions.labels import binary_label
from tocsin.operators import sampling as S
from tocsin.operators.corpus import latest_versions
from tocsin.operators.keyword import flag_by_join, keyword_predict
from tocsin.functions.text import word_tokens
from tocsin.sources.csv_export import read_labelled_csv, read_unlabelled_csv
from tocsin.sources.lexicon import FALLBACK_WORDS, load_lexicon
from tocsin.sources.tables import read_hub_samples

SIX = "toxic int, severe_toxic int, obscene int, threat int, insult int, identity_hate int"


def test_binary_label_six_columns(spark):
    rows = [
        (1, 0, 0, 0, 0, 0, 1),
        (0, 0, 0, 0, 1, 0, 1),
        (0, 0, 0, 0, 0, 0, 0),
        (None, None, None, None, None, None, 0),
        (None, 0, 1, None, 0, 0, 1),
        (-1, -1, 0, 0, 0, 0, 0),
        (2, 0, 0, 0, 0, 0, 1),
    ]
    df = spark.createDataFrame(rows, SIX + ", want int")
    got = df.select(binary_label(df).alias("y"), "want").collect()
    assert [r.y for r in got] == [r.want for r in got]


def test_binary_label_toxic_only_and_missing(spark):
    df = spark.createDataFrame([(1, 1), (0, 1), (None, 0)], "toxic int, obscene int")
    assert [r.y for r in df.select(binary_label(df).alias("y")).collect()] == [1, 0, 0]
    with pytest.raises(ValueError):
        binary_label(spark.createDataFrame([(1,)], "insult int"))


# Made-up keyword list lines for the test.
LINES = [
    ("core", 1, "# header comment"),
    ("core", 2, "  Idiot\t"),
    ("core", 3, ""),
    ("core", 4, "   "),
    ("core", 5, "idiot"),
    ("core", 6, "dumb person"),
    ("core", 7, "CAFÉ"),
    ("core", 8, "　moron\u0085"),
    ("empty", 1, "# nothing here"),
]


def test_lexicon_rules(spark):
    lines = spark.createDataFrame(LINES, "list_name string, line_no int, line string")
    lex = load_lexicon(lines, ["core", "empty", "absent"])
    got = {}
    for r in lex.collect():
        got.setdefault(r.list_name, set()).add(r.word)
    assert got["core"] == {"idiot", "dumb person", "café", "moron"}
    assert "empty" not in got
    assert got["absent"] == set(FALLBACK_WORDS)


def test_keyword_flags_whole_words(spark):
    lines = spark.createDataFrame(LINES, "list_name string, line_no int, line string")
    lex = load_lexicon(lines, ["core", "empty"])
    docs = spark.createDataFrame(
        [
            (1, "you IDIOT"),
            (2, "idiots everywhere"),
            (3, "idiot_x"),
            (4, "an idiot's claim"),
            (5, "dumb person here"),
            (6, None),
            (7, "café au lait"),
        ],
        "comment_id long, text string",
    )
    core = {r.comment_id: r.prediction for r in keyword_predict(docs, lex, "core").collect()}
    assert core == {1: 1, 2: 0, 3: 0, 4: 1, 5: 0, 6: 0, 7: 1}
    empty = {r.comment_id: r.prediction for r in keyword_predict(docs, lex, "empty").collect()}
    assert set(empty.values()) == {0}
    words = lex.filter(F.col("list_name") == "core").select("word")
    joined = {r.comment_id: r.prediction for r in flag_by_join(docs, words, word_tokens(F.col("text")), "comment_id").collect()}
    assert joined == core


def test_latest_versions(spark):
    rows = [
        (1, 10, "old", 0, 100),
        (1, 10, "new", 0, 200),
        (1, 10, "new", 0, 200),
        (2, 11, "only", 5, 50),
    ]
    df = spark.createDataFrame(rows, "comment_id long, thread_id long, comment_text string, p long, a long").select(
        "comment_id", "thread_id", "comment_text",
        F.timestamp_seconds("p").alias("posted_at"), F.timestamp_seconds("a").alias("arrived_at"),
    )
    got = {r.comment_id: r.comment_text for r in latest_versions(df).collect()}
    assert got == {1: "new", 2: "only"}


def test_csv_exports_keep_newlines_and_quotes(spark, tmp_path):
    path = tmp_path / "train.csv"
    # Made-up comments for the test, with embedded newlines and quotes.
    rows = [
        {"id": "a1", "comment_text": 'line one\nline "two"', "toxic": 1, "severe_toxic": 0, "obscene": 0,
         "threat": 0, "insult": 0, "identity_hate": 0},
        {"id": "a2", "comment_text": "NA", "toxic": 0, "severe_toxic": 0, "obscene": 0, "threat": 0,
         "insult": 1, "identity_hate": 0},
        {"id": "a3", "comment_text": "ends with backslash \\", "toxic": 0, "severe_toxic": 0, "obscene": 0,
         "threat": 0, "insult": 0, "identity_hate": 0},
    ]
    with open(path, "w", newline="") as fh:
        w = csv.DictWriter(fh, fieldnames=list(rows[0]), quoting=csv.QUOTE_NONNUMERIC, escapechar=None, doublequote=True)
        w.writeheader()
        w.writerows(rows)
    df = read_labelled_csv(spark, str(path))
    got = {r.id: (r.comment_text, r.toxic, r.insult) for r in df.collect()}
    assert got == {
        "a1": ('line one\nline "two"', 1, 0),
        "a2": ("NA", 0, 1),
        "a3": ("ends with backslash \\", 0, 0),
    }
    nulls = {r.id: r.comment_text for r in read_labelled_csv(spark, str(path), null_tokens=["NA"]).collect()}
    assert nulls["a2"] is None
    assert read_unlabelled_csv(spark, str(path)).count() == 3
    with pytest.raises(FileNotFoundError):
        read_labelled_csv(spark, str(tmp_path / "missing.csv"))


def _key(seed, salt, i):
    return hashlib.md5(f"{seed}:{salt}:{i}".encode()).hexdigest()


def test_sample_exact_matches_brute_force(spark, sf001):
    hub = read_hub_samples(spark, sf001).select("sample_id", "text", "label")
    ids = [r.sample_id for r in hub.collect()]
    for n in (1, 37, 250, len(ids), len(ids) + 5):
        got = sorted(r.sample_id for r in S.sample_exact(hub.repartition(5), n, 42, "sample_id").collect())
        want = sorted(sorted(ids, key=lambda i: (_key(42, "sample", i), i))[:n])
        assert got == want


def test_split_quotas_largest_remainder():
    assert S.split_quotas({0: 368, 1: 31}, 0.1) == {0: 37, 1: 3}
    assert S.split_quotas({0: 5, 1: 5}, 0.1) == {0: 1, 1: 0} or S.split_quotas({0: 5, 1: 5}, 0.1) == {0: 0, 1: 1}
    with pytest.raises(ValueError):
        S.split_quotas({0: 10, 1: 1}, 0.1)


def test_stratified_split_brute_force_and_stable(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "comment_id long, label int")
    a = {r.comment_id: r.split for r in S.stratified_split(df, 0.1, 42).collect()}
    b = {r.comment_id: r.split for r in S.stratified_split(df.repartition(13), 0.1, 42).collect()}
    assert a == b
    sizes = {0: sum(1 for _, y in rows if y == 0), 1: sum(1 for _, y in rows if y == 1)}
    quotas = S.split_quotas(sizes, 0.1)
    assert sum(quotas.values()) == math.ceil(0.1 * len(rows))
    for c in (0, 1):
        members = sorted((i for i, y in rows if y == c), key=lambda i: (_key(42, "split", i), i))
        want_val = set(members[: quotas[c]])
        got_val = {i for i, y in rows if y == c and a[i] == "validation"}
        assert got_val == want_val


def test_train_prefixes_nest(spark):
    rows = [(i, 1 if i % 5 == 0 else 0) for i in range(1, 801)]
    df = spark.createDataFrame(rows, "comment_id long, label int")
    p = S.train_prefixes(df, (10, 100, 500, 2000), 42)
    sets = {}
    for r in p.collect():
        sets.setdefault(r.size, set()).add(r.comment_id)
    order = sorted((i for i, _ in rows), key=lambda i: (_key(42, "prefix", i), i))
    label = dict(rows)
    both = [s for s in (10, 100, 500, 800) if len({label[i] for i in order[:s]}) == 2]
    assert sorted(sets) == both
    for s, members in sets.items():
        assert members == set(order[:s])
    # A prefix holding only one class is dropped.
    one = spark.createDataFrame([(i, 0) for i in range(1, 50)] + [(99, 1)], "comment_id long, label int")
    got = {r.size for r in S.train_prefixes(one, (1,), 42).select("size").distinct().collect()}
    assert 1 not in got and 50 in got


def test_class_distribution_and_weights(spark):
    df = spark.createDataFrame([(i, i % 4 == 0, "train" if i < 90 else "validation") for i in range(100)],
                               "comment_id long, t boolean, split string").withColumn("label", F.col("t").cast("int"))
    d = {r.split: r for r in S.class_distribution(df).collect()}
    assert (d["train"].n, d["train"].n_pos) == (90, 23)
    w = {r.label: r.weight for r in S.class_weights(df).collect()}
    assert w[1] == pytest.approx(100 / (2 * 25)) and w[0] == pytest.approx(100 / (2 * 75))


def test_lexicon_files(spark, tmp_path):
    from tocsin.sources.lexicon import load_lexicon_files

    # Made-up keyword list files for the test.
    (tmp_path / "core.txt").write_text("# list\nIdiot\n\n  moron  \r\nidiot\n")
    (tmp_path / "empty.txt").write_text("")
    lex = load_lexicon_files(
        spark, {"core": str(tmp_path / "core.txt"), "empty": str(tmp_path / "empty.txt"),
                "gone": str(tmp_path / "missing.txt")}
    )
    got = {}
    for r in lex.collect():
        got.setdefault(r.list_name, set()).add(r.word)
    assert got == {"core": {"idiot", "moron"}, "gone": set(FALLBACK_WORDS)}
