"""CSV exports: records with line breaks, for any split size."""

from __future__ import annotations

import csv
import random

import pytest

from tocsin.plans.exports import ingest_exports, score_export
from tocsin.sources.csv_export import read_csv_export

#: Made-up fields with everything that could end or split a record by mistake.
PIECES = ["a", ",", '"', "\n", "\r\n", "\\", " ", "é", "NA", '"\n"', ',"', " ", "x" * 50]


def write_csv(path, rows, quoting=csv.QUOTE_MINIMAL, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, quoting=quoting, lineterminator=end).writerows(rows)


@pytest.mark.parametrize("split", [37, 1000, 1 << 27])
@pytest.mark.parametrize("quoting, end", [(csv.QUOTE_MINIMAL, "\n"), (csv.QUOTE_ALL, "\r\n")])
def test_rows_do_not_depend_on_splits(spark, tmp_path, split, quoting, end):
    rng = random.Random(5)
    rows = [[str(i), "".join(rng.choices(PIECES, k=rng.randrange(8))), rng.choice(["", "1"])] for i in range(120)]
    rows[60][1] = "long\n" * 300  # spans several splits
    folder = tmp_path / "export.csv"
    folder.mkdir()
    for n, part in enumerate((rows[:50], rows[50:], [])):
        write_csv(folder / f"{n}.csv", [["id", "comment_text", "toxic"], *part], quoting, end)
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        got = [[r.id, r.comment_text or "", r.toxic or ""] for r in read_csv_export(spark, str(folder)).collect()]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sorted(got) == sorted(rows)


def test_bad_records_fail(spark, tmp_path):
    write_csv(tmp_path / "wide.csv", [["id", "toxic"], ["1", "0", "2"]])
    with pytest.raises(Exception, match="more fields than the header"):
        read_csv_export(spark, str(tmp_path / "wide.csv")).collect()
    with pytest.raises(FileNotFoundError):
        read_csv_export(spark, str(tmp_path / "none.csv"))


def test_exports_become_one_data_set(spark, tmp_path):
    labels = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]
    texts = ["Some\n TEXT", "NA", "", 'say "no"', "stupid"]
    write_csv(tmp_path / "train.csv", [["comment_id", "comment_text", *labels], *[[i, t, 0, 0, int(i > 2), 0, 0, ""] for i, t in enumerate(texts)]])
    rows = {r.comment_id: r for r in ingest_exports(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert [rows[i].text for i in range(5)] == ["some text", "", "", 'say "no"', "stupid"]
    assert [rows[i].label for i in range(5)] == [0, 0, 0, 1, 1]
    assert sorted(r.split for r in rows.values()) == ["train"] * 4 + ["validation"]

    write_csv(tmp_path / "test.csv", [["comment_id", "comment_text"], [7, "a stupid, bad one"], [8, "null"]])
    both = ingest_exports(spark, str(tmp_path)).filter("file = 'test.csv'").collect()
    assert sorted((r.comment_id, r.text, r.label, r.split) for r in both) == [(7, "a stupid, bad one", None, "test"), (8, "", None, "test")]

    paths = [str(tmp_path / name) for name in ("train.csv", "test.csv", "no_words.txt")]
    scored = score_export(spark, *paths, models=["keyword"], out_dir=str(tmp_path / "scored")).collect()
    assert sorted((r.model, r.comment_id, r.score, r.prediction) for r in scored) == [("keyword", 7, None, 1), ("keyword", 8, None, 0)]
    with pytest.raises(ValueError, match="unknown models"):
        score_export(spark, *paths, models=["magic"])


def test_labels_are_required(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_exports(spark, str(tmp_path))
    write_csv(tmp_path / "train.csv", [["comment_id", "comment_text", "insult"], [1, "x", 0]])
    with pytest.raises(ValueError, match="toxic"):
        ingest_exports(spark, str(tmp_path))
