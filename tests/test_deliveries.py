"""Exports with missing columns, keyword lists of any kind and repeated deliveries,
on small tables made for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tocsin.operators.metrics import approx_roc_auc, roc_auc
from tocsin.plans import comments as C
from tocsin.plans import streams as S
from tocsin.session import fresh_folder

T0 = dt.datetime(2024, 5, 1, 12)


def write(table, folder, name, mode="overwrite"):
    table.write.mode(mode).parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def folder(spark):
    """Three comments, one with a toxic word; comment 3 is delivered twice."""
    path = fresh_folder(spark, "delivery")
    rows = [(1, 7, "you IDIOT", 1, 0), (2, 7, "a zebra walks", 0, 1), (3, None, "fine", 0, 0), (3, None, "fine", 0, 0)]
    table = spark.createDataFrame(rows, "comment_id long, thread_id long, comment_text string, toxic int, threat int")
    times = {"posted_at": F.lit(T0), "ingested_at": F.lit(T0)}
    write(table.withColumns(times | {c: F.lit(0) for c in ("severe_toxic", "obscene", "insult", "identity_hate")}), path, "comments")
    lines = [("core", 1, "idiot"), ("extended", 1, "# only a remark"), ("third", 1, " Zebra ")]
    write(spark.createDataFrame(lines, "list_name string, line_no int, line string"), path, "lexicon_lines")
    arrive(spark, path, [(1, "edited", 1), (9, "zebra", 2)])
    return path


def arrive(spark, folder, versions, mode="overwrite"):
    rows = [(i, 7, text, T0, T0 + dt.timedelta(hours=hour)) for i, text, hour in versions]
    schema = "comment_id long, thread_id long, comment_text string, posted_at timestamp, arrived_at timestamp"
    write(spark.createDataFrame(rows, schema), folder, "incoming_comments", mode)


def flags(table):
    return {r.comment_id: r.prediction for r in table.collect()}


def test_labels_follow_the_columns_that_exist(spark, folder):
    def labels():
        return {r.comment_id: r.label for r in C.ingest_labelled_comments(spark, folder).collect()}

    full = spark.read.parquet(f"{folder}/comments.parquet")
    assert labels() == {1: 1, 2: 1, 3: 0}
    other = fresh_folder(spark, "delivery")
    write(full.drop("insult"), other, "comments")
    assert {r.comment_id: r.label for r in C.binary_label(spark, other).collect()} == {1: 1, 2: 0, 3: 0}
    assert {r.label_column for r in C.label_column_profile(spark, other).collect()} == {"toxic", "severe_toxic", "obscene", "threat", "identity_hate"}
    write(full.drop("toxic"), other, "comments")
    with pytest.raises(ValueError):
        C.ingest_labelled_comments(spark, other)


def test_any_keyword_list_counts(spark, folder):
    assert flags(C.keyword_classify(spark, folder)) == {1: 1, 2: 0, 3: 0}
    assert flags(C.keyword_classify(spark, folder, "third")) == {1: 0, 2: 1, 3: 0}
    assert flags(C.keyword_classify(spark, folder, "extended")) == {1: 0, 2: 0, 3: 0}
    assert flags(C.keyword_classify(spark, folder, "absent")) == {1: 1, 2: 0, 3: 0}  # the built-in words
    rows = {r.list_name: (r.n_entries, r.tn, r.fp, r.fn, r.tp) for r in C.keyword_lexicon_comparison(spark, folder).collect()}
    assert rows == {"core": (1, 1, 0, 1, 1), "third": (1, 1, 0, 1, 1), "extended": (0, 1, 0, 2, 0), "fallback": (7, 1, 0, 1, 1)}


def test_long_keyword_list(spark, folder):
    entries = spark.range(20_001).select(F.lit("core").alias("list_name"), F.col("id").cast("int").alias("line_no"), F.concat(F.lit("w"), "id").alias("line"))
    write(entries, folder, "lexicon_lines", "append")
    assert flags(C.keyword_classify(spark, folder)) == {1: 1, 2: 0, 3: 0}
    assert flags(S.score_incoming_stream(spark, folder)) == {1: 0, 9: 0}
    assert S.streaming_hourly_flag_counts(spark, folder).first().n_versions == 2
    assert S.streaming_thread_totals(spark, folder).first().n_comments == 2
    assert flags(S.upsert_comment_scores(spark, folder)) == {1: 0, 2: 0, 3: 0, 9: 0}


def test_late_copies_are_written_once(spark, folder):
    work = fresh_folder(spark, "work")
    assert S.score_incoming_stream(spark, folder, work).count() == 2
    arrive(spark, folder, [(1, "edited", 1), (1, "edited again", 5)], "append")
    assert S.score_incoming_stream(spark, folder, work).count() == 3


def test_deliveries_to_one_table_all_stay(spark, folder):
    table = fresh_folder(spark, "scored")
    first = {r.comment_id: r.text for r in S.upsert_comment_scores(spark, folder, table).collect()}
    assert first == {1: "edited", 2: "a zebra walks", 3: "fine", 9: "zebra"}
    arrive(spark, folder, [(1, "older", 0), (2, "newer", 3), (12, "new", 3)])
    second = sorted(map(str, S.upsert_comment_scores(spark, folder, table).collect()))
    assert {r.comment_id: r.text for r in spark.read.parquet(table).collect()} == first | {2: "newer", 12: "new"}
    assert sorted(map(str, S.upsert_comment_scores(spark, folder, table).collect())) == second


@pytest.mark.parametrize("scale, shift", [(1e-6, 0.0), (1e-9, 0.5), (40.0, -3.0)])
def test_approximate_auc_for_any_range_of_scores(spark, scale, shift):
    rows = spark.range(20_000).select(
        F.lit("m").alias("model_name"),
        (F.rand(3) < 0.1).cast("int").alias("label"),
        F.rand(4).alias("noise"),
    ).withColumn("score", (F.col("noise") + 0.3 * F.col("label")) * scale + shift).cache()
    exact, near = roc_auc(rows).first().roc_auc, approx_roc_auc(rows).first().roc_auc_approx
    rows.unpersist()
    assert 0.6 < exact < 0.9 and abs(exact - near) < 0.005
