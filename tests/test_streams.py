"""Streaming jobs resume after a stop without losing or repeating versions.

The arriving table of the odd data is delivered in two installments into a
source folder; the second holds new rows plus repeated copies of earlier ones.
After two runs with the same checkpoint, the outputs must equal the batch
answer over all rows.
"""

from __future__ import annotations


from pyspark.sql import functions as F

from tocsin.functions.text import clean_text, word_tokens
from tocsin.operators.corpus import latest_versions
from tocsin.operators.keyword import flag_column, list_entries
from tocsin.sources.lexicon import load_lexicon
from tocsin.sources.tables import read_incoming, read_lexicon_lines
from tocsin.streaming.incoming import latest_snapshot, scored_versions_stream, thread_totals_stream


def _deliver(spark, odd_dir, src):
    rows = read_incoming(spark, odd_dir).withColumn("_h", F.abs(F.hash("comment_id", "arrived_at")) % 2)
    first = rows.filter("_h = 0").drop("_h")
    second = rows.filter("_h = 1").drop("_h").unionByName(first.limit(25))
    return first, second


def test_scored_versions_resume(spark, odd_dir, tmp_path):
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    lexicon = load_lexicon(read_lexicon_lines(spark, odd_dir))
    first, second = _deliver(spark, odd_dir, src)
    first.write.parquet(f"{src}/batch=1")
    scored_versions_stream(spark, src, lexicon, sink, ckpt)
    n_first = spark.read.parquet(sink).count()
    second.write.parquet(f"{src}/batch=2")
    scored_versions_stream(spark, src, lexicon, sink, ckpt)
    got = spark.read.parquet(sink)
    entries = list_entries(lexicon, "core")
    text = clean_text("comment_text")
    want = read_incoming(spark, odd_dir).dropDuplicates(["comment_id", "arrived_at"]).select(
        "comment_id", "arrived_at", text.alias("text"), flag_column(word_tokens(text), entries).alias("prediction")
    )
    assert 0 < n_first < got.count()
    assert got.count() == want.count()
    assert got.select("comment_id", "arrived_at", "text", "prediction").exceptAll(want).count() == 0


def test_thread_totals_resume(spark, odd_dir, tmp_path):
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "totals"), str(tmp_path / "ckpt")
    lexicon = load_lexicon(read_lexicon_lines(spark, odd_dir))
    first, second = _deliver(spark, odd_dir, src)
    first.write.parquet(f"{src}/batch=1")
    thread_totals_stream(spark, src, lexicon, sink, ckpt)
    second.write.parquet(f"{src}/batch=2")
    thread_totals_stream(spark, src, lexicon, sink, ckpt)
    got = {r.thread_id: (r.n_comments, r.n_flagged) for r in spark.read.parquet(latest_snapshot(spark, sink)).collect()}
    entries = list_entries(lexicon, "core")
    latest = latest_versions(read_incoming(spark, odd_dir))
    text = clean_text("comment_text")
    want = {
        r.thread_id: (r.n, r.f)
        for r in latest.select("thread_id", flag_column(word_tokens(text), entries).alias("p"))
        .groupBy("thread_id")
        .agg(F.count("*").alias("n"), F.sum("p").alias("f"))
        .collect()
    }
    assert got == want


def test_upsert_merge_is_idempotent(spark, odd_dir):
    from tocsin.sources.tables import read_comments
    from tocsin.streaming.upsert import merge_scores, stored_table, update_rows

    entries = list_entries(load_lexicon(read_lexicon_lines(spark, odd_dir)), "core")
    table = stored_table(read_comments(spark, odd_dir), entries)
    updates = update_rows(read_incoming(spark, odd_dir), entries)
    once = merge_scores(table, updates).persist()
    twice = merge_scores(once, updates)
    assert once.count() == once.select("comment_id").distinct().count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    # Every comment of either side is present, and edits keep the stored label.
    ids = table.select("comment_id").union(updates.select("comment_id")).distinct().count()
    assert once.count() == ids
    stored_labels = {r.comment_id: r.label for r in table.select("comment_id", "label").collect()}
    for r in once.filter("source = 'incoming'").collect():
        assert r.label == stored_labels.get(r.comment_id)
    once.unpersist()
