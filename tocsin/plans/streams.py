"""Jobs over the arriving comment stream and the stored scored-comment table.

Each streaming job runs its query with an available-now trigger over the
arriving comments, keeps its progress in a checkpoint folder, and returns the
sink table it maintains. Passing the same ``work_dir`` again resumes from the
saved progress instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.operators.keyword import list_entries
from tocsin.session import fresh_folder
from tocsin.sources.lexicon import load_lexicon
from tocsin.sources.tables import read_comments, read_incoming, read_lexicon_lines
from tocsin.streaming.incoming import (
    hourly_counts_stream,
    incoming_source,
    latest_snapshot,
    scored_versions_stream,
    thread_totals_stream,
)
from tocsin.streaming.upsert import merge_into_table, stored_table, update_rows
from tocsin.plans.sql_text import clean_sql, distinct_comments_sql, flag_sql, label_sql


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lexicon(read_lexicon_lines(spark, data_dir))


def score_incoming_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keyword-score every arriving version into an append-only sink."""
    work = work_dir or fresh_folder(spark, "scored_stream")
    scored_versions_stream(
        spark, incoming_source(data_dir), _lexicon(spark, data_dir), f"{work}/versions", f"{work}/checkpoint"
    )
    return spark.read.parquet(f"{work}/versions").select(
        "comment_id", "arrived_at", "thread_id", "text", "prediction"
    )


_VERSIONS_SQL = f"""
(SELECT DISTINCT comment_id, arrived_at, thread_id, posted_at, {clean_sql('comment_text')} AS text,
        {flag_sql(clean_sql('comment_text'))} AS prediction
 FROM incoming_comments)
"""
SCORE_INCOMING_STREAM_SQL = f"SELECT comment_id, arrived_at, thread_id, text, prediction FROM {_VERSIONS_SQL}"


def streaming_hourly_flag_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Versions and flagged versions per UTC posting hour, kept by a streaming job."""
    work = work_dir or fresh_folder(spark, "hourly_stream")
    scored_versions_stream(
        spark, incoming_source(data_dir), _lexicon(spark, data_dir), f"{work}/versions", f"{work}/checkpoint_v"
    )
    hourly_counts_stream(spark, f"{work}/versions", f"{work}/hourly", f"{work}/checkpoint_h")
    return spark.read.parquet(f"{work}/hourly")


STREAMING_HOURLY_FLAG_COUNTS_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', posted_at)) AS window_start, count(*) AS n_versions,
       sum(prediction)::BIGINT AS n_flagged
FROM {_VERSIONS_SQL} GROUP BY 1
"""


def streaming_thread_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-thread counts of comments and flags by each comment's latest version."""
    work = work_dir or fresh_folder(spark, "thread_totals")
    thread_totals_stream(
        spark, incoming_source(data_dir), _lexicon(spark, data_dir), f"{work}/totals", f"{work}/checkpoint"
    )
    latest = latest_snapshot(spark, f"{work}/totals")
    if latest is None:
        return spark.createDataFrame([], "thread_id long, n_comments long, n_flagged long")
    return spark.read.parquet(latest).select("thread_id", "n_comments", "n_flagged")


STREAMING_THREAD_TOTALS_SQL = f"""
SELECT thread_id, count(*) AS n_comments, sum(prediction)::BIGINT AS n_flagged
FROM (SELECT * FROM {_VERSIONS_SQL} QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY arrived_at DESC) = 1)
GROUP BY thread_id
"""


def upsert_comment_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge stored and arriving comments into the scored table in ``out_dir``.

    A folder that already holds the table keeps the comments of earlier
    deliveries; without one, a new table is made.
    """
    entries = list_entries(_lexicon(spark, data_dir), "core")
    delivered = stored_table(read_comments(spark, data_dir), entries).unionByName(
        update_rows(read_incoming(spark, data_dir), entries)
    )
    return merge_into_table(spark, out_dir or fresh_folder(spark, "scored_comments"), delivered)


UPSERT_COMMENT_SCORES_SQL = f"""
WITH st AS (SELECT comment_id, thread_id, {clean_sql('comment_text')} AS text,
                   {flag_sql(clean_sql('comment_text'))} AS prediction, {label_sql()} AS label,
                   ingested_at AS version_at, 'stored' AS source, 0 AS rk
            FROM {distinct_comments_sql()}),
     up AS (SELECT comment_id, thread_id, text, prediction, NULL::INTEGER AS label, arrived_at AS version_at,
                   'incoming' AS source, 1 AS rk FROM {_VERSIONS_SQL}),
     b AS (SELECT * FROM st UNION ALL SELECT * FROM up),
     lab AS (SELECT comment_id, max(label) AS label FROM b GROUP BY comment_id)
SELECT b.comment_id, thread_id, text, prediction, lab.label, version_at, source
FROM b JOIN lab USING (comment_id)
QUALIFY row_number() OVER (PARTITION BY b.comment_id ORDER BY version_at DESC, rk DESC) = 1
"""
