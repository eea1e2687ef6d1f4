"""Readers for the moderation tables, each with its declared schema.

Reading with a declared schema (never inference) keeps the plan stable and
lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tocsin.functions.labels import TOXICITY_COLUMNS

COMMENTS_SCHEMA = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("thread_id", T.LongType()),
        T.StructField("comment_text", T.StringType()),
        T.StructField("toxic", T.IntegerType()),
        T.StructField("severe_toxic", T.IntegerType()),
        T.StructField("obscene", T.IntegerType()),
        T.StructField("threat", T.IntegerType()),
        T.StructField("insult", T.IntegerType()),
        T.StructField("identity_hate", T.IntegerType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

INCOMING_SCHEMA = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("thread_id", T.LongType()),
        T.StructField("comment_text", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

HUB_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("label_text", T.StringType()),
    ]
)

LEXICON_LINES_SCHEMA = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("comment_id", T.LongType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

EMBEDDINGS_SCHEMA = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

DECISIONS_SCHEMA = T.StructType(
    [
        T.StructField("decision_id", T.LongType()),
        T.StructField("comment_id", T.LongType()),
        T.StructField("moderator_id", T.LongType()),
        T.StructField("decision", T.StringType()),
        T.StructField("decided_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled comment export, as delivered (copies included).

    Label columns that the export lacks are left out, not read as null, so that
    the label rule can tell.
    """
    stored = set(spark.read.parquet(table_path(data_dir, "comments")).columns)
    fields = [f for f in COMMENTS_SCHEMA if f.name in stored or f.name not in TOXICITY_COLUMNS]
    return _read(spark, data_dir, "comments", T.StructType(fields))


def read_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving comments and edits, as delivered (copies included)."""
    return _read(spark, data_dir, "incoming_comments", INCOMING_SCHEMA)


def read_hub_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "hub_samples", HUB_SCHEMA)


def read_lexicon_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "lexicon_lines", LEXICON_LINES_SCHEMA)


def read_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "model_predictions", PREDICTIONS_SCHEMA)


def read_comment_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "comment_embeddings", EMBEDDINGS_SCHEMA)


def read_moderator_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderators' decisions, one row each (repeated deliveries are copies)."""
    return _read(spark, data_dir, "moderator_decisions", DECISIONS_SCHEMA).dropDuplicates(["decision_id"])
