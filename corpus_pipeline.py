"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept, written as Parquet
and read again, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.llm.exact_dedup import distinct_texts
from tocsin.llm.packing import pack_documents
from tocsin.llm.quality_model import fit_quality_model, quality_score
from tocsin.llm.queries import END_ID, GOOD_SCORE
from tocsin.llm.simhash import one_of_each
from tocsin.llm.source_mix import mix_sources, repeated
from tocsin.llm.text_arrays import read_table
from tocsin.llm.tokens import tokenizer_json
from tocsin.session import fresh_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model scores low."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.withColumn("quality_score", quality_score(model)).filter(F.col("quality_score") >= GOOD_SCORE).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each different text."""
    return distinct_texts(docs).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each(docs, shingle=3, radius=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target shares."""
    return repeated(mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_json("word_bpe_49k.json"), END_ID, capacity=4096)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
