"""The operators applied to the stored tables: ``documents``, ``pages`` and ``labels``.

Every job takes the folder that holds the tables, works on all rows and whole
texts, and returns one row per input row or piece unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.llm.collocations import find_collocations
from tocsin.llm.divergence_rules import divergence_verdicts
from tocsin.llm.exact_dedup import duplicate_report
from tocsin.llm.main_text import extract_main_text
from tocsin.llm.minmax_hash import similar_documents
from tocsin.llm.packing import pack_documents
from tocsin.llm.quality_model import fit_quality_model, quality_score
from tocsin.llm.simhash import near_duplicates
from tocsin.llm.source_mix import mix_sources
from tocsin.llm.text_arrays import read_table
from tocsin.llm.token_alignment import align_tokenizers
from tocsin.llm.token_archive import read_token_archive, write_token_archive
from tocsin.llm.tokens import sentencepiece_model, tokenizer_json
from tocsin.llm.url_filter import judge_urls, mine_url_rules, url_path
from tocsin.session import fresh_folder

#: Verdict, host and start of the path; the longest rule that fits a URL holds.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: Id that ends every document.
END_ID = 2

#: Score from which on a document counts as good.
GOOD_SCORE = 0.3


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page again, by its URL.

    A page's URL ends in the number of the document it shows. Rules are mined
    from pages whose document is labelled; low quality or toxic ones are bad.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(url_path("url"), r"/(\d+)(?:\.html|/)?$", 1).try_cast("long")
    labels = read_table(spark, data_dir, "labels")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labelled = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", bad.alias("bad"))
    judged = judge_urls(pages, URL_RULES, mine_url_rules(labelled))
    return judged.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def archive_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token archive and read it back: where each
    document starts, how many ids it has and their checksum."""
    path = fresh_folder(spark, "token-archive")
    write_token_archive(read_table(spark, data_dir, "documents"), path, tokenizer_json("byte_bpe_50k.json"), END_ID)
    return read_token_archive(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def report_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them to keep."""
    return duplicate_report(read_table(spark, data_dir, "documents"))


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it is in."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id",
        "source",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
    )


def held_out(doc_id: Column | str) -> Column:
    """A fifth of all documents, by checksum of the id, that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0, F.lit(False))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from a model of the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(documents, read_table(spark, data_dir, "labels").filter(~held_out("doc_id")))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it.

    Documents under ten words, or with over a fifth of their words in repeated
    windows, fail; so do those unlike the rest of their language.
    """
    judged = divergence_verdicts(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.col("diverges")).alias("kept"),
        "char_distance",
        "word_distance",
    )


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents placed in sequences of at most 4096 tokens."""
    documents = read_table(spark, data_dir, "documents")
    pieces = pack_documents(documents, tokenizer_json("word_bpe_49k.json"), END_ID, capacity=4096)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def find_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return find_collocations(read_table(spark, data_dir, "documents"), least=30, most=2000)


def compare_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model match in
    every document, with a checksum of the groups."""
    documents = read_table(spark, data_dir, "documents")
    aligned = align_tokenizers(documents, tokenizer_json("byte_bpe_50k.json"), sentencepiece_model("piece_bpe_32k.model"), digest=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def report_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share four fifths of their word pairs, and which to keep."""
    return similar_documents(read_table(spark, data_dir, "documents"), shingle=2, percent=80)
