"""Sampling, splitting, TF-IDF features and the linear model over the comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.operators import sampling as S
from tocsin.operators.corpus import labelled_corpus, unlabelled_corpus
from tocsin.operators.features import (
    BROADCAST_VOCABULARY, idf_table, ngram_counts as count_terms, term_vectors, tfidf_weights, vocabulary as top_terms,
)
from tocsin.operators.logreg import TextLogReg, fit_text_logreg
from tocsin.session import fresh_folder
from tocsin.sources.tables import read_comments, read_hub_samples, read_incoming
from tocsin.plans.sql_text import clean_sql, distinct_comments_sql, label_sql, lower_sql

SEED = 42
SHARE = 0.1
MAX_FEATURES = 50_000


def comments_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_corpus(read_comments(spark, data_dir))


def split_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled corpus with a ``split`` column (share 0.1, seed 42)."""
    return S.stratified_split(comments_corpus(spark, data_dir), SHARE, SEED, "comment_id")


_CORPUS_SQL = (
    f"(SELECT comment_id, thread_id, {clean_sql('comment_text')} AS text, {label_sql()} AS label, posted_at "
    f"FROM {distinct_comments_sql()})"
)


def _split_sql(corpus_sql: str, id_col: str, seed: int = SEED, share: float = SHARE) -> str:
    return f"""
(WITH d AS (SELECT * FROM {corpus_sql}),
      n AS (SELECT label, count(*) AS nc FROM d GROUP BY label),
      q AS (SELECT label, floor({share} * nc) AS base, {share} * nc - floor({share} * nc) AS frac FROM n),
      lft AS (SELECT ceil({share} * (SELECT sum(nc) FROM n)) - (SELECT sum(base) FROM q) AS k),
      rq AS (SELECT label, base + CASE WHEN row_number() OVER (ORDER BY frac DESC, label) <= (SELECT k FROM lft)
                                     THEN 1 ELSE 0 END AS quota FROM q),
      r AS (SELECT d.*, row_number() OVER (PARTITION BY d.label
                                           ORDER BY md5('{seed}:split:' || {id_col}::VARCHAR), {id_col}) AS rn
            FROM d)
 SELECT r.*, CASE WHEN rn <= quota THEN 'validation' ELSE 'train' END AS split FROM r JOIN rq USING (label))
"""


# -- sampling and splitting -------------------------------------------------------


def sample_exact(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = SEED) -> DataFrame:
    """Seeded sample of exactly ``min(n, rows)`` rows of the text/label corpus."""
    hub = read_hub_samples(spark, data_dir).select("sample_id", "text", "label")
    return S.sample_exact(hub, n, seed, "sample_id")


def _sample_sql(n: int = 10_000, seed: int = SEED) -> str:
    return (
        f"(SELECT sample_id, text, label FROM hub_samples "
        f"QUALIFY row_number() OVER (ORDER BY md5('{seed}:sample:' || sample_id::VARCHAR), sample_id) <= {n})"
    )


SAMPLE_EXACT_SQL = f"SELECT * FROM {_sample_sql()}"


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_comments(spark, data_dir).select("comment_id", "label", "split")


STRATIFIED_SPLIT_SQL = f"SELECT comment_id, label, split FROM {_split_sql(_CORPUS_SQL, 'comment_id')}"


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.class_distribution(split_comments(spark, data_dir))


CLASS_DISTRIBUTION_SQL = f"""
SELECT split, count(*) AS n, count(*) FILTER (WHERE label = 0) AS n_neg, count(*) FILTER (WHERE label = 1) AS n_pos,
       count(*) FILTER (WHERE label = 1) / count(*) AS toxic_share
FROM {_split_sql(_CORPUS_SQL, 'comment_id')} GROUP BY split
"""

PREFIX_SIZES = (200, 500, 1000, 2000, 4000, 6000)


def train_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_comments(spark, data_dir).filter(F.col("split") == "train")
    return S.train_prefixes(train, PREFIX_SIZES, SEED, "comment_id")


TRAIN_PREFIXES_SQL = f"""
WITH t AS (SELECT comment_id, label,
                  row_number() OVER (ORDER BY md5('{SEED}:prefix:' || comment_id::VARCHAR), comment_id) AS rn
           FROM {_split_sql(_CORPUS_SQL, 'comment_id')} WHERE split = 'train'),
     m AS (SELECT count(*) AS m FROM t),
     s AS (SELECT DISTINCT size FROM (SELECT unnest([{', '.join(map(str, PREFIX_SIZES))}]) AS size
                                      UNION ALL SELECT m FROM m) WHERE size <= (SELECT m FROM m)),
     p AS (SELECT s.size::INTEGER AS size, t.comment_id, t.label FROM s JOIN t ON t.rn <= s.size)
SELECT * FROM p WHERE size IN (SELECT size FROM p GROUP BY size HAVING min(label) <> max(label))
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.class_weights(comments_corpus(spark, data_dir))


CLASS_WEIGHTS_SQL = f"""
SELECT label, count(*) AS n_rows, sum(count(*)) OVER () / (2 * count(*)) AS weight
FROM {_CORPUS_SQL} GROUP BY label
"""


# -- term features ------------------------------------------------------------------


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_terms(comments_corpus(spark, data_dir))


_TERMS_SQL = f"""
(WITH toks AS (SELECT comment_id,
                      regexp_extract_all({lower_sql('text')}, '[\\p{{L}}\\p{{N}}_]{{2,}}') AS t FROM {_CORPUS_SQL}),
      terms AS (SELECT comment_id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term
                FROM toks)
 SELECT comment_id, term, count(*) AS count FROM terms GROUP BY comment_id, term)
"""
NGRAM_COUNTS_SQL = f"SELECT * FROM {_TERMS_SQL}"


def vocabulary(spark: SparkSession, data_dir: str, max_features: int = MAX_FEATURES) -> DataFrame:
    return top_terms(count_terms(comments_corpus(spark, data_dir)), max_features)


_VOCAB_SQL = f"""
(SELECT term, (row_number() OVER (ORDER BY total DESC, term))::INTEGER AS rank, total::BIGINT AS total, df
 FROM (SELECT term, sum(count) AS total, count(*) AS df FROM {_TERMS_SQL} GROUP BY term)
 QUALIFY rank <= {MAX_FEATURES})
"""
VOCABULARY_SQL = f"SELECT * FROM {_VOCAB_SQL}"


def idf(spark: SparkSession, data_dir: str, max_features: int = MAX_FEATURES) -> DataFrame:
    corpus = comments_corpus(spark, data_dir)
    return idf_table(top_terms(count_terms(corpus), max_features), corpus.count())


_IDF_SQL = f"""
(SELECT term, ln((1 + (SELECT count(*) FROM {_CORPUS_SQL})) / (1 + df)) + 1 AS idf FROM {_VOCAB_SQL})
"""
IDF_SQL = f"SELECT * FROM {_IDF_SQL}"


def tfidf_vectors(spark: SparkSession, data_dir: str, max_features: int = MAX_FEATURES) -> DataFrame:
    corpus = comments_corpus(spark, data_dir)
    vocab = top_terms(count_terms(corpus), max_features)
    if max_features > BROADCAST_VOCABULARY:
        return tfidf_weights(count_terms(corpus), idf_table(vocab, corpus.count()), max_features)
    terms = vocab.join(idf_table(vocab, corpus.count()), "term").select("term", (F.col("rank") - 1).alias("idx"), "idf")
    vectors = term_vectors(corpus.select("comment_id", "text"), terms)
    entries = vectors.select("comment_id", F.inline(F.arrays_zip("idx", F.col("val").alias("weight"))))
    return entries.join(F.broadcast(terms), "idx").select("comment_id", "term", "weight")


TFIDF_VECTORS_SQL = f"""
SELECT comment_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY comment_id)) AS weight
FROM (SELECT c.comment_id, c.term, c.count * i.idf AS w FROM {_TERMS_SQL} c JOIN {_IDF_SQL} i USING (term))
"""


def approx_frequent_terms(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The ``k`` most frequent terms with their totals, ranked by total then term.

    Totals are exact partial-aggregate sums (a per-task combiner before the
    shuffle by term), which meets the estimate's error bound with zero error;
    the ranking is a bounded top-``k``.
    """
    totals = top_terms(count_terms(comments_corpus(spark, data_dir)), k)
    return totals.select("rank", "term", F.col("total").alias("total_approx"))


# -- linear model --------------------------------------------------------------------


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_comments(spark, data_dir).filter(F.col("split") == "train")


def fit_split_model(spark: SparkSession, data_dir: str, C: float = 1.0) -> TextLogReg:
    return fit_text_logreg(_train_rows(spark, data_dir), MAX_FEATURES, C, balanced=True)


def logreg_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on the training split, save the model, return its coefficients."""
    model = fit_split_model(spark, data_dir)
    path = out_dir or fresh_folder(spark, "logreg_model")
    model.save(path)
    return TextLogReg.load(spark, path).coefficients()


def logreg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split and score the validation comments."""
    split = split_comments(spark, data_dir)
    model = fit_text_logreg(split.filter(F.col("split") == "train"), MAX_FEATURES, 1.0, balanced=True)
    return model.score(split.filter(F.col("split") == "validation"))


def train_and_save_text_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on every labelled comment, save, reload and check the coefficients.

    Returns ``(term, idf, coefficient)`` of the reloaded model, with the
    intercept as the row whose term is null.
    """
    corpus = comments_corpus(spark, data_dir)
    model = fit_text_logreg(corpus, MAX_FEATURES, 1.0, balanced=True)
    path = out_dir or fresh_folder(spark, "text_model")
    model.save(path)
    loaded = TextLogReg.load(spark, path)
    if loaded.intercept != model.intercept:
        raise RuntimeError("reloaded intercept differs from the fitted one")
    mismatch = (
        model.terms.select("term", F.col("coefficient").alias("a"))
        .join(loaded.terms.select("term", F.col("coefficient").alias("b")), "term", "full")
        .filter(~F.col("a").eqNullSafe(F.col("b")))
        .limit(1)
        .count()
    )
    if mismatch:
        raise RuntimeError("reloaded coefficients differ from the fitted ones")
    icpt = spark.createDataFrame([(None, None, loaded.intercept)], "term string, idf double, coefficient double")
    return loaded.terms.select("term", "idf", "coefficient").unionByName(icpt)


def saved_text_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> TextLogReg:
    """Load the model at ``model_dir``; without one, train it on the comments first."""
    if model_dir is None:
        model_dir = fresh_folder(spark, "text_model")
        train_and_save_text_model(spark, data_dir, model_dir)
    return TextLogReg.load(spark, model_dir)


def score_incoming_with_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Score the latest version of each incoming comment with the saved model."""
    model = saved_text_model(spark, data_dir, model_dir)
    latest = unlabelled_corpus(read_incoming(spark, data_dir))
    path = out_dir or fresh_folder(spark, "incoming_scores")
    model.score(latest).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def top_weighted_terms(spark: SparkSession, data_dir: str, k: int = 50, model_dir: str | None = None) -> DataFrame:
    """The ``k`` terms pushing most toward toxic and most toward non-toxic."""
    terms = saved_text_model(spark, data_dir, model_dir).terms.select("term", "coefficient")
    up = terms.orderBy(F.col("coefficient").desc(), F.col("term")).limit(k)
    down = terms.orderBy(F.col("coefficient").asc(), F.col("term")).limit(k)
    wu = Window.orderBy(F.col("coefficient").desc(), F.col("term"))
    wd = Window.orderBy(F.col("coefficient").asc(), F.col("term"))
    ranked_up = up.select(
        F.lit("toxic").alias("direction"), F.row_number().over(wu).cast("int").alias("rank"), "term", "coefficient"
    )
    ranked_down = down.select(
        F.lit("non_toxic").alias("direction"), F.row_number().over(wd).cast("int").alias("rank"), "term", "coefficient"
    )
    return ranked_up.unionByName(ranked_down)
