"""Comment-level jobs: cleaning, labels, keyword flags and corpus profiles.

Each job takes the folder holding the tables and returns a DataFrame. Jobs
that write a table put it in a fresh folder under the session's shared folder
and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.keys import unix_day
from tocsin.functions.labels import TOXICITY_COLUMNS, binary_label as label_expr
from tocsin.functions.text import clean_text as clean_expr, word_tokens as tokens_expr
from tocsin.operators.corpus import distinct_comments, labelled_corpus, unlabelled_corpus
from tocsin.operators.features import top_by_total
from tocsin.operators.keyword import MAX_INLINE_ENTRIES, keyword_predict
from tocsin.operators.metrics import confusion_counts, rates
from tocsin.session import fresh_folder
from tocsin.sources.lexicon import FALLBACK_WORDS, load_lexicon as lexicon_entries
from tocsin.sources.tables import (
    read_comments,
    read_hub_samples,
    read_incoming,
    read_lexicon_lines,
)
from tocsin.plans.sql_text import clean_sql, distinct_comments_sql, flag_sql, label_sql, lexicon_sql, words_sql


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_corpus(read_comments(spark, data_dir))


def _cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text and label of every delivered row, copies included."""
    raw = read_comments(spark, data_dir)
    return raw.select(
        "comment_id", "thread_id", "posted_at", label_expr(raw).alias("label"), clean_expr("comment_text").alias("text")
    )


def _flagged_corpus(spark: SparkSession, data_dir: str, list_name: str = "core") -> DataFrame:
    """Label, keyword flag and text length per comment. Text is reduced to
    these before copies are removed, so it is never shuffled."""
    lexicon = lexicon_entries(read_lexicon_lines(spark, data_dir), [list_name])
    flagged = keyword_predict(_cleaned_rows(spark, data_dir), lexicon, list_name)
    return distinct_comments(flagged.withColumn("length", F.char_length("text")).drop("text"))


# -- cleaning, labels, tokens -------------------------------------------------


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of every distinct comment."""
    raw = distinct_comments(read_comments(spark, data_dir))
    return raw.select("comment_id", clean_expr("comment_text").alias("text"))


CLEAN_TEXT_SQL = f"SELECT comment_id, {clean_sql('comment_text')} AS text FROM {distinct_comments_sql()}"


def binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 toxicity label per distinct comment."""
    raw = read_comments(spark, data_dir)
    return distinct_comments(raw).select("comment_id", label_expr(raw).alias("label"))


BINARY_LABEL_SQL = f"SELECT comment_id, {label_sql()} AS label FROM {distinct_comments_sql()}"


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words of each comment's cleaned text, in code-point order."""
    raw = distinct_comments(read_comments(spark, data_dir))
    return raw.select("comment_id", tokens_expr(clean_expr("comment_text")).alias("tokens"))


WORD_TOKENS_SQL = (
    f"SELECT comment_id, list_sort(list_distinct({words_sql(clean_sql('comment_text'))})) AS tokens "
    f"FROM {distinct_comments_sql()}"
)


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the 'core' and 'extended' keyword lists."""
    return lexicon_entries(read_lexicon_lines(spark, data_dir))


LOAD_LEXICON_SQL = lexicon_sql()


def keyword_classify(spark: SparkSession, data_dir: str, list_name: str = "core") -> DataFrame:
    """Keyword flag of every distinct comment."""
    return _flagged_corpus(spark, data_dir, list_name).select("comment_id", "prediction")


KEYWORD_CLASSIFY_SQL = (
    f"SELECT comment_id, {flag_sql(clean_sql('comment_text'))} AS prediction FROM {distinct_comments_sql()}"
)


# -- ingestion -----------------------------------------------------------------


def ingest_labelled_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean labelled corpus and return the written table."""
    corpus = _corpus(spark, data_dir)
    path = out_dir or fresh_folder(spark, "labelled_corpus")
    corpus.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


INGEST_LABELLED_COMMENTS_SQL = (
    f"SELECT comment_id, thread_id, {clean_sql('comment_text')} AS text, {label_sql()} AS label, posted_at "
    f"FROM {distinct_comments_sql()}"
)


def ingest_unlabelled_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the latest cleaned version of each arriving comment and return it."""
    corpus = unlabelled_corpus(read_incoming(spark, data_dir))
    path = out_dir or fresh_folder(spark, "unlabelled_corpus")
    corpus.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


INGEST_UNLABELLED_COMMENTS_SQL = f"""
SELECT comment_id, thread_id, {clean_sql('comment_text')} AS text, NULL::INTEGER AS label, posted_at, arrived_at
FROM incoming_comments
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY arrived_at DESC) = 1
"""


def load_text_label_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ready text/label corpus exactly as stored (no cleaning)."""
    return read_hub_samples(spark, data_dir).select("sample_id", "text", "label")


LOAD_TEXT_LABEL_CORPUS_SQL = "SELECT sample_id, text, label FROM hub_samples"


# -- profiles -------------------------------------------------------------------


def label_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw label column: counts of 1, 0, null and out-of-range values."""
    raw = distinct_comments(read_comments(spark, data_dir).drop("comment_text"))
    aggs = []
    present = [c for c in TOXICITY_COLUMNS if c in raw.columns]
    for c in present:
        v = F.col(c)
        aggs += [
            F.count_if(v == 1).alias(f"{c}__one"),
            F.count_if(v == 0).alias(f"{c}__zero"),
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.count_if(~v.isin(0, 1)).alias(f"{c}__other"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("label_column"),
                F.col(f"{c}__one").alias("n_one"),
                F.col(f"{c}__zero").alias("n_zero"),
                F.col(f"{c}__null").alias("n_null"),
                F.col(f"{c}__other").alias("n_other"),
            )
            for c in present
        ]
    )
    return wide.select(F.inline(rows))


LABEL_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS label_column, count(*) FILTER (WHERE {c} = 1) AS n_one, "
    f"count(*) FILTER (WHERE {c} = 0) AS n_zero, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} NOT IN (0, 1)) AS n_other FROM {distinct_comments_sql()}"
    for c in TOXICITY_COLUMNS
)


def flag_rate_by_thread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per thread (null thread as one group): comments, flagged, truly toxic.

    The grouped sums are partial aggregates, so even a thread holding a large
    share of all comments costs one row per map task in the shuffle.
    """
    flagged = _flagged_corpus(spark, data_dir)
    return flagged.groupBy("thread_id").agg(
        F.count("*").alias("n_comments"),
        F.sum("prediction").cast("long").alias("n_flagged"),
        F.sum("label").cast("long").alias("n_toxic"),
        (F.sum("prediction") / F.count("*")).alias("flag_rate"),
    )


FLAG_RATE_BY_THREAD_SQL = f"""
SELECT thread_id, count(*) AS n_comments, sum(prediction)::BIGINT AS n_flagged, sum(label)::BIGINT AS n_toxic,
       sum(prediction) / count(*) AS flag_rate
FROM (SELECT thread_id, {flag_sql(clean_sql('comment_text'))} AS prediction, {label_sql()} AS label
      FROM {distinct_comments_sql()})
GROUP BY thread_id
"""


def daily_flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC posting day (null day as one group): comments and flagged comments."""
    flagged = _flagged_corpus(spark, data_dir)
    return flagged.groupBy(unix_day(F.col("posted_at")).alias("day")).agg(
        F.count("*").alias("n_comments"),
        F.sum("prediction").cast("long").alias("n_flagged"),
        (F.sum("prediction") / F.count("*")).alias("flag_rate"),
    )


DAILY_FLAG_RATE_SQL = f"""
SELECT day, count(*) AS n_comments, sum(prediction)::BIGINT AS n_flagged, sum(prediction) / count(*) AS flag_rate
FROM (SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day, {flag_sql(clean_sql('comment_text'))} AS prediction
      FROM {distinct_comments_sql()})
GROUP BY day
"""


def _token_hits(spark: SparkSession, data_dir: str, lexicon: DataFrame) -> DataFrame:
    """``(list_name, word, comment_id, label)`` for each entry found in a comment.

    Each delivered row's distinct tokens are exploded and matched against the
    lexicon with a broadcast join when it has at most ``MAX_INLINE_ENTRIES``
    entries (checked first), so tokens are never shuffled; a larger lexicon
    is joined with a shuffle.
    """
    rows = _cleaned_rows(spark, data_dir)
    tokens = rows.select("comment_id", "label", F.explode(tokens_expr("text")).alias("word"))
    small = lexicon.limit(MAX_INLINE_ENTRIES + 1).count() <= MAX_INLINE_ENTRIES
    hits = tokens.join(F.broadcast(lexicon) if small else lexicon, "word")
    return hits.dropDuplicates(["list_name", "word", "comment_id"])


def keyword_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list and entry: comments it flags, and how many are toxic or not."""
    lexicon = lexicon_entries(read_lexicon_lines(spark, data_dir), lists=None)
    hits = _token_hits(spark, data_dir, lexicon).groupBy("list_name", "word").agg(
        F.count("*").alias("n_hits"), F.sum("label").alias("n_toxic_hits")
    )
    return (
        lexicon.join(hits, ["list_name", "word"], "left")
        .select(
            "list_name",
            "word",
            F.coalesce("n_hits", F.lit(0)).cast("long").alias("n_hits"),
            F.coalesce("n_toxic_hits", F.lit(0)).cast("long").alias("n_toxic_hits"),
            F.coalesce(F.col("n_hits") - F.col("n_toxic_hits"), F.lit(0)).cast("long").alias("n_false_hits"),
        )
    )


KEYWORD_TERM_HITS_SQL = f"""
WITH lex AS ({lexicon_sql(None)}),
     toks AS (SELECT comment_id, {label_sql()} AS label,
                     unnest(list_distinct({words_sql(clean_sql('comment_text'))})) AS word
              FROM {distinct_comments_sql()})
SELECT l.list_name, l.word, count(t.comment_id)::BIGINT AS n_hits,
       coalesce(sum(t.label), 0)::BIGINT AS n_toxic_hits,
       (count(t.comment_id) - coalesce(sum(t.label), 0))::BIGINT AS n_false_hits
FROM lex l LEFT JOIN toks t ON t.word = l.word
GROUP BY l.list_name, l.word
"""


def keyword_lexicon_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the keyword filter with each list, plus the built-in list.

    Flagged comments per list come from one token/lexicon broadcast join;
    true and false negatives follow from the class totals, so no list is
    ever paired with every comment.
    """
    lines = read_lexicon_lines(spark, data_dir)
    stored = lexicon_entries(lines, lists=None)
    fallback = spark.createDataFrame([("fallback", w) for w in FALLBACK_WORDS], "list_name string, word string")
    lexicon = stored.unionByName(fallback)
    entries = lexicon.groupBy("list_name").agg(F.count("*").alias("n"))
    names = lines.select("list_name").union(fallback.select("list_name")).distinct()  # emptied lists too
    sizes = names.join(entries, "list_name", "left").select("list_name", F.coalesce("n", F.lit(0)).alias("n_entries"))
    flagged = (
        _token_hits(spark, data_dir, lexicon)
        .select("list_name", "comment_id", "label")
        .dropDuplicates(["list_name", "comment_id"])
        .groupBy("list_name")
        .agg(F.sum("label").alias("tp"), F.sum(1 - F.col("label")).alias("fp"))
    )
    totals = distinct_comments(_cleaned_rows(spark, data_dir).select("comment_id", "label")).agg(
        F.coalesce(F.sum("label"), F.lit(0)).alias("n_pos"), F.count("*").alias("n")
    ).first()
    n_pos, n_neg = int(totals.n_pos), int(totals.n - totals.n_pos)
    counts = (
        sizes.join(flagged, "list_name", "left")
        .select(
            "list_name",
            "n_entries",
            (F.lit(n_neg) - F.coalesce("fp", F.lit(0))).cast("long").alias("tn"),
            F.coalesce("fp", F.lit(0)).cast("long").alias("fp"),
            (F.lit(n_pos) - F.coalesce("tp", F.lit(0))).cast("long").alias("fn"),
            F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
        )
    )
    r = rates(counts)
    return r.select("list_name", "n_entries", "tn", "fp", "fn", "tp", "precision", "recall", "f1")


KEYWORD_LEXICON_COMPARISON_SQL = f"""
WITH lex AS ({lexicon_sql(None)}
             UNION ALL SELECT 'fallback', w FROM (VALUES ('stupid'), ('idiot'), ('hate'), ('kill'), ('dumb'), ('ugly'), ('trash')) v(w)),
     c AS (SELECT comment_id, {label_sql()} AS label,
                  list_distinct({words_sql(clean_sql('comment_text'))}) AS toks
           FROM {distinct_comments_sql()}),
     per AS (SELECT l.list_name, c.comment_id, c.label,
                    max(CASE WHEN list_contains(c.toks, l.word) THEN 1 ELSE 0 END) AS prediction
             FROM c CROSS JOIN lex l GROUP BY l.list_name, c.comment_id, c.label),
     cm AS (SELECT list_name,
                   count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
                   count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
                   count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
                   count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
            FROM per GROUP BY list_name)
SELECT cm.list_name, n.n_entries, tn::BIGINT AS tn, fp::BIGINT AS fp, fn::BIGINT AS fn, tp::BIGINT AS tp,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM cm JOIN (SELECT list_name, count(*)::BIGINT AS n_entries FROM lex GROUP BY list_name) n USING (list_name)
"""


def duplicate_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned texts shared by two or more distinct comments.

    Grouping is on the SHA-256 of the text rather than the text itself, so the
    shuffle moves a fixed 64-character key; count, min and sum are partial
    aggregates, so a text repeated across a third of the corpus stays cheap.
    """
    rows = _cleaned_rows(spark, data_dir).filter(F.col("text") != "")
    hashed = rows.select("comment_id", "label", F.sha2(F.col("text"), 256).alias("text_hash"))
    return (
        distinct_comments(hashed)
        .groupBy("text_hash")
        .agg(
            F.count("*").alias("n_comments"),
            F.min("comment_id").alias("first_comment_id"),
            F.sum("label").cast("long").alias("n_toxic"),
        )
        .filter(F.col("n_comments") >= 2)
    )


DUPLICATE_TEXT_GROUPS_SQL = f"""
SELECT sha256(text) AS text_hash, count(*) AS n_comments, min(comment_id) AS first_comment_id,
       sum(label)::BIGINT AS n_toxic
FROM (SELECT comment_id, {clean_sql('comment_text')} AS text, {label_sql()} AS label FROM {distinct_comments_sql()})
WHERE text <> ''
GROUP BY text HAVING count(*) >= 2
"""


def approx_distinct_texts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact comment count and a HyperLogLog++ estimate of distinct cleaned texts.

    Copies of a comment carry the same text and HyperLogLog ignores repeats,
    so the estimate runs over the raw rows without de-duplicating them first;
    only the exact count needs distinct ids.
    """
    raw = read_comments(spark, data_dir)
    # Apart from each other: one aggregate would keep a sketch per comment.
    exact = raw.agg(F.count_distinct("comment_id").alias("n_comments"), F.lit(1).alias("one"))
    estimate = raw.agg(
        F.approx_count_distinct(clean_expr("comment_text"), rsd).alias("n_distinct_approx"), F.lit(1).alias("one")
    )
    return exact.join(estimate, "one").drop("one")


LENGTH_BANDS = 10


def keyword_quality_by_length(spark: SparkSession, data_dir: str, bands: int = LENGTH_BANDS) -> DataFrame:
    """Keyword-filter quality per band of cleaned text length.

    Band edges are approximate quantiles of the length (``percentile_approx``
    keeps a bounded summary per task, so no task sorts the corpus); a comment
    falls in the first band whose upper edge is at least its length. Per band:
    length range, confusion counts, precision, recall and F1, showing where
    whole-word matching misses or over-flags.
    """
    flagged = _flagged_corpus(spark, data_dir)
    levels = [i / bands for i in range(1, bands)]
    edges = flagged.agg(F.percentile_approx("length", levels, 10_000).alias("e")).first()["e"] or []
    band = F.lit(len(edges) + 1)
    for i in range(len(edges), 0, -1):
        band = F.when(F.col("length") <= F.lit(int(edges[i - 1])), F.lit(i)).otherwise(band)
    per = confusion_counts(flagged.withColumn("band", band.cast("int")), ["band"])
    lengths = flagged.withColumn("band", band.cast("int")).groupBy("band").agg(
        F.count("*").alias("n"), F.min("length").alias("min_length"), F.max("length").alias("max_length")
    )
    return rates(per).join(lengths, "band").select(
        "band", "n", "min_length", "max_length", "tn", "fp", "fn", "tp", "precision", "recall", "f1"
    )


def thread_toxicity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per thread and UTC posting week (weeks start on Monday): comments,
    truly toxic ones, keyword-flagged ones and both shares.

    Null threads and null posting times form their own groups. The counts are
    partial aggregates, so a thread holding a large share of all comments
    costs one row per task and week before the shuffle.
    """
    flagged = _flagged_corpus(spark, data_dir)
    week = F.trunc(unix_day(F.col("posted_at")), "week")
    return flagged.groupBy("thread_id", week.alias("week")).agg(
        F.count("*").alias("n_comments"),
        F.sum("label").cast("long").alias("n_toxic"),
        F.sum("prediction").cast("long").alias("n_flagged"),
        (F.sum("label") / F.count("*")).alias("toxic_share"),
        (F.sum("prediction") / F.count("*")).alias("flag_share"),
    )


THREAD_TOXICITY_TREND_SQL = f"""
SELECT thread_id, date_trunc('week', CAST(timezone('UTC', posted_at) AS DATE))::DATE AS week,
       count(*) AS n_comments, sum(label)::BIGINT AS n_toxic, sum(prediction)::BIGINT AS n_flagged,
       sum(label) / count(*) AS toxic_share, sum(prediction) / count(*) AS flag_share
FROM (SELECT thread_id, posted_at, {label_sql()} AS label, {flag_sql(clean_sql('comment_text'))} AS prediction
      FROM {distinct_comments_sql()})
GROUP BY 1, 2
"""


def incoming_flag_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of keyword-flagged versions among arriving comments per UTC week
    of arrival, beside the flagged share of the stored corpus.

    Exact repeat deliveries count once. The stored share is one aggregate over
    the stored comments (a single number).
    """
    lexicon = lexicon_entries(read_lexicon_lines(spark, data_dir))
    versions = read_incoming(spark, data_dir).select(
        F.struct("comment_id", "arrived_at").alias("version"), "arrived_at", clean_expr("comment_text").alias("text")
    )
    scored = keyword_predict(versions, lexicon, "core", "text", "version").drop("text").dropDuplicates(["version"])
    stored = _flagged_corpus(spark, data_dir).agg(
        (F.sum("prediction") / F.count("*")).alias("share")
    ).first()["share"]
    return scored.groupBy(F.trunc(unix_day(F.col("arrived_at")), "week").alias("week")).agg(
        F.count("*").alias("n_versions"),
        F.sum("prediction").cast("long").alias("n_flagged"),
        (F.sum("prediction") / F.count("*")).alias("flag_share"),
        F.lit(stored).cast("double").alias("stored_flag_share"),
    )


INCOMING_FLAG_DRIFT_SQL = f"""
WITH v AS (SELECT DISTINCT comment_id, arrived_at, comment_text FROM incoming_comments),
     w AS (SELECT date_trunc('week', CAST(timezone('UTC', arrived_at) AS DATE))::DATE AS week,
                  {flag_sql(clean_sql('comment_text'))} AS prediction FROM v),
     s AS (SELECT sum({flag_sql(clean_sql('comment_text'))}) / count(*) AS stored_flag_share
           FROM {distinct_comments_sql()})
SELECT week, count(*) AS n_versions, sum(prediction)::BIGINT AS n_flagged, sum(prediction) / count(*) AS flag_share,
       (SELECT stored_flag_share FROM s) AS stored_flag_share
FROM w GROUP BY week
"""


def keyword_list_coverage_gaps(spark: SparkSession, data_dir: str, k: int = 100, list_name: str = "core") -> DataFrame:
    """Words that recur in toxic comments the keyword list misses, as
    candidates for new entries.

    For every word: how many missed toxic comments contain it and how many
    non-toxic comments do (each comment counts once per word). The ``k`` words
    in the most missed toxic comments are returned (ties by word), with the
    share of all comments holding the word that are missed toxic ones. Word
    counts are partial aggregates and the top-k is the bounded cut of
    :func:`top_by_total`.
    """
    lexicon = lexicon_entries(read_lexicon_lines(spark, data_dir), [list_name])
    flagged = keyword_predict(_corpus(spark, data_dir), lexicon, list_name)
    words = flagged.filter((F.col("label") == 1) & (F.col("prediction") == 0) | (F.col("label") == 0)).select(
        F.explode(tokens_expr("text")).alias("word"),
        ((F.col("label") == 1) & (F.col("prediction") == 0)).cast("int").alias("missed"),
    )
    per = words.groupBy("word").agg(
        F.sum("missed").cast("long").alias("n_missed_toxic"),
        F.sum(1 - F.col("missed")).cast("long").alias("n_non_toxic"),
    ).filter(F.col("n_missed_toxic") > 0)
    top = top_by_total(per, k, "word", "n_missed_toxic")
    return top.select(
        "rank", "word", "n_missed_toxic", "n_non_toxic",
        (F.col("n_missed_toxic") / (F.col("n_missed_toxic") + F.col("n_non_toxic"))).alias("missed_share"),
    )


KEYWORD_LIST_COVERAGE_GAPS_SQL = f"""
WITH c AS (SELECT {label_sql()} AS label, {flag_sql(clean_sql('comment_text'))} AS prediction,
                  list_distinct({words_sql(clean_sql('comment_text'))}) AS toks
           FROM {distinct_comments_sql()}),
     w AS (SELECT unnest(toks) AS word, CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END AS missed
           FROM c WHERE (label = 1 AND prediction = 0) OR label = 0),
     per AS (SELECT word, sum(missed)::BIGINT AS n_missed_toxic, sum(1 - missed)::BIGINT AS n_non_toxic
             FROM w GROUP BY word HAVING sum(missed) > 0)
SELECT (row_number() OVER (ORDER BY n_missed_toxic DESC, word))::INTEGER AS rank, word, n_missed_toxic, n_non_toxic,
       n_missed_toxic / (n_missed_toxic + n_non_toxic) AS missed_share
FROM per QUALIFY rank <= 100
"""
