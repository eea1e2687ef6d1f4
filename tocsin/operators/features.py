"""TF-IDF term features in long form: ``(doc, term, count)`` and ``(doc, term, weight)``.

Terms are the lowercased tokens of two or more word characters plus the
bigrams of adjacent tokens. The long form keeps every step a plain join or
aggregation: terms are counted within each document's row, and the bounded
vocabulary is broadcast to the term rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tocsin.functions.text import term_tokens
from tocsin.session import fresh_folder, shared_dir

# Vocabularies up to this size are broadcast to the executors (about 100 bytes
# per term); a larger one is joined with a shuffle.
BROADCAST_VOCABULARY = 200_000

_COUNT_FIELDS = [StructField("term", StringType()), StructField("count", LongType())]
_VECTOR_FIELDS = [StructField("idx", ArrayType(IntegerType())), StructField("val", ArrayType(DoubleType()))]


def ngram_counts(docs: DataFrame, id_col: str = "comment_id", text_col: str = "text") -> DataFrame:
    """``(id, term, count)``: occurrences of each unigram and bigram per document.

    ``docs`` has one row per document; terms are counted within it, so no table
    of all occurrences is hashed, spilled or shuffled.
    """
    schema = StructType([docs.schema[id_col], *_COUNT_FIELDS])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, terms, which, times = _counted_terms(batch.column(1))
            columns = [batch.column(0).take(pa.array(row)), terms.take(pa.array(which)), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(id_col, term_tokens(F.col(text_col)).alias("_tokens")).mapInArrow(run, schema)


def _counted_terms(tokens: pa.ListArray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Terms of each row's tokens: row numbers in order, the different terms of
    all rows, which of them each entry counts, and how often it occurs there."""
    lengths = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
    words = tokens.flatten().dictionary_encode()
    codes, n = words.indices.to_numpy().astype(np.int64), max(len(words.dictionary), 1)
    row = np.repeat(np.arange(len(tokens)), lengths)
    follows = row[1:] == row[:-1]
    pairs, pair = np.unique((codes[:-1] * n + codes[1:])[follows], return_inverse=True)
    first, second = (words.dictionary.take(pa.array(c)) for c in np.divmod(pairs, n))
    terms = pa.concat_arrays([words.dictionary, pc.binary_join_element_wise(first, second, " ")])
    which = np.concatenate([codes, len(words.dictionary) + pair])
    keys = np.concatenate([row, row[1:][follows]]) * max(len(terms), 1) + which
    keys, first, times = np.unique(keys, return_index=True, return_counts=True)
    row, which = np.divmod(keys, max(len(terms), 1))
    order = np.lexsort((first, row))  # as in the text, so sums over equal texts are equal to the last bit
    return row[order], terms, which[order], times[order]


def term_vectors(docs: DataFrame, terms: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``idx`` and ``val`` in place of the text: its TF-IDF vector.

    ``terms(term, idx, idf)`` has at most ``BROADCAST_VOCABULARY`` rows, which go
    to every task. ``val`` is count x idf of the known terms, scaled to unit
    length, in the order of ``idx``; a text without any has empty lists.
    """
    table = terms.select("term", "idx", "idf").toArrow()
    known, numbers, idf = table.column("term").combine_chunks(), table.column("idx").to_numpy(), table.column("idf").to_numpy()
    kept = [f for f in docs.schema if f.name != text_col]
    schema = StructType([*kept, *_VECTOR_FIELDS])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, found, which, times = _counted_terms(batch.column(len(kept)))
            at = pc.fill_null(pc.index_in(found, value_set=known.cast(found.type)), -1).to_numpy(zero_copy_only=False)[which]
            row, at, times = row[at >= 0], at[at >= 0], times[at >= 0]
            order = np.lexsort((numbers[at], row))
            row, at, times = row[order], at[order], times[order]
            x = times * idf[at]
            x /= np.sqrt(np.bincount(row, x * x, batch.num_rows))[row]
            ends = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (numbers[at].astype(np.int32), x)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *lists], schema.names)

    return docs.select(*[f.name for f in kept], term_tokens(F.col(text_col)).alias("_tokens")).mapInArrow(run, schema)


def term_totals(counts: DataFrame, id_col: str = "comment_id") -> DataFrame:
    """``(term, total, df)``: summed count and document frequency per term."""
    return counts.groupBy("term").agg(F.sum("count").alias("total"), F.count("*").alias("df"))


def top_by_total(totals: DataFrame, k: int, key_col: str = "term", total_col: str = "total") -> DataFrame:
    """The ``k`` rows of ``totals`` with the largest ``total_col`` (ties by
    ``key_col``), plus ``rank`` from 1, without any task sorting more than
    ``k`` rows.

    1. a histogram of totals (rows per distinct total) gives, by a running
       sum from the top, the total ``t`` of the last kept row and the number
       of rows above it. Distinct totals are few: ``n`` distinct positive
       integer totals need a grand total of at least ``n(n+1)/2``, so the
       histogram has at most about ``sqrt(2 * grand total)`` rows;
    2. every row above ``t`` is kept, and of the rows tied at ``t`` only the
       first ``k - above`` by key (a bounded top-k);
    3. the kept rows (at most ``k``) are ranked and written to the
       checkpoint folder.
    """
    if k <= 0:
        return totals.limit(0).withColumn("rank", F.lit(0))
    shared_dir(totals.sparkSession)
    # Cached only while the cut is found and the result written.
    totals = totals.persist()
    try:
        hist = totals.groupBy(total_col).agg(F.count("*").alias("_n"))
        running = Window.orderBy(F.col(total_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
        cut = (
            hist.withColumn("_cum", F.sum("_n").over(running))
            .filter(F.col("_cum") >= k)
            .orderBy(F.col(total_col).desc())
            .select(total_col, (F.col("_cum") - F.col("_n")).alias("_above"))
            .first()
        )
        if cut is None:
            kept = totals
        else:
            t, above = cut[total_col], int(cut["_above"])
            ties = totals.filter(F.col(total_col) == F.lit(t)).orderBy(key_col).limit(k - above)
            kept = totals.filter(F.col(total_col) > F.lit(t)).unionByName(ties)
        w = Window.orderBy(F.col(total_col).desc(), F.col(key_col).asc())
        # The ranked table has at most k rows; writing it once means later
        # joins read it instead of re-running the aggregation behind it.
        return kept.withColumn("rank", F.row_number().over(w).cast("int")).checkpoint(eager=True)
    finally:
        totals.unpersist()


def vocabulary(counts: DataFrame, max_features: int = 50_000) -> DataFrame:
    """``(term, rank, total, df)`` for the ``max_features`` most frequent terms.

    Ranked by total count, ties by term (code-point order), with the bounded
    top-k of :func:`top_by_total`.
    """
    return top_by_total(term_totals(counts), max_features).select("term", "rank", "total", "df")


# Periods whose totals are summed side by side, which bounds the width of a term's row.
PERIODS_AT_ONCE = 8


def past_vocabularies(
    docs: DataFrame, period_col: str, starts: Sequence[object], max_features: int = 50_000, text_col: str = "text"
) -> list[DataFrame]:
    """For each of ``starts``, the :func:`vocabulary` of all documents of earlier periods.

    Terms are counted and shuffled once for up to ``PERIODS_AT_ONCE`` starts,
    not once for each past that a document belongs to.
    """
    found = []
    for at in range(0, len(starts), PERIODS_AT_ONCE):
        group = starts[at : at + PERIODS_AT_ONCE]
        counts = ngram_counts(docs.filter(F.col(period_col) < max(group)), period_col, text_col)
        sums = []
        for i, start in enumerate(group):
            earlier = F.col(period_col) < start
            sums += [F.sum(F.when(earlier, F.col("count"))).alias(f"total_{i}"), F.count_if(earlier).alias(f"df_{i}")]
        path = fresh_folder(docs.sparkSession, "past-terms")
        counts.groupBy("term").agg(*sums).write.parquet(path)
        totals = docs.sparkSession.read.parquet(path)
        for i in range(len(group)):
            past = totals.select("term", F.col(f"total_{i}").alias("total"), F.col(f"df_{i}").alias("df"))
            found.append(top_by_total(past.filter("df > 0"), max_features).select("term", "rank", "total", "df"))
    return found


def idf_table(vocab: DataFrame, n_docs: int) -> DataFrame:
    """``(term, idf)`` with ``idf = ln((1 + n) / (1 + df)) + 1``."""
    return vocab.select("term", (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0).alias("idf"))


def _maybe_broadcast(table: DataFrame, size_bound: int) -> DataFrame:
    return F.broadcast(table) if size_bound <= BROADCAST_VOCABULARY else table


def tfidf_weights(
    counts: DataFrame, idf: DataFrame, vocab_size_bound: int, id_col: str = "comment_id"
) -> DataFrame:
    """``(id, term, weight)``: count × idf over vocabulary terms, L2-normalised.

    Terms outside the vocabulary are dropped before normalising; a document
    with no vocabulary term has no rows. The norm is a window per document,
    which stays inside the documents' existing partitioning.
    """
    kept = counts.join(_maybe_broadcast(idf, vocab_size_bound), "term").withColumn(
        "w", F.col("count") * F.col("idf")
    )
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(id_col)))
    return kept.select(id_col, "term", (F.col("w") / norm).alias("weight"))
