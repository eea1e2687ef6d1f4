"""A learnt quality score for documents.

Statistics of the whole text (character classes, word shapes, repetition) feed
gradient-boosted trees fitted to labelled documents. One scan of the labelled
sample fits the model; scoring is one more scan without a shuffle.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from tocsin.llm.text_arrays import few_rows_at_once, utf8_texts

#: Labelled documents that a model is fitted to, at most about this many.
MOST_LABELLED = 20_000

CLASSES = 9
#: Class of each byte: 0 blank, 1 a-z, 2 A-Z, 3 digit, 4 sentence marks,
#: 5 other ASCII marks, 6 start of a character beyond ASCII, 7 its other
#: bytes, 8 line feed.
BYTE_CLASS = np.full(256, 5, dtype=np.uint8)
BYTE_CLASS[[32, 9, 11, 12, 13]] = 0
BYTE_CLASS[97:123], BYTE_CLASS[65:91], BYTE_CLASS[48:58] = 1, 2, 3
BYTE_CLASS[list(b".,;:!?'\"()-")] = 4
BYTE_CLASS[192:], BYTE_CLASS[128:192], BYTE_CLASS[10] = 6, 7, 8


def text_statistics(text: bytes) -> list[float]:
    """Statistics of one whole text in UTF-8; an empty text gives zeros."""
    if not text:
        return [0.0] * (CLASSES + 6)
    share = np.bincount(BYTE_CLASS[np.frombuffer(text, dtype=np.uint8)], minlength=CLASSES) / len(text)
    words = text.split()
    n_words = max(len(words), 1)
    short = sum(len(w) == 1 for w in words) / n_words
    return [
        *share.tolist(),
        float(np.log1p(len(words))),
        len(text) / n_words,
        len(set(words)) / n_words,
        short,
        len(zlib.compress(text, 1)) / len(text),
        float(max(map(len, words), default=0)),
    ]


def _statistics(texts: pa.Array) -> np.ndarray:
    rows = [text_statistics(text) for text in utf8_texts(texts)]
    return np.array(rows, dtype=np.float64).reshape(len(rows), CLASSES + 6)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED
) -> BoostedTrees:
    """Fit to ``labels(doc_id, quality)`` and ``documents(doc_id, text)``.

    Rows without a label or id are left out; a null text counts as empty. With
    more than ``most_labelled`` labels, a sample chosen by the hash of the id
    is used, so the broadcast of sampled ids and the rows that reach the driver
    (a few numbers each) stay bounded. Without labels every score is 0.5.
    """
    few_rows_at_once(documents)
    known = labels.select("doc_id", F.col("quality").cast("double").alias("quality")).dropna()
    n = known.count()
    if n > most_labelled:
        known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * most_labelled / n))
    width = CLASSES + 6

    def measure(batches):
        for batch in batches:
            flat = pa.array(_statistics(batch.column("text")).ravel())
            lists = pa.FixedSizeListArray.from_arrays(flat, width).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([lists, batch.column("quality")], ["statistics", "quality"])

    sample = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "quality")
    got = sample.mapInArrow(measure, "statistics array<double>, quality double").toArrow()
    rows = np.array(got.column("statistics").to_pylist(), dtype=np.float64).reshape(got.num_rows, width)
    order = np.lexsort(rows.T)  # rows arrive in any order; sums of floats then agree between runs
    return fit_boosted_trees(rows[order], got.column("quality").to_numpy()[order])


def quality_score(model: BoostedTrees, text: Column | str = "text") -> Column:
    """Score from 0 to 1 of each whole text, higher for better ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(_statistics(texts)))

    return score.asNondeterministic()(text)  # else a filter on the score would compute it twice
