"""Phrases whose words belong together, per language.

Phrases of up to four words are counted in sorted streams of ``(phrase,
count)``. Two reads of the corpus suffice: the first counts words and pairs, the
second only those longer phrases whose pairs are all frequent, since no phrase
is more frequent than its parts. The stream of frequent phrases is then merged
with itself in lockstep, once ordered by how phrases begin and once by how they
end, which gives the counts of both parts of every cut and of the phrases that
extend a phrase by a word. The joins sort and merge and build no hash tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.llm.text_arrays import few_rows_at_once
from tocsin.llm.word_codes import WordCodes, sized_batches, word_codes
from tocsin.session import fresh_folder

BLANKS = b"\t "
STOPS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 4
#: Bits of the filter of frequent pairs, whose size is fixed: more pairs only
#: let more rare phrases through to the count.
FILTER_BITS = 27

_STREAM = "lang string, phrase string, size int, a long"


def _hashed(words: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words.to_pylist()], dtype=np.uint64)


def _pair_places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Where the filter keeps the pair of two hashed words."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _different(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each different row of some number columns occurs first, and how
    often it occurs."""
    key, most = np.zeros(len(columns[0]), dtype=np.int64), 1
    for column in columns:
        size = int(column.max(initial=0)) + 1
        if most * size >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
            most = len(key)
        key, most = key * size + column, most * size
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return first, counts


def _counted(langs: pa.DictionaryArray, words: WordCodes, starts: np.ndarray, size: int) -> pa.RecordBatch:
    """The phrases of ``size`` words that begin at ``starts``, with their counts."""
    lang = langs.indices.to_numpy()[starts]
    first, counts = _different([lang, *[words.codes[starts + k] for k in range(size)]])
    parts = [words.dictionary.take(pa.array(words.codes[starts[first] + k])) for k in range(size)]
    phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if parts else pa.repeat(b"", len(first))
    columns = [
        langs.dictionary.take(pa.array(lang[first])),
        phrases.cast(pa.binary()).cast(pa.string()),
        pa.array(np.full(len(first), size, dtype=np.int32)),
        pa.array(counts),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "a"])


def _starts(words: WordCodes, size: int, pair: np.ndarray | None = None) -> np.ndarray:
    """First words of all phrases of a size; ``pair[i]`` says whether words
    ``i - 1`` and ``i`` are a pair that counts."""
    linked = words.follows if pair is None else words.follows & pair
    ok = np.ones(max(len(linked) - size + 1, 0), dtype=bool)
    for k in range(1, size):
        ok &= linked[k : len(ok) + k]
    return np.flatnonzero(ok)


def _count_stream(batches: Iterable[pa.RecordBatch], sizes: tuple[int, ...], frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases of some sizes; the empty phrase of size 0 stands
    for all words."""
    for batch in sized_batches(batches):
        words = word_codes(batch.column("text"), BLANKS, STOPS)
        langs = batch.column("lang").dictionary_encode().take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(words.firsts))))
        pair = None
        if frequent is not None:
            hashes = _hashed(words.dictionary)[words.codes]
            place = _pair_places(hashes[:-1], hashes[1:])
            pair = np.append([False], frequent[place >> 3] >> (place & 7) & 1 == 1)[: len(hashes)]
        for size in sizes:
            starts = _starts(words, size, pair) if size else np.arange(len(words.codes))
            counted = _counted(langs, words, starts, size)
            for at in range(0, counted.num_rows, 100_000):
                yield counted.slice(at, 100_000)


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = word_codes(batch.column("phrase"), BLANKS)
        hashes = _hashed(words.dictionary)[words.codes]
        yield pa.RecordBatch.from_arrays([pa.array(_pair_places(hashes[::2], hashes[1::2]))], ["place"])


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which every frequent pair has its bit set."""
    place = pairs.select("phrase").mapInArrow(_places, "place long").select((F.col("place") + 1).alias("place"))
    maps = place.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )  # buckets count from 1
    bitmap = np.zeros((1 << FILTER_BITS) >> 3, dtype=np.uint8)
    for row in maps.toLocalIterator():
        at = (row.bucket - 1) * len(row.bits)
        bitmap[at : at + len(row.bits)] = np.frombuffer(row.bits, dtype=np.uint8)
    return bitmap


def phrase_counts(documents: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, size, a)``: all phrases of one to four words that occur
    at least ``least`` times in their language, and per language the empty
    phrase, whose count is that of all words."""
    few_rows_at_once(documents)
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")

    def counted(sizes: tuple[int, ...], frequent: np.ndarray | None = None) -> DataFrame:
        path = fresh_folder(spark, "phrase-counts")
        stream = texts.mapInArrow(lambda batches: _count_stream(batches, sizes, frequent), _STREAM)
        summed = stream.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a"))
        summed.filter((F.col("a") >= least) | (F.col("size") == 0)).write.parquet(path)
        return spark.read.schema(_STREAM).parquet(path)

    short = counted((0, 1, 2))
    return short.unionByName(counted(tuple(range(3, LONGEST + 1)), _pair_filter(short.filter("size = 2"))))


def find_collocations(documents: DataFrame, least: int = 30, most: int = 2000, absorbed: int = 80) -> DataFrame:
    """The ``most`` best phrases of each language of ``documents(lang, text)``.

    Words are runs of anything but blanks, A-Z lower-cased; phrases never span
    ``.,;:!?`` or line ends. A phrase of 2 to 4 words that occurs ``a >= least``
    times is cut in two where ``score = 2000000 a / (l + r)`` is lowest, ``l`` and
    ``r`` being the counts of its parts (the first such cut on ties, after
    rounding down). Phrases that a longer one holds with at least ``absorbed``
    percent of their count are left out. Rows with a null language belong to
    ``und``; null texts and texts without words add nothing. Returns ``lang,
    rank, phrase, a, l, r, n, score``; ``n`` counts all words of the language.
    """
    counts = phrase_counts(documents, least)
    words = F.split("phrase", " ")
    phrases = counts.filter("size > 1").select("lang", "phrase", "size", "a", words.alias("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    k = F.col("k")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right")
    )
    by_start = counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")).hint("merge")
    by_end = counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")).hint("merge")
    cut = cuts.join(by_start, ["lang", "left"]).join(by_end, ["lang", "right"])
    cut = cut.withColumn("score", F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)"))
    weakest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # If a phrase two words longer absorbs a phrase, so does the one between them.
    longer = phrases.filter("size > 2").select(
        "lang",
        F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"),
        F.col("a").alias("extended"),
    )
    extensions = longer.groupBy("lang", "phrase").agg(F.max("extended").alias("extended")).hint("merge")
    own = weakest.join(extensions, ["lang", "phrase"], "left").filter(
        F.col("extended").isNull() | (F.col("extended").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * absorbed)
    )
    # The best of every share of a language first, so that no task ranks a whole language.
    shares = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = own.withColumn("share", F.pmod(F.hash("phrase"), F.lit(shares)))
    for group in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    totals = counts.filter("size = 0").select("lang", F.col("a").alias("n"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


#: What :func:`find_collocations` returns, in DuckDB over ``documents``.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), words AS (
    SELECT lang, list_filter(string_split_regex(piece, '[ \t]+'), lambda w: w <> '') AS w FROM pieces
), totals AS (
    SELECT lang, sum(len(w))::BIGINT AS n FROM words GROUP BY lang
), grams AS (
    SELECT lang, size, unnest(list_transform(range(1, len(w) - size + 2), lambda i: array_to_string(w[i:i + size - 1], ' '))) AS phrase
    FROM words, (VALUES (1), (2), (3), (4)) sizes(size)
), frequent AS MATERIALIZED (
    SELECT lang, size, phrase, count(*) AS a, string_split(phrase, ' ') AS w FROM grams GROUP BY lang, size, phrase HAVING count(*) >= 30
), halves AS MATERIALIZED (
    SELECT lang, phrase, a, k, array_to_string(w[1:k], ' ') AS first, array_to_string(w[k + 1:], ' ') AS rest
    FROM frequent JOIN (VALUES (1), (2), (3)) cut(k) ON k < size
), cuts AS (
    SELECT p.lang, p.phrase, p.a, k, l.a AS l, r.a AS r, ((2000000::HUGEINT * p.a) // (l.a + r.a))::BIGINT AS score
    FROM halves p JOIN frequent l ON l.lang = p.lang AND l.phrase = p.first
    JOIN frequent r ON r.lang = p.lang AND r.phrase = p.rest
), weakest AS MATERIALIZED (
    SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), inner_phrases AS MATERIALIZED (
    SELECT lang, array_to_string(w[i:j], ' ') AS phrase, max(a) AS longer
    FROM frequent JOIN (VALUES (1, 2), (1, 3), (2, 3), (2, 4), (3, 4)) part(i, j) ON j <= size AND j - i + 1 < size
    GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang) LEFT JOIN inner_phrases USING (lang, phrase)
WHERE longer IS NULL OR 100 * longer::HUGEINT < 80 * a::HUGEINT
QUALIFY rank <= 2000
"""
