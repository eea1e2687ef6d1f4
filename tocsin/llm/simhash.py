"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; documents link when theirs differ in few. Two
fingerprints within 3 bits agree on at least two of five bit blocks, so they
meet under one of ten keys. Those that share a key are compared in bit-sliced
form: one machine word holds the same bit of 64 fingerprints, carry-save
counters add up 64 distances at once, and comparisons stop once every distance
of a block is over the radius. Each block of comparisons emits a link from
each fingerprint to the smallest one it hangs together with, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.llm.text_arrays import few_rows_at_once, utf8_texts
from tocsin.session import fresh_folder

#: Fingerprints under one key that are compared in one place; more are dealt
#: to tiles of this size that together compare every pair.
TILE = 4096
#: Small groups are compared together until they hold this many fingerprints.
PACK = 1024
#: Keys with more than a tile of fingerprints are broadcast up to this many.
MOST_BROADCAST = 100_000

_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles of a text in UTF-8, A-Z lower-cased.

    A bit is set if it is set in over half of the shingles' XXH64 hashes,
    repeats included. A shorter text is one shingle; without words it is zero.
    """
    words = text.lower().split()  # of bytes: ASCII blanks only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[shingle - 1 :] or [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.ascontiguousarray(hashes[at : at + (1 << 16)])
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def simhash(text: Column | str, shingle: int = 3, seed: int = 42) -> Column:
    """:func:`fingerprint` of each text as a signed long; null counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t, shingle, seed) for t in utf8_texts(texts)], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return of(text)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows of words: bit ``j`` of word ``w`` in row ``b`` is bit ``b`` of
    fingerprint ``64 w + j``."""
    padded = np.zeros(-(-len(prints) // 64) * 64, dtype="<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def within_radius(queries: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """Per query and word of ``planes``, the 64 fingerprints within ``radius``.

    Counters start so that they overflow just above the radius, and an overflow
    sticks. Words in which every distance has overflowed are left behind.
    """
    depth = max(radius.bit_length(), 1)
    start = (1 << depth) - 1 - radius
    words = np.arange(planes.shape[1])
    over = np.zeros((len(queries), len(words)), dtype=np.uint64)
    counters = [np.full(over.shape, _FULL if start >> k & 1 else 0, dtype=np.uint64) for k in range(depth)]
    near = np.zeros(over.shape, dtype=np.uint64)
    for bit in range(64):
        flip = np.where(queries >> np.uint64(bit) & np.uint64(1), _FULL, np.uint64(0))
        carry = planes[bit, words] ^ flip[:, None]
        for counter in counters:
            carry, counter[...] = counter & carry, counter ^ carry
        over |= carry
        if bit % 8 == 7 and bit > 8:
            alive = (over != _FULL).any(axis=0)
            if not alive.any():
                return near
            if 2 * alive.sum() < len(words):
                words, over = words[alive], over[:, alive]
                counters = [c[:, alive] for c in counters]
    near[:, words] = ~over
    return near


def local_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all fingerprints with each other; per fingerprint that hangs
    together with a smaller one, the smallest such."""
    prints = np.unique(prints)
    n = len(prints)
    planes = bit_planes(prints)
    chunks = range(0, n, 64)
    near = [within_radius(prints[at : at + 64], planes, radius) for at in chunks]
    least = np.arange(n)
    while True:
        new = least.copy()
        for at, found in zip(chunks, near):
            used = np.flatnonzero(found.any(axis=0))
            linked = np.unpackbits(np.ascontiguousarray(found[:, used]).view(np.uint8), axis=1, bitorder="little")
            others = (used[:, None] * 64 + np.arange(64)).ravel()
            labels = np.where(others < n, least[np.minimum(others, n - 1)], n)
            new[at : at + 64] = np.where(linked, labels, n).min(axis=1, initial=n)
        new = np.minimum(new, least)
        new = new[new]
        if (new == least).all():
            break
        least = new
    moved = np.flatnonzero(least != np.arange(n))
    return prints[moved], prints[least[moved]]


def _links(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    def compared(held: list[np.ndarray]) -> pa.RecordBatch:
        a, b = local_links(np.concatenate(held), radius)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    held: list[np.ndarray] = []
    for batch in batches:
        lists = batch.column("prints")
        values, offsets = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
        for start, stop in zip(offsets[:-1], offsets[1:]):
            held.append(values[start:stop])
            if sum(map(len, held)) >= PACK:
                yield compared(held)
                held = []
    if held:
        yield compared(held)


def _block_keys(fp: Column, radius: int) -> Column:
    """Keys under which fingerprints within ``radius`` bits meet: the values of
    every choice of two out of ``radius + 2`` bit blocks."""
    cuts = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    keys = []
    for n, pair in enumerate(combinations(range(radius + 2), 2)):
        mask = sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in pair)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(n), fp.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def near_links(prints: DataFrame, radius: int = 3, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` whose connected parts are those of all pairs of the
    distinct longs ``fp`` that differ in at most ``radius`` bits."""
    keyed = prints.select("fp", F.explode(_block_keys(F.col("fp"), radius)).alias("key"))
    large = keyed.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > tile)
    path = fresh_folder(prints.sparkSession, "large-keys")
    large.write.parquet(path)
    large = prints.sparkSession.read.schema("key long, n long").parquet(path)
    n_large = large.count()
    if n_large:
        tiles = F.ceil(F.coalesce("n", F.lit(1)) / tile)
        own = F.pmod(F.hash("fp"), tiles)
        other = F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1))
        keyed = (
            keyed.join(F.broadcast(large) if n_large <= MOST_BROADCAST else large, "key", "left")
            .select("fp", "key", own.alias("own"), other.alias("other"))
            .select("fp", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        )
    groups = keyed.groupBy(*[c for c in keyed.columns if c != "fp"]).agg(F.collect_list("fp").alias("prints"))
    found = groups.filter(F.size("prints") > 1).select("prints").mapInArrow(
        lambda batches: _links(batches, radius), "a long, b long"
    )
    return found.distinct()


def connected_parts(links: DataFrame) -> DataFrame:
    """``(fp, part)`` for every end of ``links(a, b)``: the smallest end that it
    is connected to. Every round takes the smallest part among neighbours, then
    that part's own part, and cuts lineage in the shared checkpoint folder."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    parts = both.groupBy("a").agg(F.least("a", F.min("b")).alias("part")).withColumnRenamed("a", "fp").checkpoint()
    while True:
        near = both.join(parts, F.col("b") == F.col("fp")).groupBy("a").agg(F.min("part").alias("near"))
        closer = parts.join(near, F.col("fp") == F.col("a")).select("fp", "part", F.least("part", "near").alias("next"))
        onward = parts.select(F.col("fp").alias("next"), F.col("part").alias("onward"))
        moved = closer.join(onward, "next").select("fp", F.col("onward").alias("new"), "part").checkpoint()
        parts = moved.select("fp", F.col("new").alias("part"))
        if moved.filter("new != part").isEmpty():
            return parts


def _marked(documents: DataFrame, shingle: int, keep: list[str]) -> DataFrame:
    """The columns to keep with ``near_row``, a number, and ``near_fp``, written to
    the shared folder so that both stay the same wherever they are read."""
    few_rows_at_once(documents)
    path = fresh_folder(documents.sparkSession, "fingerprints")
    row, fp = F.monotonically_increasing_id().alias("near_row"), simhash("text", shingle).alias("near_fp")
    documents.select(*keep, row, fp).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def _components(marked: DataFrame, radius: int) -> DataFrame:
    """``(fp, part, component_id)`` for every different fingerprint."""
    prints = marked.groupBy(F.col("near_fp").alias("fp")).agg(F.min("doc_id").alias("least"))
    parts = connected_parts(near_links(prints.select("fp"), radius))
    placed = prints.join(parts, "fp", "left").select("fp", "least", F.coalesce("part", "fp").alias("part"))
    return placed.join(placed.groupBy("part").agg(F.min("least").alias("component_id")), "part").drop("least")


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Per row of ``documents(doc_id, text)``: ``doc_id``, the fingerprint
    ``fp`` and ``component_id``, the smallest doc_id among rows reachable by
    links of at most ``radius`` differing bits.

    Equal fingerprints always link, those of texts without words (null texts
    too) included. ``component_id`` is null only if no row reached has an id.
    """
    marked = _marked(documents, shingle, ["doc_id"])
    components = _components(marked, radius)
    return marked.withColumnRenamed("near_fp", "fp").join(components, "fp").select("doc_id", "fp", "component_id")


def one_of_each(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents without near-duplicates: of every connected component the
    row with the smallest doc_id stays, a null id last; of rows that tie, one.
    Only numbers are grouped; the texts move once, to their decision."""
    marked = _marked(documents, shingle, documents.columns)
    rows = marked.select("near_row", "doc_id", F.col("near_fp").alias("fp")).join(_components(marked, radius), "fp")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "near_row")).alias("first")
    stays = rows.groupBy("part").agg(first).select(F.col("first.near_row").alias("near_row"))
    return marked.join(stays, "near_row", "left_semi").select(documents.columns)
