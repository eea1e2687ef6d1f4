"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle hashes gives two values of a signature, the
smallest and the largest hash, so half as many permutations do. Documents that
agree on a band of values meet under a key. The chance that a pair as similar as
asked for meets nowhere is below one in 100,000; all pairs are confirmed on their
full shingle sets.

Links need not be complete to connect the same documents, so groups that share a
key are first compared with one member each. Only groups whose other members then
still lie in several components are compared further, in tiles of bounded size.
Their shingle sets travel with them, so a tile confirms its pairs itself and
returns only links that join components: fewer than it has members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.llm.simhash import connected_parts
from tocsin.llm.text_arrays import few_rows_at_once
from tocsin.llm.word_codes import sized_batches, word_codes
from tocsin.session import fresh_folder

ROWS, BANDS = 6, 40  # the first half of the bands holds smallest hashes, the second half largest ones
PERMUTATIONS = ROWS * BANDS // 2
#: Differing signature bits up to which a pair is confirmed: at a similarity of
#: 0.8 they number 24 of 240 on average, and more than this once in a million.
MOST_BITS = 48
#: Members of a group that are compared in one place.
TILE = 4096
#: Shingles a member of a full tile has on average; tiles of longer documents hold fewer.
USUAL_SHINGLES = 256

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_MULTIPLIERS = np.random.default_rng(42).integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BITS = ["bits0", "bits1", "bits2", "bits3"]
_MARKED = "near_row long, doc_id long, n_shingles long, set1 long, set2 long, " + ", ".join(f"{b} long" for b in _BITS)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x = x * _B
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """The distinct word shingles of each text, as sorted 64-bit hashes. A text
    with fewer words is one shingle; one without words, or null, has none."""
    words = word_codes(texts)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words.dictionary.to_pylist()], dtype=np.uint64)[words.codes]
    counts = np.diff(words.firsts)
    left = np.repeat(words.firsts[1:], counts) - np.arange(len(hashes))  # words up to the end of the text
    value = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(shingle):
        next_word = np.append(hashes[k:], np.zeros(min(k, len(hashes)), dtype=np.uint64))
        value = np.where(left > k, value * _A + next_word, value)
    value = _mixed(value)
    ends = words.firsts[:-1] + np.where(counts >= shingle, counts - shingle + 1, np.minimum(counts, 1))
    return [np.unique(value[a:b]) for a, b in zip(words.firsts, ends)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Per non-empty set: the smallest hash under each permutation, then the largest."""
    starts = np.cumsum([0, *map(len, sets)])
    hashes = np.concatenate(sets)
    out = np.empty((2 * PERMUTATIONS, len(sets)), dtype=np.uint64)
    step = 1 << 15
    at = 0
    while at < len(sets):  # a stretch of sets that fits the processor's cache
        to = max(int(np.searchsorted(starts, starts[at] + step, side="right")) - 1, at + 1)
        part, first = hashes[starts[at] : starts[to]], starts[at:to] - starts[at]
        for k, multiplier in enumerate(_MULTIPLIERS):
            permuted = part * multiplier
            out[k, at:to] = np.minimum.reduceat(permuted, first)
            out[PERMUTATIONS + k, at:to] = np.maximum.reduceat(permuted, first)
        at = to
    return out.T


def _band_keys(values: np.ndarray) -> np.ndarray:
    bands = values.reshape(len(values), BANDS, ROWS)
    key = np.zeros(bands.shape[:2], dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        key = _mixed(key * _A + bands[:, :, row])
    return key


def value_bits(values: np.ndarray) -> np.ndarray:
    """One well-mixed bit of each signature value, in four words."""
    bits = np.zeros((len(values), 256), dtype=np.uint8)
    bits[:, : values.shape[1]] = _mixed(values) >> np.uint64(63)
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def _marks(batches: Iterable[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in sized_batches(batches):
        sets = shingle_sets(batch.column("text"), shingle)
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        full = np.flatnonzero(sizes)
        numbers = np.zeros((len(sets), 2 + len(_BITS)), dtype=np.uint64)
        keys = np.zeros((len(full), BANDS), dtype=np.uint64)
        if len(full):
            values = signatures([sets[i] for i in full])
            keys = _band_keys(values)
            numbers[full, 2:] = value_bits(values)
            numbers[full, 0] = [np.add.reduce(sets[i]) for i in full]
            numbers[full, 1] = [np.bitwise_xor.reduce(_mixed(sets[i] * _A)) for i in full]
        ends = np.cumsum(np.where(sizes > 0, BANDS, 0))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(keys.ravel().view(np.int64)))
        columns = [batch.column("near_row"), batch.column("doc_id"), pa.array(sizes)]
        columns += [pa.array(np.ascontiguousarray(column).view(np.int64)) for column in numbers.T]
        yield pa.RecordBatch.from_arrays([*columns, lists], [*[f.split()[0] for f in _MARKED.split(", ")], "keys"])


def _confirmed(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The rows ``(a, b, set_a, set_b)`` whose shingle sets are similar enough."""
    for batch in batches:
        good = []
        for pair in zip(batch.column("set_a"), batch.column("set_b")):
            one, other = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in pair)
            both = len(np.intersect1d(one, other, assume_unique=True))
            good.append(100 * both >= percent * (len(one) + len(other) - both))
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def _shingles(batches: Iterable[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in sized_batches(batches):
        sets = [s.tobytes() for s in shingle_sets(batch.column("text"), shingle)]
        yield pa.RecordBatch.from_arrays([batch.column("near_row"), pa.array(sets, pa.large_binary()).cast(pa.binary())], ["near_row", "shingles"])


def joining_links(
    row: np.ndarray, part: np.ndarray, bits: np.ndarray, sets: list[np.ndarray], percent: int
) -> list[tuple[int, int]]:
    """Links between members of a group that connect all its components that any
    similar enough pair connects. Members of the largest one need not ask."""
    parts, part, counts = np.unique(part, return_inverse=True, return_counts=True)
    asking = np.flatnonzero(part != counts.argmax())
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    starts, codes, links = np.cumsum(sizes) - sizes, None, []
    for at in range(0, len(asking), 256):
        ask = asking[at : at + 256]
        near = np.bitwise_count(bits[ask, None] ^ bits[None]).sum(axis=2, dtype=np.int64) <= MOST_BITS
        near &= 100 * np.minimum(sizes[ask, None], sizes) >= percent * np.maximum(sizes[ask, None], sizes)
        near &= part[ask, None] != part
        for one, close in zip(ask[near.any(axis=1)], near[near.any(axis=1)]):
            others = np.flatnonzero(close & (part != part[one]))
            if not len(others):
                continue
            if codes is None:
                different, codes = np.unique(np.concatenate(sets), return_inverse=True)
                own = np.zeros(len(different), dtype=bool)
            mine = codes[starts[one] : starts[one] + sizes[one]]
            own[mine] = True
            ends = np.cumsum(sizes[others])
            places = np.arange(ends[-1]) + np.repeat(starts[others] - (ends - sizes[others]), sizes[others])
            both = np.add.reduceat(own[codes[places]], ends - sizes[others], dtype=np.int64)
            own[mine] = False
            similar = others[100 * both >= percent * (sizes[one] + sizes[others] - both)]
            joined, first = np.unique(part[similar], return_index=True)
            links += [(int(row[one]), int(row[other])) for other in similar[first]]
            if len(joined):
                part[np.isin(part, joined)] = part[one]
    return links


def _tile_links(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The links of each tile; its members follow each other, perhaps over several batches."""

    def links(held: list[pa.RecordBatch]) -> list[tuple[int, int]]:
        members = pa.concat_batches(held)
        row, part, *bits = (members.column(c).to_numpy() for c in ["near_row", "part", *_BITS])
        if (part == part[0]).all():
            return []
        sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in members.column("shingles")]
        return joining_links(row, part, np.stack(bits, axis=1).view(np.uint64), sets, percent)

    def batch_of(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([link[end] for link in found], pa.int64()) for end in (0, 1)], ["a", "b"])

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        found = []
        place = np.stack([batch.column(c).to_numpy() for c in ("key", "i", "j")], axis=1)
        cuts = (np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1).tolist()
        for start, stop in zip([0, *cuts], [*cuts, len(place)]):
            if start == stop:
                continue
            if held and tuple(place[start]) != last:
                found += links(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = tuple(place[start])
        yield batch_of(found)
    if held:
        yield batch_of(links(held))


def _written(frame: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _links(texts: DataFrame, marked: DataFrame, shingle: int, percent: int, tile: int) -> DataFrame:
    """Links ``(a, b)`` between rows of ``marked``, each with a different set,
    that connect all pairs as similar as asked for."""
    keyed = marked.select("near_row", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("near_row").alias("head")).filter("n > 1")
    members = _written(keyed.join(shared, "key").select("key", "near_row", "head"), "similar-groups")
    # most texts meet no other, so only the rest are looked up from here on
    meeting = _written(members.select("near_row").distinct(), "meeting")
    asked = texts.join(meeting, "near_row", "left_semi").select("near_row", "text")
    sets = _written(asked.mapInArrow(lambda batches: _shingles(batches, shingle), "near_row long, shingles binary"), "shingles")
    marks = _written(marked.join(meeting, "near_row", "left_semi").select("near_row", "n_shingles", *_BITS), "marks")

    heads = marks.select(F.col("near_row").alias("head"), *[F.col(b).alias(f"head_{b}") for b in _BITS])
    apart = sum((F.bit_count(F.col(b).bitwiseXOR(F.col(f"head_{b}"))) for b in _BITS[1:]), F.bit_count(F.col(_BITS[0]).bitwiseXOR(F.col(f"head_{_BITS[0]}"))))
    pairs = members.filter("near_row != head").select("near_row", "head").distinct().join(marks, "near_row").join(heads, "head")
    pairs = _written(pairs.filter(apart <= MOST_BITS).select(F.col("near_row").alias("a"), F.col("head").alias("b")), "pairs")
    own, other = (sets.select(F.col("near_row").alias(end), F.col("shingles").alias(f"set_{end}")) for end in ("a", "b"))
    both = pairs.join(own, "a").join(other, "b").select("a", "b", "set_a", "set_b")
    links = _written(both.mapInArrow(lambda batches: _confirmed(batches, percent), "a long, b long"), "links")

    # every member has been compared with the head of its group, so what is left is between the others
    parts = connected_parts(links).withColumnRenamed("fp", "near_row")
    marks = marks.join(parts, "near_row", "left").withColumn("part", F.coalesce("part", "near_row"))
    others = _written(members.filter("near_row != head").select("key", "near_row").join(marks, "near_row"), "placed")
    groups = others.groupBy("key").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("n"), F.sum("n_shingles").alias("size")
    )
    tiles = F.ceil(F.greatest(F.col("n") / tile, F.col("size") / (tile * USUAL_SHINGLES)))
    unsettled = groups.filter("low != high").select("key", tiles.alias("tiles"))
    own, other = F.pmod(F.hash("near_row"), "tiles"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    dealt = others.join(unsettled, "key").select("key", "near_row", "part", *_BITS, own.alias("own"), other.alias("other"))
    dealt = dealt.select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "near_row", "part", *_BITS)
    together = dealt.join(sets, "near_row").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    new = together.mapInArrow(lambda batches: _tile_links(batches, percent), "a long, b long")
    return links.unionByName(_written(new, "links"))


def similar_documents(documents: DataFrame, shingle: int = 5, percent: int = 80, tile: int = TILE) -> DataFrame:
    """Per row of ``documents(doc_id, text)``: ``doc_id``, ``n_shingles`` (its
    distinct word shingles), ``component_id`` and ``kept``.

    Two rows link if their shingle sets share at least ``percent`` of their
    union; A-Z count as a-z. ``component_id`` is the smallest doc_id that can be
    reached, and the row that has it is kept. Texts without words, null ones
    too, link with nothing. Rows that share an id and the smallest one are all
    kept. A null id counts only if there is no other, and such rows are kept.
    """
    few_rows_at_once(documents)
    texts = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("near_row"))
    texts = _written(texts, "numbered-texts")
    marked = _written(texts.mapInArrow(lambda batches: _marks(batches, shingle), f"{_MARKED}, keys array<long>"), "signatures")
    equal = marked.filter("n_shingles > 0").groupBy("set1", "set2")
    sets = _written(equal.agg(F.min("near_row").alias("first_row"), F.min("doc_id").alias("least")), "sets")
    first = marked.join(sets.select(F.col("first_row").alias("near_row")), "near_row", "left_semi")
    parts = connected_parts(_links(texts, first, shingle, percent, tile)).withColumnRenamed("fp", "first_row")
    placed = sets.join(parts, "first_row", "left").withColumn("part", F.coalesce("part", "first_row"))
    components = placed.join(placed.groupBy("part").agg(F.min("least").alias("component_id")), "part")
    found = marked.select("doc_id", "n_shingles", "set1", "set2").join(
        components.select("set1", "set2", "component_id"), ["set1", "set2"], "left"
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
