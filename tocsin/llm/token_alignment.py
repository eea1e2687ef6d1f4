"""How two tokenizers cut the same texts: groups of tokens that cover the same
bytes, and the links between tokens that overlap.

A is a byte-level BPE of the ``tokenizers`` library, B a ``sentencepiece`` model.
Where tokens of both end, in bytes, is found by intersecting two dictionaries
from ends to token numbers; these common ends cut both token lists into groups.
Neither tokenizer joins letters across the white space before a word, so each
different word, with that space, is aligned once per worker and remembered.

Counts of linked id pairs over the whole corpus take a second reading. The most
frequent pairs, of a fixed number, travel to all tasks; links of rarer pairs are
looked up with a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tocsin.llm.text_arrays import few_rows_at_once
from tocsin.llm.word_codes import sized_batches
from tocsin.session import fresh_folder

#: White space that a tokenizer may join to its surroundings, and the sign that
#: B writes for a space; texts with any of it are aligned whole.
_UNUSUAL = r"[\x{0b}-\x{0d}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200b}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}\x{2581}]"
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 32]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARKS = b',.:;!?")|'
#: Words remembered by a worker; beyond that number it starts anew.
MOST_KEPT = 200_000
LONGEST_KEPT = 64
LEARNT_AT_ONCE = 20_000
#: Id pairs whose counts go to every task.
BROADCAST_PAIRS = 1 << 18


def byte_level_alphabet() -> dict[str, int]:
    """The character that byte-level BPE writes for each byte: printable Latin-1
    characters stand for themselves, the others for those from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of A and of B come before each common end."""
    after_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1)))
    after_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1)))
    common = sorted(after_a.keys() & after_b.keys())
    return np.array([after_a[end] for end in common], dtype=np.int64), np.array([after_b[end] for end in common], dtype=np.int64)


def token_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token numbers of A and B whose bytes overlap, in order, and where each
    such stretch of bytes begins. Both token lists end at the same byte."""
    cuts = np.zeros((2, ends_a[-1] + 1), dtype=bool)
    cuts[0, ends_a] = cuts[1, ends_b] = cuts[:, 0] = True
    begins = np.flatnonzero(cuts[0] | cuts[1])[:-1]
    a, b = cuts[:, begins].cumsum(axis=1) - 1
    return a, b, begins


def _joined(values: pa.Array, stops: np.ndarray, by: str) -> pa.Array:
    """The strings up to each stop, joined."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, stops), pa.int32()), values), by)


class Aligner:
    """Alignments of the words met so far, by number; number 0 is no word."""

    def __init__(self, definition_a: str, model_b: bytes):
        self.a = Tokenizer.from_str(definition_a)
        self.a.encode_special_tokens = True  # control tokens spelled out in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=model_b)
        alphabet = byte_level_alphabet()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(alphabet[c] for c in name) if all(c in alphabet for c in name) else name.encode() for name in names]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        ]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in spelt], dtype=np.int64) for spelt in (self.bytes_a, self.bytes_b))
        self.sure = not any(mark in piece[1:].lstrip("▁") for piece in pieces for mark in "▁\t\n ")
        after_letter = {piece[i + 1] for piece in pieces for i in range(len(piece) - 1) if piece[i].isascii() and piece[i].isalpha()}
        self.marks = np.zeros(256, dtype=bool)
        self.marks[[m for m in _MARKS if chr(m) not in after_letter]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.groups: list[str] = [""]
        self.counts = np.zeros((1, 4), dtype=np.int64)  # tokens of A, of B, groups and links
        self.links = np.zeros(0, dtype=np.int64)  # a << 32 | b, word after word

    def links_of(self, words: np.ndarray) -> np.ndarray:
        """The links of some words on end."""
        n = self.counts[words, 3]
        first = (np.cumsum(self.counts[:, 3]) - self.counts[:, 3])[words]
        return self.links[np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())]

    def _aligned(self, text: bytes, stops: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Groups, counts and links of the parts of a text up to each of
        ``stops``, where tokens of both end. Text whose tokens spell something
        else gets no tokens."""
        ids_a = np.array(self.a.encode(text.decode(), add_special_tokens=False).ids, dtype=np.int64)
        spaced = text.startswith(b" ")
        ids_b = np.array(self.b.encode(text[spaced:].decode(), num_threads=1), dtype=np.int64)
        if not spaced and len(ids_b) and self.bytes_b[ids_b[0]] == b" ":
            ids_b = ids_b[1:]  # B puts a space before every text
        if any(b"".join([spelt[i] for i in ids.tolist()]) != text for spelt, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))):
            return [""] * len(stops), np.zeros((len(stops), 4), dtype=np.int64), np.zeros(0, dtype=np.int64)
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        after_a, after_b = token_groups(ends_a, ends_b)
        names = (_joined(pa.array(ids).cast(pa.string()), after, ",") for ids, after in ((ids_a, after_a), (ids_b, after_b)))
        names = pc.binary_join_element_wise(*names, "|")
        a, b, begins = token_links(ends_a, ends_b)
        groups = np.searchsorted(ends_a[after_a - 1], stops) + 1
        counts = np.stack([after_a[groups - 1], after_b[groups - 1], groups, np.searchsorted(begins, stops)], axis=1)
        return _joined(names, groups, ";").to_pylist(), np.diff(counts, axis=0, prepend=0), ids_a[a] << 32 | ids_b[b]

    def _together(self, words: list[bytes]) -> list[tuple[list[bytes], list[str], np.ndarray, np.ndarray]]:
        """Align words as one text. A mark must not follow a space there, so it
        gets a word of its own to follow. Where some word is spelt differently,
        halves are aligned until it stands alone."""
        parts, own = [], []
        for word in words:
            if not _SPACE[word[0]]:
                parts.append(b" a")
                own.append(False)
            parts.append(word)
            own.append(True)
        groups, counts, links = self._aligned(b"".join(parts), np.cumsum([len(w) for w in parts]))
        if len(words) > 1 and not counts[0, 0]:
            return self._together(words[: len(words) // 2]) + self._together(words[len(words) // 2 :])
        return [(words, [g for g, mine in zip(groups, own) if mine], counts[own], links[np.repeat(own, counts[:, 3])])]

    def _learn(self, words: list[bytes], alone: list[bool]) -> None:
        together = sorted([w for w, single in zip(words, alone) if not single], key=lambda w: w[0] == 10 or w[0] == 9)
        found = self._together(together) if together else []
        for word in [w for w, single in zip(words, alone) if single]:
            found += self._together([word])
        for learnt, groups, _, _ in found:
            self.known.update((w, i) for i, w in enumerate(learnt, len(self.groups)))
            self.groups += groups
        self.counts = np.concatenate([self.counts, *(counts for _, _, counts, _ in found)])
        self.links = np.concatenate([self.links, *(links for _, _, _, links in found)])

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of all texts, and where each text begins among
        them. A null or empty text has none."""
        if len(self.groups) > MOST_KEPT:
            self._forget()
        texts = pc.fill_null(pa.concat_arrays([texts]), "")
        whole = pc.match_substring_regex(texts, _UNUSUAL).to_numpy(zero_copy_only=False)
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")).cast(pa.large_binary())
        at = np.frombuffer(spaced.buffers()[1], dtype=np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
        text = np.frombuffer(spaced.buffers()[2] or b"", dtype=np.uint8)[at[0] : at[-1]]
        at = at - at[0]
        space = _SPACE[text]
        begins = np.zeros(len(text) + 1, dtype=bool)
        begins[1:-1] = space[1:] & ~space[:-1] | self.marks[text[1:]] & _LETTER[text[:-1]]
        solid = np.append(-1, np.flatnonzero(~space))
        last = solid[np.searchsorted(solid, at[1:]) - 1] + 1  # white space at the end of a text stays with its last word
        begins[last[last < at[1:]]] = False
        for i in np.flatnonzero(whole | (not self.sure)):
            begins[at[i] : at[i + 1]] = False
        begins[at] = True
        bounds = np.flatnonzero(begins)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(text)]
        ).dictionary_encode()
        different = words.dictionary.to_pylist()
        new = [w for w in different if w not in self.known]
        for i in range(0, len(new), LEARNT_AT_ONCE):
            part = new[i : i + LEARNT_AT_ONCE]
            self._learn(part, [len(w) > LONGEST_KEPT or _SPACE[w[-1]] for w in part])
        numbers = np.array([self.known[w] for w in different], dtype=np.int64)[words.indices.to_numpy()]
        for w in new:
            if len(w) > LONGEST_KEPT:
                del self.known[w]
        return numbers, np.searchsorted(bounds, at)


@lru_cache(maxsize=1)
def aligner(definition_a: str, model_b: bytes) -> Aligner:
    """One per worker process and pair of tokenizers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(definition_a, model_b)


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


def _alignments(batches: Iterable[pa.RecordBatch], a: str, b: bytes, digest: bool) -> Iterator[pa.RecordBatch]:
    """Per document its token groups, and how often it links which ids."""
    words = aligner(a, b)
    for batch in sized_batches(batches):
        numbers, firsts = words.words(batch.column("text"))
        document = np.repeat(np.arange(batch.num_rows), np.diff(firsts))
        spelt = np.bincount(document[words.counts[numbers, 0] == 0], minlength=batch.num_rows) == 0
        numbers, document = numbers[spelt[document]], document[spelt[document]]
        firsts = np.searchsorted(document, np.arange(batch.num_rows + 1))
        sums = np.append(np.zeros((1, 4), dtype=np.int64), words.counts[numbers].cumsum(axis=0), axis=0)
        totals = np.diff(sums[firsts], axis=0)
        names = []
        for first, stop in zip(firsts, firsts[1:]):
            found = ";".join([words.groups[i] for i in numbers[first:stop].tolist()])
            names.append(sha256(found.encode()).hexdigest() if digest and found else found)

        used, where = np.unique(numbers, return_inverse=True)
        pairs, codes = np.unique(words.links_of(used), return_inverse=True)
        n = words.counts[used, 3]
        begin, n_links = (np.cumsum(n) - n)[where], n[where]
        codes = codes[np.repeat(begin - (np.cumsum(n_links) - n_links), n_links) + np.arange(n_links.sum())]
        keys, times = np.unique(np.repeat(document, n_links) * len(pairs) + codes, return_counts=True)
        ends = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(pairs)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (pairs[keys % max(len(pairs), 1)], times)]
        columns = [batch.column("doc_id"), *map(pa.array, np.ascontiguousarray(totals.T)), pa.array(names, pa.string()), *lists]
        yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in _ALIGNED.split(", ")])


def _link_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, where = np.unique(batch.column("pairs").flatten().to_numpy(), return_inverse=True)
        sums = np.bincount(where, batch.column("times").flatten().to_numpy(), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(sums)], ["pair", "times"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, n, best)``: how many links of the corpus hold two ids linked
    (``pair`` is ``a * 2^32 + b``), and whether no other id of A is linked with
    ``b`` more often. Written to the shared folder."""
    found = aligned.select("pairs", "times").mapInArrow(_link_counts, "pair long, times long")
    counts = found.groupBy("pair").agg(F.sum("times").alias("n")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    path = fresh_folder(aligned.sparkSession, "pair-counts")
    counts.write.parquet(path)
    counts = aligned.sparkSession.read.schema("pair long, n long, b long").parquet(path)
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))  # at most one row per id of B
    return counts.join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def _most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs in order, counts and whether they are best, of all pairs from some
    count on, so many that at most ``most`` are taken."""
    level = F.floor(4 * F.log2("n")).cast("int")
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    held = np.cumsum([row["count"] for row in levels])
    taken = [row.level for row, n in zip(levels, held) if n <= most]
    rows = counts.filter(level >= min(taken, default=1 << 30)).sort("pair").toArrow()
    return tuple(rows.column(c).to_numpy() for c in ("pair", "n", "best"))


def align_tokenizers(
    documents: DataFrame, tokenizer_a: str, model_b: bytes, digest: bool = False, most: int = BROADCAST_PAIRS
) -> DataFrame:
    """Per row of ``documents(doc_id, text)``: ``doc_id``, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``groups``, ``n_best`` and ``count_sum``.

    ``tokenizer_a`` is the content of a tokenizer file, ``model_b`` that of a
    ``sentencepiece`` model; both encode a space and the text. ``groups`` reads
    ``a1,a2|b1;a3|b2`` in ids, or is its SHA-256 with ``digest``. ``n_best`` counts
    links whose id pair is the most frequent one of its B id, ``count_sum`` adds up
    the corpus-wide counts of all links' pairs. Null and empty texts, and those
    that the tokens don't spell, have no tokens: zeros and an empty ``groups``.
    """
    few_rows_at_once(documents)
    spark = documents.sparkSession
    path = fresh_folder(spark, "alignments")
    texts = documents.select("doc_id", "text")
    found = texts.mapInArrow(lambda batches: _alignments(batches, tokenizer_a, model_b, digest), _ALIGNED)
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    found = spark.read.schema(f"{_ALIGNED}, row long").parquet(path)
    counts = link_counts(found)
    pairs, ns, best = _most_frequent(counts, most)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            ends = np.append(0, np.cumsum(pc.list_value_length(batch.column("pairs")).to_numpy()))
            at = np.minimum(np.searchsorted(pairs, links), max(len(pairs) - 1, 0))
            known = pairs[at] == links if len(pairs) else np.zeros(len(links), dtype=bool)
            scores = np.zeros((2, len(links) + 1), dtype=np.int64)
            scores[:, 1:][:, known] = times[known] * np.stack([best[at[known]], ns[at[known]]])
            sums = np.diff(scores.cumsum(axis=1)[:, ends], axis=1)
            rest = np.append(0, np.cumsum(~known))[ends]
            rare = pa.MapArray.from_arrays(pa.array(rest, pa.int32()), pa.array(links[~known]), pa.array(times[~known]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums), rare], ["row", "n_best", "count_sum", "rare"])

    path = fresh_folder(spark, "link-scores")
    schema = "row long, n_best long, count_sum long, rare map<long,long>"
    found.select("row", "pairs", "times").mapInArrow(scored, schema).write.parquet(path)
    scores = spark.read.schema(schema).parquet(path)
    rare = scores.select("row", F.explode("rare").alias("pair", "times")).join(counts, "pair")
    rare = rare.select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    sums = scores.drop("rare").unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
