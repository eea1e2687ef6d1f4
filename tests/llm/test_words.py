"""Phrases, similar documents and matched tokens against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from made_documents import documents, empty, prose
from tocsin.llm.collocations import COLLOCATIONS_SQL, find_collocations
from tocsin.llm.minmax_hash import joining_links, shingle_sets, signatures, similar_documents, value_bits
from tocsin.llm.token_alignment import Aligner, align_tokenizers
from tocsin.llm.tokens import sentencepiece_model, tokenizer_json
from tocsin.llm.word_codes import word_codes


def test_word_codes_match_plain_split():
    texts = ["One two,  THREE\n", None, "", " \t", "é É x", ",a,,b", "end"]
    found = word_codes(pa.array(texts), b"\t ", b",\n")
    words = [found.dictionary[int(c)].as_py().decode() for c in found.codes]
    assert words == ["one", "two", "three", "é É", "x", "a", "b", "end"]
    assert found.firsts.tolist() == [0, 3, 3, 3, 3, 5, 7, 8]
    assert found.follows.tolist() == [False, True, False, False, True, False, False, False]


def test_collocations_match_sql(documents):
    table = documents.withColumn("lang", F.when(F.col("doc_id") != 8, F.lit("en")))
    con = duckdb.connect()
    con.register("documents", table.select("lang", "text").toArrow())
    want = con.execute(COLLOCATIONS_SQL).fetchall()
    assert sorted(map(tuple, find_collocations(table).collect())) == sorted(want) and len(want) > 100
    assert {row[0] for row in want} == {"en", "und"}


def components(rows, size, percent):
    """Set size and smallest id reachable per row, by comparing every pair."""
    sets = []
    for row in rows:
        words = (row.text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    label = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {x: min((r.doc_id for r, y in zip(rows, label) if y == x and r.doc_id is not None), default=None) for x in label}
    return [(r.doc_id, len(s), least[x]) for r, s, x in zip(rows, sets, label)]


@pytest.mark.parametrize("tile", [4096, 16])
def test_similar_documents_match_all_pairs(spark, documents, tile):
    """A chain of copies, each changed a little more, beside the odd rows."""
    words = [f"w{i}" for i in range(120)]
    chain = [(1000 + i, " ".join([f"c{i}" if k < i else w for k, w in enumerate(words)])) for i in range(60)]
    table = documents.select("doc_id", "text").unionByName(spark.createDataFrame(chain, "doc_id long, text string"))
    got = similar_documents(table, shingle=2, percent=80, tile=tile).collect()
    want = components(table.collect(), 2, 80)
    assert sorted(map(str, ((r.doc_id, r.n_shingles, r.component_id) for r in got))) == sorted(map(str, want))
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_signatures_estimate_similarity():
    texts = [prose(i, 4000) for i in range(2)]
    sets = shingle_sets(pa.array([texts[0], texts[0][:15000], texts[1]]), 5)
    values = signatures(sets)
    for other in (1, 2):
        true = len(np.intersect1d(sets[0], sets[other])) / len(np.union1d(sets[0], sets[other]))
        assert abs((values[0] == values[other]).mean() - true) < 0.12


def test_a_group_returns_fewer_links_than_members():
    """Of 200 members that share most of their shingles, the first half are all
    similar enough to each other, the others to nothing."""
    texts = [" ".join(f"w{k}" for k in range(200)) + "".join(f" x{i}y{k}" for k in range(10 if i < 100 else 40)) for i in range(200)]
    sets = shingle_sets(pa.array(texts), 2)
    links = joining_links(np.arange(200), np.arange(200), value_bits(signatures(sets)), sets, 80)
    reached = {0}
    while more := {end for link in links if reached & set(link) for end in link} - reached:
        reached |= more
    assert len(links) == 99 and reached == set(range(100))


def spelt(text, a, b, words):
    """Tokens, groups and links by going through the text byte by byte."""
    ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    parts = [words.bytes_a[i] for i in ids_a], [words.bytes_b[i] for i in ids_b]
    if any(b"".join(part) != (" " + text).encode() for part in parts if text):
        ids_a, ids_b, parts = [], [], ([], [])
    at_a, at_b = ([n for n, token in enumerate(part) for _ in token] for part in parts)
    links = sorted(set(zip(at_a, at_b)))
    groups, a0, b0 = [], 0, 0
    for k in range(len(at_a)):
        if k + 1 == len(at_a) or (at_a[k] != at_a[k + 1] and at_b[k] != at_b[k + 1]):
            ends = at_a[k] + 1, at_b[k] + 1
            groups.append(",".join(map(str, ids_a[a0 : ends[0]])) + "|" + ",".join(map(str, ids_b[b0 : ends[1]])))
            a0, b0 = ends
    return len(ids_a), len(ids_b), groups, [(ids_a[i], ids_b[j]) for i, j in links]


@pytest.mark.parametrize("most", [1 << 18, 20])
def test_alignment_matches_every_byte(spark, documents, most):
    odd = ["a,b. c!\n\n d\r\nif (x);\r", "two  spaces ", "\ttab\n", "▁", "日本語 text, ½²..", "x<s> </s>", " lead", "don't 'quote' \"it\"", "\x00 nul", "é. É,"]
    table = documents.select("doc_id", "text").unionByName(spark.createDataFrame([(500 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    definition, model = tokenizer_json("byte_bpe_50k.json"), sentencepiece_model("piece_bpe_32k.model")
    a, b = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    words = Aligner(definition, model)
    found = [(r.doc_id, *spelt(r.text, a, b, words)) for r in table.collect()]
    counts = Counter(link for *_, links in found for link in links)
    top = Counter()
    for (_, id_b), n in counts.items():
        top[id_b] = max(top[id_b], n)
    want = [
        (i, n_a, n_b, len(groups), len(links), ";".join(groups), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links))
        for i, n_a, n_b, groups, links in found
    ]
    got = align_tokenizers(table, definition, model, most=most).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    digests = align_tokenizers(table, definition, model, digest=True).select("groups").collect()
    assert sorted(r.groups for r in digests) == sorted(hashlib.sha256(w[5].encode()).hexdigest() if w[5] else "" for w in want)


def test_marks_align_beside_text_that_tokens_do_not_spell():
    """A mark that ends a text with white space, a long row of marks, and marks
    learnt together with a word whose tokens spell something else; all made up."""
    definition, model = tokenizer_json("byte_bpe_50k.json"), sentencepiece_model("piece_bpe_32k.model")
    a, b = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    for texts in (["It rains. "], ["wait" + "." * 80], ["One, two.", "a▁b", "(three); four?"]):
        words = Aligner(definition, model)
        numbers, firsts = words.words(pa.array(texts))
        for text, first, stop in zip(texts, firsts, firsts[1:]):
            n_a, n_b, groups, links = spelt(text, a, b, words)
            own = numbers[first:stop]
            assert words.counts[own].sum(axis=0).tolist() == [n_a, n_b, len(groups), len(links)]
            assert ";".join(words.groups[i] for i in own) == ";".join(groups)


def test_empty_tables(empty):
    assert find_collocations(empty).count() == similar_documents(empty).count() == 0
    assert align_tokenizers(empty, tokenizer_json("byte_bpe_50k.json"), sentencepiece_model("piece_bpe_32k.model")).count() == 0
