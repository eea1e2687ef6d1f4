"""Token ids, the range coder, archives and packing: exact round trips."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from made_documents import documents, empty
from tocsin.llm.packing import pack, pack_documents
from tocsin.llm.range_coder import decode_ids, encode_ids
from tocsin.llm.token_archive import read_token_archive, write_token_archive
from tocsin.llm.tokens import Encoder, tokenizer_json
from tocsin.session import fresh_folder

END = 2


def plain_ids(definition, text, control_as_text=False):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = control_as_text
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_whole_texts(documents, name):
    texts = [r.text for r in documents.select("text").collect()]
    texts += ["it's 12ab!! don't", "  a  b ", "a\n\n b\t\tc  \n", "ǅ ß ﬁ İ e\u0301 \u0301", "x" * 300 + " y", "a-b,c;d <e>f", None]
    texts += [" a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x<|endoftext|>\n y", " <|endoftext|", "<|startoftext|>a"]
    definition = tokenizer_json(name)
    for control_as_text in (False, True):
        ids, lengths = Encoder(definition, END, control_as_text).encode(pa.array(texts, pa.string()))
        want = [plain_ids(definition, text, control_as_text) for text in texts]
        assert lengths.tolist() == [len(w) for w in want]
        assert ids.tolist() == [i for w in want for i in w]


@pytest.mark.parametrize("block", [7, 8192])
def test_range_coder_round_trip(block):
    rng = np.random.default_rng(5)
    cases = [[], [5], [131_071] * 3, [400_000, 7], [0] * 9000, rng.integers(0, 131_072, 500), rng.zipf(1.3, 20_000) % 50_257, [1, 2, 3] * 4000]
    for ids in cases:
        ids = np.array(ids, dtype=np.int64)
        assert (decode_ids(encode_ids(ids, block)) == ids).all()
    assert len(encode_ids(np.array([1, 2, 3] * 4000))) < 1000
    uneven = np.random.default_rng(6).zipf(1.5, 200_000) % 5000  # better than a general compressor
    assert len(encode_ids(uneven)) < 0.95 * len(zlib.compress(uneven.astype("<u2").tobytes()))


def test_damaged_block_is_noticed():
    data = bytearray(encode_ids(np.arange(3000) % 700))
    data[-400] ^= 1  # damage made for the test
    with pytest.raises(ValueError):
        decode_ids(bytes(data))


def test_archive_returns_documents_in_order(spark, documents, empty):
    definition = tokenizer_json("byte_bpe_50k.json")
    path = fresh_folder(spark, "archive")
    write_token_archive(documents, path, definition, END, segment=2000)
    got = sorted(read_token_archive(spark, path).collect(), key=lambda r: r.start)
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    start = 0
    for row, found in zip(rows, got, strict=True):
        ids = plain_ids(definition, row.text)
        assert (found.doc_id, found.start, list(np.frombuffer(found.ids, "<u4"))) == (row.doc_id, start, ids)
        start += len(ids)
    path = fresh_folder(spark, "archive")
    write_token_archive(empty, path, definition, END)
    assert read_token_archive(spark, path).count() == 0


def test_pack_fills_sequences_and_balances_cost():
    lengths = np.random.default_rng(1).integers(1, 900, 2000)
    lengths[7] = 10_000
    pieces = pack(lengths, 1024)
    used, cost = {}, {}
    for _, _, length, sequence, offset in pieces:
        assert offset == used.get(sequence, 0)
        used[sequence] = offset + length
        cost[sequence] = cost.get(sequence, 0) + length + length * length / 1024
    assert len(used) == -(-lengths.sum() // 1024) and max(used.values()) <= 1024
    whole = sorted(c for s, c in cost.items() if used[s] == 1024)
    assert whole[len(whole) * 3 // 4] < 1.5 * whole[len(whole) // 4]


def test_packed_documents_hold_every_id_once(documents, empty):
    definition = tokenizer_json("word_bpe_49k.json")
    pieces = pack_documents(documents, definition, END, capacity=256, group_tokens=5000).collect()
    held = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == held.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        held[p.sequence_id] = p.offset + p.length
    assert max(held.values()) <= 256
    unique = [r for r in documents.collect() if r.doc_id not in (None, 9)]
    for row in unique:
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        ids = plain_ids(definition, row.text)
        assert b"".join(p.ids for p in own) == np.array(ids, "<u4").tobytes() and own[0].doc_tokens == len(ids)
    assert sum(p.length for p in pieces) == sum(len(plain_ids(definition, r.text)) for r in documents.collect())
    assert pack_documents(empty, definition, END).count() == 0
