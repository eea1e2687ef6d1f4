"""Packing documents into training sequences of balanced cost.

A document costs a linear part for its tokens and a quadratic one for the
attention among them. Within a task, documents in descending length go to the
cheapest sequence that still has room for them; where none has, the document
is cut and fills the rooms that are left. Only the last sequence's worth of
room per group of documents stays empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tocsin.llm.text_arrays import few_rows_at_once
from tocsin.llm.tokens import encoder

#: Cost of a token, and of a pair of tokens that attend to each other.
TOKEN_COST, PAIR_COST = 1.0, 1.0 / 1024
#: Tokens that are packed together, at least, if a task has as many.
GROUP_TOKENS = 4 << 20

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def pack(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every
    token once, in as few sequences of ``capacity`` tokens as can hold them."""
    total = int(lengths.sum())
    count = -(-total // capacity)
    room = np.full(count, capacity, dtype=np.int64)
    cost = np.zeros(count)
    pieces = []

    def put(document: int, start: int, length: int, sequence: int) -> None:
        pieces.append((document, start, length, sequence, capacity - int(room[sequence])))
        room[sequence] -= length
        cost[sequence] += TOKEN_COST * length + PAIR_COST * length * length

    for document in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[document])
        while left:
            length = min(left, capacity)
            fits = np.where(room >= length, cost, np.inf)
            sequence = int(fits.argmin())
            if room[sequence] < length:  # no sequence takes it whole: fill the largest room
                sequence = int(room.argmax())
                length = int(room[sequence])
            put(document, start, length, sequence)
            start, left = start + length, left - length
    return pieces


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Pieces of ``documents(doc_id, text)`` placed in sequences of at most
    ``capacity`` tokens.

    A document is its text's ids by the tokenizer (the content of its file; a
    null text is empty) and ``end_id``. Per piece: ``doc_id``, ``start`` in the
    document, ``length``, the ``ids`` as little-endian unsigned 32-bit numbers,
    ``doc_tokens`` of the whole document, ``sequence_id`` and ``offset`` there.
    Repeated rows are packed as often as they come; a null id stays null.
    """

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer, end_id)
        first = TaskContext.get().partitionId() << 32
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def packed_group() -> Iterator[pa.RecordBatch]:
            ids, lengths = np.concatenate(held), np.concatenate(counts)
            begins = np.cumsum(lengths) - lengths
            pieces = pack(lengths, capacity)
            for at in range(0, len(pieces), 512):
                document, start, length, sequence, offset = np.array(pieces[at : at + 512]).T
                cuts = zip((begins[document] + start).tolist(), length.tolist())
                columns = {
                    "doc_id": pa.array([doc_ids[d] for d in document.tolist()], pa.int64()),
                    "start": start,
                    "length": length,
                    "ids": pa.array([ids[a : a + n].astype("<u4").tobytes() for a, n in cuts], pa.binary()),
                    "doc_tokens": lengths[document],
                    "sequence_id": first + sequence,
                    "offset": offset,
                }
                yield pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            ids, lengths = words.encode(batch.column("text"))
            held.append(ids)
            counts.append(lengths)
            doc_ids += batch.column("doc_id").to_pylist()
            if (size := sum(map(len, held))) >= group_tokens:
                yield from packed_group()
                first += -(-size // capacity)
                doc_ids, held, counts = [], [], []
        words.trim()
        if doc_ids:
            yield from packed_group()

    few_rows_at_once(documents)
    return documents.select("doc_id", "text").mapInArrow(packed, PIECES)
