"""Words of many texts as numbers, found with array operations.

A-Z count as a-z. Words are runs of bytes that are neither blanks nor stops;
both are ASCII, so they never cut a letter in UTF-8 apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b"\t\n\x0b\x0c\r "

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class WordCodes:
    """Word ``i`` is ``dictionary[codes[i]]``; text ``t`` has the words from
    ``firsts[t]`` up to ``firsts[t + 1]``. ``follows[i]`` says that word ``i - 1``
    is in the same text with only blanks between them."""

    codes: np.ndarray
    dictionary: pa.Array
    firsts: np.ndarray
    follows: np.ndarray


def word_codes(texts: pa.Array, blanks: bytes = BLANKS, stops: bytes = b"") -> WordCodes:
    """The words of all texts; a null text has none."""
    texts = pa.concat_arrays([pc.fill_null(texts, "")]).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    text = _LOWER[np.frombuffer(data or b"", dtype=np.uint8)[at[0] : at[-1]]]
    at = at - at[0]

    outside = np.zeros(256, dtype=bool)
    outside[list(blanks + stops)] = True
    inside = ~outside[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    opening = at[:-1][np.diff(at) > 0]
    begins[opening] = inside[opening]
    places = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    bounds = np.append(0, np.cumsum(np.flatnonzero(ends) + 1 - places))
    letters = text[inside]
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(places), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]
    ).dictionary_encode()

    firsts = np.searchsorted(places, at)
    follows = np.ones(len(places), dtype=bool)
    if stops:
        cuts = np.zeros(256, dtype=bool)
        cuts[list(stops)] = True
        after = np.searchsorted(places, np.flatnonzero(cuts[text]))
        follows[after[after < len(places)]] = False
    follows[firsts[:-1][np.diff(firsts) > 0]] = False
    return WordCodes(words.indices.to_numpy().astype(np.int64), words.dictionary, firsts, follows)


def sized_batches(batches: Iterator[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``most`` bytes; a longer row is alone."""
    held, size = [], 0
    for batch in batches:
        rows = max(1, batch.num_rows * most // max(batch.nbytes, 1))
        for at in range(0, batch.num_rows, rows):
            held.append(batch.slice(at, rows))
            size += held[-1].nbytes
            if size >= most:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)
