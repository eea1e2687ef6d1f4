"""Adaptive context-mixing range coder for token ids, in NumPy.

Ids are cut into blocks that are coded side by side, one id of every block per
step, so each step is a handful of array operations. Order 0 is how often each
id occurs in all of them, a table that goes ahead of the blocks. Beside it, a
block starts with an empty model and learns as it goes: order 2 and order 1
predict the id that last followed the same two ids, or the same one, each with a
confidence from 0 to 3. How far the predictions are trusted is itself learnt per
pair of confidences, and the mixture sets the intervals of the range coder.
Every block carries the checksum of its ids.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048

_DIGIT = 31  # bits of an output word; the top bit takes carries while coding
_LOW = np.uint64((1 << _DIGIT) - 1)
_SLOT_BITS = 8
_SHARE_BITS = 20  # of order 0; a segment has fewer different ids than that allows
_SLOTS = 1024  # entries of a block's table of predictions, per order


def _shares(counts: np.ndarray) -> np.ndarray:
    """Where each id's interval of order 0 begins, and the end of the last one."""
    spread = (1 << _SHARE_BITS) - len(counts)
    if spread < 0:
        raise ValueError(f"more than {1 << _SHARE_BITS} different ids in one segment")
    return np.concatenate([[0], np.cumsum(1 + counts * spread // max(int(counts.sum()), 1))])


class _Model:
    """Predictions for the next id of each of ``n`` blocks."""

    def __init__(self, n: int):
        self.row = np.arange(n, dtype=np.int32) * _SLOTS
        self.lane = np.arange(n, dtype=np.int32)
        self.tables = np.zeros((2, n * _SLOTS), dtype=np.int32)  # id * 4 + confidence
        self.trust = np.full((2, n * 16), 1 << 12, dtype=np.int32)  # 16-bit chance that order 2, then order 1, is right
        self.before = np.zeros((2, n), dtype=np.int32)

    def predict(self, n: int) -> None:
        last, older = self.before[:, :n]
        row = self.row[:n]
        self.at = (row + ((last * 4051 + older * 3001 >> 3) & (_SLOTS - 1)), row + (last * 4051 >> 3 & (_SLOTS - 1)))
        self.entries = self.tables[0][self.at[0]], self.tables[1][self.at[1]]
        self.guess = self.entries[0] >> 2, self.entries[1] >> 2
        self.context = self.lane[:n] * 16 + (self.entries[0] & 3) * 4 + (self.entries[1] & 3)
        sure, less = self.trust[0][self.context], self.trust[1][self.context]
        # intervals of 1 to 254 of 256 parts: order 2 is right, order 1 is, neither
        self.first = 1 + (sure * 252 >> 16)
        self.second = self.first + 1 + (less * (254 - self.first) >> 16)

    def learn(self, ids: np.ndarray, slot: np.ndarray) -> None:
        for order in (0, 1):
            entry = self.entries[order]
            sure = entry & 3
            missing = np.where(sure > 0, entry - 1, ids * 4)
            self.tables[order][self.at[order]] = np.where(self.guess[order] == ids, entry + (sure < 3), missing)
        chance = self.trust[0][self.context]
        self.trust[0][self.context] = chance + (((slot == 0) * 65535 - chance) >> 5)
        chance = self.trust[1][self.context]
        self.trust[1][self.context] = np.where(slot == 0, chance, chance + (((slot == 1) * 65535 - chance) >> 5))
        n = len(ids)
        self.before[1, :n] = self.before[0, :n]
        self.before[0, :n] = ids


def _lanes(lengths: np.ndarray) -> list[int]:
    """Blocks still running at each step; only the last block can be short."""
    full, last = len(lengths), int(lengths[-1])
    return [full] * last + [full - 1] * (int(lengths[0]) - last)


def encode_ids(ids: np.ndarray, block: int = BLOCK) -> bytes:
    """Code non-negative ids below 2**29; no ids give no bytes."""
    if not len(ids):
        return b""
    n = -(-len(ids) // block)
    lengths = np.full(n, min(block, len(ids)), dtype=np.int64)
    lengths[-1] = len(ids) - block * (n - 1)
    grid = np.zeros((n, lengths[0]), dtype=np.int32)
    grid.ravel()[: len(ids)] = ids
    columns = np.ascontiguousarray(grid.T)
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    shares = _shares(counts[known])
    place = np.zeros(len(counts), dtype=np.int32)
    place[known] = np.arange(len(known))

    model = _Model(n)
    low, size = np.zeros(n, dtype=np.uint64), np.full(n, 1 << 62, dtype=np.uint64)
    words = np.zeros((n, int(lengths[0]) + 4), dtype=np.uint32)
    at = np.zeros(n, dtype=np.int64)
    for column, active in zip(columns, _lanes(lengths)):
        column, lo, r = column[:active], low[:active], size[:active]
        model.predict(active)
        slot = np.where(model.guess[0] == column, 0, np.where(model.guess[1] == column, 1, 2))
        start = np.where(slot == 0, 0, np.where(slot == 1, model.first, model.second))
        stop = np.where(slot == 0, model.first, np.where(slot == 1, model.second, 256))
        r >>= np.uint64(_SLOT_BITS)
        lo += start.astype(np.uint64) * r
        r *= (stop - start).astype(np.uint64)

        missed = np.flatnonzero(slot == 2)
        symbols = place[column[missed]]
        first = shares[symbols]
        part = r[missed] >> np.uint64(_SHARE_BITS)
        lo[missed] += first.astype(np.uint64) * part
        r[missed] = part * (shares[symbols + 1] - first).astype(np.uint64)

        full = np.flatnonzero(r <= _LOW)
        words[full, at[full]] = lo[full] >> np.uint64(_DIGIT)
        at[full] += 1
        lo[full] = (lo[full] & _LOW) << np.uint64(_DIGIT)
        r[full] <<= np.uint64(_DIGIT)
        model.learn(column, slot)
    lanes = np.arange(n)
    words[lanes, at], words[lanes, at + 1] = low >> np.uint64(_DIGIT), low & _LOW
    at += 2
    while (carry := words >> np.uint32(_DIGIT)).any():
        words &= np.uint32(_LOW)
        words[:, :-1] += carry[:, 1:]

    sums = [zlib.crc32(row[:length].astype("<u4").tobytes()) for row, length in zip(grid, lengths)]
    table = zlib.compress(np.concatenate([np.diff(known, prepend=0), counts[known]]).astype("<u4").tobytes())
    head = np.array([[n, len(known), len(table)], *zip(lengths, at, sums)], dtype="<u4")
    body = words[np.arange(words.shape[1]) < at[:, None]]
    return head.tobytes() + body.tobytes() + table


def decode_ids(data: bytes) -> np.ndarray:
    """The ids that :func:`encode_ids` coded; ``ValueError`` if a block's ids
    don't match its checksum."""
    if not data:
        return np.zeros(0, dtype=np.int64)
    n, different, size = np.frombuffer(data[:12], dtype="<u4").tolist()
    numbers = np.frombuffer(data[:-size], dtype="<u4")
    try:
        gaps, counts_of = np.frombuffer(zlib.decompress(data[-size:]), dtype="<u4").astype(np.int64).reshape(2, different)
    except (zlib.error, ValueError) as e:
        raise ValueError("the id table of a token archive is damaged") from e
    known, shares = np.cumsum(gaps), _shares(counts_of)
    holder = np.repeat(np.arange(different, dtype=np.int32), np.diff(shares))
    lengths, counts, sums = numbers[3 : 3 * n + 3].reshape(n, 3).astype(np.int64).T
    body = np.concatenate([numbers[3 * n + 3 :], np.zeros(4, dtype="<u4")]).astype(np.uint64)
    at = np.cumsum(counts) - counts
    code = body[at] << np.uint64(_DIGIT) | body[at + 1]
    at, last = at + 2, np.uint64(len(body) - 1)
    size = np.full(n, 1 << 62, dtype=np.uint64)
    columns = np.zeros((int(lengths[0]), n), dtype=np.int32)
    model = _Model(n)
    for step, active in enumerate(_lanes(lengths)):
        x, r = code[:active], size[:active]
        model.predict(active)
        r >>= np.uint64(_SLOT_BITS)
        first, second = model.first.astype(np.uint64) * r, model.second.astype(np.uint64) * r
        slot = (x >= first).astype(np.int64) + (x >= second)
        ids = np.where(slot == 0, model.guess[0], model.guess[1])
        x -= np.where(slot == 0, np.uint64(0), np.where(slot == 1, first, second))
        r *= np.where(slot == 0, model.first, np.where(slot == 1, model.second - model.first, 256 - model.second)).astype(np.uint64)

        missed = np.flatnonzero(slot == 2)
        part = r[missed] >> np.uint64(_SHARE_BITS)
        symbols = holder[np.minimum(x[missed] // part, np.uint64(len(holder) - 1)).astype(np.int64)]  # damaged data stays in range
        first = shares[symbols]
        ids[missed] = known[symbols]
        x[missed] -= first.astype(np.uint64) * part
        r[missed] = part * (shares[symbols + 1] - first).astype(np.uint64)

        full = np.flatnonzero(r <= _LOW)
        x[full] = x[full] << np.uint64(_DIGIT) | body[np.minimum(at[full], int(last))]
        at[full] += 1
        r[full] <<= np.uint64(_DIGIT)
        columns[step, :active] = ids
        model.learn(ids, slot)
    grid = np.ascontiguousarray(columns.T)
    for block, (row, length, total) in enumerate(zip(grid, lengths, sums)):
        if zlib.crc32(row[:length].astype("<u4").tobytes()) != total:
            raise ValueError(f"block {block} of a token archive is damaged")
    return grid.ravel()[: int(lengths.sum())]
