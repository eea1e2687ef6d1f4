"""Token ids of whole texts with a stored tokenizer of the ``tokenizers`` library.

Both byte-level and word-end BPE split a text at white space, and between a
letter and a punctuation mark, before they merge anything, so a word encodes
alike wherever it stands. The encoder therefore hands each different word (with
the white space before it) to the library once and puts the texts together from
the remembered ids, with array operations.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = True
MARK = np.zeros(256, dtype=bool)
MARK[list(b"!#$%&()*+,-./:;=?@[]^_{|}~")] = True  # neither apostrophes, which start endings like 's, nor < and >
#: White space that libraries class differently; texts with it are encoded whole.
RARE_SPACE = r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200b}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"
#: Remembered pieces; beyond that number the encoder starts anew.
MOST_KEPT = 500_000
#: Longer pieces (in bytes) rarely come back and are not remembered.
LONGEST_KEPT = 64
#: Pieces that outlive a task: the first ones learnt, which are the commonest.
KEPT_BETWEEN_TASKS = 150_000
#: New pieces that go to the library in one call, whose results take much more memory than the ids.
LEARNT_AT_ONCE = 20_000
#: Bytes of text that are put together at once.
AT_ONCE = 4 << 20


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file's content, which jobs ship to the workers.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def sentencepiece_model(name: str, folder: str | None = None) -> bytes:
    """Like :func:`tokenizer_json` for a ``sentencepiece`` model."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Encoder:
    """Encodes texts to ids, each text followed by ``end_id``.

    A control token spelled out in a text gets its own id, as the library does
    by default; with ``control_as_text`` it is encoded like any other text.
    """

    def __init__(self, definition: str, end_id: int, control_as_text: bool = False):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = control_as_text
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if not (t.special and control_as_text)]
        self.control = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        #: Texts that are encoded whole: control tokens may take in the space around them.
        self.whole = "|".join([RARE_SPACE, *(re.sub(r"(\W)", r"\\\1", t) for t in added)])
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        """Ids of remembered piece ``k``: ``lengths[k]`` of ``ids`` from ``first[k]`` on; piece 0 is the end."""
        self.known: dict[bytes, int] = {}
        self.ids = np.array([self.end_id], dtype=np.uint32)
        self.lengths = np.ones(1, dtype=np.int64)

    def trim(self) -> None:
        """Give back most memory at the end of a task; the worker process goes on to other work."""
        if len(self.lengths) > KEPT_BETWEEN_TASKS:
            self.known = {p: k for p, k in self.known.items() if k < KEPT_BETWEEN_TASKS}
            self.lengths = self.lengths[:KEPT_BETWEEN_TASKS].copy()
            self.ids = self.ids[: self.lengths.sum()].copy()

    def _learn(self, pieces: list[bytes]) -> None:
        """Pieces that start with white space are encoded as one text and told
        apart by where each id ends, the others one by one."""
        texts = [p.decode() for p in pieces]
        alone = [i for i, p in enumerate(pieces) if not SPACE[p[0]] or p.isspace() or self.control.search(texts[i])]
        found = [e.ids for e in self.tokenizer.encode_batch([texts[i] for i in alone], add_special_tokens=False)]
        for i in alone:
            texts[i] = ""
        joined = self.tokenizer.encode("".join(texts), add_special_tokens=False)
        ends = np.fromiter((end for _, end in joined.offsets), dtype=np.int64, count=len(joined.ids))
        spaced = [i for i, text in enumerate(texts) if text]
        stops = np.searchsorted(ends, np.cumsum([len(texts[i]) for i in spaced]), side="right")
        self.known.update((pieces[i], k) for k, i in enumerate([*alone, *spaced], len(self.lengths)))
        self.ids = np.concatenate([self.ids, *[np.array(ids, dtype=np.uint32) for ids in found], np.array(joined.ids, dtype=np.uint32)])
        self.lengths = np.concatenate([self.lengths, [len(ids) for ids in found], np.diff(stops, prepend=0)]).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts on end and how many each text has; a null text
        has the end id only."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(sizes // AT_ONCE, prepend=0)).tolist()
        parts = [self._encode(texts[a:b]) for a, b in zip([0, *cuts], [*cuts, len(texts)]) if b > a]
        if not parts:
            return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([n for _, n in parts])

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.lengths) > MOST_KEPT:
            self._forget()
        texts = pa.concat_arrays([pc.fill_null(texts, "")])
        whole = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        text = np.frombuffer(data or b"", dtype=np.uint8)[at[0] : at[-1]]
        at = at - at[0]

        space = SPACE[text]
        begins = np.zeros(len(text) + 1, dtype=bool)
        begins[1:-1] = space[1:] & ~space[:-1] | MARK[text[1:]] & LETTER[text[:-1]]
        for i in np.flatnonzero(whole):
            begins[at[i] : at[i + 1]] = False
        begins[at] = True  # also the end of the last text
        bounds = np.flatnonzero(begins)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(text)]
        ).dictionary_encode()

        different = pieces.dictionary.to_pylist()
        new = [p for p in different if p not in self.known]
        for i in range(0, len(new), LEARNT_AT_ONCE):
            self._learn(new[i : i + LEARNT_AT_ONCE])
        codes = np.array([self.known[p] for p in different], dtype=np.int64)[pieces.indices.to_numpy()]
        for p in new:
            if len(p) > LONGEST_KEPT:
                del self.known[p]
        after = np.searchsorted(bounds, at)[1:]  # pieces up to the end of each text
        codes = np.insert(codes, after, 0)
        lengths = self.lengths[codes]
        stops = np.cumsum(lengths)
        first = (np.cumsum(self.lengths) - self.lengths)[codes]
        ids = self.ids[np.repeat(first - (stops - lengths), lengths) + np.arange(stops[-1])]
        ends = stops[after + np.arange(len(after))]
        return ids, np.diff(ends, prepend=0)


@lru_cache(maxsize=2)
def encoder(definition: str, end_id: int, control_as_text: bool = False) -> Encoder:
    """One encoder per worker process, tokenizer and setting."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition, end_id, control_as_text)
