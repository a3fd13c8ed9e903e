"""Tokenising whole Arrow batches with a tokenizer of the ``tokenizers`` library.

Natural text repeats its words, so each distinct stretch (white space followed by a word) is
encoded once per Python worker and looked up afterwards. Tokens never reach from a word into
the white space after it, so the parts joined give exactly the ids of the whole text. Broadcast
an encoder and its memory of known stretches lasts from task to task.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa

from kassa.llm.textscan import _IS_SPACE, text_bytes, word_hashes

#: Stretches a worker remembers before it starts afresh (about 40 bytes each).
MEMORY = 2_000_000

#: Stretches encoded at a time: the tokenizer's results take much more memory than the ids copied out of them.
BATCH = 4096


class TextEncoder:
    """Encodes text columns to token ids, without the tokenizer's special tokens."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            self.definition = f.read()
        self.tokenizer = None

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "tokenizer": None}

    def largest_id(self) -> int:
        if self.tokenizer is None:
            self._open()
        return max(self.tokenizer.get_vocab(with_added_tokens=True).values(), default=0)

    def _open(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.definition)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.check = np.empty(0, np.uint64)
        self.at = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each has."""
        parts = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, parts), np.int64, len(parts))
        return np.fromiter(chain.from_iterable(parts), np.uint32, int(count.sum())), count

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray, check: np.ndarray) -> None:
        raw = data.tobytes()
        counts, fresh = [], [self.ids]
        for at in range(0, len(starts), BATCH):
            words = [raw[s:e].decode("utf-8") for s, e in zip(starts[at : at + BATCH].tolist(), ends[at : at + BATCH].tolist())]
            ids, count = self._tokens(words)
            fresh.append(ids)
            counts.append(count)
        count = np.concatenate(counts)
        at = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate(fresh)
        where = np.searchsorted(self.keys, keys)
        self.keys, self.check = np.insert(self.keys, where, keys), np.insert(self.check, where, check)
        self.at, self.count = np.insert(self.at, where, at), np.insert(self.count, where, count)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and the n + 1 offsets of the texts; null counts as empty."""
        if self.tokenizer is None:
            self._open()
        data, offsets = text_bytes(texts)
        starts = _stretches(data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, check = word_hashes(data, starts, ends), word_hashes(data, starts, ends, seed=1)
        distinct, first, of = np.unique(hashes, return_index=True, return_inverse=True)
        if not np.array_equal(check[first][of], check):  # two stretches with one fingerprint: take the plain way
            return self._whole(texts)
        if len(self.keys) > MEMORY:
            self._forget()
        where = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
        known = self.keys[where] == distinct if len(self.keys) else np.zeros(len(distinct), np.bool_)
        if not known.all():
            new = first[~known]
            self._learn(data, starts[new], ends[new], distinct[~known], check[new])
            where = np.searchsorted(self.keys, distinct)
        if not np.array_equal(self.check[where], check[first]):
            return self._whole(texts)
        where = where[of]
        count = self.count[where]
        total = np.concatenate([[0], np.cumsum(count)])
        source = np.repeat(self.at[where] - total[:-1], count) + np.arange(total[-1])
        return self.ids[source], total[np.searchsorted(starts, offsets)]

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = [x.ids for x in self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)]
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
        return np.fromiter((i for p in parts for i in p), np.uint32, int(offsets[-1])), offsets


def _stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut: at each text's start, and wherever white space follows a character that is none itself."""
    if not len(data):
        return np.empty(0, np.int64)
    space = _IS_SPACE[data]
    cut = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    # White space beyond ASCII (no-break and typographic spaces) belongs to the white space after it.
    wide = cut[data[cut - 1] >= 0x80]
    if len(wide):
        two, three = data[np.maximum(wide - 2, 0)], data[np.maximum(wide - 3, 0)]
        unsure = wide[((two == 0xC2) & np.isin(data[wide - 1], (0x85, 0xA0))) | np.isin(three, (0xE1, 0xE2, 0xE3))]
        cut = np.setdiff1d(cut, unsure, assume_unique=True)
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    return np.union1d(cut, begins).astype(np.int64)
