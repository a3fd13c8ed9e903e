"""Vectorised scanning of Arrow text batches: words, their fingerprints, and rolling windows over them.

Texts are looked at as one UTF-8 byte array with offsets, so nothing is done per word in
Python. Work is cut into slices of a few megabytes of text, which bounds the memory of a
task whatever the size of a batch; only a single longer text makes a slice larger.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

#: Bytes that separate words: tab, line feed, vertical tab, form feed, carriage return, space.
SPACE_BYTES = (9, 10, 11, 12, 13, 32)

_IS_SPACE = np.zeros(256, np.bool_)
_IS_SPACE[list(SPACE_BYTES)] = True

_M1 = np.uint64(0xFF51AFD7ED558CCD)
_M2 = np.uint64(0xC4CEB9FE1A85EC53)
_S33 = np.uint64(33)


def returning_memory(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``step`` for ``mapInArrow``, with freed memory given back at its end.

    Python workers live on into later stages, where what an allocator keeps for itself would count on top.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the finaliser of MurmurHash3)."""
    x = x ^ (x >> _S33)
    x *= _M1
    x ^= x >> _S33
    x *= _M2
    x ^= x >> _S33
    return x


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at, n = 0, batch.num_rows
    while at < n:
        base = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, base + limit, side="right")))
        yield batch.slice(at, end - at)
        at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column and the n + 1 offsets of its rows; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (n + 1 values).

    ``between`` says of each byte value whether it separates words.
    """
    inside = np.zeros(len(data) + 2, np.bool_)
    np.logical_not(between[data], out=inside[1:-1])
    change = inside[1:] != inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    # A text may end in a word and the next begin with one: cut there.
    glued = np.unique(edges[inside[edges] & inside[edges + 1]])
    marks = np.flatnonzero(change)
    starts, ends = marks[0::2], marks[1::2]
    if len(glued):
        starts = np.sort(np.concatenate([starts, glued]))
        ends = np.sort(np.concatenate([ends, glued]))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit fingerprint of the bytes of each word, eight bytes at a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(data) + 1,), (1,)) if len(data) else padded.view("<u8")
    length = (ends - starts).astype(np.int64)
    keep = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], np.uint64)
    out = mix64(length.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
    out ^= eights[starts] & keep[np.minimum(length, 8)]
    out = mix64(out)
    rest = np.flatnonzero(length > 8)
    at = 8
    while len(rest):
        part = eights[starts[rest] + at] & keep[np.minimum(length[rest] - at, 8)]
        out[rest] = mix64((out[rest] + np.uint64(at)) ^ part)
        at += 8
        rest = rest[length[rest] > at]
    return out


_ODD = 0x9E3779B97F4A7C15 | 1


def window_hashes(values: np.ndarray, width: int, base: int = _ODD) -> np.ndarray:
    """Fingerprint of ``width`` consecutive values from each position on: polynomial hashes by doubling.

    The result has ``len(values) - width + 1`` entries (none if the array is shorter).
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    # h[k] covers 2^k values; the binary digits of the width say which of them make it up.
    out, covered = np.zeros(n, np.uint64), 0
    power, span, factor = values.astype(np.uint64), 1, base % (1 << 64)
    left = width
    while left:
        if left & 1:
            out = out * np.uint64(factor) + power[covered : covered + n]
            covered += span
        left >>= 1
        if left:
            power = power[:-span] * np.uint64(factor) + power[span:]
            factor = factor * factor % (1 << 64)
            span *= 2
    return mix64(out)
