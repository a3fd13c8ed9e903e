"""Count-min sketches of everything a table's tasks see, merged from one sketch per partition.

Estimates are never too low, so what a sketch calls unique is unique. Its size is fixed: beyond
some hundred million distinct values more and more of them look repeated, which costs the exact
step behind it time but loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from kassa.llm.textscan import mix64

PART = 1 << 20


class CountMin:
    """Rows of counters of one byte, which stop at 255."""

    per_byte = 1

    def __init__(self, depth: int = 2, width_bits: int = 25):
        self.depth, self.width_bits = depth, width_bits
        self.counts = np.zeros((depth << width_bits) // self.per_byte, np.uint8)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"counts": zstandard.compress(self.counts.tobytes(), 1)}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, counts=np.frombuffer(zstandard.decompress(state["counts"]), np.uint8))

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        return (mix64(hashes + np.uint64(row + 1)) >> np.uint64(64 - self.width_bits)).astype(np.int64) + (row << self.width_bits)

    @staticmethod
    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(b > 255 - a, 255, a + b).astype(np.uint8)

    def _pack(self, cells: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return cells, np.minimum(n, 255).astype(np.uint8)

    def _read(self, cells: np.ndarray) -> np.ndarray:
        return self.counts[cells]

    def add(self, hashes: np.ndarray) -> None:
        if len(hashes):
            for row in range(self.depth):
                at, more = self._pack(*np.unique(self._cells(hashes, row), return_counts=True))
                self.counts[at] = self.merge(self.counts[at], more)

    def estimate(self, hashes: np.ndarray) -> np.ndarray:
        out = self._read(self._cells(hashes, 0))
        for row in range(1, self.depth):
            out = np.minimum(out, self._read(self._cells(hashes, row)))
        return out


class SeenTwice(CountMin):
    """Counters that stop at 2, four in a byte: one bit for seen, one for seen again."""

    per_byte = 4

    def __init__(self, depth: int = 2, width_bits: int = 27):
        super().__init__(depth, width_bits)

    @staticmethod
    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a | b | ((a & b & 0x55) << 1)

    def _pack(self, cells: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, first = np.unique(cells >> 2, return_index=True)
        bits = np.where(n > 1, 3, 1).astype(np.uint8) << (2 * (cells & 3)).astype(np.uint8)
        return at, np.bitwise_or.reduceat(bits, first)

    def _read(self, cells: np.ndarray) -> np.ndarray:
        bits = self.counts[cells >> 2] >> (2 * (cells & 3)).astype(np.uint8)
        return (bits & 1) + ((bits >> 1) & 1)


def merged_sketch(rows: DataFrame, values: Callable[[pa.RecordBatch], Iterator[np.ndarray]], make: Callable[[], CountMin] = SeenTwice) -> CountMin:
    """Count the 64-bit values that ``values`` draws from each batch of ``rows``, over the whole table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = make()
        for batch in batches:
            for hashes in values(batch):
                own.add(hashes)
        yield from _parts(range(0, len(own.counts), PART), lambda at: own.counts[at : at + PART])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, body in zip(batch["at"].to_pylist(), batch["body"].to_pylist()):
                more = np.frombuffer(zstandard.decompress(body), np.uint8)
                total[at] = combine(total[at], more) if at in total else more
        yield from _parts(total, total.get)

    out = make()
    combine = out.merge
    n = min(-(-len(out.counts) // PART), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    for row in rows.mapInArrow(count, "at bigint, body binary").repartition(n, "at").mapInArrow(add_up, "at bigint, body binary").toLocalIterator():
        part = np.frombuffer(zstandard.decompress(row.body), np.uint8)
        out.counts[row.at : row.at + len(part)] = part
    return out


def _parts(places, get: Callable[[int], np.ndarray]) -> Iterator[pa.RecordBatch]:
    for at in places:
        if (part := get(at)).any():
            yield pa.RecordBatch.from_pydict({"at": pa.array([at], pa.int64()), "body": pa.array([zstandard.compress(part.tobytes(), 1)], pa.binary())})
