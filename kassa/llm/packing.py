"""Packing tokenised documents into fixed-length training sequences with little padding.

Every full window's worth of a document becomes a sequence of its own. What is left over is
placed by the sum-of-squares rule of online bin packing: of all fill levels that have room,
take the one that leaves the smallest sum of squared counts of partly filled sequences per
level. An array holds those counts, so a placement costs the same however many sequences are
open. Sequences that never fill are poured into one another at the end of a task, so padding
is left to at most one sequence, which is cut at powers of two instead.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.encoder import TextEncoder
from kassa.llm.textscan import returning_memory, slices
from kassa.sources.tables import table_path

#: Partly filled sequences a task keeps open; beyond it they are poured together, which bounds memory.
MOST_OPEN = 4096

#: Bytes of text encoded at a time; the arrays for it take tens of times as much, in each worker of an executor.
SLICE_BYTES = 1 << 20


class SquaresPacker:
    """Places pieces (name, start, ids, document length) online; finished sequences go to ``done``."""

    def __init__(self, window: int, first_sequence: int, most_open: int = MOST_OPEN):
        self.window, self.next, self.most_open = window, first_sequence, most_open
        self.levels = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list]] = {}
        self.waiting = 0
        self.done: list[tuple] = []

    def _close(self, pieces: list) -> None:
        offset = 0
        for name, start, ids, size in pieces:
            self.done.append((name, start, ids, size, self.next, offset))
            offset += len(ids)
        self.next += 1

    def add(self, name, ids: np.ndarray) -> None:
        size, whole = len(ids), len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self._close([(name, start, ids[start : start + self.window], size)])
        if whole < size:
            self._place((name, whole, ids[whole:], size))

    def _place(self, piece: tuple) -> None:
        n, levels = len(piece[2]), self.levels
        room = self.window - n
        # Half the change of the sum of squares when a sequence moves from level h to h + n;
        # a full sequence no longer counts, and a new one starts at level 0.
        change = (levels[n:] - levels[: room + 1] + 1).astype(np.float64)
        change[room] = 0.5 - levels[room]
        change[1:][levels[1 : room + 1] == 0] = np.inf
        change[0] = levels[n] + 0.5
        level = int(np.argmin(change))
        pieces = []
        if level:
            pieces = self.open[level].pop()
            levels[level] -= 1
            self.waiting -= 1
        pieces.append(piece)
        if level + n == self.window:
            self._close(pieces)
            return
        self.open.setdefault(level + n, []).append(pieces)
        levels[level + n] += 1
        self.waiting += 1
        if self.waiting > self.most_open:
            self.pour(last=False)

    def pour(self, last: bool = True) -> None:
        """Empty all open sequences into full ones; the last tail is cut at powers of two, or stays open."""
        held, filled = [], 0
        loose = [p for level in sorted(self.open, reverse=True) for pieces in self.open[level] for p in pieces]
        self.open, self.waiting = {}, 0
        self.levels[:] = 0
        for name, start, ids, size in loose:
            while len(ids):
                part = ids[: self.window - filled]
                held.append((name, start, part, size))
                filled, start, ids = filled + len(part), start + len(part), ids[len(part) :]
                if filled == self.window:
                    self._close(held)
                    held, filled = [], 0
        if not last and held:
            self.open[filled] = [held]
            self.levels[filled] = self.waiting = 1
            return
        while filled:
            room, sequence = 1 << (filled.bit_length() - 1), []
            filled -= room
            while room:
                name, start, ids, size = held.pop(0)
                sequence.append((name, start, ids[:room], size))
                if len(ids) > room:
                    held.insert(0, (name, start + room, ids[room:], size))
                room -= len(sequence[-1][2])
            self._close(sequence)


def pack_documents(df: DataFrame, tokenizer_file: str, end_id: int, window: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and pack all ids into sequences of at most ``window`` ids.

    Returns one row per piece: name, start (ids of the document before it), length, ids
    (little-endian 32-bit), doc_tokens, sequence_id, offset. A sequence's length is ``window`` or
    a power of two, so nothing needs padding. ``window`` must be a power of two. Each task packs
    its own rows; nothing is shuffled. Null texts are empty, repeated rows are packed each.
    """
    encoder = df.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_file))
    name_type = df.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SquaresPacker(window, TaskContext.get().partitionId() << 36)
        kind = None
        for batch in batches:
            kind = batch["name"].type
            for part in slices(batch, "text", SLICE_BYTES):
                ids, offsets = encoder.value.encode(part["text"])
                for k, name in enumerate(part["name"].to_pylist()):
                    packer.add(name, np.append(ids[offsets[k] : offsets[k + 1]], np.uint32(end_id)))
                yield from _pieces(packer, kind)
        packer.pour()
        yield from _pieces(packer, kind)

    rows = df.select(F.col(id_col).alias("name"), F.col(text_col).alias("text"))
    return rows.mapInArrow(returning_memory(pack), f"name {name_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def _pieces(packer: SquaresPacker, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    if packer.done:
        name, start, ids, size, sequence, offset = zip(*packer.done)
        packer.done = []
        yield pa.RecordBatch.from_arrays(
            [pa.array(name, kind), pa.array(start, pa.int64()), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()), pa.array(size, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
            ["name", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    pieces = pack_documents(spark.read.parquet(table_path(data_dir, "documents")), tokenizer, end_id=1)
    return pieces.select(F.col("name").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
