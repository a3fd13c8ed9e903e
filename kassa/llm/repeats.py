"""Finding windows of text that occur more than once anywhere in a corpus.

A window is a fixed number of consecutive units (words or bytes) of one text. Each has an anchor:
the place in it whose short gram has the smallest hash. Equal windows have equal anchors, so a
window whose anchor is unique is unique. The others are compared exactly: tasks send what they
have to buckets and get answers back, everything packed into few rows, with equal content of
a task sent once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.textscan import window_hashes

_LOW = np.uint64(0xFFFFFFFF)


def anchored_windows(values: np.ndarray, first: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and anchor of every window within one text, and the hashes of the grams at all places.

    ``first`` has the place of each text's first unit, and the end.
    """
    n = len(values) - width + 1
    grams = window_hashes(values, gram)
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), grams
    # High half: the gram's hash; low half: its place, so that ties go to the left.
    least, span, covered = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64), width - gram + 1, 1
    while 2 * covered <= span:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    anchor = np.minimum(least[:n], least[span - covered : span - covered + n]) & _LOW
    room = np.repeat(first[1:], np.diff(first))[:n] - np.arange(n)
    starts = np.flatnonzero(room >= width)
    return starts, anchor[starts].astype(np.int64), grams


def covered_runs(starts: np.ndarray, width: int, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end (in the text) of each run of units that the windows at ``starts`` cover."""
    change = np.zeros(int(first[-1]) + 1, np.int32)
    change[starts] += 1
    np.subtract.at(change, starts + width, 1)
    inside = np.cumsum(change) > 0
    before = np.concatenate([[False], inside[:-1]])
    edge = np.zeros(len(inside), np.bool_)
    edge[first] = True
    begins = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    text = np.searchsorted(first, begins, side="right") - 1
    return text, begins - first[text], ends - first[text]


#: What a slice asks: for each item its bucket's hash, the order in which it sends them, and what only it has to know.
Ask = Callable[[pa.RecordBatch], Iterator[tuple[pa.RecordBatch, dict[int, bytes], bytes]]]


def exchange(rows: DataFrame, ask: Ask, answer: Callable[[list[bytes]], list[bytes]], conclude: Callable[[bytes, list[bytes]], tuple], buckets: int) -> DataFrame:
    """Covered runs of each text that has any: name, key, starts, ends.

    ``ask`` cuts a batch (name, key, text) into slices and gives for each the messages to buckets and a
    note to itself. ``answer`` gets all messages of a bucket and answers each. ``conclude`` turns a note
    and its answers, in order of buckets, into (text, start, end) of runs. Rows equal in name and key count as one.
    """
    name_type = rows.schema["name"].dataType.simpleString()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, messages, note in ask(batch):
                if messages:
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, (names := part.select(["name", "key"])).schema) as out:
                        out.write_batch(names)
                    packed = sink.getvalue().to_pybytes()
                    yield packed_rows([(number % buckets, number, -1, len(packed).to_bytes(8, "little") + packed + note)])
                    yield packed_rows([(to, number, to, body) for to, body in messages.items()])
                number += 1

    def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held in together(batches, "to", lambda row: row[2] < 0):
            if held[0][2] < 0:
                yield packed_rows(held)
            else:
                yield packed_rows([(*row[:3], body) for row, body in zip(held, answer([row[3] for row in held]))])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held in together(batches, "slice"):
            note = held[0][3]
            size = int.from_bytes(note[:8], "little")
            names = pa.ipc.open_stream(note[8 : 8 + size]).read_all()
            text, start, end = conclude(note[8 + size :], [row[3] for row in held[1:]])
            if len(text):
                which, at = np.unique(text, return_index=True)
                cuts = pa.array(np.append(at, len(text)).astype(np.int32))
                found = names.take(pa.array(which)).combine_chunks()
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int64))) for x in (start, end)]
                yield pa.RecordBatch.from_arrays([found["name"].combine_chunks(), found["key"].combine_chunks(), *lists], ["name", "key", "starts", "ends"])

    layout = "to int, slice bigint, kind int, body binary"
    sent = rows.select("name", "key", "text").mapInArrow(send, layout)
    replied = sent.repartition(buckets, "to").sortWithinPartitions("to", "kind").mapInArrow(reply, layout)
    told = replied.repartition(buckets, "slice").sortWithinPartitions("slice", "kind").mapInArrow(gather, f"name {name_type}, key bigint, starts array<bigint>, ends array<bigint>")
    return told.dropDuplicates(["name", "key"])


def packed_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["to", "slice", "kind", "body"])


def together(batches: Iterator[pa.RecordBatch], column: str, alone: Callable[[tuple], bool] = lambda row: False) -> Iterator[tuple[int, list[tuple]]]:
    """Runs of rows with one value of a sorted column; rows that are ``alone`` come one by one."""
    value, held = None, []
    for batch in batches:
        for own, row in zip(batch[column].to_pylist(), zip(*(c.to_pylist() for c in batch.columns))):
            if alone(row):
                yield own, [row]
                continue
            if held and own != value:
                yield value, held
                held = []
            value = own
            held.append(row)
    if held:
        yield value, held


def with_runs(df: DataFrame, runs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """name, text and the runs found in it (null if none)."""
    rows = df.select(F.col(id_col).alias("name"), F.col(text_col).alias("text"), text_key(text_col).alias("key"))
    found = runs.withColumnRenamed("name", "_name").withColumnRenamed("key", "_key")
    return rows.join(found, F.col("name").eqNullSafe(F.col("_name")) & (F.col("key") == F.col("_key")), "left").select("name", "text", "starts", "ends")


def text_key(text_col: str) -> F.Column:
    return F.xxhash64(text_col)
