"""How many sets of a table have each of their values, counted exactly.

Tasks cut their sets into slices and send each distinct value of a slice once, with the rows that
have it, to the bucket of its range. A bucket adds up and answers with the values that several rows
have. Everything travels packed, and values of one row alone don't travel back. Since a slice names a
value once, one that is in every row costs its bucket little.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kassa.llm.repeats import packed_rows, together
from kassa.llm.textscan import returning_memory

#: Rows of a slice at most: their numbers and counts take two bytes.
SLICE_ROWS = 1 << 15

#: What to keep of each row, the values of all rows one after another, and the n + 1 offsets.
Sets = Callable[[pa.RecordBatch], Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]]


def _pack(values: np.ndarray, often: np.ndarray, copies: np.ndarray, owners: np.ndarray) -> bytes:
    return len(values).to_bytes(8, "little") + values.tobytes() + often.astype("<u4").tobytes() + copies.astype("<u2").tobytes() + owners.astype("<u2").tobytes()


def _unpack(body: bytes) -> tuple[np.ndarray, ...]:
    """Distinct values, how many rows have each, how many of them are in the slice, and their numbers there."""
    n = int.from_bytes(body[:8], "little")
    return np.frombuffer(body, "<u8", n, 8), np.frombuffer(body, "<u4", n, 8 + 8 * n), np.frombuffer(body, "<u2", n, 8 + 12 * n), np.frombuffer(body, "<u2", -1, 8 + 14 * n)


def _messages(values: np.ndarray, offsets: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    order = np.argsort(values)
    owners = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint16), np.diff(offsets))[order]
    values = values[order]
    new = np.ones(len(values), np.bool_)
    new[1:] = values[1:] != values[:-1]
    one = np.append(np.flatnonzero(new), len(values))
    values, copies = values[one[:-1]], np.diff(one)
    to, at = np.unique((values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), return_index=True)
    for bucket, i, j in zip(to.tolist(), at.tolist(), [*at[1:].tolist(), len(values)]):
        yield bucket, _pack(values[i:j], copies[i:j], copies[i:j], owners[one[i] : one[j]])


def _add_up(bodies: list[bytes]) -> Iterator[bytes]:
    """For each message its values that several rows have, with their number over all messages."""
    messages = [_unpack(b) for b in bodies]
    distinct, which = np.unique(np.concatenate([m[0] for m in messages]), return_inverse=True)
    total = np.bincount(which, np.concatenate([m[1] for m in messages]), len(distinct)).astype(np.int64)[which]
    at = 0
    for values, _, copies, owners in messages:
        often = total[at : at + len(values)]
        at += len(values)
        keep = often > 1
        yield _pack(values[keep], often[keep], copies[keep], owners[np.repeat(keep, copies)])


def _binary(values: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    raw, at = values.tobytes(), (offsets * values.itemsize).tolist()
    return pa.array([raw[at[k] : at[k + 1]] if keep[k] else None for k in range(len(keep))], pa.binary())


def shared_values(rows: DataFrame, sets: Sets, columns: str, percent: int, buckets: int) -> DataFrame:
    """``columns`` of each row; ``shared``, its values that other rows have too; and ``often``, how many rows have each.

    Values are spread evenly over 64 bits, and a row has each once. The columns include ``n``, the number of
    a row's values. Both results are null where less than ``percent`` of them are shared, and for empty sets.
    """
    layout = "to int, slice bigint, kind int, body binary"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a in range(0, batch.num_rows, SLICE_ROWS):
                for part, values, offsets in sets(batch.slice(a, SLICE_ROWS)):
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, part.schema) as out:
                        out.write_batch(part)
                    yield packed_rows([(number % buckets, number, -1, sink.getvalue().to_pybytes())])
                    if len(values):
                        yield packed_rows([(to, number, to, body) for to, body in _messages(values, offsets, buckets)])
                    number += 1

    def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held in together(batches, "to", lambda row: row[2] < 0):
            yield packed_rows(held if held[0][2] < 0 else [(*row[:3], body) for row, body in zip(held, _add_up([row[3] for row in held]))])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held in together(batches, "slice"):
            part = pa.ipc.open_stream(held[0][3]).read_all().combine_chunks().to_batches()[0]
            messages = [_unpack(row[3]) for row in held[1:]] or [_unpack(bytes(8))]
            values, often = (np.concatenate([np.repeat(m[k], m[2]) for m in messages]) for k in (0, 1))
            owners = np.concatenate([m[3] for m in messages])
            # Buckets are ranges and come in order, so each row's values stay in order.
            order = np.argsort(owners, kind="stable")
            offsets = np.searchsorted(owners[order], np.arange(part.num_rows + 1))
            n = part["n"].to_numpy()
            keep = (n > 0) & (100 * np.diff(offsets) >= percent * n)
            yield pa.RecordBatch.from_arrays([*part.columns, _binary(values[order], offsets, keep), _binary(often[order], offsets, keep)], [*part.schema.names, "shared", "often"])

    sent = rows.mapInArrow(returning_memory(send), layout)
    replied = sent.repartition(buckets, "to").sortWithinPartitions("to", "kind").mapInArrow(returning_memory(reply), layout)
    return replied.repartition(buckets, "slice").sortWithinPartitions("slice", "kind").mapInArrow(returning_memory(gather), f"{columns}, shared binary, often binary")
