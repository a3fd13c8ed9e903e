"""Removing byte strings that occur elsewhere in a corpus, by prefix-free parsing.

Rolling-hash triggers cut texts into phrases at places that depend on content alone, so repeated
text is cut alike wherever it stands. Each distinct phrase goes into a dictionary once, with
the bytes after it that its windows reach into; the parse says how often and where it occurs.
The dictionary's suffix array, sorted as far as a window is long, puts equal windows side by
side. Both together tell for every place of the corpus whether its window occurs again, and
text repeated thousands of times is sorted once.

Where a passage that many texts share ends, each goes on differently, so some triggers have more
phrases than a task can sort. Their windows are compared by fingerprints of 128 bits instead, which
spread over all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.repeats import anchored_windows, covered_runs, exchange, text_key, with_runs
from kassa.llm.sketch import merged_sketch
from kassa.llm.textscan import mix64, slices, text_bytes, window_hashes
from kassa.sources.tables import table_path

WINDOW_BYTES = 200
SLICE_BYTES = 1 << 20
#: Distinct bytes to compare in one bucket, about; sorting takes some forty times as much memory.
BUCKET_BYTES = 4 << 20
#: One in so many distinct phrases is looked at to tell how much there is to compare.
SAMPLED = 64
_SCATTERED = mix64(np.arange(1, 257, dtype=np.uint64))


def _phrases(part: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    """Bytes, their hash values, text offsets; first window, number of windows, content hash and trigger hash of each phrase."""
    data, offsets = text_bytes(part["text"])
    values, gram = _SCATTERED[data], max(1, width // 8)
    starts, trigger, grams = anchored_windows(values, offsets, width, gram)
    new = np.ones(len(starts), np.bool_)
    new[1:] = (trigger[1:] != trigger[:-1]) | (starts[1:] != starts[:-1] + 1)
    one = np.flatnonzero(new)
    begin, count = starts[one], np.diff(np.append(one, len(starts)))
    content = mix64(grams[begin] + mix64(grams[begin + count - 1 + width - gram] + count.astype(np.uint64)))
    return data, values, offsets, begin, count, content, grams[trigger[one]]


def _places(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` consecutive places from each of ``begin`` on."""
    return np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """For each start: do the ``width`` bytes from there equal those from another start?

    Places are ranked by their first bytes, then by twice as many by pairing ranks. A place with a
    rank of its own is decided and drops out.
    """
    n = len(data)
    span = min(8, 1 << (width.bit_length() - 1))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.lib.stride_tricks.as_strided(padded[:8].view(">u8"), (n,), (1,)).astype(np.uint64) >> np.uint64(64 - 8 * span)
    rank = _shared_ranks(np.arange(n), key, n)
    while 2 * span <= width:
        at = np.flatnonzero(rank[: max(0, n - span)] >= 0)
        at = at[rank[at + span] >= 0]
        rank = _shared_ranks(at, _pair(rank[at], rank[at + span]), n)
        span *= 2
    ahead = rank[starts], rank[starts + width - span]
    open_ = np.flatnonzero((ahead[0] >= 0) & (ahead[1] >= 0))
    out = np.zeros(len(starts), np.bool_)
    out[open_] = _shared_ranks(np.arange(len(open_)), _pair(ahead[0][open_], ahead[1][open_]), len(open_)) >= 0
    return out


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)


def _shared_ranks(at: np.ndarray, key: np.ndarray, n: int) -> np.ndarray:
    """Rank of the key at each place, -1 where no other place has it."""
    out = np.full(n, -1, np.int32)
    order = np.argsort(key)
    ordered = key[order]
    new = np.ones(len(key), np.bool_)
    new[1:] = ordered[1:] != ordered[:-1]
    shared = ~new
    shared[:-1] |= ~new[1:]
    out[at[order[shared]]] = np.cumsum(new)[shared]
    return out


def _same_as_before(*keys: np.ndarray) -> np.ndarray:
    """For sorted rows: is each equal to the one before?"""
    same = np.zeros(len(keys[0]), np.bool_)
    same[1:] = np.all([k[1:] == k[:-1] for k in keys], axis=0)
    return same


def _answer_windows(bodies: list[bytes]) -> list[bytes]:
    """For each message of fingerprints a flag per window: does it occur more than once in the corpus?"""
    counts = [len(b) // 17 for b in bodies]
    high, low = (np.concatenate([np.frombuffer(b, "<u8", n, 4 + 8 * n * k) for b, n in zip(bodies, counts)]) for k in (0, 1))
    again = np.concatenate([np.frombuffer(b, np.bool_, n, 4 + 16 * n) for b, n in zip(bodies, counts)])
    order = np.lexsort((low, high))
    same = _same_as_before(high[order], low[order])
    again[order] |= same | np.append(same[1:], False)
    return [x.tobytes() for x in np.split(again, np.cumsum(counts)[:-1])]


def _answer(bodies: list[bytes], width: int) -> list[bytes]:
    """For each message a flag per window of its phrases: does it occur more than once in the corpus?

    Messages without phrases hold fingerprints of windows; a bucket has one kind only.
    """
    if not any(bodies[0][:4]):
        return _answer_windows(bodies)
    numbers: dict[bytes, int] = {}
    again: list[bool] = []
    asked: list[list[int]] = []
    for body in bodies:
        n = int.from_bytes(body[:4], "little")
        lengths, twice, at, own = np.frombuffer(body, "<u4", n, 4), np.frombuffer(body, np.bool_, n, 4 + 4 * n), 4 + 5 * n, []
        for length, many in zip(lengths.tolist(), twice.tolist()):
            number = numbers.setdefault(body[at : at + length], len(numbers))
            if number == len(again):
                again.append(many)
            else:
                again[number] = True
            own.append(number)
            at += length
        asked.append(own)
    length = np.fromiter(map(len, numbers), np.int64, len(numbers))
    windows = length - width + 1
    ends = np.cumsum(windows)
    starts = np.repeat(np.cumsum(length) - length - (ends - windows), windows) + np.arange(ends[-1])
    found = repeated_suffixes(np.frombuffer(b"".join(numbers), np.uint8), starts, width)
    found |= np.repeat(np.array(again), windows)
    flags, place = found.tobytes(), np.append(0, ends).tolist()
    return [b"".join(flags[place[k] : place[k + 1]] for k in own) for own in asked]


def repeated_byte_runs(df: DataFrame, width: int = WINDOW_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of UTF-8 bytes covered by strings of ``width`` bytes that occur anywhere else: name, key, starts, ends."""
    rows = df.filter(F.col(text_col).isNotNull()).select(F.col(id_col).alias("name"), text_key(text_col).alias("key"), F.col(text_col).alias("text"))

    def triggers(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(batch, "text", SLICE_BYTES):
            yield _phrases(part, width)[-1]

    sketch = df.sparkSession.sparkContext.broadcast(merged_sketch(rows, triggers))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                *_, count, content, trigger = _phrases(part, width)
                one = np.flatnonzero(content % np.uint64(SAMPLED) == 0)
                one = one[sketch.value.estimate(trigger[one]) > 1]
                yield pa.RecordBatch.from_arrays([pa.array(x[one].view(np.int64)) for x in (trigger, content, count + width - 1)], ["trigger", "content", "bytes"])

    loads = rows.mapInArrow(sample, "trigger bigint, content bigint, bytes bigint").distinct().groupBy("trigger").agg((SAMPLED * F.sum("bytes")).alias("bytes"))
    large = F.col("bytes") > BUCKET_BYTES // 4
    load = loads.agg(F.sum(F.when(large, 17 * F.col("bytes")).otherwise(F.col("bytes"))).alias("bytes"), F.collect_list(F.when(large, F.col("trigger"))).alias("large")).first()
    crowded = np.array(load.large, np.int64).view(np.uint64)
    buckets = max(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), (load.bytes or 0) // BUCKET_BYTES + 1)

    def fingerprints(values: np.ndarray, hashes: np.ndarray, starts: np.ndarray) -> tuple[dict[int, bytes], np.ndarray, np.ndarray]:
        """Messages about the windows at ``starts``; how often each distinct one is there, and the starts in that order."""
        if not len(starts):
            return {}, starts, starts
        high, low = hashes[starts], window_hashes(values, width, 0xD6E8FEB86659FD93)[starts]
        order = np.lexsort((low, high, high % np.uint64(buckets)))
        starts, high, low = starts[order], high[order], low[order]
        one = np.flatnonzero(~_same_as_before(high, low))
        copies, high, low = np.diff(np.append(one, len(starts))), high[one], low[one]
        to, at = np.unique(high % np.uint64(buckets), return_index=True)
        return {buckets + int(b): bytes(4) + high[i:j].tobytes() + low[i:j].tobytes() + (copies[i:j] > 1).tobytes() for b, i, j in zip(to, at, np.append(at[1:], len(one)))}, copies, starts

    def ask(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, dict[int, bytes], bytes]]:
        for part in slices(batch, "text", SLICE_BYTES):
            data, values, offsets, begin, count, _, trigger = _phrases(part, width)
            known, many = sketch.value.estimate(trigger) > 1, np.isin(trigger, crowded)
            hashes = window_hashes(values, width)
            spread, windows_copies, windows = fingerprints(values, hashes, _places(begin[many], count[many]))
            known &= ~many
            begin, count, to = begin[known], count[known], (trigger[known] % np.uint64(buckets)).astype(np.int64)
            # The first and the last window cover a phrase's bytes: equal ones mean equal phrases.
            head, tail = hashes[begin], hashes[begin + count - 1]
            order = np.lexsort((count, tail, head, to))
            begin, count, to, head, tail = (x[order] for x in (begin, count, to, head, tail))
            new = np.ones(len(begin), np.bool_)
            new[1:] = (head[1:] != head[:-1]) | (tail[1:] != tail[:-1]) | (count[1:] != count[:-1]) | (to[1:] != to[:-1])
            one = np.flatnonzero(new)
            copies = np.diff(np.append(one, len(begin)))
            raw, length = data.tobytes(), (count[one] + width - 1).astype(np.uint32)
            bytes_ = [raw[a : a + n] for a, n in zip(begin[one].tolist(), length.tolist())]
            where, at = np.unique(to[one], return_index=True)
            messages = {int(b): int(j - i).to_bytes(4, "little") + length[i:j].tobytes() + (copies[i:j] > 1).tobytes() + b"".join(bytes_[i:j]) for b, i, j in zip(where, at, np.append(at[1:], len(one)))}
            note = np.concatenate([[len(offsets), len(begin), len(windows_copies)], offsets, begin, count, np.cumsum(new) - 1, windows_copies, windows]).astype(np.int64)
            yield part, messages | spread, note.tobytes()

    def conclude(note: bytes, answers: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes, fields = np.split(np.frombuffer(note, np.int64), [3])
        offsets, begin, count, number, windows_copies, windows = np.split(fields, np.cumsum(sizes[[0, 1, 1, 1, 2]]))
        distinct = np.zeros(number.max(initial=-1) + 1, np.int64)
        distinct[number] = count
        flags, place = np.frombuffer(b"".join(answers), np.bool_), np.cumsum(distinct) - distinct
        again = flags[_places(place[number], count)]
        # Buckets of fingerprints come after those of phrases.
        spread = np.repeat(flags[distinct.sum() :], windows_copies)
        return covered_runs(np.concatenate([_places(begin, count)[again], windows[spread]]), width, offsets)

    return exchange(rows, ask, lambda bodies: _answer(bodies, width), conclude, buckets)


def remove_repeated_spans(df: DataFrame, width: int = WINDOW_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's UTF-8 bytes without repeated strings: name, kept (binary), n_bytes, n_removed, n_spans.

    Strings are judged on the texts as they come and never reach from text to text. All occurrences
    go, the first included; a cut may fall within a character. A null text is empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, spans = [], [], []
            for text, starts, ends in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["starts"].to_pylist(), batch["ends"].to_pylist()):
                text, starts, ends = text or b"", starts or [], ends or []
                kept.append(b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])))
                sizes.append(len(text))
                spans.append(len(starts))
            removed = [n - len(k) for n, k in zip(sizes, kept)]
            yield pa.RecordBatch.from_arrays([batch["name"], pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))], ["name", "kept", "n_bytes", "n_removed", "n_spans"])

    name_type = df.schema[id_col].dataType.simpleString()
    return with_runs(df, repeated_byte_runs(df, width, id_col, text_col), id_col, text_col).mapInArrow(cut, f"name {name_type}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def documents_without_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document as repeated strings, and a digest of what stays."""
    kept = remove_repeated_spans(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select(F.col("name").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
