"""Removing passages of words that occur elsewhere in a corpus.

A first pass counts the anchors of all windows in a count-min sketch, merged over partitions. It
may overestimate but never underestimates, so a window it calls unique needs no further
look. A second pass groups the remaining windows exactly, by 96 bits of fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.repeats import anchored_windows, covered_runs, exchange, text_key, with_runs
from kassa.llm.sketch import merged_sketch
from kassa.llm.textscan import slices, text_bytes, window_hashes, word_hashes, word_spans
from kassa.sources.tables import table_path

WINDOW_WORDS = 35
#: Text whose windows one bucket compares: at 13 bytes a window, some 35 MB if nothing is known to be unique.
BUCKET_TEXT_BYTES = 16 << 20


def _windows(part: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    data, offsets = text_bytes(part["text"])
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    return words, first, *anchored_windows(words, first, width, max(1, width // 4))


def _answer(bodies: list[bytes]) -> list[bytes]:
    """For each message a bit per window: does it occur more than once?"""
    counts = [len(b) // 13 for b in bodies]
    high = np.concatenate([np.frombuffer(b, "<u8", n) for b, n in zip(bodies, counts)])
    low = np.concatenate([np.frombuffer(b, "<u4", n, 8 * n) for b, n in zip(bodies, counts)])
    again = np.concatenate([np.frombuffer(b, np.bool_, n, 12 * n) for b, n in zip(bodies, counts)])
    order = np.lexsort((low, high))
    same = (high[order][1:] == high[order][:-1]) & (low[order][1:] == low[order][:-1])
    twice = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    again[order] |= twice
    return [x.tobytes() for x in np.split(again, np.cumsum(counts)[:-1])]


def repeated_word_runs(df: DataFrame, width: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of words covered by windows of ``width`` words that occur anywhere else: name, key, starts, ends."""
    rows = df.filter(F.col(text_col).isNotNull()).select(F.col(id_col).alias("name"), text_key(text_col).alias("key"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_TEXT_BYTES))

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(batch, "text"):
            *_, anchor, grams = _windows(part, width)
            yield grams[np.unique(anchor)]

    sketch = df.sparkSession.sparkContext.broadcast(merged_sketch(rows, anchors))

    def ask(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, dict[int, bytes], bytes]]:
        for part in slices(batch, "text"):
            words, first, starts, anchor, grams = _windows(part, width)
            places, of = np.unique(anchor, return_inverse=True)
            starts = starts[(sketch.value.estimate(grams[places]) > 1)[of]]
            high, low = window_hashes(words, width)[starts], (window_hashes(words, width, 0xD6E8FEB86659FD93)[starts] >> np.uint64(32)).astype(np.uint32)
            order = np.lexsort((low, high, high % np.uint64(buckets)))
            starts, high, low = starts[order], high[order], low[order]
            new = np.ones(len(starts), np.bool_)
            new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            one = np.flatnonzero(new)
            count = np.diff(np.append(one, len(starts)))
            high, low, again = high[one], low[one], count > 1
            to, at = np.unique(high % np.uint64(buckets), return_index=True)
            messages = {int(b): high[i:j].tobytes() + low[i:j].tobytes() + again[i:j].tobytes() for b, i, j in zip(to, at, np.append(at[1:], len(high)))}
            note = np.array([len(first), len(count)], np.int64).tobytes() + first.astype(np.int64).tobytes() + count.astype(np.uint32).tobytes() + starts.astype(np.uint32).tobytes()
            yield part, messages, note

    def conclude(note: bytes, answers: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        texts, items = np.frombuffer(note, np.int64, 2)
        first = np.frombuffer(note, np.int64, texts, 16)
        count = np.frombuffer(note, np.uint32, items, 16 + 8 * texts)
        starts = np.frombuffer(note, np.uint32, -1, 16 + 8 * texts + 4 * items).astype(np.int64)
        again = np.repeat(np.frombuffer(b"".join(answers), np.bool_), count)
        return covered_runs(starts[again], width, first)

    return exchange(rows, ask, _answer, conclude, buckets)


def remove_repeated_passages(df: DataFrame, width: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the words of repeated windows: name, text (kept words joined by a space), n_words, n_removed.

    Windows are judged on the texts as they come. All occurrences go, the first included. A null text has no words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, starts, ends in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["starts"].to_pylist(), batch["ends"].to_pylist()):
                words = (text or b"").split()
                total.append(len(words))
                for a, b in zip(reversed(starts or []), reversed(ends or [])):
                    del words[a:b]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch["name"], pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], ["name", "text", "n_words", "n_removed"])

    name_type = df.schema[id_col].dataType.simpleString()
    return with_runs(df, repeated_word_runs(df, width, id_col, text_col), id_col, text_col).mapInArrow(cut, f"name {name_type}, text string, n_words bigint, n_removed bigint")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document as repeated passages, and a digest of what stays."""
    kept = remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select(F.col("name").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
