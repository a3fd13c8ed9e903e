"""Exact duplicates through an index of live digests that takes insertions and deletions.

The index is split into buckets by digest. A bucket is a cuckoo filter, which answers "never
seen" from two short rows of fingerprints, and the digests themselves with the row that
stands for each. A hit in the filter counts only when the digest is among the bucket's
stored ones, so nothing rests on chance. A filter that overflows is built anew, twice as
large, from the stored digests. The index is an ordinary table: keep it, and a later load only
has to bring its new and withdrawn texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.textscan import SPACE_BYTES
from kassa.session import cut_lineage
from kassa.sources.tables import table_path

WHITE_SPACE = "[" + "".join(f"\\x{b:02X}" for b in SPACE_BYTES) + "]+"
SLOTS, MOST_KICKS = 4, 200
#: Digests a bucket is meant to hold, some 300 bytes each in its task, and the fewest buckets of an index.
BUCKET_DIGESTS, FEWEST_BUCKETS = 250_000, 1024


class CuckooFilter:
    """A set of digests as 16-bit fingerprints, each in one of two places; supports deletion."""

    def __init__(self, rows: int = 64, table: bytes | None = None):
        self.table = array("H", table) if table else array("H", bytes(2 * SLOTS * rows))
        self.mask = len(self.table) // SLOTS - 1

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[:8], "little") & self.mask
        return mark, first, first ^ (mark * 0x5BD1E995 & self.mask)

    def __contains__(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        return mark in self.table[a * SLOTS : (a + 1) * SLOTS] or mark in self.table[b * SLOTS : (b + 1) * SLOTS]

    def _put(self, mark: int, row: int) -> bool:
        for k in range(row * SLOTS, (row + 1) * SLOTS):
            if not self.table[k]:
                self.table[k] = mark
                return True
        return False

    def add(self, digest: bytes) -> bool:
        """False if it found no room; the filter has then lost a fingerprint and must be built anew."""
        mark, a, b = self._places(digest)
        if self._put(mark, a) or self._put(mark, b):
            return True
        row = b
        for kick in range(MOST_KICKS):
            slot = row * SLOTS + kick % SLOTS
            mark, self.table[slot] = self.table[slot], mark
            row ^= mark * 0x5BD1E995 & self.mask
            if self._put(mark, row):
                return True
        return False

    def remove(self, digest: bytes) -> None:
        mark, a, b = self._places(digest)
        for k in (*range(a * SLOTS, (a + 1) * SLOTS), *range(b * SLOTS, (b + 1) * SLOTS)):
            if self.table[k] == mark:
                self.table[k] = 0
                return


class LiveDigests:
    """One bucket: the filter and, for each live digest, [size and id of the row that stands for it, copies]."""

    def __init__(self, table: bytes | None = None):
        self.filter, self.complete = CuckooFilter(table=table), table is not None
        self.stored: dict[bytes, list] = {}

    def insert(self, digest: bytes, size: int, name, copies: int) -> None:
        if digest in self.filter and (known := self.stored.get(digest)):
            known[2] += copies
            if (-size, name is None, name or 0) < (-known[0], known[1] is None, known[1] or 0):
                known[:2] = size, name
            return
        self.stored[digest] = [size, name, copies]
        if not self.filter.add(digest):
            self._resize()

    def load(self, digest: bytes, entry: list) -> None:
        """Take over a stored digest; its fingerprint too, if the bucket came without a filter."""
        self.stored[digest] = entry
        if not self.complete and not self.filter.add(digest):
            self._resize()

    def _resize(self) -> None:
        rows = 2 * (self.filter.mask + 1)
        while True:
            self.filter = CuckooFilter(rows)
            if all(map(self.filter.add, self.stored)):
                return
            rows *= 2

    def delete(self, digest: bytes) -> None:
        """Take a digest out with all its copies; one that isn't live changes nothing."""
        if digest in self.filter and self.stored.pop(digest, None):
            self.filter.remove(digest)


#: Order in which a bucket takes its rows.
FILTER, LIVE, WITHDRAWN, ADDED = range(4)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal digests of a batch become one row, so a text copied everywhere reaches its bucket a few times only."""
    for batch in batches:
        if batch.num_rows:
            table = pa.table(batch).sort_by([("digest", "ascending"), ("size", "descending"), ("name", "ascending")])
            digests = table["digest"].combine_chunks()
            runs = pc.run_end_encode(digests)
            ends = pa.array(runs.run_ends).to_numpy()
            starts = [0, *ends[:-1].tolist()]
            best = table.take(pa.array(starts)).combine_chunks()
            copies = pa.array(ends - starts, pa.int64())
            yield from best.set_column(best.schema.get_field_index("copies"), "copies", copies).to_batches()


def _run_bucket(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    schema, bucket, live = None, None, None

    def state() -> Iterator[pa.RecordBatch]:
        rows = [(bucket, FILTER, None, None, buckets, None, live.filter.table.tobytes())]
        rows += [(bucket, LIVE, d, name, size, copies, None) for d, (size, name, copies) in live.stored.items()]
        for at in range(0, len(rows), 50_000):
            columns = zip(*rows[at : at + 50_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        schema = batch.schema
        for b, kind, digest, name, size, copies, table in zip(*(c.to_pylist() for c in batch.columns)):
            if b != bucket:
                if live is not None:
                    yield from state()
                bucket, live = b, LiveDigests(table)
            if kind == LIVE:
                live.load(digest, [size, name, copies])
            elif kind == WITHDRAWN:
                live.delete(digest)
            elif kind == ADDED:
                live.insert(digest, size, name, copies)
    if live is not None:
        yield from state()


def update_digest_index(added: DataFrame, index: DataFrame | None = None, withdrawn: DataFrame | None = None, bucket_digests: int = BUCKET_DIGESTS, fewest: int = FEWEST_BUCKETS) -> DataFrame:
    """The index after deleting the digests of ``withdrawn`` and then inserting the rows of ``added``.

    ``added`` has name, digest (binary) and size; of equal digests the row with the largest size
    stands, then the smallest name. The number of buckets follows from the rows to hold: digests of
    an index whose buckets would get too large are dealt out anew, and their filters built again. The
    result is the next index: one row per live digest (kind 1: digest, name, size, copies) and
    one with each bucket's filter (kind 0), whose size is the number of buckets.
    """
    before = index.agg(F.max(F.when(F.col("kind") == FILTER, F.col("size"))).alias("buckets"), F.count_if(F.col("kind") == LIVE).alias("live")).first() if index is not None else None
    held = added.count() + (before.live if before else 0)
    buckets = max(fewest, -(-held // bucket_digests))
    if before and before.buckets:
        # Twice the room at least, so that a growing index is seldom dealt out anew.
        buckets = before.buckets if buckets <= before.buckets else max(buckets, 2 * before.buckets)
    name_type = added.schema["name"].dataType.simpleString()
    layout = f"bucket int, kind int, digest binary, name {name_type}, size bigint, copies bigint, filter binary"
    bucket = F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")

    def shaped(df: DataFrame, kind: int, name, size) -> DataFrame:
        return df.select(bucket, F.lit(kind).alias("kind"), "digest", name.cast(name_type).alias("name"), size.cast("bigint").alias("size"), F.lit(1).cast("bigint").alias("copies"), F.lit(None).cast("binary").alias("filter"))

    rows = shaped(added, ADDED, F.col("name"), F.col("size")).mapInArrow(_combine, layout)
    if withdrawn is not None:
        rows = rows.union(shaped(withdrawn, WITHDRAWN, F.lit(None), F.lit(None)))
    if index is not None:
        kept = index if before.buckets == buckets else index.filter(F.col("kind") == LIVE).withColumn("bucket", bucket)
        rows = rows.union(kept.select("bucket", "kind", "digest", "name", "size", "copies", "filter"))
    return rows.repartition("bucket").sortWithinPartitions("bucket", "kind").mapInArrow(lambda b: _run_bucket(b, buckets), layout)


def text_digests(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """name, digest and size of each text; white space doesn't count for the digest, null is an empty text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return df.select(F.col(id_col).alias("name"), F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"), F.length(text).cast("bigint").alias("size"))


def duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: name, keep_id (of the row that stands for its text), group_size, digest.

    Texts are equal when they are after removing white space; the longest original stands, then
    the smallest id. Every row is returned, also of repeated ids.
    """
    digests = cut_lineage(text_digests(df, id_col, text_col))
    live = update_digest_index(digests).filter(F.col("kind") == LIVE)
    return digests.join(live.select("digest", F.col("name").alias("keep_id"), F.col("copies").alias("group_size")), "digest")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one kept of its group of equal texts."""
    found = duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select(F.col("name").alias("doc_id"), "keep_id", "group_size", F.col("name").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all its columns; of rows equal in text and id, one stays."""
    groups = duplicate_groups(df, id_col, text_col).filter(F.col("name").eqNullSafe(F.col("keep_id")))
    # Rows that share an id may have different texts: the digest says which one is meant.
    kept = groups.select(F.col("name").alias("_name"), F.col("digest").alias("_digest")).distinct()
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = df.withColumn("_sha", F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)))
    joined = marked.join(kept, F.col(id_col).eqNullSafe(F.col("_name")) & (F.col("_sha") == F.col("_digest")), "left_semi")
    return joined.dropDuplicates([id_col, "_sha"]).drop("_sha")
