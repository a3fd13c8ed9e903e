"""Near duplicates by SimHash: fingerprints of 64 bits that differ in a few of them.

Equal fingerprints are one point from the start. A vantage-point tree parts the points by their
Hamming distance from chosen fingerprints. Its upper levels are drawn from a bounded sample and give
the shards; each shard goes on splitting by itself. The triangle inequality says which points near a
boundary have to visit the other side too, so no pair within reach is missed.

A shard that should be split but isn't by any vantage point, such as a large family of edited copies, is too full to
compare. There, two fingerprints at most two bits apart have a third one within one bit of both: points meet
under each of their 65 closest fingerprints, of which none has more than 65 points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kassa.llm.components import connected_components
from kassa.session import fresh_location
from kassa.sources.tables import table_path

SHINGLE, SEED = 3, 42
#: Bits in which linked fingerprints differ at most. The way out for full shards relies on two.
REACH = 2
#: Points that live in a shard.
SHARD = 20_000
#: More shards than this would copy each point too often; shards grow instead.
MOST_SHARDS = 2048
#: Fingerprints that the upper levels of the tree are drawn from.
SAMPLE = 50_000
#: Share of its points that a split may leave to the larger side, visitors included.
MOST_LEFT = 0.8
#: Points that are compared with each other without further splits, and pairs looked at in one step.
LEAF, STEP = 256, 1 << 21

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit integer.

    A bit is set if over half of the shingles' hashes have it. Fewer words are one shingle; a text without words gives 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(size))) if len(words) >= size else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def _vantage(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that part these points best; None if most of them would lie at the boundary."""
    some = points[:: max(1, len(points) // 1024)]
    best = None
    for point in some[:: max(1, len(some) // 8)]:
        distance = np.bitwise_count(some ^ point)
        for radius in np.unique(np.quantile(distance, (0.35, 0.5, 0.65)).astype(int)).tolist():
            inner = np.count_nonzero(distance <= radius)
            edge = np.count_nonzero((distance > radius - REACH) & (distance <= radius + REACH))
            larger = (max(inner, len(some) - inner) + edge / 2) / len(some)
            if larger < MOST_LEFT and (best is None or larger < best[0]):
                best = larger, point, radius
    return best and best[1:]


def _sides(point: np.uint64, radius: int, living: np.ndarray, visiting: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Points living and visiting inside the radius, then outside it.

    Of two points that live on different sides, the inner one visits the outer.
    """
    home, guest = np.bitwise_count(living ^ point).astype(int), np.bitwise_count(visiting ^ point).astype(int)
    crossing = living[(home <= radius) & (home + REACH > radius)]
    return [
        (living[home <= radius], visiting[guest - REACH <= radius]),
        (living[home > radius], np.concatenate([visiting[guest + REACH > radius], crossing])),
    ]


def shard_tree(sample: np.ndarray, points: int) -> tuple[list[tuple], list[int]]:
    """Upper levels of the tree for a table of ``points`` fingerprints, and the shards that are too full.

    A node is (vantage point, radius, inner child, outer child); a shard is ().
    """
    size = max(SHARD, points // MOST_SHARDS) * len(sample) / max(points, 1)
    tree, full, open_nodes = [()], [], [(0, sample)]
    while open_nodes:
        at, held = open_nodes.pop()
        if len(held) <= max(size, 16):
            continue
        cut = _vantage(held)
        if not cut:
            full.append(at)
            continue
        tree[at] = (*cut, len(tree), len(tree) + 1)
        inside = np.bitwise_count(held ^ cut[0]) <= cut[1]
        open_nodes += [(len(tree), held[inside]), (len(tree) + 1, held[~inside])]
        tree += [(), ()]
    return tree, full


def _shards(tree: list[tuple], points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The shards these points belong to: number, points living there, points visiting."""
    work = [(0, points, points[:0])]
    while work:
        at, living, visiting = work.pop()
        if not len(living) + len(visiting):
            continue
        if tree[at]:
            point, radius, *children = tree[at]
            work += [(child, *side) for child, side in zip(children, _sides(point, radius, living, visiting))]
        else:
            yield at, living, visiting


def _forest(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each linked point with the least one it reaches: as few links as the components need."""
    nodes, at = np.unique(np.concatenate([p[0] for p in pairs] + [p[1] for p in pairs]), return_inverse=True)
    a, b = np.split(at, 2)
    top = np.arange(len(nodes))
    while len(a):
        np.minimum.at(top, np.maximum(top[a], top[b]), np.minimum(top[a], top[b]))
        while np.any(top[top] != top):
            top = top[top]
        apart = top[a] != top[b]
        a, b = a[apart], b[apart]
    return nodes, nodes[top]


def close_pairs(living: np.ndarray, visiting: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join up all points within reach of each other, visitors among themselves left out."""
    work, pairs, held = [(living, visiting)], [], 0
    while work:
        living, visiting = work.pop()
        if not len(living) or len(living) + len(visiting) < 2:
            continue
        cut = _vantage(living) if len(living) > LEAF else None
        if cut:
            work += _sides(*cut, living, visiting)
            continue
        present = np.concatenate([living, visiting])
        rows = max(1, STEP // len(living))
        for at in range(0, len(present), rows):
            a, b = np.nonzero(np.bitwise_count(present[at : at + rows, None] ^ living) <= REACH)
            a, b = present[at + a], living[b]
            pairs.append((a[a != b], b[a != b]))
            held += len(pairs[-1][0])
            if held > STEP:
                pairs = [_forest(pairs)]
                held = 0
    return _forest(pairs) if pairs else (living[:0], living[:0])


def _links(points: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints that give the components of all links there are."""
    n = points.count()
    sample = points.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toArrow()["fingerprint"].to_numpy().view(np.uint64)
    tree, full = shard_tree(sample, n)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, living, visiting in _shards(tree, batch["fingerprint"].to_numpy().view(np.uint64)):
                both = np.concatenate([living, visiting]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(both), shard, np.int32)), pa.array(np.arange(len(both)) >= len(living)), pa.array(both)], ["shard", "visits", "fingerprint"])

    def compare(table: pa.Table) -> pa.Table:
        values, visits = table["fingerprint"].to_numpy().view(np.uint64), table["visits"].to_numpy()
        a, b = close_pairs(values[~visits], values[visits])
        return pa.table({"a": a[a != b].view(np.int64), "b": b[a != b].view(np.int64)})

    placed = points.mapInArrow(place, "shard int, visits boolean, fingerprint bigint")
    links = placed.filter(~F.col("shard").isin(full)).groupBy("shard").applyInArrow(compare, "a bigint, b bigint")
    if not full:
        return links
    closest = F.array(F.lit(0).cast("long"), *[F.expr(f"shiftleft(1L, {k})") for k in range(64)])
    near = placed.filter(F.col("shard").isin(full)).select("fingerprint").distinct().withColumn("change", F.explode(closest))
    meeting = near.groupBy(F.col("fingerprint").bitwiseXOR(F.col("change")).alias("at")).agg(F.collect_list("fingerprint").alias("points")).filter("size(points) > 1")
    return links.unionByName(meeting.select(F.explode("points").alias("a"), F.array_min("points").alias("b")).filter("a != b").distinct())


def similar_documents(df: DataFrame, size: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """name, fingerprint (bigint) and component of each row: the smallest name reachable by links.

    Rows link when their fingerprints differ in at most two bits. Null and empty texts have fingerprint 0, which
    links like any other. A row without a name takes part; a component of such rows alone is null.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_col).alias("name"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), size) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["name"], pa.array(found, pa.int64())], ["name", "fingerprint"])

    where = fresh_location(spark, "fingerprints")
    rows.mapInArrow(describe, f"name {rows.schema['name'].dataType.simpleString()}, fingerprint bigint").write.parquet(where)
    documents = spark.read.parquet(where)
    points = documents.groupBy("fingerprint").agg(F.min("name").alias("least"))
    linked = connected_components(_links(points.select("fingerprint")))
    grouped = points.join(linked, F.col("fingerprint") == F.col("node"), "left").withColumn("top", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("top").agg(F.min("least").alias("component"))
    return documents.join(grouped.select("fingerprint", "top").join(least, "top"), "fingerprint").select("name", "fingerprint", "component")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its fingerprint in hexadecimal and the group of similar documents it belongs to."""
    found = similar_documents(spark.read.parquet(table_path(data_dir, "documents")))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select(F.col("name").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))
