"""Near-duplicate documents: an exact join on the Jaccard similarity of their word shingles.

One minus the similarity is a metric, and the join lives off the triangle inequality.

* Documents with too many shingles that occur nowhere else can have no partner; exact counts of
  all shingles find them. Equal shingle sets are one point from then on, and shingles are counted
  again over points. What is in one set alone counts for its size only and isn't kept.
* Points that could link share one of their rarest shingles. Following those gives cells, and no
  link leaves a cell.
* In a cell, a few pivots are compared with every point. Each point belongs to the region of its
  nearest pivot, and is linked to the pivots within reach.
* That joins most cells up. Where it doesn't, the points outside the cell's main component are
  copied to every region whose radius lets them reach a point in it, and compared there, in
  blocks that fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.components import connected_components
from kassa.llm.frequencies import shared_values
from kassa.llm.textscan import mix64, returning_memory, slices, text_bytes, window_hashes, word_hashes, word_spans
from kassa.session import cut_lineage, fresh_location
from kassa.sources.tables import table_path

SHINGLE = 5
PERCENT = 75
PIVOTS = 16
#: Points held in memory by a task while others pass by, and points passing by in one task.
HELD, PASSING = 1000, 4000
#: Text whose shingles are counted together in memory.
COUNTED_BYTES = 16 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, one text after another, and the n + 1 offsets.

    A text of fewer words is one shingle; one without words has none.
    """
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    words, count = word_hashes(data, starts, ends), np.diff(first)
    hashes = window_hashes(words, size)
    text = np.repeat(np.arange(len(count)), count)
    whole = np.flatnonzero(np.repeat(first[1:], count)[: len(hashes)] - np.arange(len(hashes)) >= size)
    hashes, text = hashes[whole], text[whole]
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        own = mix64(window_hashes(words, n)[first[short]] + np.uint64(n)) if len(short) else hashes[:0]
        hashes, text = np.concatenate([hashes, own]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), np.bool_)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column.cast(pa.large_binary()).view(pa.large_string()))
    return np.frombuffer(data.tobytes(), np.uint64), offsets // 8


class HeldSets:
    """Sets held in memory, as their sizes and the values they may share, and the overlaps of others with them."""

    def __init__(self, names: list, sizes: list[int], sets: list[bytes]):
        self.names, self.size = names, np.array(sizes, np.int64)
        values = np.frombuffer(b"".join(sets), np.uint64)
        order = np.argsort(values)
        self.values, self.owner = values[order], np.repeat(np.arange(len(sets)), [len(s) // 8 for s in sets])[order]

    def overlaps(self, values: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For runs of sets: number of the first, and shared values by set and held set."""
        left, right = np.searchsorted(self.values, values), np.searchsorted(self.values, values, side="right")
        work, n = np.concatenate([[0], np.cumsum(right - left)])[offsets], len(self.names)
        at = 0
        while at < len(offsets) - 1:
            end = max(at + 1, min(int(np.searchsorted(work, work[at] + 2_000_000, side="right")) - 1, at + 1 + 2_000_000 // n))
            end = min(end, len(offsets) - 1)
            part = slice(offsets[at], offsets[end])
            count = right[part] - left[part]
            ends = np.cumsum(count)
            place = np.repeat(left[part] - (ends - count), count) + np.arange(count.sum())
            who = np.repeat(np.repeat(np.arange(end - at), np.diff(offsets[at : end + 1])), count)
            yield at, np.bincount(who * n + self.owner[place], minlength=(end - at) * n).reshape(end - at, n)
            at = end


def _meet(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare points passing by with the held ones of the same place; rows come sorted by place, held ones first.

    Returns for each point passing its distances to the held points, and the names of those it links to.
    """
    place, names, sizes, sets, held = None, [], [], [], None
    for batch in batches:
        places = np.stack([batch[c].to_numpy() for c in ("at", "passing")])
        edges = np.flatnonzero(np.any(places[:, 1:] != places[:, :-1], axis=0)) + 1
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
            part = batch.slice(a, b - a)
            now, passing = int(places[0, a]), int(places[1, a])
            if not passing:
                if now != place:
                    place, names, sizes, sets = now, [], [], []
                names += part["node"].to_pylist()
                sizes += part["n"].to_pylist()
                sets += part["shingles"].to_pylist()
                held = None
                continue
            if now != place:
                continue
            held = held or HeldSets(names, sizes, sets)
            values, offsets = _sets(part["shingles"])
            size = part["n"].to_numpy()
            for first, shared in held.overlaps(values, offsets):
                union = size[first : first + len(shared), None] + held.size - shared
                near = 100 * shared >= percent * union
                rows = part.slice(first, len(shared))
                linked = [[names[k] for k in np.flatnonzero(row).tolist()] for row in near]
                yield pa.RecordBatch.from_arrays([rows["cell"], rows["node"], pa.array(list(1 - shared / union), pa.list_(pa.float64())), pa.array(linked, pa.list_(rows["node"].type))], ["cell", "node", "distances", "linked"])


def _compare(held: DataFrame, passing: DataFrame, percent: int) -> DataFrame:
    """Let the points of ``passing`` meet those of ``held`` with the same ``at``; both have cell, node, n and shingles."""
    node = held.schema["node"].dataType.simpleString()
    rows = held.select("at", F.lit(0).alias("passing"), "cell", "node", "n", "shingles").unionByName(passing.select("at", F.lit(1).alias("passing"), "cell", "node", "n", "shingles"))
    n = int(held.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "at").sortWithinPartitions("at", "passing", "node").mapInArrow(returning_memory(lambda batches: _meet(batches, percent)), f"cell {node}, node {node}, distances array<double>, linked array<{node}>")


def near_duplicate_sets(df: DataFrame, percent: int = PERCENT, size: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """name, n_shingles and component (smallest name reachable by links) of each row.

    Two documents link when their sets share at least ``percent`` of their union. A text without words
    links with nothing. Rows without a name link with nothing and have no component; rows that share
    a name are one document to others.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_col).alias("name"), F.col(text_col).alias("text"))
    name_type = rows.schema["name"].dataType.simpleString()

    def describe(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for part in slices(batch, "text"):
            values, offsets = shingle_sets(part["text"], size)
            digests = [_sums(mix64(values + np.uint64(k)), offsets).view(np.int64) for k in (11, 12)]
            yield pa.RecordBatch.from_arrays([part["name"], *map(pa.array, (np.diff(offsets), *digests))], ["name", "n", "d1", "d2"]), values, offsets

    def known(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for part in slices(batch, "shared"):
            yield part.select(["node", "n"]), *_sets(part["shared"])

    buckets = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // COUNTED_BYTES
    buckets = max(buckets, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    place = fresh_location(spark, "shingles")
    shared_values(rows, describe, f"name {name_type}, n bigint, d1 bigint, d2 bigint", percent, buckets).drop("often").write.parquet(place)
    documents = spark.read.parquet(place)
    named = documents.filter("name IS NOT NULL AND n > 0")
    classes = named.groupBy("n", "d1", "d2").agg(F.min("name").alias("node"))
    place = fresh_location(spark, "points")
    distinct = named.filter("shared IS NOT NULL").groupBy("n", "d1", "d2").agg(F.min("name").alias("node"), F.first("shared").alias("shared")).sortWithinPartitions("n", "d1", "d2").select("node", "n", "shared")
    shared_values(distinct, known, f"node {name_type}, n bigint", percent, buckets).filter("shared IS NOT NULL").withColumnRenamed("shared", "shingles").write.parquet(place)
    links = _links(spark.read.parquet(place), percent)
    same = named.join(classes, ["n", "d1", "d2"]).select(F.col("name").alias("a"), F.col("node").alias("b"))
    found = connected_components(links.unionByName(same))
    return documents.join(found, F.col("name") == F.col("node"), "left").select("name", F.col("n").alias("n_shingles"), F.coalesce("component", "name").alias("component"))


def _links(points: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between points that give the components of all links there are.

    A point has node, n (the size of its set), shingles (those in other sets too) and often (in how many sets each is).
    """
    spark, node = points.sparkSession, points.schema["node"].dataType.simpleString()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = _sets(batch["shingles"])
            often = np.frombuffer(b"".join(batch["often"].to_pylist()), np.uint32)
            n, kept = batch["n"].to_numpy(), np.diff(offsets)
            owner = np.repeat(np.arange(len(n)), kept)
            order = np.lexsort((values, often, owner))
            # A partner lacks at most this many of a set's shingles, so it has one of the first so many and one more.
            # Those in no other set come first of all.
            rank = np.arange(len(values)) + (n - kept - offsets[:-1])[owner]
            first = rank <= (n * (100 - percent) // 100)[owner]
            for a in range(0, int(first.sum()), 500_000):
                picked = order[np.flatnonzero(first)[a : a + 500_000]]
                yield pa.RecordBatch.from_arrays([pa.array(values[picked].view(np.int64)), batch["node"].take(pa.array(owner[picked]))], ["shingle", "node"])

    shared = points.mapInArrow(returning_memory(rarest), f"shingle bigint, node {node}")
    least = shared.groupBy("shingle").agg(F.min("node").alias("b"), F.max("node").alias("z")).filter("b < z")
    cells = cut_lineage(connected_components(shared.join(least, "shingle").select(F.col("node").alias("a"), "b").distinct()).withColumnRenamed("component", "cell"))

    by_order = Window.partitionBy("cell").orderBy(F.xxhash64("node"), "node")
    several = cells.join(cells.groupBy("cell").agg(F.count(F.lit(1)).alias("members")), "cell")
    pivots = several.filter(F.pmod(F.xxhash64("node", F.lit("pivot")), F.col("members")) < 8 * PIVOTS).withColumn("k", F.row_number().over(by_order)).filter(F.col("k") <= PIVOTS)
    tasks = F.expr(f"(members + {PASSING - 1}) div {PASSING}")
    held = pivots.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1))).withColumn("at", F.xxhash64("cell", "part"))
    passing = several.withColumn("at", F.xxhash64("cell", F.pmod(F.xxhash64("node"), tasks)))
    place = fresh_location(spark, "regions")
    _compare(held.join(points, "node"), passing.join(points, "node"), percent).write.parquet(place)
    regions = spark.read.parquet(place)
    links = regions.select(F.col("node").alias("a"), F.explode("linked").alias("b")).filter("a != b")

    # Points of one component needn't meet; those outside their cell's largest component meet all others.
    parts = connected_components(links).select("node", "component")
    placed = cut_lineage(several.filter(f"members > {PIVOTS}").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node")))
    main = placed.groupBy("cell", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("cell").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts")).filter("parts > 1")
    open_cells = placed.join(main, "cell")
    distances = regions.select("node", "distances", F.array_position("distances", F.array_min("distances")).alias("region"), F.array_min("distances").alias("radius"))
    members = cut_lineage(open_cells.join(distances, "node"))
    if members.isEmpty():
        return links
    reach = (100 - percent) / 100 + 1e-9
    sizes = members.groupBy("cell", "region").agg(F.max("radius").alias("outer"), F.count(F.lit(1)).alias("points"))
    strays = members.filter("component != main").select("cell", "node", F.posexplode("distances").alias("region", "distance")).withColumn("region", F.col("region").cast("long") + 1)
    near = strays.join(sizes, ["cell", "region"]).filter(F.col("distance") - F.col("outer") <= reach)
    blocks = cut_lineage(near.withColumn("block", F.expr(f"(row_number() OVER (PARTITION BY cell, region ORDER BY node) - 1) div {HELD}").cast("long")).select("cell", "region", "points", "node", "block"))
    tasks = F.expr(f"(points + {PASSING - 1}) div {PASSING}")
    held = blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1))).withColumn("at", F.xxhash64("cell", "region", "block", "part"))
    visited = blocks.groupBy("cell", "region", "points").agg(F.max("block").alias("last"))
    passing = members.select("cell", "region", "node").join(visited, ["cell", "region"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last")))).withColumn("at", F.xxhash64("cell", "region", "block", F.pmod(F.xxhash64("node"), tasks)))
    more = _compare(held.join(points, "node"), passing.join(points, "node"), percent)
    return links.unionByName(more.select(F.col("node").alias("a"), F.explode("linked").alias("b")).filter("a != b"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the size of its shingle set and the group of near duplicates it belongs to."""
    found = near_duplicate_sets(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select(F.col("name").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; documents without an id stay.

    Different texts under one id are judged apart, each by its own links.
    """
    key, text = F.col(id_col), F.xxhash64(text_col)
    shared = df.filter(key.isNotNull()).groupBy(key).agg(F.min(text).alias("a"), F.max(text).alias("b")).filter("a != b")
    if not shared.isEmpty():
        key = F.when(key.isNotNull(), F.struct(key.alias("id"), text.alias("text")))
    found = near_duplicate_sets(df.select(key.alias("name"), F.col(text_col).alias("text")), id_col="name", text_col="text")
    gone = found.filter("component < name").select(F.col("name").alias("_name")).distinct()
    return df.join(gone, key == F.col("_name"), "left_anti")
