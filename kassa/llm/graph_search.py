"""Approximate nearest neighbours by inner product, over one directed graph per shard.

Vectors of like length get one more coordinate that makes all lengths equal, so that the largest
inner product is the smallest distance. Points enter the graph in batches: a greedy search from fixed
entries proposes neighbours, and pruning keeps a near one and drops those that are clearly
closer to it than to the new point, which leaves edges in all directions. Queries walk every
shard's graph with a beam and the best of all shards are kept, scored on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.sources.tables import table_path

SHARD_ROWS = 25_000
EDGES, BUILD_BEAM, BEAM, RELAXED = 32, 48, 192, 1.2
#: Vectors share a graph when the longest is at most this many times the shortest.
BAND = 1.5


class NeighbourGraph:
    """A pruned neighbour graph over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, edges: int = EDGES, beam: int = BUILD_BEAM):
        self.longest = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max())
        points = vectors / self.longest
        last = np.sqrt(np.maximum(0, 1 - (points**2).sum(axis=1, keepdims=True)))
        self.points = np.concatenate([points, last], axis=1).astype(np.float32)
        n, self.degree = len(vectors), edges
        self.edges = np.full((n, edges), -1, np.int64)
        self.order = np.random.default_rng(7).permutation(n)
        self.entries = self.order[: min(n, 16)]
        done, size = min(n, edges + 1), edges + 1
        first = self.order[:done]
        self._link(first, np.broadcast_to(first, (done, done)))
        while done < n:
            new = self.order[done : done + min(size, 1000)]
            found, _ = self.search(self.points[new], beam)
            self._link(new, found)
            done += len(new)
            size = done

    def _distances(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Squared distances of each query to its own ids; infinite for -1."""
        inner = np.matmul(self.points[ids], queries[:, :, None])[:, :, 0]
        return np.where(ids < 0, np.inf, 2 - 2 * inner).astype(np.float32)

    def _pruned(self, ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to ``degree`` neighbours for each id: nearest first, without those much nearer to one already taken."""
        candidates = np.where(candidates == ids[:, None], -1, candidates)
        ordered = np.sort(candidates, axis=1)
        ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
        far = self._distances(self.points[ids], ordered)
        by = np.argsort(far, axis=1)
        candidates, far = np.take_along_axis(ordered, by, 1), np.take_along_axis(far, by, 1)
        among = self.points[candidates]
        between = 2 - 2 * np.matmul(among, among.transpose(0, 2, 1))
        alive, rows = np.isfinite(far), np.arange(len(ids))
        out = np.full((len(ids), self.degree), -1, np.int64)
        for k in range(self.degree):
            pick = alive.argmax(axis=1)
            some = alive[rows, pick]
            if not some.any():
                break
            out[some, k] = candidates[rows, pick][some]
            alive &= ~((RELAXED * between[rows, pick] <= far) & some[:, None])
            alive[rows, pick] = False
        return out

    def _link(self, ids: np.ndarray, candidates: np.ndarray) -> None:
        for at in range(0, len(ids), 250):
            self.edges[ids[at : at + 250]] = self._pruned(ids[at : at + 250], candidates[at : at + 250])
        # The way back: every new neighbour considers the points that chose it, the nearest first.
        source, target = np.repeat(ids, self.degree), self.edges[ids].ravel()
        source, target = source[target >= 0], target[target >= 0]
        far = 2 - 2 * np.einsum("ij,ij->i", self.points[source], self.points[target])
        by = np.lexsort((far, target))
        source, target = source[by], target[by]
        chosen, first = np.unique(target, return_index=True)
        rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        near = rank < 2 * self.degree
        incoming = np.full((len(chosen), 2 * self.degree), -1, np.int64)
        incoming[np.searchsorted(chosen, target[near]), rank[near]] = source[near]
        for at in range(0, len(chosen), 250):
            some = chosen[at : at + 250]
            self.edges[some] = self._pruned(some, np.concatenate([self.edges[some], incoming[at : at + 250]], axis=1))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest points found for each query, nearest first (-1 where there are none), and their distances."""
        parts = [self._walk(queries[at : at + 500], beam) for at in range(0, len(queries), 500)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        m = len(queries)
        ids, far, seen = np.full((m, beam), -1, np.int64), np.full((m, beam), np.inf, np.float32), np.ones((m, beam), np.bool_)
        new, active = np.broadcast_to(self.entries, (m, len(self.entries))), np.arange(m)
        while len(active):
            known = (new[:, :, None] == ids[active][:, None, :]).any(axis=2)
            new = np.where(known, -1, new)
            all_ids = np.concatenate([ids[active], new], axis=1)
            all_far = np.concatenate([far[active], self._distances(queries[active], new)], axis=1)
            all_seen = np.concatenate([seen[active], new < 0], axis=1)
            by = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
            ids[active], far[active], seen[active] = (np.take_along_axis(x, by, 1) for x in (all_ids, all_far, all_seen))
            active = active[~seen[active].all(axis=1)]
            pick = (~seen[active]).argmax(axis=1)
            seen[active, pick] = True
            new = self.edges[ids[active, pick]]
        return ids, far

    def for_inner_product(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Like ``search``, for queries of any length: they point where the added coordinate is nought."""
        unit = queries / np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1, keepdims=True))
        return self.search(np.concatenate([unit, np.zeros((len(unit), 1))], axis=1).astype(np.float32), beam)[0]


class LengthBands:
    """One graph for each band of lengths: among vectors of like length, the added coordinate stays small."""

    def __init__(self, vectors: np.ndarray):
        length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        band = np.floor(np.log(length.max() / length * (1 - 1e-6)) / np.log(BAND)).clip(0)
        self.members = [np.flatnonzero(band == b) for b in np.unique(band)]
        self.graphs = [NeighbourGraph(vectors[m]) for m in self.members]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Up to ``beam`` candidates of each band for each query; -1 where there are none."""
        parts = [(m, g.for_inner_product(queries, beam)) for m, g in zip(self.members, self.graphs)]
        return np.concatenate([np.where(f < 0, -1, m[f]) for m, f in parts], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search_shards(batches: Iterator[pa.RecordBatch], k: int, beam: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by shard, its vectors before the queries."""
    shard, names, held, index = None, [], [], None
    for batch in batches:
        keys = batch["shard"].to_numpy() * 2 + batch["query"].to_numpy()
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
            part, key = batch.slice(a, b - a), int(keys[a])
            if not key & 1:
                if key != shard:
                    shard, names, held, index = key, [], [], None
                names.append(part["name"].to_numpy())
                held.append(_matrix(part["vector"]))
                continue
            if key - 1 != shard:
                continue
            if index is None:
                vectors, all_names = np.concatenate(held), np.concatenate(names)
                # Equal vectors are one point; of its members, sorted by name, k + 1 suffice for any answer.
                _, one, of = np.unique(vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel(), return_index=True, return_inverse=True)
                order = np.lexsort((all_names, of))
                members, first = all_names[order], np.searchsorted(of[order], np.arange(len(one) + 1))
                index, exact = LengthBands(vectors[one]), vectors[one].astype(np.float64)
            queries = _matrix(part["vector"])
            out = []
            for query, vector, found in zip(part["name"].to_pylist(), queries.astype(np.float64), index.search(queries, max(beam, 2 * k))):
                found = found[found >= 0]
                best = []
                for score, point in sorted(zip((exact[found] @ vector).tolist(), found.tolist()), reverse=True):
                    if len(best) >= k and score < best[k - 1][0]:
                        break
                    best += [(score, name) for name in members[first[point] : min(first[point + 1], first[point] + k + 1)].tolist() if name != query]
                    best.sort(key=lambda x: (-x[0], x[1]))
                out += [(query, name, score) for score, name in best[:k]]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.float64()))], ["query", "name", "score"])


def usable(vector: F.Column) -> F.Column:
    """Whether a vector has a direction: not null, not zero, every component finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, beam: int = BEAM, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` largest inner products found for each query among ``vectors``: query, rank, name, score.

    Both have name (bigint) and vector (array<float>); a query never finds the row of its own name. Vectors
    that aren't ``usable``, or have no name, take no part, and only vectors of equal length meet. Ties go to
    the smaller name.
    """
    shaped = [df.filter(usable(F.col("vector")) & F.col("name").isNotNull()).select("name", "vector") for df in (vectors, queries)]
    shards = max(1, -(-shaped[0].count() // shard_rows))
    sized = F.size("vector").cast("long") * shards
    # Of equal vectors the k + 1 smallest names are enough for any answer; Spark drops the others before it shuffles.
    copies = Window.partitionBy("hash", "vector").orderBy("name")
    points = shaped[0].withColumn("hash", F.xxhash64("vector")).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    held = points.select((sized + F.pmod("hash", F.lit(shards))).alias("shard"), F.lit(0).alias("query"), "name", "vector")
    asked = shaped[1].withColumn("nth", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).select((sized + F.col("nth")).alias("shard"), F.lit(1).alias("query"), "name", "vector")
    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = held.unionByName(asked).repartition(n, "shard").sortWithinPartitions("shard", "query").mapInArrow(lambda b: _search_shards(b, k, beam), "query bigint, name bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "name"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query", "rank", "name", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth embedding."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings")).select(F.col("vec_id").cast("long").alias("name"), F.col("embedding").cast("array<float>").alias("vector"))
    found = nearest_neighbours(rows, rows.filter(F.col("name") % 20 == 0), 20)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("name").alias("vec_id"), "score")
