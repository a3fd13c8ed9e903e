import numpy as np
import pytest

from kassa.llm.graph_search import LengthBands, embedding_neighbours, nearest_neighbours


def _brute(names, vectors, query, k):
    scores = vectors.astype(np.float64) @ vectors[names == query][0].astype(np.float64)
    order = [i for i in np.lexsort((names, -scores)) if names[i] != query]
    return [(int(names[i]), scores[i]) for i in order[:k]]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_recall_against_brute_force(spark, data_root, folder):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()]
    rows = [(n, v) for n, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    names, vectors = np.array([n for n, _ in rows]), np.array([v for _, v in rows], np.float32)
    got = {}
    for r in embedding_neighbours(spark, f"{data_root}/{folder}").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == {n for n in names.tolist() if n % 20 == 0}
    hits = []
    for query, found in got.items():
        want = _brute(names, vectors, query, 20)
        assert len(found) == len(want)
        hits.append(len({n for n, _ in found} & {n for n, _ in want}) / len(want))
        assert all(abs(s - vectors[names == n][0].astype(float) @ vectors[names == query][0].astype(float)) < 1e-9 for n, s in found)
    assert np.mean(hits) > 0.97


def test_graph_reaches_points_of_any_length():
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(5000, 24)) * rng.lognormal(0, 0.5, size=(5000, 1))).astype(np.float32)
    index, queries = LengthBands(vectors), rng.normal(size=(50, 24)).astype(np.float32)
    found = index.search(queries, 100)
    want = np.argsort(-(queries @ vectors.T), axis=1)[:, :10]
    assert np.mean([len(set(f) & set(w)) / 10 for f, w in zip(found.tolist(), want.tolist())]) > 0.9


def test_ties_repeats_and_odd_rows(spark):
    rows = [(k, [1.0, 0.0]) for k in range(9, 0, -1)] + [(20, [0.5, 0.5]), (21, None), (22, [0.0, 0.0]), (23, [float("nan"), 1.0]), (24, [None, 1.0]), (25, [1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "name bigint, vector array<float>")
    got = nearest_neighbours(df, df, 3, shard_rows=4).collect()
    assert sorted((r.rank, r.name) for r in got if r["query"] == 2) == [(1, 1), (2, 3), (3, 4)]
    assert sorted((r.rank, r.name) for r in got if r["query"] == 20) == [(1, 1), (2, 2), (3, 3)]
    assert {r["query"] for r in got} == {*range(1, 10), 20}
    assert nearest_neighbours(df.limit(0), df, 3).count() == 0 and nearest_neighbours(df, df.limit(0), 3).count() == 0
