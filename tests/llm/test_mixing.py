import re
from collections import Counter

from pyspark.sql import functions as F

from kassa.llm.mixing import _permuted, mix_sources, mix_texts, mixed_document_words, source_targets


def _targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Share by weight, cut off what is above, share that again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    full, left = {}, dict(sizes)
    while left:
        words = share * sum(sizes.values()) - sum(full.values())
        level = words / sum(weight[s] for s in left)
        above = [s for s in left if level * weight[s] > most * sizes[s]]
        if not above:
            return full | {s: level * weight[s] for s in left}
        for s in above:
            full[s] = most * left.pop(s)
    return full


def test_targets_are_shared_until_none_is_above(spark):
    for sizes in ({"a": 100, "b": 5, "é": 1000, None: 40, "": 0, "z": 3}, {"a": 1}, {"a": 10, "b": 10, "c": 10}, {"a": 0}):
        got = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")).collect()}
        want = _targets(sizes)
        assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_permutations_hit_every_number_once(spark):
    for n in (1, 2, 3, 10, 257):
        seen = [r[0] for r in spark.range(n).select(_permuted(F.col("id"), F.lit(n).cast("long"), F.lit(7).cast("long"))).collect()]
        assert sorted(seen) == list(range(n)) and (n < 10 or seen != sorted(seen))


def test_mix_comes_near_its_targets(spark, sf001):
    rows = mixed_document_words(spark, sf001).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    sizes, taken, target = Counter(), Counter(), {}
    assert len(rows) == len(docs)
    for r in rows:
        d = docs[r.doc_id]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) and 0 <= r.taken <= 2 * r["size"]
        sizes[d.source] += r["size"]
        taken[d.source] += r.taken
        target[d.source] = r.target
    want = _targets(dict(sizes))
    for s in sizes:
        assert abs(target[s] - want[s]) < 1e-6 * want[s] and abs(taken[s] - want[s]) < 0.02 * want[s] + 128
    assert sorted(map(str, mixed_document_words(spark, sf001).collect())) == sorted(map(str, rows))


def test_mixed_texts_hold_the_words_taken(spark):
    text = " ".join(f"w{k}" for k in range(1000))
    rows = [(k, text, f"s{k % 3}", k) for k in range(12)] + [(None, "one  two", None, 1), (50, None, "s0", 2), (51, "", "s1", 3), (1, text, "s1", 1)]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string, size int")
    out = mix_texts(df)
    assert out.columns == df.columns
    words, got = text.split(), out.collect()
    used = Counter(w for r in got for w in r.text.split())
    assert all(r.text in (text, "one  two") or set(r.text.split()) <= set(words) for r in got)
    assert abs(sum(used.values()) - 1.5 * 12002) < 300 and max(Counter(r.doc_id for r in got).values()) == 2
    assert mix_texts(df.limit(0)).count() == 0


def _block_join(df):
    """The join of drawn blocks to documents in the plan that ran."""
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    return next(line for line in final.splitlines() if "Join" in line and "[sid#" in line and "block#" in line)


def test_drawn_blocks_are_not_broadcast(spark):
    """They are as many as the text has, whatever their estimated size."""
    _, spans = mix_sources(spark.createDataFrame([(k, f"s{k % 3}", 300) for k in range(30)], "name int, source string, size bigint"))
    assert "SortMergeJoin" in _block_join(spans)


def test_mixing_texts_does_not_broadcast_drawn_blocks(spark):
    df = spark.createDataFrame([(k, f"w{k} " * 300, f"s{k % 3}") for k in range(30)], "doc_id int, text string, source string")
    assert "SortMergeJoin" in _block_join(mix_texts(df))
