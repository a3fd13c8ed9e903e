import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from kassa.llm import simhash
from kassa.llm.simhash import close_pairs, fingerprint, simhash_groups, similar_documents


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def group_of(names, links):
    """Smallest name reachable from each name."""
    top = {n: n for n in names}

    def find(a):
        while top[a] != a:
            a = top[a]
        return a

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        top[high] = low
    return {n: find(n) for n in names}


def by_hand(prints):
    """Component of each name by comparing every pair."""
    names = sorted(prints)
    links = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :] if (prints[a] ^ prints[b]).bit_count() <= 2]
    return group_of(names, links)


def test_documents_match_brute_force(spark, odd):
    prints = {r.doc_id: plain_fingerprint(r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    top = by_hand(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(spark, odd).collect()}
    assert got == {k: (f"{v:016x}", top[k]) for k, v in prints.items()}


def _family(rng, count, edits):
    base = rng.getrandbits(64)
    return [base ^ sum(1 << b for b in {rng.randrange(64) for _ in range(rng.randrange(edits))}) for _ in range(count)]


def test_splits_lose_no_link(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 20)
    rng = random.Random(5)
    points = np.unique(np.array([rng.getrandbits(64) for _ in range(1500)] + [p for _ in range(40) for p in _family(rng, 12, 6)], np.uint64))
    a, b = close_pairs(points, points[:0])
    want = by_hand({int(p): int(p) for p in points})
    assert group_of([int(p) for p in points], zip(a.tolist(), b.tolist())) == want and len(set(want.values())) < len(points) - 100


def test_shards_and_full_shards_lose_no_link(spark, monkeypatch):
    """Made-up fingerprints over many shards, one of them a family that no vantage point splits."""
    monkeypatch.setattr(simhash, "SHARD", 100)
    monkeypatch.setattr(simhash, "MOST_SHARDS", 20)
    rng = random.Random(6)
    points = {p for _ in range(100) for p in _family(rng, 10, 6)} | set(_family(rng, 900, 4))
    tree, full = simhash.shard_tree(np.array(sorted(points), np.uint64), len(points))
    assert len(tree) > 7 and full
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in points]
    links = simhash._links(spark.createDataFrame(signed, "fingerprint bigint")).collect()
    got = group_of(sorted(points), [(r.a % (1 << 64), r.b % (1 << 64)) for r in links])
    assert got == by_hand({p: p for p in points})


def test_odd_rows(spark):
    long = " ".join(f"w{k}" for k in range(200_000))
    rows = [(1, None, 1), (2, " \t", 2), (3, "One two", 3), (4, "one\ntwo", 4), (None, "one two", 5), (None, "alone here now", 6), (7, "a b c d", 7), (7, "a b c d", 7), (8, long, 8)]
    df = spark.createDataFrame(rows, "doc_id int, text string, fingerprint int")
    got = sorted((r.name or 0, r.fingerprint % (1 << 64), r.component) for r in similar_documents(df).collect())
    want = {1: 1, 2: 1, 3: 3, 4: 3, 7: 7, 8: 8}
    assert [g[:1] + g[2:] for g in got if g[0]] == [(1, 1), (2, 1), (3, 3), (4, 3), (7, 7), (7, 7), (8, 8)] and set(want) == {g[0] for g in got if g[0]}
    assert {g[2] for g in got if not g[0]} == {3, None}
    assert dict((g[0], g[1]) for g in got)[8] == plain_fingerprint(long)
    assert similar_documents(df.limit(0)).count() == 0 and fingerprint("") == 0
