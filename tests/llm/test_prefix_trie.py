import hashlib
import random
import re
import zlib

import pytest

from kassa.llm.prefix_trie import prefix_trie, product, rest, shared_openings, verified_nodes


def by_hand(rows, recipes):
    """All nodes, from rebuilt conversations written out in full."""
    turns = {}
    for conv, number, role, text in rows:
        turns.setdefault(conv, []).append((number is not None, number or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    rebuilt = {c: tuple(turns.get(base, [])[:head] + turns.get(c, [])[head:]) for c, base, head in recipes}
    members, kids = {}, {}
    for conv, path in rebuilt.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)
            if d:
                kids.setdefault(path[: d - 1], set()).add(path[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = kids.get(node, ())
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[k] for k in below) or 1
        saved[node] = own + sum(saved[k] for k in below)
    ends = {n: ",".join(map(str, sorted(c for c in m if len(rebuilt[c]) == len(n)))) for n, m in members.items()}
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(kids.get(n, ())), leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, m in members.items()
    )


def found(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


@pytest.fixture(params=["odd", "sf0001"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_conversations_match_brute_force(spark, tables):
    rows = [(r.conv_id, r.turn, r.role, r.text) for r in spark.read.parquet(f"{tables}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    recipes = [(c, c - c % 20, zlib.crc32(str(c).encode()) % 4) for c in {r[0] for r in rows}]
    assert found(shared_openings(spark, tables)) == by_hand([tuple(None if v != v else v for v in r) for r in rows], recipes)


def test_products_compose():
    a, b, c = (bytes([k]) * 16 for k in (1, 2, 255))
    whole = product(product(a, b, 1), c, 1)
    assert whole == product(a, product(b, c, 1), 2) != product(product(b, a, 1), c, 1)
    assert rest(whole, a, 2) == product(b, c, 1) and product(None, a, 1) == product(a, None, 0)


def test_long_shared_and_missing_conversations(spark):
    """Made-up turns: one conversation holds most rows, others share openings of every length."""
    rng = random.Random(8)
    rows = [(0, k, "user", f"turn {k % 7}") for k in range(3000)]
    for conv in range(1, 60):
        rows += [(conv, k, "user", f"turn {k % 7}") for k in range(rng.randrange(40))] + [(conv, 90, rng.choice(["a", None]), rng.choice(["x y", "", None]))]
    recipes = [(c, rng.choice([0, c, c - 1, 999]), rng.randrange(30)) for c in range(70)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = prefix_trie(turns, spark.createDataFrame(recipes, "conv bigint, base bigint, head int"))
    assert found(got) == by_hand(rows, recipes)


def test_odd_rows(spark):
    rows = [(1, 2, "b", "z", 1), (1, 2, "b", "z", 1), (1, None, "b", "late", 2), (None, 1, "b", "nobody", 3), (2, 1, "ab", "c", 4), (3, 1, "a", "bc", 5)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, value int").withColumnRenamed("value", "words")
    recipes = [(c, c, 0) for c in (1, 2, 3)]
    made = spark.createDataFrame(recipes, "conv bigint, base bigint, head int")
    assert found(prefix_trie(turns, made)) == by_hand([r[:4] for r in rows if r[0]], recipes)
    assert prefix_trie(turns.limit(0), made.limit(0)).count() == 0
    assert found(prefix_trie(turns.limit(0), made)) == by_hand([], recipes)


def test_colliding_fingerprints_are_noticed(spark):
    rows = [(1, 1, b"v", b"a", 1), (2, 1, b"v", b"b", 1)]
    with pytest.raises(Exception, match="different turns have one fingerprint"):
        verified_nodes(spark.createDataFrame(rows, "conv int, depth int, value binary, turn binary, words int")).collect()
