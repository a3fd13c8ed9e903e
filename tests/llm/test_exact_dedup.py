import hashlib
import random
import re

from kassa.llm.exact_dedup import ADDED, FILTER, LIVE, CuckooFilter, LiveDigests, drop_exact_duplicates, exact_duplicates, text_digests, update_digest_index


def _digest(k):
    return hashlib.sha256(str(k).encode()).digest()


def test_filter_holds_grows_and_deletes():
    live = LiveDigests()
    for k in range(5000):
        live.insert(_digest(k), k, k, 1)
    assert all(_digest(k) in live.filter for k in range(5000)) and live.filter.mask > 63
    for k in range(0, 5000, 2):
        live.delete(_digest(k))
    assert all(_digest(k) in live.filter for k in range(1, 5000, 2))
    assert sum(_digest(k) in live.filter for k in range(0, 5000, 2)) < 50
    assert not CuckooFilter(64).table[0]


def _brute(rows):
    groups = {}
    for name, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), name))
    return {name: (min(g)[1], len(g), min(g)[1] == name, hashlib.sha256(key.encode()).hexdigest()) for key, g in groups.items() for _, name in g}


def test_groups_match_brute_force(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    assert {r.doc_id: tuple(r)[1:] for r in exact_duplicates(spark, odd).collect()} == _brute(rows)


def test_index_takes_later_loads_and_withdrawals(spark):
    first = spark.createDataFrame([(k, f"text {k % 7}") for k in range(40)], "doc_id bigint, text string")
    index = update_digest_index(text_digests(first), fewest=3)
    gone = text_digests(spark.createDataFrame([(0, "text 3"), (0, "never there")], "doc_id bigint, text string")).select("digest")
    later = spark.createDataFrame([(100, "text 1"), (101, "text  1"), (102, "text 9")], "doc_id bigint, text string")
    rows = update_digest_index(text_digests(later), index, gone, fewest=3).filter(f"kind = {LIVE}").collect()
    assert {(r.name, r.copies) for r in rows} == {(0, 6), (101, 8), (2, 6), (4, 6), (5, 5), (6, 5), (102, 1)}
    assert ADDED not in {r.kind for r in rows}
    # Too many for three buckets: the index is dealt out anew, and still finds and withdraws what it held.
    larger = update_digest_index(text_digests(later), index, gone, bucket_digests=2, fewest=1)
    assert {r["size"] for r in larger.filter(f"kind = {FILTER}").collect()} == {6}
    assert {(r.name, r.copies) for r in larger.filter(f"kind = {LIVE}").collect()} == {(r.name, r.copies) for r in rows}


def test_dropping_keeps_columns_and_odd_rows(spark):
    # "_name" and "digest" clash with names used inside.
    rows = [(1, "a b", 1, "x"), (2, "ab", 2, "x"), (3, None, 3, "y"), (4, " ", 4, "y"), (5, "", 5, "y"), (None, "c", 6, "z"), (7, "c", 7, None), (7, "c", 8, None), (7, "d", 9, "q")]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id int, text string, digest int, name string")
    out = drop_exact_duplicates(df)
    assert out.columns == df.columns
    assert sorted((r.doc_id, r.text) for r in out.collect()) == [(1, "a b"), (4, " "), (7, "c"), (7, "d")]
    assert drop_exact_duplicates(df.limit(0)).count() == 0
