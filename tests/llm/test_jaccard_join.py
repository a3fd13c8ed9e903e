import random
import re

from kassa.llm import jaccard_join
from kassa.llm.components import connected_components
from kassa.llm.jaccard_join import drop_near_duplicates, near_duplicate_documents, near_duplicate_sets


def brute(rows, percent=75):
    """Shingle sets and components by comparing every pair."""
    sets, top = {}, {}
    for name, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[name] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        top[name] = name

    def find(a):
        while top[a] != a:
            a = top[a]
        return a

    names = sorted(sets)
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            x, y = len(sets[a]), len(sets[b])
            if x and y and 100 * min(x, y) >= percent * max(x, y):
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (x + y - both):
                    r, s = sorted((find(a), find(b)))
                    top[s] = r
    return {n: (len(sets[n]), find(n)) for n in names}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    chain, star = list(range(60)), list(range(100, 160))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(131, x) for x in star] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {k: 0 for k in range(60)} | {k: 100 for k in range(100, 160)}


def test_documents_match_brute_force(spark, odd):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_documents(spark, odd).collect()} == brute(docs)


def test_families_around_the_threshold(spark, monkeypatch):
    """Made-up families of edited copies, some just within reach of each other, with few pivots and small blocks."""
    monkeypatch.setattr(jaccard_join, "PIVOTS", 2)
    monkeypatch.setattr(jaccard_join, "HELD", 3)
    monkeypatch.setattr(jaccard_join, "PASSING", 5)
    rng, rows = random.Random(4), []
    for family in range(6):
        base = [f"w{rng.randrange(500)}" for _ in range(60)]
        for _ in range(25):
            words = list(base)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(60)] = f"x{rng.randrange(9)}"
            rows.append((len(rows), " ".join(words)))
    got = {r.name: (r.n_shingles, r.component) for r in near_duplicate_sets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    want = brute(rows)
    assert got == want and len({c for _, c in want.values()}) > 8


def test_odd_rows(spark):
    text = "one two three four five six seven"
    rows = [(1, text, 1), (2, text.upper(), 2), (3, None, 3), (4, " ", 4), (5, "one two", 5), (6, "ONE  two", 6), (None, text, 7), (8, "two one", 8), (8, "two one", 9)]
    df = spark.createDataFrame(rows, "doc_id int, text string, name int")
    out = drop_near_duplicates(df)
    assert out.columns == df.columns and sorted(r.name for r in out.collect()) == [1, 3, 4, 5, 7, 8, 9]
    assert drop_near_duplicates(df.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    """Made-up rows: a copy and an unrelated text under one id, which mustn't take the unrelated one along."""
    text, other = "one two three four five six seven", "quite another text that links with nothing here"
    rows = [(3, text), (5, text + ""), (5, other), (5, other), (None, text), (6, None), (6, "short"), (7, "SHORT")]
    out = drop_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted(((r.doc_id or 0), r.text or "") for r in out.collect()) == sorted([(0, text), (3, text), (5, other), (5, other), (6, ""), (6, "short")])
