import hashlib
import random
import re

from pyspark.sql import functions as F

from kassa.llm.infilling import SkipList, document_infillings, infilling_texts, restored


def by_hand(name, text):
    """The row of one document, by slicing a list of its units."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{name}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50 else "spm" if h[3] % 100 < 80 else "psm"
    out = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
    sizes = (None, None) if form == "plain" else (len(p), len(m))
    return (len(units), form, *sizes, *(hashlib.sha256(t.encode()).hexdigest() for t in (out, text)))


def test_documents_match_brute_force(spark, odd):
    want = {r.doc_id: by_hand(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert {r.doc_id: tuple(r)[1:] for r in document_infillings(spark, odd).collect()} == want
    assert {w[1] for w in want.values()} == {"plain", "psm", "spm"}


def test_skip_list_finds_every_rank():
    rng = random.Random(3)
    text = "".join(rng.choice(["é", "ab", " ", "\n", "語", " ", "𝄞"]) for _ in range(9000))
    index, place = SkipList(text), 0
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    assert index.units == len(units) and len(index.lanes) > 2
    for rank, unit in enumerate(units):
        assert index.place(rank) == place
        place += len(unit)
    assert index.place(len(units)) == len(text)
    assert SkipList("").place(0) == 0


def test_odd_rows(spark):
    """Made-up texts that look like marks, or end in the beginning of one."""
    texts = [None, "", " ", "a", "<P> x", "ends in <", "<P", "<<S", "word " * 400_000, "\x0b x"]
    rows = [(k, t, "clash") for k in range(40) for t in texts] + [(None, "no id", "x")]
    df = spark.createDataFrame(rows, "doc_id int, text string, form string")
    made = infilling_texts(df).withColumn("back", restored(F.col("text"), F.col("form")))
    got = made.groupBy("name", F.md5("back").alias("back")).count().collect()
    want = {}
    for name, text, _ in rows:
        key = name, hashlib.md5((text or "").encode()).hexdigest()
        want[key] = want.get(key, 0) + 1
    assert {(r.name, r.back): r["count"] for r in got} == want
    assert infilling_texts(df.limit(0)).count() == 0
