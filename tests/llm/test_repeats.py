import hashlib
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kassa.llm import span_dedup
from kassa.llm.passage_dedup import documents_without_repeats, remove_repeated_passages
from kassa.llm.sketch import CountMin, SeenTwice, merged_sketch
from kassa.llm.span_dedup import documents_without_spans, remove_repeated_spans, repeated_suffixes


def brute(texts, width):
    """Units of each text that no repeated window covers, and the runs removed."""
    seen = Counter(tuple(t[i : i + width]) for t in texts for i in range(len(t) - width + 1))
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - width + 1):
            if seen[tuple(t[i : i + width])] > 1:
                gone[i : i + width] = [True] * width
        yield [u for u, g in zip(t, gone) if not g], sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


def test_sketches_never_underestimate(spark):
    ids = np.arange(1500, dtype=np.uint64)
    for make, least in ((lambda: CountMin(2, 11), 3), (lambda: SeenTwice(2, 11), 2), (lambda: SeenTwice(1, 9), 2)):
        sketch = merged_sketch(spark.range(5000), lambda batch: [batch["id"].to_numpy().astype(np.uint64) % np.uint64(1500)], make)
        assert (sketch.estimate(ids) >= least).all()
    for wide in (CountMin(2, 20), SeenTwice(2, 20)):
        wide.add(np.repeat(ids[:100], 1))
        wide.add(ids[:50])
        assert (wide.estimate(ids[:50]) == 2).all() and (wide.estimate(ids[50:100]) == 1).mean() > 0.95 and (wide.estimate(ids[100:]) == 0).mean() > 0.99


def test_repeated_passages_match_brute_force(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    words = [re.findall(r"[^\x20\x09-\x0D]+", d.text or "") for d in docs]
    got = {r.doc_id: r for r in documents_without_repeats(spark, odd).collect()}
    assert len(got) == len(docs)
    for d, w, (kept, _) in zip(docs, words, brute(words, 35)):
        assert tuple(got[d.doc_id])[1:] == (len(w), len(w) - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest())


def test_short_windows_and_odd_rows(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(12))) for _ in range(60)] + [None, "", "a " * 40, "same words here " * 2]
    rows = [(k % 50 or None, t, k) for k, t in enumerate(texts)] + [(7, "x y z q w e", 1), (7, "x y z q w e", 1)]
    df = spark.createDataFrame(rows, "doc_id int, text string, key int").repartition(5)
    for width in (1, 5, 6):
        want = Counter((r[0], " ".join(kept)) for r, (kept, _) in zip(rows, brute([(r[1] or "").split() for r in rows], width)))
        assert Counter((r.name, r.text) for r in remove_repeated_passages(df, width).collect()) == want
    assert remove_repeated_passages(df.limit(0)).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.binary(min_size=1, max_size=120).map(lambda b: bytes(c % 3 for c in b)), st.integers(1, 40))
def test_suffix_ranks_find_equal_strings(data, width):
    starts = np.arange(max(0, len(data) - width + 1))
    seen = Counter(data[i : i + width] for i in starts)
    assert repeated_suffixes(np.frombuffer(data, np.uint8), starts, width).tolist() == [seen[data[i : i + width]] > 1 for i in starts]


def test_repeated_spans_match_brute_force(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    texts = [(d.text or "").encode() for d in docs]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    got = {r.doc_id: r for r in documents_without_spans(spark, odd).collect()}
    assert len(got) == len(docs)
    for d, t in zip(docs, texts):
        gone = np.zeros(len(t) + 1, int)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i] += 1
                gone[i + 200] -= 1
        gone = np.cumsum(gone[:-1]) > 0
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        runs = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if t else 0
        assert tuple(got[d.doc_id])[1:] == (len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())


def test_short_strings_and_odd_rows(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice("abé") for _ in range(rng.randrange(12))) for _ in range(60)] + [None, "", "aa" * 40]
    rows = [(k % 50 or None, t, k) for k, t in enumerate(texts)] + [(7, "xyzqwe", 1), (7, "xyzqwe", 1)]
    df = spark.createDataFrame(rows, "doc_id int, text string, key int").repartition(5)
    for width in (1, 5, 9):
        want = Counter((r[0], bytes(kept), n) for r, (kept, n) in zip(rows, brute([(r[1] or "").encode() for r in rows], width)))
        assert Counter((r.name, bytes(r.kept), r.n_spans) for r in remove_repeated_spans(df, width).collect()) == want
    assert remove_repeated_spans(df.limit(0)).count() == 0


def test_a_common_beginning_does_not_fill_one_bucket(spark, monkeypatch):
    """Made-up texts that begin alike and go on differently, some of them twice: no bucket gets much more than its share."""
    monkeypatch.setattr(span_dedup, "BUCKET_BYTES", 8000, raising=False)
    monkeypatch.setattr(span_dedup, "SAMPLED", 1, raising=False)
    rng, width, exchange, most = random.Random(8), 40, span_dedup.exchange, []
    start = "".join(rng.choice("abcdefgh") for _ in range(39))
    texts = [start + "".join(rng.choice("ijklmnop") for _ in range(40)) for _ in range(1500)]
    texts += [t[5:70] for t in texts[:40]]

    def measured(rows, ask, answer, conclude, buckets):
        sizes = Counter()
        for batch in rows.toArrow().to_batches():
            for _, messages, _ in ask(batch):
                sizes.update({to: len(body) for to, body in messages.items()})
        most.append(max(sizes.values()))
        return exchange(rows, ask, answer, conclude, buckets)

    monkeypatch.setattr(span_dedup, "exchange", measured)
    rows = remove_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), width).collect()
    assert {r.name: (bytes(r.kept), r.n_spans) for r in rows} == {k: (bytes(kept), n) for k, (kept, n) in enumerate(brute([t.encode() for t in texts], width))}
    assert sum(r.n_removed for r in rows) > 1000 and most[0] < 16000
