import itertools

import numpy as np
import pyarrow as pa

from kassa.llm.language_id import WordTagger, document_languages, drop_undetermined, fit

# Made-up sentences, one list for each language.
ENGLISH = ["the house is where they were going with some of their friends", "this thing should have been there when we wanted it", "which of those would you rather take with you to the other side"]
GERMAN = ["das haus ist dort wo sie mit ihren freunden hingehen wollten", "diese sache sollte schon da gewesen sein als wir sie brauchten", "welche von diesen würdest du lieber auf die andere seite mitnehmen"]


def test_chances_match_summing_over_all_labellings():
    rng = np.random.default_rng(3)
    model = WordTagger(["a", "b", "c"])
    model.moves[:] = rng.normal(size=(3, 3))
    scores, valid = rng.normal(size=(2, 5, 3)).astype(np.float32), np.ones((2, 5), bool)
    valid[1, 3:] = False
    got = model.chances(scores, valid)
    for c, n in ((0, 5), (1, 3)):
        want = np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=n):
            weight = np.exp(sum(scores[c, t, k] for t, k in enumerate(path)) + sum(model.moves[a, b] for a, b in zip(path, path[1:])))
            for t, k in enumerate(path):
                want[t, k] += weight
        assert np.allclose(got[c, :n], want / want.sum(axis=1, keepdims=True), atol=1e-4)


def test_mixed_text_is_labelled_word_by_word():
    model = fit(pa.array(ENGLISH * 10 + GERMAN * 10), ["en"] * 30 + ["de"] * 30)
    assert model.moves.diagonal().sum() > model.moves[0, 1] + model.moves[1, 0]
    shares = model.shares(pa.array([ENGLISH[0], GERMAN[1], ENGLISH[0] + " " + GERMAN[0], None, "12 !?"]))
    assert shares[0, 1] > 0.9 and shares[1, 0] > 0.9 and 0.3 < shares[2, 0] < 0.7 and np.isnan(shares[3:]).all()


def test_held_out_documents_are_recognised(spark, data_root):
    rows = document_languages(spark, f"{data_root}/sf0.01").collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
    judged = [r for r in rows if r.held_out and docs[r.doc_id].lang is not None]
    assert len(judged) > 150 and np.mean([r.lang_pred == docs[r.doc_id].lang for r in judged]) > 0.95


def test_odd_rows(spark, odd):
    rows = {r.doc_id: r for r in document_languages(spark, odd).collect()}
    for d in spark.read.parquet(f"{odd}/documents.parquet").collect():
        assert (rows[d.doc_id].lang_pred == "und") == (not any(c.isalpha() for c in d.text or ""))
    df = spark.createDataFrame([(1, "Ein Satz", "de", 1), (2, None, "de", 2), (3, "42 !", None, 3), (None, "ну да", None, 4)], "doc_id int, text string, lang string, name int")
    out = drop_undetermined(df)
    assert out.columns == df.columns and sorted(r.name for r in out.collect()) == [1, 4]
    assert drop_undetermined(df.limit(0)).count() == 0


def test_missing_languages_are_filled_in(spark):
    known = [(k, text, lang) for k, (text, lang) in enumerate([(t, "en") for t in ENGLISH * 4] + [(t, "de") for t in GERMAN * 4])]
    rows = [*known, (100, ENGLISH[0], None), (101, GERMAN[0], None), (102, GERMAN[1], "nl"), (103, "12 34", None)]
    got = {r.doc_id: r.lang for r in drop_undetermined(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()}
    assert got == {k: lang for k, _, lang in known} | {100: "en", 101: "de", 102: "nl"}
