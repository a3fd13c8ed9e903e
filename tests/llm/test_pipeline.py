import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_acts_on_what_the_last_one_kept(spark, odd):
    raw = docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("node", F.lit("clashes with a name used inside"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).cache()
        assert docs.columns == raw.columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    spoken = {r.doc_id for r in raw.collect() if re.search(r"[^\W\d_]", r.text or "")}
    assert kept[0].keys() == spoken and kept[0].keys() > kept[1].keys() > kept[2].keys() >= kept[3].keys()
    assert max(Counter(re.sub(r"\s", "", t) for t in kept[1].values()).values()) == 1
    pieces = corpus_pipeline.pack(spark, docs, odd)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == kept[3].keys()


def test_run_returns_the_last_stage(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").count() > 50
