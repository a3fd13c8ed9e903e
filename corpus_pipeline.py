"""Preparing a training corpus: from raw documents to packed sequences.

Each stage takes the documents that the one before kept, and its result is written to shared
storage and read again, so a run that loses executors, or stops, repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.exact_dedup import drop_exact_duplicates
from kassa.llm.jaccard_join import drop_near_duplicates
from kassa.llm.language_id import drop_undetermined
from kassa.llm.mixing import mix_texts
from kassa.llm.packing import pack_documents
from kassa.session import fresh_location
from kassa.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language, null texts and those without a letter; fill in missing languages."""
    return drop_undetermined(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that are equal but for white space."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document used twice comes twice."""
    mixed = mix_texts(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of 2,048 tokens; one row per piece, with its ids."""
    pieces = pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=1)
    return pieces.withColumnRenamed("name", "doc_id")


STAGES = [
    ("language identification", identify_language),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        place = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(place)
        docs = spark.read.parquet(place)
    return docs
