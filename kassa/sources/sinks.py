"""Writers: every output goes to a fresh location, and sets of tables are handed over whole.

Overwriting a path that a query also reads empties it, so jobs never do that: each
run writes new locations. A set of tables (ledger, balances, audit) is handed over
by a manifest written last; a reader that finds no manifest treats the set as
absent, so a failed run leaves nothing half-published.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.session import fresh_location, output_root

MANIFEST = "_manifest"


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
) -> str:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_sorted(df: DataFrame, path: str, cols: Sequence[str], partitions: int | None = None) -> str:
    """Range-partition and sort by ``cols`` so Parquet min/max statistics prune lookups on them."""
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    laid = df.repartitionByRange(int(n), *cols).sortWithinPartitions(*cols)
    return write_parquet(laid, path)


def publish_set(
    spark: SparkSession,
    label: str,
    tables: dict[str, DataFrame],
    partition_by: dict[str, Sequence[str]] | None = None,
    root: str | None = None,
) -> str:
    """Write each table under one new location (``root``, when given), then the manifest; return the location."""
    root = root or fresh_location(spark, label)
    partition_by = partition_by or {}
    counts = []
    for name, df in tables.items():
        write_parquet(df, f"{root}/{name}", partition_by.get(name, ()))
        counts.append((name, spark.read.parquet(f"{root}/{name}").count()))
    manifest = spark.createDataFrame(counts, "table_name string, rows_written bigint")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{root}/{MANIFEST}")
    return root


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a set; fails when the set was never completed."""
    listed = spark.read.json(f"{root}/{MANIFEST}").filter(F.col("table_name") == name)
    if listed.limit(1).count() == 0:
        raise FileNotFoundError(f"{name} is not part of the published set at {root}")
    return spark.read.parquet(f"{root}/{name}")


def new_version(spark: SparkSession, name: str) -> str:
    """A new location for the next version of a named result; readers don't see it before ``point_to``."""
    return f"{output_root(spark)}/{name}/version-{uuid.uuid4().hex}"


def point_to(spark: SparkSession, name: str, location: str) -> None:
    """Make ``location`` the current version of a named result, for every session from now on."""
    pointer = spark.range(1).select(F.lit(time.time_ns()).alias("since"), F.lit(location).alias("location"))
    pointer.coalesce(1).write.mode("append").json(f"{output_root(spark)}/{name}/versions")


def current_version(spark: SparkSession, name: str) -> str | None:
    """Location of the current version of a named result; None when it was never stored."""
    try:
        versions = spark.read.schema("since bigint, location string").json(f"{output_root(spark)}/{name}/versions")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return versions.agg(F.max_by("location", "since")).first()[0]
