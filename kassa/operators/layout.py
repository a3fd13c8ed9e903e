"""Table layouts that serve lookups on Parquet, which has no indexes.

A sorted copy lets Parquet min/max statistics skip row groups and files for
equality and range predicates on the sort columns; a day-partitioned copy lets
the planner skip whole directories; a bucketed table lets equality lookups and
joins on the bucket column read one bucket. Each function writes a new location
and returns a DataFrame reading it, so the lookup runs on the layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.session import fresh_location
from kassa.sources.sinks import write_parquet, write_sorted


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as its own table and read it back."""
    spark = df.sparkSession
    path = write_parquet(df, fresh_location(spark, label))
    return spark.read.parquet(path)


def sorted_copy(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    path = write_sorted(df, fresh_location(spark, label), cols)
    return spark.read.parquet(path)


def by_time_range(df: DataFrame, day_col: str = "day", time_col: str | None = "created_at") -> DataFrame:
    """Range-partition on (day, time) so each writer task covers a contiguous span of days.

    A hash repartition by day would put a whole day in one task (and a busy day
    can be huge); range partitioning splits busy days over several tasks and
    keeps the number of files close to the number of tasks plus days.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(day_col)] + ([F.col(time_col)] if time_col and time_col in df.columns else [])
    return df.repartitionByRange(n, *keys).sortWithinPartitions(day_col)


def day_partitioned_copy(df: DataFrame, label: str, day_col: str = "day") -> DataFrame:
    spark = df.sparkSession
    path = write_parquet(by_time_range(df, day_col), fresh_location(spark, label), partition_by=[day_col])
    return spark.read.parquet(path)


def bucketed_table(df: DataFrame, label: str, col: str, buckets: int) -> DataFrame:
    """Save as a catalog table bucketed and sorted by ``col``; return a reader of it."""
    spark = df.sparkSession
    name = f"{label}_{fresh_location(spark, label).rsplit('-', 1)[-1]}".replace("-", "_")
    (
        df.write.bucketBy(buckets, col)
        .sortBy(col)
        .option("path", fresh_location(spark, label))
        .format("parquet")
        .saveAsTable(name)
    )
    return spark.table(name)
