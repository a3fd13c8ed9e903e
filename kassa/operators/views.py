"""Views and materialized views.

A materialized view is a stored query result that readers keep seeing until a
refresh completes: each refresh writes a new location, and the view's name is repointed
only after the write succeeded, so the old contents stay readable throughout, in
other and later sessions too.
A view created without data cannot be read before its first refresh.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.sources.sinks import MANIFEST, current_version, new_version, point_to, publish_set, read_published, write_parquet


class MaterializedView:
    def __init__(self, spark: SparkSession, name: str, query: Callable[[], DataFrame]):
        self.spark = spark
        self.name = name
        self.query = query

    def refresh(self) -> str:
        """Recompute fully into a new location, then repoint readers to it."""
        path = write_parquet(self.query(), new_version(self.spark, self.name))
        point_to(self.spark, self.name, path)
        return path

    def read(self) -> DataFrame:
        location = current_version(self.spark, self.name)
        if location is None:
            raise RuntimeError(f"materialized view {self.name} has not been populated; refresh it first")
        return self.spark.read.parquet(location)

    def register(self, view_name: str) -> None:
        self.read().createOrReplaceTempView(view_name)


class ViewSet:
    """Stored results that are refreshed together: readers get all of a refresh or nothing of it.

    The results are written under one new location, then a list of them, then the set's name is pointed there. A refresh
    that fails on the way leaves readers with the rows of the last complete one.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def refresh(self, queries: dict[str, Callable[[], DataFrame]]) -> DataFrame:
        """Recompute all results; returns table_name and rows_written of each."""
        location = publish_set(self.spark, self.name, {k: query() for k, query in queries.items()}, root=new_version(self.spark, self.name))
        point_to(self.spark, self.name, location)
        return self.spark.read.schema("table_name string, rows_written bigint").json(f"{location}/{MANIFEST}")

    def read(self, view: str) -> DataFrame:
        location = current_version(self.spark, self.name)
        if location is None:
            raise RuntimeError(f"{view} has not been populated; refresh {self.name} first")
        return read_published(self.spark, location, view)


def refresh_diff(old: DataFrame, new: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Rows that differ between two results keyed by ``key`` (NULL is a key value like any other).

    change is 'insert' (only in new), 'delete' (only in old) or 'update' (values
    differ, NULLs comparing equal); unchanged keys give no row.
    """
    o = old.select(F.col(key).alias("_ok"), *[F.col(c).alias(f"old_{c}") for c in value_cols], F.lit(True).alias("_in_old"))
    n = new.select(F.col(key).alias("_nk"), *[F.col(c).alias(f"new_{c}") for c in value_cols], F.lit(True).alias("_in_new"))
    j = o.join(n, F.col("_ok").eqNullSafe(F.col("_nk")), "full")
    same = F.lit(True)
    for c in value_cols:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (
        F.when(F.col("_in_old").isNull(), "insert").when(F.col("_in_new").isNull(), "delete").when(~same, "update")
    )
    return (
        j.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .withColumn(key, F.coalesce(F.col("_nk"), F.col("_ok")))
        .select(key, "change", *[f"{side}_{c}" for c in value_cols for side in ("old", "new")])
    )


def check_unique_key(df: DataFrame, key: str) -> None:
    """Refuse a keyed diff when a key value (NULL included) occurs twice."""
    dup = df.groupBy(key).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"{key} is not unique; a keyed refresh needs a unique key")


def check_option_violations(rows: DataFrame, view_predicate) -> DataFrame:
    """Rows a write through a view WITH CHECK OPTION must refuse: not visible in the view afterwards.

    Unlike a CHECK rule, a predicate that is NULL fails here: the row would not
    be visible.
    """
    return rows.filter(~F.coalesce(view_predicate, F.lit(False)))


def update_through_view(base: DataFrame, view_predicate, assignments: dict, predicate=None, check: bool = True) -> DataFrame:
    """UPDATE view SET ... WHERE predicate on a single-table view: changes only base rows the view shows.

    With ``check`` the updated rows must still satisfy the view's predicate, or
    the whole update is refused.
    """
    from kassa.operators.changes import update_where

    target = view_predicate if predicate is None else (view_predicate & predicate)
    flagged = base.withColumn("_hit", F.coalesce(target, F.lit(False)))
    updated = update_where(flagged, assignments, F.col("_hit"))
    if check:
        bad = check_option_violations(updated.filter(F.col("_hit")), view_predicate).limit(1).count()
        if bad:
            raise ValueError("update refused: an updated row would leave the view")
    return updated.drop("_hit")


def insert_through_view(base: DataFrame, rows: DataFrame, view_predicate, defaults: dict | None = None, check: bool = True) -> DataFrame:
    """INSERT INTO view: map view columns to the base table (others take defaults); refuse rows the view would hide."""
    from kassa.operators.changes import insert_rows

    if check and check_option_violations(rows, view_predicate).limit(1).count():
        raise ValueError("insert refused: a new row would not be visible in the view")
    return insert_rows(base, rows, defaults)
