"""Relational building blocks used across the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_ledger(tx: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per transaction_id: redelivered copies of a ledger row are identical.

    Project first so the shuffle on transaction_id carries only the needed columns.
    """
    df = tx.select(*cols) if cols else tx
    return df.dropDuplicates(["transaction_id"])


def greater_than_any(df: DataFrame, value: str, reference: DataFrame, ref_value: str) -> DataFrame:
    """``value > ANY (SELECT ref_value ...)``: true when above the smallest non-NULL reference value.

    An empty or all-NULL reference keeps nothing. The reference collapses to its
    minimum, planned as a scalar subquery that Spark evaluates once.
    """
    low = reference.select(F.min(ref_value)).scalar()
    return df.filter(F.col(value) > low)


def null_safe_not_in(df: DataFrame, col: str, values: DataFrame, value_col: str) -> DataFrame:
    """SQL ``col NOT IN (subquery)``: a NULL among the values rejects every row; an empty subquery keeps all."""
    nulls = values.filter(F.col(value_col).isNull()).limit(1).count()
    if nulls:
        return df.limit(0)
    return df.filter(F.col(col).isNotNull()).join(
        values.select(F.col(value_col).alias("_v")), F.col(col) == F.col("_v"), "left_anti"
    )


def flag_in(df: DataFrame, col: Column, keys: DataFrame, key_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``col`` is among the distinct ``keys`` (a semi-join kept as a column)."""
    k = keys.select(F.col(key_col).alias("_fk")).distinct().withColumn(flag, F.lit(True))
    return df.join(k, col == F.col("_fk"), "left").drop("_fk").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def top_k_distinct(df: DataFrame, key: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` after dropping repeated copies of ``key`` (copies share their order values).

    Instead of deduplicating the whole table (a full shuffle), take the first m
    raw rows, which Spark computes map-side as a per-task top m, and deduplicate
    those; m doubles only while copies leave fewer than k distinct rows and the
    input is not exhausted. Every step handles at most m rows.
    """
    m = max(2 * k, 16)
    while True:
        head = df.orderBy(*order).limit(m)
        rows = head.count()
        distinct = head.dropDuplicates([key])
        if rows < m or distinct.count() >= k:
            return distinct.orderBy(*order).limit(k)
        m *= 2


def cluster_for_fold(df: DataFrame, key: str, order: list[str], partitions: int) -> DataFrame:
    """All rows of a key in one partition, sorted, for a per-partition fold (``mapInPandas``).

    The exchange is on a derived column, not on ``key`` itself: when a child is
    already hash-partitioned by ``key`` (after a join or a union of joins), Spark
    may drop a repartition on ``key`` and keep the child's partitioning, which
    adaptive execution can coalesce differently on each side of a union. A
    shuffle on a fresh column is always executed, so co-location is guaranteed;
    adaptive execution may still merge small partitions, which keeps keys whole.
    """
    routed = df.withColumn("_fold_part", F.pmod(F.xxhash64(F.col(key)), F.lit(partitions)))
    return routed.repartition("_fold_part").sortWithinPartitions(key, *order).drop("_fold_part")


def join_natural(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """NATURAL JOIN: equality on every column name the two sides share, one copy of each shared column."""
    shared = [c for c in left.columns if c in set(right.columns)]
    if not shared:
        raise ValueError("no shared column names; a natural join would be a cross product")
    return left.join(right, shared, how)


def scalar_lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str, value: str, out: str) -> DataFrame:
    """A scalar subquery per row: ``out`` is right.value for the matching key, NULL for no match.

    Like SQL, more than one matching row is an error; it is detected with one
    aggregate over the right side before the left join.
    """
    counts = right.groupBy(right_key).count().filter(F.col("count") > 1)
    if counts.limit(1).count():
        raise ValueError(f"{right_key} matches more than one row; a scalar lookup needs a unique key")
    r = right.select(F.col(right_key).alias("_lk"), F.col(value).alias(out))
    return left.join(r, F.col(left_key) == F.col("_lk"), "left").drop("_lk")


def join_earlier(df: DataFrame, number: str, earlier: DataFrame, earlier_number: str) -> DataFrame:
    """Each row of ``df`` with every row of ``earlier`` whose number is lower; both numbers are integers from 0.

    The range from 0 up to a number is cut into blocks whose lengths are the powers of two it is made of, and a lower
    number lies in exactly one of them. So rows meet by block, an equality Spark can shuffle by, and no pair is compared in vain.
    """
    top = df.agg(F.max(number)).first()[0] or 0
    levels = F.array(*[F.lit(k) for k in range(int(top).bit_length())]).cast("array<int>")
    n = F.col(number).cast("long")
    blocks = df.withColumn("_level", F.explode(levels)).filter(F.getbit(n, F.col("_level")) == 1).withColumn("_block", F.expr(f"shiftright(cast(`{number}` as bigint), _level) - 1"))
    places = earlier.withColumn("_level", F.explode(levels)).withColumn("_block", F.expr(f"shiftright(cast(`{earlier_number}` as bigint), _level)"))
    return blocks.join(places, ["_level", "_block"]).drop("_level", "_block")
