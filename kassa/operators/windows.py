"""Window operators that stay distributed when a key or the whole table is large.

``global_rank``: SQL ``rank()`` over the whole table, or within large groups. Rows are first
reduced to one per distinct value with its count, so ties cost nothing; the values are
range-partitioned, added up in each partition, and shifted by what the partitions before hold.

``totals_around``: the same for rows of another table, with sums, before and after each row's time.

``running_sum``: the scheme of ``global_rank`` over the rows themselves.

``band_count``: for each row, the number of rows with the same key whose time lies within
``[t - width, t + width]``. Rows of one key and moment count as one with a weight. The
window is (key, time bucket), and moments near a bucket's edge are copied into the next bucket,
so every frame is complete and no task holds more than a bucket of one key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kassa.session import cut_lineage


def _ranged(df: DataFrame, sort_keys: list[Column], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(df.repartitionByRange(n, *sort_keys).withColumn("_pid", F.spark_partition_id()))


def _summed(ranged: DataFrame, by: list[str], order: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` up to and with each row of its group, over range partitions."""
    inside = Window.partitionBy("_pid", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_pid", *by).agg(F.sum(value).alias("_part"))
    offsets = totals.select(F.col("_pid").alias("_p"), *[F.col(b).alias(f"_by_{b}") for b in by], F.sum("_part").over(before).alias("_offset"))
    same = reduce(lambda x, b: x & F.col(b).eqNullSafe(F.col(f"_by_{b}")), by, F.col("_pid") == F.col("_p"))
    summed = ranged.withColumn("_inside", F.sum(value).over(inside)).join(offsets, same)
    total = F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_inside"), F.lit(0))
    return summed.withColumn(out, total).drop("_p", "_offset", "_inside", *[f"_by_{b}" for b in by])


def global_rank(
    df: DataFrame,
    order_col: str,
    out: str,
    descending: bool = True,
    partitions: int | None = None,
    by: tuple[str, ...] = (),
    nulls_first: bool = False,
) -> DataFrame:
    """Add ``out`` = rank() ordered by ``order_col``, over all rows or within groups ``by``.

    Ties share a rank and the next rank skips.
    """
    keys = [*by, order_col]
    names = [f"_g{k}" for k in range(len(by))]
    counts = df.groupBy(*[F.col(b).alias(n) for b, n in zip(keys, [*names, "_v"])]).agg(F.count(F.lit(1)).alias("_n"))
    c = F.col("_v")
    if descending:
        order = c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    else:
        order = c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    ranged = _ranged(counts, [*[F.col(n).asc_nulls_first() for n in names], order], partitions)
    ranks = _summed(ranged, names, order, "_n", "_upto").select(*names, "_v", (F.col("_upto") - F.col("_n") + 1).cast("int").alias("_rank"))
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, [*names, "_v"])])
    return df.join(ranks, same).withColumn(out, F.col("_rank")).drop(*names, "_v", "_rank")


def _sum_between(value: str, line: WindowSpec, first: int, last: int) -> Column:
    """Sum of ``value`` from ``first`` to ``last`` around each row, as what is up to the end less what is before the start.

    Both only grow from row to row, while a frame with two moving ends would be added up anew for every row.
    """
    upto = [F.coalesce(F.sum(value).over(line.rangeBetween(Window.unboundedPreceding, end)), F.lit(0)) for end in (last, first - 1)]
    return upto[0] - upto[1]


def band_count(df: DataFrame, key: str, ts: str, width_us: int, out: str, bucket_us: int | None = None, weight: str | None = None) -> DataFrame:
    """Add ``out``: rows sharing ``key`` with time in ``[ts - width, ts + width]``, this row included.

    A row whose key or time is NULL gets 0 and counts for nobody. ``weight`` names a column with the number of rows
    that each row stands for. Such rows are merged already, so they are counted in place, without a join.
    """
    bucket = F.lit(bucket_us or 4 * width_us)
    if weight:
        known = df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn("_t", F.unix_micros(ts))
        edges = F.sequence(F.floor((F.col("_t") - width_us) / bucket), F.floor((F.col("_t") + width_us) / bucket))
        near = _sum_between(weight, Window.partitionBy(key, "_b").orderBy("_t"), -width_us, width_us)
        counted = known.withColumn("_b", F.explode(edges)).withColumn(out, near.cast("long")).filter(F.col("_b") == F.floor(F.col("_t") / bucket))
        unknown = df.filter(F.col(key).isNull() | F.col(ts).isNull()).withColumn(out, F.lit(0).cast("long"))
        return counted.drop("_t", "_b").unionByName(unknown)
    moments = df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(F.col(key).alias("_k"), F.unix_micros(ts).alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    t = F.col("_t")
    home = F.floor(t / bucket)
    spread = moments.withColumn("_home", home).withColumn("_b", F.explode(F.sequence(F.floor((t - width_us) / bucket), F.floor((t + width_us) / bucket))))
    near = _sum_between("_n", Window.partitionBy("_k", "_b").orderBy("_t"), -width_us, width_us)
    counted = spread.withColumn("_count", near).filter("_b = _home").select("_k", "_t", "_count")
    joined = df.join(counted, (F.col(key) == F.col("_k")) & (F.unix_micros(ts) == F.col("_t")), "left")
    return joined.withColumn(out, F.coalesce("_count", F.lit(0)).cast("long")).drop("_k", "_t", "_count")


def totals_around(points: DataFrame, rows: DataFrame, key: str, at: str, value: str, width_us: int, bucket_us: int | None = None) -> DataFrame:
    """Add to each point what the other table's rows with the same ``key`` hold in the times before and after it.

    ``n_before`` and ``sum_before`` cover ``[at - width, at)``, ``n_after`` and ``sum_after`` cover ``[at, at + width]``; 0 where there is
    nothing. Both tables are merged into one time line per key and time bucket. Rows of one key and moment count as
    one, and those near a bucket's edge are copied into the next, so no task holds more than a bucket of one key.
    """
    bucket = F.lit(bucket_us or 4 * width_us)
    t = F.col("_t")
    known = [df.filter(F.col(key).isNotNull() & F.col(at).isNotNull()).select(F.col(key).alias("_k"), F.unix_micros(at).alias("_t"), *more) for df, more in ((rows, [value]), (points, []))]
    moments = known[0].groupBy("_k", "_t").agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum(value), F.lit(0)).alias("_s"))
    spread = moments.withColumn("_b", F.explode(F.sequence(F.floor((t - width_us) / bucket), F.floor((t + width_us) / bucket)))).withColumn("_point", F.lit(False))
    marks = known[1].distinct().withColumns({"_n": F.lit(0).cast("long"), "_s": F.lit(0).cast(moments.schema["_s"].dataType), "_b": F.floor(t / bucket), "_point": F.lit(True)})
    line = Window.partitionBy("_k", "_b").orderBy("_t")
    spans = {"before": (-width_us, -1), "after": (0, width_us)}
    sums = {f"{what}_{when}": _sum_between(value, line, *span) for when, span in spans.items() for what, value in (("n", "_n"), ("sum", "_s"))}
    found = spread.unionByName(marks).withColumns(sums).filter("_point").select("_k", "_t", *sums)
    joined = points.join(found, (F.col(key) == F.col("_k")) & (F.unix_micros(at) == F.col("_t")), "left").drop("_k", "_t")
    return joined.withColumns({c: F.coalesce(c, F.lit(0)).cast(found.schema[c].dataType) for c in sums})


def running_sum(
    df: DataFrame,
    by: tuple[str, ...],
    order_col: str,
    value_col: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value_col`` over rows of the same ``by`` group up to this one in ``order_col``.

    ``order_col`` must be unique within a group. A busy group is spread over several tasks.
    """
    order = F.col(order_col).asc_nulls_first()
    ranged = _ranged(df, [*[F.col(b).asc_nulls_first() for b in by], order], partitions)
    return _summed(ranged, list(by), order, value_col, out).withColumn(out, F.col(out).cast(df.schema[value_col].dataType)).drop("_pid")
