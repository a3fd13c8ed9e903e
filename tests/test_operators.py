import re
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DayTimeIntervalType, DecimalType, IntegerType, LongType, ShortType, StringType,
    StructField, StructType, TimestampNTZType, TimestampType,
)

from kassa.operators.changes import assign_ids, conform, insert_rows
from kassa.operators.layout import stored
from kassa.operators.relational import null_safe_not_in
from kassa.operators.views import check_option_violations, insert_through_view, update_through_view
from kassa.operators.windows import band_count, global_rank, running_sum, totals_around
from kassa.session import cut_lineage
from kassa.sources.tables import empty_like


def test_every_declared_type_survives_a_stored_round_trip(spark):
    schema = StructType([
        StructField("s", ShortType()), StructField("i", IntegerType()), StructField("b", LongType()),
        StructField("d", DecimalType(18, 2)), StructField("r", DecimalType(18, 8)), StructField("t", StringType()),
        StructField("f", BooleanType()), StructField("day", DateType()), StructField("ts", TimestampType()),
        StructField("ntz", TimestampNTZType()), StructField("tod", LongType()),
        StructField("iv", DayTimeIntervalType(0, 2)), StructField("doc", StringType()),
    ])
    row = (7, 42, 2**40, Decimal("12.34"), Decimal("0.00123456"), "Қазақ", True, dt.date(2024, 2, 29),
           dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 2, 3, 4, 5),
           (13 * 3600 + 30 * 60) * 10**6, dt.timedelta(days=1, hours=2, minutes=3), '{"a": 1}')
    df = spark.createDataFrame([row, tuple([None] * len(row))], schema)
    back = stored(df, "typed")
    assert back.schema == schema
    assert sorted(back.collect(), key=lambda r: r.s is None) == sorted(df.collect(), key=lambda r: r.s is None)
    assert empty_like(back).schema == schema and empty_like(back).count() == 0


def test_snapshot_ignores_later_changes(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    snap = cut_lineage(spark.read.parquet(path))
    spark.range(10, 15).write.mode("append").parquet(path)
    assert snap.count() == 3 and spark.read.parquet(path).count() == 8


def test_insert_takes_defaults_only_for_omitted_columns(spark):
    table = spark.createDataFrame([(1, "a", 40000, "Active")], "emp_id int, name string, salary int, status string")
    rows = spark.createDataFrame([(2, "b", None)], "emp_id int, name string, salary int")
    out = insert_rows(table, rows, {"status": F.lit("Active"), "salary": F.lit(40000)})
    got = {r.emp_id: (r.salary, r.status) for r in out.collect()}
    assert got[2] == (None, "Active")
    assert conform(rows, table.schema).columns == table.columns


def test_assign_ids_continue_above_highest(spark):
    table = spark.createDataFrame([(5,), (9,)], "id long")
    rows = spark.createDataFrame([("c",), ("a",), ("b",)], "name string")
    got = {r.name: r.id for r in assign_ids(table, rows, "id", ["name"]).collect()}
    assert got == {"a": 10, "b": 11, "c": 12}


def test_not_in_with_a_null_rejects_everything(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    assert null_safe_not_in(left, "k", spark.createDataFrame([(1,)], "v int"), "v").count() == 1
    assert null_safe_not_in(left, "k", spark.createDataFrame([(1,), (None,)], "v int"), "v").count() == 0
    assert null_safe_not_in(left, "k", spark.createDataFrame([], "v int"), "v").count() == 2


def test_explicit_null_placement(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    assert [r.x for r in df.orderBy(F.col("x").asc_nulls_first()).collect()] == [None, 1, 3]
    assert [r.x for r in df.orderBy(F.col("x").desc_nulls_last()).collect()] == [3, 1, None]


def test_view_check_option(spark):
    base = spark.createDataFrame([(1, 10, 100), (2, 20, 200), (3, None, 300)], "id int, dept int, salary int")
    in_view = F.col("dept") == 10
    assert check_option_violations(base, in_view).count() == 2
    raised = update_through_view(base, in_view, {"salary": F.col("salary") + 1})
    assert {r.id: r.salary for r in raised.collect()} == {1: 101, 2: 200, 3: 300}
    with pytest.raises(ValueError):
        update_through_view(base, in_view, {"dept": F.lit(20)})
    with pytest.raises(ValueError):
        insert_through_view(base, spark.createDataFrame([(4, None, 1)], "id int, dept int, salary int"), in_view)


def test_distributed_rank_and_running_sum_match_plain_windows(spark):
    from pyspark.sql import Window

    df = spark.range(2000).select(
        (F.col("id") % 7).alias("g"), (F.col("id") % 13).alias("v"), F.col("id").alias("o")
    ).withColumn("g", F.when(F.col("o") < 1500, F.lit(0)).otherwise(F.col("g")))
    got = global_rank(df, "v", "r", descending=True, by=("g",), partitions=6)
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())).cast("int"))
    assert sorted(got.collect()) == sorted(want.collect())
    got = running_sum(df.withColumn("v", F.col("v").cast("decimal(18,2)")), ("g",), "o", "v", "s", partitions=6)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("v", F.col("v").cast("decimal(18,2)")).withColumn("s", F.sum("v").over(w).cast("decimal(18,2)"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_band_count_equals_brute_force(spark):
    import random

    random.seed(7)
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, random.choice([1, 1, 1, 2, None]),
             None if i % 50 == 0 else base + dt.timedelta(seconds=random.randint(0, 6 * 3600))) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp")
    got = {r.id: r.n for r in band_count(df, "k", "ts", 3600 * 10**6, "n").collect()}
    for i, k, ts in rows:
        want = 0 if k is None or ts is None else sum(
            1 for _, k2, t2 in rows if k2 == k and t2 is not None and abs((t2 - ts).total_seconds()) <= 3600
        )
        assert got[i] == want


def test_natural_join_and_scalar_lookup(spark):
    from kassa.operators.relational import join_natural, scalar_lookup

    emp = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (3, None, "c")], "emp_id int, dept_id int, name string")
    dept = spark.createDataFrame([(10, "Almaty"), (20, "Astana")], "dept_id int, location string")
    assert sorted(r.emp_id for r in join_natural(emp, dept).collect()) == [1, 2]
    got = {r.emp_id: r.loc for r in scalar_lookup(emp, dept, "dept_id", "dept_id", "location", "loc").collect()}
    assert got == {1: "Almaty", 2: "Astana", 3: None}
    dup = dept.unionByName(spark.createDataFrame([(10, "Shymkent")], "dept_id int, location string"))
    with pytest.raises(ValueError):
        scalar_lookup(emp, dup, "dept_id", "dept_id", "location", "loc")


def test_time_frames_grow_with_their_rows(spark):
    """A frame with two moving ends is added up anew for each row, which takes a busy key quadratic time."""
    df = spark.range(3).select(F.lit(1).alias("k"), F.timestamp_seconds("id").alias("t"), "id")
    for found in (band_count(df, "k", "t", 10**6, "n"), totals_around(df, df, "k", "t", "id", 10**6)):
        frames = re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]+),", found._jdf.queryExecution().analyzed().toString())
        assert frames and set(frames) == {"unboundedpreceding$()"}


def test_band_count_adds_up_weights_without_a_join(spark):
    rows = [(1, 0, 2), (1, 59, 1), (1, 61, 4), (2, 60, 8), (None, 60, 16), (1, None, 32)]
    df = spark.createDataFrame([(k, None if s is None else dt.datetime.fromtimestamp(s, dt.timezone.utc), w) for k, s, w in rows], "k long, ts timestamp, w long")
    out = band_count(df, "k", "ts", 60 * 10**6, "n", weight="w")
    assert {r.w: r.n for r in out.collect()} == {2: 3, 1: 7, 4: 5, 8: 8, 16: 0, 32: 0}
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()
