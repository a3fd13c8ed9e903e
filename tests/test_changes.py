import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassa.operators.quality import KeyRule, SpanRule, rows_checked, spanning_violations
from kassa.plans import reports
from kassa.sources.tables import SCHEMAS


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_mean_salary_is_rounded_once(spark):
    """A mean of 1.0049999 is 1.00, also when it comes from many salaries."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pay = F.when(F.col("id") < 50_001, 1.0).otherwise(1.01).cast("decimal(10,2)")
    nothing = {f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS["employees"].fields}
    rows = spark.range(100_000).select(*[{**nothing, "emp_id": F.col("id"), "dept_id": F.lit(1).cast("long"), "salary": pay}[c].alias(c) for c in nothing])
    rows.write.parquet(f"{folder}/employees.parquet")
    write_tables(spark, folder, departments=[(1, "One", None, None)], projects=[])
    assert reports.report_dept_dashboard(spark, folder).first().avg_salary == Decimal("1.00")


def test_violating_rows_are_listed(spark):
    rows = spark.createDataFrame([(1, 1, 2), (2, 1, 2), (3, 1, None), (4, 1, None), (5, 2, 1)], "id int, a int, b int")
    rules = [SpanRule("order", rows, ("a", "b"), F.col("b") < F.col("a")), KeyRule("key", rows, ("a", "b"))]
    assert {(r.rule, r.row_key) for r in spanning_violations(rules).collect()} == {("order", "5"), ("key", "1"), ("key", "2")}
    assert {(r.rule, r.rows_checked) for r in rows_checked(rules).collect()} == {("order", 3), ("key", 3)}
