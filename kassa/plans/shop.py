"""Upkeep of the shop's customers, orders and order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators.cascade import ForeignKey, delete_cascading
from kassa.sources.sinks import publish_set, read_published
from kassa.sources.tables import table_path

SHOP_KEYS = [ForeignKey("orders", "o_custkey", "customer", "c_custkey"), ForeignKey("lineitem", "l_orderkey", "orders", "o_orderkey")]


def inactive_customer_purge(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2000, 1, 1)) -> DataFrame:
    """Delete customers whose every order is older than ``cutoff``, with their orders and order lines.

    Customers without orders, or with an undated one, stay. The remaining rows of the three tables are published as
    one set, with a list of the deleted customers, which is returned.
    """
    tables = {name: spark.read.parquet(table_path(data_dir, name)) for name in ("customer", "orders", "lineitem")}
    dated = F.col("o_orderdate") < F.lit(cutoff)
    per_customer = tables["orders"].groupBy("o_custkey").agg(F.min(F.coalesce(dated, F.lit(False))).alias("inactive"))
    split = delete_cascading(tables, SHOP_KEYS, "customer", per_customer.filter("inactive").select(F.col("o_custkey").alias("c_custkey")))
    customers, orders, lines = (split[name][1] for name in ("customer", "orders", "lineitem"))
    line_counts = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.count(F.lit(1)).alias("lines"))
    counts = orders.join(line_counts, "o_orderkey", "left").groupBy(F.col("o_custkey").alias("c_custkey"))
    counts = counts.agg(F.max("o_orderdate").cast("date").alias("last_order"), F.count(F.lit(1)).alias("orders_deleted"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines_deleted"))
    removed = customers.select("c_custkey").join(counts, "c_custkey")
    root = publish_set(spark, "customer-purge", {**{name: kept for name, (kept, _) in split.items()}, "deleted_customers": removed})
    return read_published(spark, root, "deleted_customers")


INACTIVE_CUSTOMER_PURGE_SQL = """
WITH gone AS (
  SELECT o_custkey, CAST(MAX(o_orderdate) AS DATE) AS last_order, COUNT(*) AS n
  FROM orders GROUP BY 1 HAVING COUNT(*) = COUNT(*) FILTER (o_orderdate < DATE '2000-01-01')),
lines AS (SELECT o_custkey, COUNT(*) AS n FROM orders JOIN lineitem ON l_orderkey = o_orderkey GROUP BY 1)
SELECT c_custkey, last_order, gone.n AS orders_deleted, COALESCE(lines.n, 0) AS lines_deleted
FROM customer JOIN gone ON gone.o_custkey = c_custkey LEFT JOIN lines ON lines.o_custkey = c_custkey
"""
