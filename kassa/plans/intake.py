"""Preparing transfer requests as clients send them for settlement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.timeutil import utc_day
from kassa.operators.layout import stored
from kassa.operators.sizing import broadcast_if_small
from kassa.plans.bank import DIMENSION_BROADCAST_ROWS
from kassa.sources.sinks import publish_set
from kassa.sources.tables import Tables

DEFAULT_INITIATOR = "system"


def typed_key(number: Column) -> Column:
    """An account number without the case and surrounding white space that people get wrong."""
    return F.upper(F.regexp_replace(number, r"(?U)^\s+|\s+$", ""))


def repaired_numbers(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests with both account numbers as stored, where what was typed can mean one account only."""
    keys = accounts.groupBy(typed_key(F.col("account_number")).alias("_key")).agg(F.count(F.lit(1)).alias("_n"), F.min("account_number").alias("_stored"))
    # A key of one account also covers numbers typed exactly; where several accounts share a key, every number stays.
    single = broadcast_if_small(keys.filter("_n = 1").drop("_n"), DIMENSION_BROADCAST_ROWS)
    out = requests
    for c in ("from_account_number", "to_account_number"):
        out = out.withColumn("_typed", typed_key(F.col(c))).join(single, F.col("_typed") == F.col("_key"), "left")
        out = out.withColumn(c, F.coalesce("_stored", c)).drop("_typed", "_key", "_stored")
    return out.select(*requests.columns)


def with_retries(requests: DataFrame) -> DataFrame:
    """Add retry_of: the first request of the same day with the same accounts, amount and currency; NULL for that one."""
    alike = {"_from": F.col("from_account_number"), "_to": F.col("to_account_number"), "_amount": F.col("amount"), "_currency": F.col("currency"), "_day": utc_day(F.col("requested_at"))}
    repeated = requests.groupBy(*[c.alias(k) for k, c in alike.items()]).agg(F.min("seq").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    same = [c.eqNullSafe(F.col(k)) for k, c in alike.items()]
    retry_of = F.when(F.col("seq") > F.col("_first"), F.col("_first")).alias("retry_of")
    return requests.join(repeated, same, "left").select(*requests.columns, retry_of)


def transfer_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair account numbers, fill in the initiator and mark client retries.

    Requests to settle (in the request table's own columns) and retries are written as two tables of one set.
    """
    t = Tables(spark, data_dir)
    repaired = repaired_numbers(t.transfer_requests, t.bank_accounts).withColumn("initiator", F.coalesce("initiator", F.lit(DEFAULT_INITIATOR)))
    rows = stored(with_retries(stored(repaired, "transfer-requests-repaired")), "transfer-requests-judged")
    publish_set(spark, "transfer-intake", {"transfer_requests": rows.filter("retry_of IS NULL").drop("retry_of"), "retries": rows.filter("retry_of IS NOT NULL")})
    return rows


TRANSFER_REQUEST_INTAKE_SQL = """
WITH k AS (
  SELECT upper(trim(account_number, E' \\t\\n\\r')) AS key, min(account_number) AS number
  FROM bank_accounts GROUP BY 1 HAVING COUNT(*) = 1),
r AS (
  SELECT q.* REPLACE (COALESCE(f.number, from_account_number) AS from_account_number, COALESCE(t.number, to_account_number) AS to_account_number,
                      COALESCE(initiator, 'system') AS initiator)
  FROM transfer_requests q LEFT JOIN k f ON f.key = upper(trim(from_account_number, E' \\t\\n\\r'))
  LEFT JOIN k t ON t.key = upper(trim(to_account_number, E' \\t\\n\\r')))
SELECT *, NULLIF(MIN(seq) OVER (PARTITION BY from_account_number, to_account_number, amount, currency, (requested_at AT TIME ZONE 'UTC')::DATE), seq) AS retry_of
FROM r
"""
