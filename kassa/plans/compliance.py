"""Compliance jobs: posted transfers judged against the rules after the fact, and cases per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.functions.money import SUM_TYPE
from kassa.operators.layout import stored
from kassa.operators.relational import distinct_ledger
from kassa.operators.sizing import broadcast_if_small
from kassa.operators.views import ViewSet
from kassa.plans.audit import valid_status_changes
from kassa.plans.bank import DIMENSION_BROADCAST_ROWS, daily_limit_usage, suspicious_activity
from kassa.sources.tables import Tables

COMPLIANCE = "compliance-cases"


def status_periods(audit: DataFrame, customers: DataFrame) -> DataFrame:
    """customer_id, status, since, until: what each customer's status was when, from the recorded changes.

    ``since`` is inclusive and ``until`` is not; NULL means without end. Before its first change a customer had the old
    status named there, or the present one if none is. Of changes at one moment the last counts.
    """
    moments = valid_status_changes(audit).filter(F.col("changed_at").isNotNull()).groupBy("customer_id", F.col("changed_at").alias("since")).agg(
        F.max_by("new_status", "log_id").alias("status"), F.min_by("old_status", "log_id").alias("old_status")
    )
    in_order = Window.partitionBy("customer_id").orderBy("since")
    known = moments.select("customer_id", "status", "since", F.lead("since").over(in_order).alias("until"))
    first = moments.groupBy("customer_id").agg(F.min("since").alias("until"), F.min_by("old_status", "since").alias("old_status"))
    opening = customers.select("customer_id", "status").join(first, "customer_id", "full").select(
        "customer_id", F.coalesce("old_status", "status").alias("status"), F.lit(None).cast("timestamp").alias("since"), "until"
    )
    return opening.unionByName(known)


def posted_transfer_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed transfers that should have been refused: an account was closed, or the sender's owner not active, at that time."""
    t = Tables(spark, data_dir)
    columns = ["transaction_id", "from_account_id", "to_account_id", "amount_kzt", "created_at"]
    posted = t.bank_transactions.filter("type = 'transfer' AND status = 'completed' AND created_at IS NOT NULL")
    accounts = broadcast_if_small(t.bank_accounts.select("account_id", "customer_id", "closed_at"), DIMENSION_BROADCAST_ROWS)
    sender = accounts.toDF("from_account_id", "customer_id", "_sender_closed")
    receiver = accounts.drop("customer_id").toDF("to_account_id", "_receiver_closed")
    periods = broadcast_if_small(status_periods(t.audit_log, t.bank_customers).withColumnsRenamed({"customer_id": "_owner", "status": "sender_status"}), DIMENSION_BROADCAST_ROWS)
    at = F.col("created_at")
    then = (F.col("since").isNull() | (F.col("since") <= at)) & (F.col("until").isNull() | (at < F.col("until")))
    judged = (
        distinct_ledger(posted, columns)
        .join(sender, "from_account_id", "left")
        .join(receiver, "to_account_id", "left")
        .join(periods, (F.col("customer_id") == F.col("_owner")) & then, "left")
    )
    closed = (F.col("_sender_closed") <= at) | (F.col("_receiver_closed") <= at)
    rule = F.when(closed, "ACCOUNT_INACTIVE").when(F.col("sender_status") != "active", "SENDER_NOT_ACTIVE")
    return judged.withColumn("rule", rule).filter(F.col("rule").isNotNull()).select(*columns, "rule", "sender_status")


POSTED_TRANSFER_REVIEW_SQL = """
WITH t AS (
  SELECT DISTINCT transaction_id, from_account_id, to_account_id, amount_kzt, created_at
  FROM bank_transactions WHERE type = 'transfer' AND status = 'completed' AND created_at IS NOT NULL),
ch AS (
  SELECT TRY_CAST(record_id AS BIGINT) AS cid, json_extract_string(new_values, '$.status') AS new_status, changed_at, log_id,
    CASE WHEN json_valid(old_values) AND json_type(old_values, '$.status') = 'VARCHAR' THEN json_extract_string(old_values, '$.status') END AS old_status
  FROM audit_log
  WHERE table_name = 'customers' AND action = 'UPDATE' AND regexp_full_match(record_id, '[0-9]+') AND json_valid(new_values)
    AND json_type(new_values) = 'OBJECT' AND json_type(new_values, '$.status') = 'VARCHAR'
    AND json_extract_string(new_values, '$.status') IN ('active', 'frozen', 'blocked')),
o AS (SELECT t.*, a.customer_id, a.closed_at AS sender_closed FROM t LEFT JOIN bank_accounts a ON a.account_id = t.from_account_id),
past AS (
  SELECT transaction_id, first(new_status ORDER BY changed_at DESC, log_id DESC) AS status
  FROM o JOIN ch ON cid = customer_id AND changed_at <= created_at GROUP BY transaction_id),
later AS (
  SELECT transaction_id, first(old_status ORDER BY changed_at, log_id) AS status
  FROM o JOIN ch ON cid = customer_id AND changed_at > created_at GROUP BY transaction_id),
j AS (
  SELECT o.*, r.closed_at AS receiver_closed, COALESCE(past.status, later.status, c.status) AS sender_status
  FROM o LEFT JOIN bank_accounts r ON r.account_id = o.to_account_id LEFT JOIN bank_customers c ON c.customer_id = o.customer_id
  LEFT JOIN past ON past.transaction_id = o.transaction_id LEFT JOIN later ON later.transaction_id = o.transaction_id),
k AS (
  SELECT *, CASE WHEN sender_closed <= created_at OR receiver_closed <= created_at THEN 'ACCOUNT_INACTIVE'
                 WHEN sender_status <> 'active' THEN 'SENDER_NOT_ACTIVE' END AS rule
  FROM j)
SELECT transaction_id, from_account_id, to_account_id, amount_kzt, created_at, rule, sender_status FROM k WHERE rule IS NOT NULL
"""


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id, kind, transaction_id, day and amount_kzt of everything that speaks against a customer."""
    owners = Tables(spark, data_dir).bank_accounts.select(F.col("account_id").alias("from_account_id"), "customer_id")
    rows = [
        found.select("from_account_id", F.lit(kind).alias("kind"), "transaction_id", F.lit(None).cast("date").alias("day"), "amount_kzt")
        for kind, found in (("suspicious", suspicious_activity(spark, data_dir)), ("rule_break", posted_transfer_review(spark, data_dir)))
    ]
    days = daily_limit_usage(spark, data_dir).filter("over_limit").select("customer_id", F.lit("over_limit").alias("kind"), "day")
    return rows[0].unionByName(rows[1]).join(owners, "from_account_id").drop("from_account_id").unionByName(days, allowMissingColumns=True)


def compliance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One case per customer with alerts. Cases and alerts are stored as one set, which the next complete run replaces."""
    found = stored(alerts(spark, data_dir), "compliance-alerts")
    # A transaction flagged for two reasons is one row here, so that its amount is added once.
    flagged = found.groupBy("customer_id", "transaction_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(name) for kind, name in (("suspicious", "suspicious_rows"), ("rule_break", "rule_breaks"), ("over_limit", "over_limit_days"))],
        F.max("amount_kzt").alias("amount_kzt"),
    )
    cases = flagged.groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in ("suspicious_rows", "rule_breaks", "over_limit_days")],
        F.coalesce(F.sum("amount_kzt"), F.lit(0)).cast(SUM_TYPE).alias("flagged_kzt"),
    )
    handed_over = ViewSet(spark, COMPLIANCE)
    handed_over.refresh({"alerts": lambda: found, "cases": lambda: cases})
    return handed_over.read("cases")
