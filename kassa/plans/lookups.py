"""Lookups served from table layouts: sorted copies, stored derived columns, day partitions and buckets.

Each job writes the layout and answers from it; the answer equals the same
lookup on the plain table, while the layout lets Parquet statistics, partition
pruning or bucket pruning skip most of the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.fx import AS_OF
from kassa.functions.money import SUM_TYPE
from kassa.functions.timeutil import utc_day
from kassa.operators.layout import bucketed_table, day_partitioned_copy, sorted_copy
from kassa.operators.relational import distinct_ledger
from kassa.sources.tables import LEDGER_COLUMNS, Tables

DEFAULT_ACCOUNT_NUMBERS = ("KZ37101C00000000001",)
STATUS_BUCKETS = 8


def account_lookup_by_number(
    spark: SparkSession, data_dir: str, numbers: Sequence[str] = DEFAULT_ACCOUNT_NUMBERS
) -> DataFrame:
    t = Tables(spark, data_dir)
    laid = sorted_copy(t.bank_accounts, "accounts-by-number", ["account_number"])
    return laid.filter(F.col("account_number").isin(list(numbers))).select(*t.bank_accounts.columns)


ACCOUNT_LOOKUP_BY_NUMBER_SQL = "SELECT * FROM bank_accounts WHERE account_number IN ('KZ37101C00000000001')"


def customer_email_lookup(spark: SparkSession, data_dir: str, email: str | None = None) -> DataFrame:
    """Customers whose lower-cased e-mail equals lower(email), from a copy holding lower(email) sorted.

    Without an ``email`` argument the job probes with the e-mail of the lowest
    customer_id that has one, upper-cased, which exercises the case folding.
    """
    t = Tables(spark, data_dir)
    laid = sorted_copy(t.bank_customers.withColumn("email_lower", F.lower("email")), "customers-by-email", ["email_lower"])
    if email is None:
        probe = t.bank_customers.filter(F.col("email").isNotNull()).select(F.min_by(F.upper("email"), "customer_id")).scalar()
    else:
        probe = F.lit(email)
    return laid.filter(F.col("email_lower") == F.lower(probe)).select(*t.bank_customers.columns)


CUSTOMER_EMAIL_LOOKUP_SQL = """
SELECT * FROM bank_customers
WHERE lower(email) = lower((SELECT upper(arg_min(email, customer_id)) FROM bank_customers WHERE email IS NOT NULL))
"""


def ledger_by_day(ledger: DataFrame) -> DataFrame:
    """Distinct ledger rows with ``day``, the UTC date of created_at (NULL when created_at is NULL)."""
    return distinct_ledger(ledger).withColumn("day", utc_day(F.col("created_at")))


def recent_outflow(partitioned: DataFrame, as_of: dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    """KZT sent per sender account after ``as_of - days`` (no upper bound), on a day-partitioned ledger.

    The day predicate is redundant with the time predicate but lets the planner
    prune every partition older than the window.
    """
    start = as_of - dt.timedelta(days=days)
    return (
        partitioned.filter(F.col("day") >= F.lit(start.date()))
        .filter(F.col("created_at") > F.lit(start).cast("timestamp"))
        .groupBy("from_account_id")
        .agg(F.sum("amount_kzt").cast(SUM_TYPE).alias("total_kzt"))
    )


def recent_outflow_by_account(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    t = Tables(spark, data_dir)
    laid = day_partitioned_copy(ledger_by_day(t.bank_transactions), "ledger-by-day")
    return recent_outflow(laid, as_of, days)


RECENT_OUTFLOW_BY_ACCOUNT_SQL = """
SELECT from_account_id, CAST(SUM(amount_kzt) AS DECIMAL(28,2)) AS total_kzt
FROM (SELECT DISTINCT * FROM bank_transactions)
WHERE created_at > TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY
GROUP BY from_account_id
"""


def status_lookup(table: DataFrame, status: str) -> DataFrame:
    return table.filter(F.col("status") == status).select(*LEDGER_COLUMNS)


def transactions_by_status(spark: SparkSession, data_dir: str, status: str = "pending") -> DataFrame:
    """Distinct ledger rows in ``status``, from a copy of the ledger bucketed by status.

    Only the files of the status's bucket are read, split over as many tasks as their size asks for.
    """
    t = Tables(spark, data_dir)
    table = bucketed_table(distinct_ledger(t.bank_transactions), "ledger_by_status", "status", STATUS_BUCKETS)
    return status_lookup(table, status)


TRANSACTIONS_BY_STATUS_SQL = "SELECT DISTINCT * FROM bank_transactions WHERE status = 'pending'"


def active_account_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covering extract (number, id, balance) of active accounts, written sorted by number."""
    t = Tables(spark, data_dir)
    extract = t.bank_accounts.filter(F.col("is_active")).select("account_number", "account_id", "balance")
    return sorted_copy(extract, "active-accounts", ["account_number"])


ACTIVE_ACCOUNT_EXTRACT_SQL = "SELECT account_number, account_id, balance FROM bank_accounts WHERE is_active"

