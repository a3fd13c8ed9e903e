"""Further bank and HR jobs: account statements, staff-customer overlap, contact directory, department repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.money import SUM_TYPE
from kassa.operators.changes import insert_if_absent
from kassa.operators.relational import distinct_ledger
from kassa.operators.windows import running_sum
from kassa.sources.tables import Tables


def statement_lines(ledger: DataFrame) -> DataFrame:
    """Completed ledger rows seen from each account: signed KZT amount and the running net flow.

    Each row is one line for its sender (negative) and one for its receiver
    (positive); a transfer to the same account gives two lines. The running sum
    is distributed (range partitions plus offsets), so a payroll account with a
    tenth of the ledger is not summed in one task.
    """
    rows = distinct_ledger(
        ledger, ["transaction_id", "from_account_id", "to_account_id", "amount_kzt", "status", "created_at", "type"]
    ).filter((F.col("status") == "completed") & F.col("created_at").isNotNull() & F.col("amount_kzt").isNotNull())
    sides = F.array(
        F.struct(F.col("from_account_id").alias("account_id"), (-F.col("amount_kzt")).alias("signed_kzt"), F.lit(0).alias("leg")),
        F.struct(F.col("to_account_id").alias("account_id"), F.col("amount_kzt").alias("signed_kzt"), F.lit(1).alias("leg")),
    )
    lines = rows.select("transaction_id", "created_at", "type", F.explode(sides).alias("s")).select(
        "s.account_id", "transaction_id", "created_at", "type", F.col("s.signed_kzt").cast(SUM_TYPE).alias("signed_kzt"), "s.leg"
    ).filter(F.col("account_id").isNotNull())
    ordered = lines.withColumn("line_key", F.struct("created_at", "transaction_id", "leg"))
    return running_sum(ordered, ("account_id",), "line_key", "signed_kzt", "running_net_kzt").drop("line_key")


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return statement_lines(Tables(spark, data_dir).bank_transactions)


ACCOUNT_STATEMENT_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, from_account_id, to_account_id, amount_kzt, status, created_at, type
           FROM bank_transactions
           WHERE status = 'completed' AND created_at IS NOT NULL AND amount_kzt IS NOT NULL),
l AS (SELECT from_account_id AS account_id, transaction_id, created_at, type, -amount_kzt AS signed_kzt, 0 AS leg
      FROM t WHERE from_account_id IS NOT NULL
      UNION ALL
      SELECT to_account_id, transaction_id, created_at, type, amount_kzt, 1 FROM t WHERE to_account_id IS NOT NULL)
SELECT account_id, transaction_id, created_at, type, CAST(signed_kzt AS DECIMAL(28,2)) AS signed_kzt, leg,
  CAST(SUM(signed_kzt) OVER (PARTITION BY account_id ORDER BY created_at, transaction_id, leg
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_net_kzt
FROM l
"""


def _normal_email(c: str) -> F.Column:
    return F.lower(F.trim(F.col(c)))


def staff_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses (trimmed, lower-cased) held by both an employee and a bank customer: INTERSECT."""
    t = Tables(spark, data_dir)
    staff = t.employees.select(_normal_email("email").alias("email")).filter(F.col("email").isNotNull())
    clients = t.bank_customers.select(_normal_email("email").alias("email")).filter(F.col("email").isNotNull())
    return staff.intersect(clients)


STAFF_CUSTOMER_OVERLAP_SQL = """
SELECT lower(trim(email)) AS email FROM employees WHERE email IS NOT NULL
INTERSECT
SELECT lower(trim(email)) FROM bank_customers WHERE email IS NOT NULL
"""


def contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (name, e-mail) pair known to the bank or HR: UNION (duplicates removed, NULLs equal)."""
    t = Tables(spark, data_dir)
    staff = t.employees.select(F.concat_ws(" ", "first_name", "last_name").alias("name"), _normal_email("email").alias("email"))
    clients = t.bank_customers.select(F.col("full_name").alias("name"), _normal_email("email").alias("email"))
    return staff.union(clients).distinct()


CONTACT_DIRECTORY_SQL = """
SELECT concat_ws(' ', first_name, last_name) AS name, lower(trim(email)) AS email FROM employees
UNION
SELECT full_name, lower(trim(email)) FROM bank_customers
"""


def register_missing_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments table with a placeholder row for every dept_id that employees or projects reference but
    that does not exist. Inserting only absent keys makes the repair safe to rerun."""
    t = Tables(spark, data_dir)
    refs = (
        t.employees.select("dept_id")
        .unionByName(t.projects.select("dept_id"))
        .filter(F.col("dept_id").isNotNull())
        .select(F.col("dept_id").cast("int").alias("dept_id"))
        .distinct()
    )
    placeholders = refs.select("dept_id", F.concat(F.lit("Unknown department "), F.col("dept_id")).alias("dept_name"))
    return insert_if_absent(t.departments, placeholders, ["dept_id"])


REGISTER_MISSING_DEPARTMENTS_SQL = """
SELECT * FROM departments
UNION ALL
SELECT DISTINCT CAST(r.dept_id AS INTEGER), 'Unknown department ' || CAST(r.dept_id AS VARCHAR), NULL, NULL
FROM (SELECT dept_id FROM employees UNION ALL SELECT dept_id FROM projects) r
WHERE r.dept_id IS NOT NULL AND r.dept_id NOT IN (SELECT dept_id FROM departments)
"""
