"""Table changes run as jobs: raises, date shifts, purges, archiving, migrations and cascades.

Each job computes the new table as a transformation, writes it to a new location
and returns the rows the change affected (or the new table, where that is the
answer). Row counts of split outputs are checked against the input before the
job reports success.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kassa.operators.changes import delete_where, update_returning, update_where
from kassa.operators.layout import stored
from kassa.operators.relational import distinct_ledger, flag_in
from kassa.operators.sizing import broadcast_if_small
from kassa.plans.bank import DIMENSION_BROADCAST_ROWS
from kassa.plans.hr import small_departments
from kassa.session import fresh_location
from kassa.sources.sinks import write_parquet
from kassa.sources.tables import Tables

ARCHIVE_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _check_balance(total: int, *parts: int) -> None:
    if sum(parts) != total:
        raise RuntimeError(f"split outputs hold {sum(parts)} rows but the input has {total}")


def raise_by_budget(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """10% raise where the department's budget exceeds 100,000, 5% elsewhere; rounded half away from zero."""
    rich = departments.filter(F.col("budget") > 100000).select("dept_id")
    flagged = flag_in(employees, F.col("dept_id"), rich, "dept_id", "_rich")
    factor = F.when(F.col("_rich"), F.lit("1.1").cast("decimal(2,1)")).otherwise(F.lit("1.05").cast("decimal(3,2)"))
    return update_where(flagged, {"salary": F.round(F.col("salary") * factor, 2)}).drop("_rich")


def salary_raise_by_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stored(raise_by_budget(t.employees, small_departments(t)), "employees-raised")


SALARY_RAISE_BY_BUDGET_SQL = """
SELECT e.emp_id, e.first_name, e.last_name, e.email, e.dept_id,
  CAST(ROUND(e.salary * CASE WHEN e.dept_id IN (SELECT dept_id FROM departments WHERE budget > 100000)
                              THEN 1.1 ELSE 1.05 END, 2) AS DECIMAL(10,2)) AS salary,
  e.hire_date, e.manager_id, e.status
FROM employees e
"""


def salary_raise_returning(spark: SparkSession, data_dir: str, dept_id: int = 1, amount: int = 5000) -> DataFrame:
    """Add ``amount`` to one department's salaries; write the new table, return old and new salaries."""
    t = Tables(spark, data_dir)
    new_table, changed = update_returning(
        t.employees, "emp_id", "salary", F.col("salary") + F.lit(amount), F.col("dept_id") == dept_id
    )
    write_parquet(new_table, fresh_location(spark, "employees-raised"))
    return changed


SALARY_RAISE_RETURNING_SQL = """
SELECT emp_id, salary AS old_salary, CAST(salary + 5000 AS DECIMAL(10,2)) AS new_salary FROM employees WHERE dept_id = 1
"""


def extend_deadlines(projects: DataFrame, departments: DataFrame, employees: DataFrame) -> DataFrame:
    heads = employees.groupBy("dept_id").count().filter(F.col("count") > 3).select("dept_id")
    busy = departments.select("dept_id").join(heads, "dept_id", "left_semi")
    flagged = flag_in(projects, F.col("dept_id"), busy, "dept_id", "_busy")
    return update_where(
        flagged, {"end_date": F.date_add(F.col("end_date"), 30)}, (F.col("budget") > 50000) & F.col("_busy")
    ).drop("_busy")


def project_deadline_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stored(extend_deadlines(t.projects, small_departments(t), t.employees), "projects-extended")


PROJECT_DEADLINE_EXTENSION_SQL = """
SELECT project_id, project_name, dept_id, budget, start_date,
  CASE WHEN budget > 50000 AND dept_id IN (
         SELECT d.dept_id FROM departments d JOIN employees e ON e.dept_id = d.dept_id
         GROUP BY d.dept_id HAVING COUNT(*) > 3)
       THEN CAST(end_date + INTERVAL 30 DAY AS DATE) ELSE end_date END AS end_date,
  status
FROM projects
"""


def purge_terminated_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete status 'Terminated' (exact); write the remaining employees; return the deleted rows."""
    t = Tables(spark, data_dir)
    kept, deleted = delete_where(t.employees, F.col("status") == "Terminated")
    path = write_parquet(kept, fresh_location(spark, "employees-remaining"))
    gone = stored(deleted, "employees-deleted")
    _check_balance(t.employees.count(), spark.read.parquet(path).count(), gone.count())
    return gone


PURGE_TERMINATED_EMPLOYEES_SQL = "SELECT * FROM employees WHERE status = 'Terminated'"


def archive_old_transactions(spark: SparkSession, data_dir: str, cutoff: dt.datetime = ARCHIVE_CUTOFF) -> DataFrame:
    """Move ledger rows created before ``cutoff`` to an archive; the rest, undated rows too, become the new live ledger.

    Both are written in one pass, as the partitions ``part=archive`` and ``part=live`` of one new table.
    """
    t = Tables(spark, data_dir)
    part = F.when(F.col("created_at") < F.lit(cutoff).cast("timestamp"), "archive").otherwise("live")
    rows = distinct_ledger(t.bank_transactions).withColumn("part", part)
    seen = Observation()
    path = write_parquet(rows.observe(seen, F.count(F.lit(1)).alias("rows")), fresh_location(spark, "ledger-split"), ["part"])
    split = spark.read.schema(rows.schema).parquet(path)
    archive, live = (split.filter(F.col("part") == name).drop("part") for name in ("archive", "live"))
    _check_balance(seen.get["rows"], archive.count(), live.count())
    return archive


ARCHIVE_OLD_TRANSACTIONS_SQL = """
SELECT DISTINCT * FROM bank_transactions WHERE created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""


def delete_unused_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    survivors = t.projects.join(t.assignments.select("project_id"), "project_id", "left_semi")
    return stored(survivors, "projects-used")


DELETE_UNUSED_PROJECTS_SQL = "SELECT * FROM projects WHERE project_id IN (SELECT project_id FROM assignments)"


@dataclass(frozen=True)
class Migration:
    """Add columns with defaults, change types, bound text lengths and drop columns, in one projection."""

    add: tuple[tuple[str, object, str], ...] = (("work_location", "Office", "string"), ("bonus_pct", "0.00", "decimal(5,2)"))
    retype: tuple[tuple[str, str], ...] = (("salary", "decimal(12,2)"),)
    max_length: tuple[tuple[str, int], ...] = (("first_name", 50), ("last_name", 50), ("email", 100))
    drop: tuple[str, ...] = ("status",)


def migrate(df: DataFrame, m: Migration) -> DataFrame:
    """Validate that every value fits its new type, then return the migrated table (raises on a misfit)."""
    fails = [F.count_if(F.length(c) > n).alias(f"{c}>{n}") for c, n in m.max_length]
    retyped = dict(m.retype)
    fails += [
        F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).alias(f"{c}:{t}") for c, t in retyped.items()
    ]
    bad = {k: v for k, v in df.agg(*fails).first().asDict().items() if v}
    if bad:
        raise ValueError(f"migration refused, values do not fit: {bad}")
    cols = [F.col(c).cast(retyped[c]).alias(c) if c in retyped else F.col(c) for c in df.columns if c not in m.drop]
    cols += [F.lit(v).cast(t).alias(n) for n, v, t in m.add]
    return df.select(*cols)


def employee_schema_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stored(migrate(t.employees, Migration()), "employees-migrated")


EMPLOYEE_SCHEMA_MIGRATE_SQL = """
SELECT emp_id, first_name, last_name, email, dept_id, CAST(salary AS DECIMAL(12,2)) AS salary, hire_date, manager_id,
  'Office' AS work_location, CAST(0 AS DECIMAL(5,2)) AS bonus_pct
FROM employees
"""


def cascade_blockers(customers: DataFrame, accounts: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Blocked customers' accounts that the ledger names; also (targets, cascaded accounts)."""
    targets = customers.filter(F.col("status") == "blocked").select("customer_id")
    cascaded = broadcast_if_small(
        accounts.join(targets, "customer_id", "left_semi").select("account_id", "customer_id"), DIMENSION_BROADCAST_ROWS
    )
    refs = distinct_ledger(ledger, ["transaction_id", "from_account_id", "to_account_id"]).select(
        "transaction_id", F.explode(F.array_distinct(F.array("from_account_id", "to_account_id"))).alias("account_id")
    )
    blockers = (
        refs.join(cascaded, "account_id")
        .groupBy("customer_id", "account_id")
        .agg(F.count_distinct("transaction_id").alias("ledger_rows"))
    )
    return blockers, targets, cascaded


def customer_close_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete blocked customers with their accounts, or refuse the whole delete if the ledger names any of them."""
    t = Tables(spark, data_dir)
    blockers, targets, cascaded = cascade_blockers(t.bank_customers, t.bank_accounts, t.bank_transactions)
    blockers = stored(blockers, "cascade-blockers")
    if blockers.limit(1).count() == 0:
        write_parquet(t.bank_customers.join(targets, "customer_id", "left_anti"), fresh_location(spark, "customers"))
        write_parquet(t.bank_accounts.join(cascaded.select("account_id"), "account_id", "left_anti"), fresh_location(spark, "accounts"))
    return blockers


CUSTOMER_CLOSE_CASCADE_SQL = """
WITH c AS (SELECT a.account_id, a.customer_id FROM bank_accounts a
           JOIN bank_customers c ON c.customer_id = a.customer_id WHERE c.status = 'blocked'),
t AS (SELECT DISTINCT transaction_id, from_account_id, to_account_id FROM bank_transactions)
SELECT c.customer_id, c.account_id, COUNT(DISTINCT t.transaction_id) AS ledger_rows
FROM c JOIN t ON t.from_account_id = c.account_id OR t.to_account_id = c.account_id
GROUP BY c.customer_id, c.account_id
"""

