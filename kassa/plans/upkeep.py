"""Periodic upkeep of bank and HR tables, and the reports that go with it.

Jobs that change a table write the new one to a new location and return what was changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.functions.fx import AS_OF, BANK_CURRENCIES, BASE_CURRENCY, as_of_literal
from kassa.functions.money import MONEY_TYPE, SUM_TYPE, money, money_sum
from kassa.functions.timeutil import utc_day
from kassa.operators.changes import assign_ids, conform, declared_defaults, reset_to_default, update_where
from kassa.operators.layout import stored
from kassa.operators.relational import distinct_ledger
from kassa.plans.payroll import apply_batches, labelled_payments
from kassa.sources.tables import Tables

LOWEST_BAND_BELOW = "50000.00"


def fx_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered currency pair, the longest periods in which none of its rates is in force."""
    pair = ["from_currency", "to_currency"]
    pairs = spark.createDataFrame([(a, b) for a in BANK_CURRENCIES for b in BANK_CURRENCIES if a != b], "from_currency string, to_currency string")
    end = F.coalesce("valid_to", F.lit("9999-12-31").cast("timestamp"))
    rates = Tables(spark, data_dir).fx_rates.join(pairs, pair, "left_semi").withColumn("end", end).filter("end > valid_from")
    before = Window.partitionBy(*pair).orderBy("valid_from", "rate_id").rowsBetween(Window.unboundedPreceding, -1)
    opened = rates.withColumn("gap_start", F.max("end").over(before)).filter("gap_start IS NULL OR gap_start < valid_from").select(*pair, "gap_start", F.col("valid_from").alias("gap_end"))
    last = rates.groupBy(*pair).agg(F.max("end").alias("gap_start"), F.count_if(F.col("valid_to").isNull()).alias("open")).filter("open = 0")
    never = F.lit(None).cast("timestamp")
    unknown = pairs.join(rates, pair, "left_anti").select(*pair, never.alias("gap_start"), never.alias("gap_end"))
    return opened.unionByName(last.select(*pair, "gap_start", never.alias("gap_end"))).unionByName(unknown)


def payroll_payee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaries each person received per month and payroll batch, with the month's total."""
    t = Tables(spark, data_dir)
    labelled, decisions = apply_batches(t)
    batches = t.payroll_batches.select("batch_id", F.trunc(utc_day(F.col("submitted_at")), "MM").alias("month")).join(decisions.filter("applied").select("batch_id"), "batch_id", "left_semi")
    paid = labelled.filter(F.col("reason").isNull()).join(batches, "batch_id").groupBy("iin", "month", "batch_id").agg(F.count(F.lit(1)).alias("payments"), money_sum(F.col("amount")).alias("paid_kzt"))
    return paid.withColumn("month_total_kzt", F.sum("paid_kzt").over(Window.partitionBy("iin", "month")).cast(SUM_TYPE))


def dormant_accounts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, days: int = 90) -> DataFrame:
    """Active accounts that no ledger row has touched in the ``days`` before ``as_of``."""
    t = Tables(spark, data_dir)
    seen = t.bank_transactions.filter(F.col("created_at") <= as_of_literal(as_of))
    touched = seen.select(F.explode(F.array("from_account_id", "to_account_id")).alias("account_id"), "created_at").groupBy("account_id").agg(F.max("created_at").alias("last_activity_at"))
    joined = t.bank_accounts.filter("is_active").join(touched, "account_id", "left")
    quiet = F.col("last_activity_at").isNull() | (F.col("last_activity_at") <= as_of_literal(as_of - dt.timedelta(days=days)))
    return joined.filter(quiet).select("account_id", "customer_id", "account_number", "currency", "balance", "opened_at", "last_activity_at")


DORMANT_ACCOUNTS_SQL = """
WITH seen AS (SELECT * FROM bank_transactions WHERE created_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
last AS (SELECT id, MAX(created_at) AS seen_at FROM (SELECT from_account_id AS id, created_at FROM seen UNION ALL SELECT to_account_id, created_at FROM seen) GROUP BY id)
SELECT account_id, customer_id, account_number, currency, balance, opened_at, seen_at AS last_activity_at
FROM bank_accounts LEFT JOIN last ON id = account_id
WHERE is_active AND (seen_at IS NULL OR seen_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY)
"""


def first_time_counterparties(spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Senders and receivers whose first dealing with each other is not before ``since``."""
    rows = distinct_ledger(Tables(spark, data_dir).bank_transactions, ["transaction_id", "from_account_id", "to_account_id", "amount_kzt", "created_at"])
    pairs = rows.filter("created_at IS NOT NULL").groupBy("from_account_id", "to_account_id").agg(F.min("created_at").alias("first_at"), F.count(F.lit(1)).alias("tx_count"), money_sum(F.col("amount_kzt")).alias("total_kzt"))
    return pairs.filter(F.col("first_at") >= as_of_literal(since))


FIRST_TIME_COUNTERPARTIES_SQL = """
SELECT from_account_id, to_account_id, MIN(created_at) AS first_at, COUNT(*) AS tx_count, CAST(SUM(amount_kzt) AS DECIMAL(28,2)) AS total_kzt
FROM (SELECT DISTINCT * FROM bank_transactions) WHERE created_at IS NOT NULL
GROUP BY ALL HAVING MIN(created_at) >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
"""


def ledger_kzt_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with missing KZT amounts filled at the rate in force at booking, stored as a new table.

    Rates to KZT are few: each row looks through those of its currency, gathered in one array.
    """
    t = Tables(spark, data_dir)
    rates = t.fx_rates.filter(F.col("to_currency") == BASE_CURRENCY).groupBy(F.col("from_currency").alias("_of")).agg(F.collect_list(F.struct("valid_from", "rate_id", "rate", "valid_to")).alias("_rates"))
    ledger = distinct_ledger(t.bank_transactions)
    in_force = F.filter("_rates", lambda r: (r["valid_from"] <= F.col("created_at")) & (r["valid_to"].isNull() | (r["valid_to"] > F.col("created_at"))))
    booked = F.when(F.col("currency") == BASE_CURRENCY, F.lit(1).cast("decimal(18,8)")).otherwise(F.array_max(in_force)["rate"])
    gap = F.col("amount_kzt").isNull()
    rated = ledger.join(rates, F.col("currency") == F.col("_of"), "left").withColumn("exchange_rate", F.when(gap, F.coalesce("exchange_rate", booked)).otherwise(F.col("exchange_rate")))
    filled = rated.withColumn("amount_kzt", F.coalesce("amount_kzt", money(F.col("amount") * F.col("exchange_rate"))))
    return stored(filled.select(*ledger.columns), "ledger-kzt")


def backfill_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many rows a backfill filled and how many still lack a KZT amount."""
    lacking = distinct_ledger(before).filter("amount_kzt IS NULL").select("transaction_id")
    return after.join(lacking, "transaction_id", "left_semi").agg(F.count("amount_kzt").alias("filled"), F.count_if(F.col("amount_kzt").isNull()).alias("lacking"))


def project_overrun_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours booked within and outside each project's planned dates."""
    t = Tables(spark, data_dir)
    dates = t.projects.select("project_id", "start_date", "end_date")
    within = (F.col("assignment_date") >= F.col("start_date")) & (F.col("end_date").isNull() | (F.col("assignment_date") <= F.col("end_date")))
    hours = t.assignments.join(dates, "project_id").groupBy("project_id").agg(F.sum(F.when(within, F.col("hours_worked"))).alias("i"), F.sum(F.when(~within, F.col("hours_worked"))).alias("o"), F.max("assignment_date").alias("last_booking"))
    total = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(15,1)")
    return t.projects.join(hours, "project_id", "left").select("project_id", "project_name", total("i").alias("hours_within"), total("o").alias("hours_outside"), "last_booking")


PROJECT_OVERRUN_REPORT_SQL = """
SELECT p.project_id, project_name,
  CAST(COALESCE(SUM(hours_worked) FILTER (assignment_date BETWEEN start_date AND COALESCE(end_date, DATE '9999-12-31')), 0) AS DECIMAL(15,1)) AS hours_within,
  CAST(COALESCE(SUM(hours_worked) FILTER (NOT assignment_date BETWEEN start_date AND COALESCE(end_date, DATE '9999-12-31')), 0) AS DECIMAL(15,1)) AS hours_outside,
  MAX(assignment_date) AS last_booking
FROM projects p LEFT JOIN assignments a ON a.project_id = p.project_id GROUP BY p.project_id, project_name
"""


def customer_limit_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the daily limit of customers who aren't active back to its default; returns old and new limits."""
    customers = Tables(spark, data_dir).bank_customers
    default, inactive = declared_defaults(customers.schema)["daily_limit_kzt"].cast(MONEY_TYPE), F.col("status") != "active"
    stored(reset_to_default(customers, ["daily_limit_kzt"], inactive), "customers")
    return customers.filter(inactive).select("customer_id", F.col("daily_limit_kzt").alias("old_limit_kzt"), default.alias("new_limit_kzt"))


CUSTOMER_LIMIT_RESET_SQL = """
SELECT customer_id, daily_limit_kzt AS old_limit_kzt, CAST(1000000 AS DECIMAL(18,2)) AS new_limit_kzt FROM bank_customers WHERE status <> 'active'
"""


def planned_departments(employees: DataFrame, projects: DataFrame, departments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(Departments somebody refers to, each with 1.2 times its mean salary as budget; the others as they were)."""
    used = employees.select(F.col("dept_id").cast("long").alias("_used")).union(projects.select(F.col("dept_id").cast("long"))).distinct()
    pay = employees.groupBy(F.col("dept_id").alias("_dept")).agg(F.sum("salary").alias("_sum"), F.count("salary").alias("_n"))
    kept = departments.join(used, F.col("dept_id") == F.col("_used"), "left_semi").join(pay, F.col("dept_id") == F.col("_dept"), "left")
    # In whole thousandths, so that halves are seen exactly: 1.2 * sum / n in cents is 120 * sum / n.
    cents, n = (F.abs(F.col("_sum")) * 120).cast("decimal(30,2)"), F.col("_n")
    whole = F.floor(F.try_divide(cents * 2 + n, F.nullif(n * 2, F.lit(0)))).cast("decimal(20,0)")
    budget = F.when(F.col("_sum") < 0, -whole).otherwise(whole) * F.lit("0.01").cast("decimal(3,2)")
    planned = kept.select("dept_id", "dept_name", "location", budget.cast("decimal(12,2)").alias("budget"))
    return planned, departments.join(used, F.col("dept_id") == F.col("_used"), "left_anti")


def department_plan_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the planned departments; those that nobody refers to are stored as deleted."""
    t = Tables(spark, data_dir)
    planned, unused = planned_departments(t.employees, t.projects, t.departments)
    stored(unused, "departments-deleted")
    return stored(planned, "departments")


def pay_band_raise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise salaries in the lowest pay band by a tenth, except where that would lift an employee out of it."""
    employees = Tables(spark, data_dir).employees
    top = F.lit(LOWEST_BAND_BELOW).cast("decimal(10,2)")
    raised = F.round(F.col("salary") * F.lit("1.1").cast("decimal(2,1)"), 2).cast("decimal(10,2)")
    stored(update_where(employees, {"salary": raised}, (F.col("salary") < top) & (raised < top)), "employees")
    return employees.filter(F.col("salary") < top).select("emp_id", F.col("salary").alias("old_salary"), raised.alias("new_salary"), (raised < top).alias("accepted"))


PAY_BAND_RAISE_SQL = """
SELECT emp_id, salary AS old_salary, CAST(ROUND(salary * 1.1, 2) AS DECIMAL(10,2)) AS new_salary, ROUND(salary * 1.1, 2) < 50000 AS accepted
FROM employees WHERE salary < 50000
"""


def project_membership_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bookings into a table keyed by employee and project; each booking with the rule it breaks, if any.

    Accepted rows are stored as the membership table, refused ones in a quarantine table.
    """
    t = Tables(spark, data_dir)
    people = t.employees.select(F.col("emp_id").alias("employee_id")).distinct().withColumn("_person", F.lit(True))
    projects = t.projects.select("project_id").distinct().withColumn("_project", F.lit(True))
    first = t.assignments.groupBy("employee_id", "project_id").agg(F.min("assignment_id").alias("_first"))
    judged = t.assignments.join(first.join(people, "employee_id", "left").join(projects, "project_id", "left"), ["employee_id", "project_id"], "left")
    rule = F.when(F.col("_person").isNull(), "employee_exists").when(F.col("_project").isNull(), "project_exists").when(F.col("assignment_id") > F.col("_first"), "primary_key")
    rows = stored(judged.select("assignment_id", "employee_id", "project_id", rule.alias("rule")), "membership-load")
    stored(rows.filter("rule IS NULL").drop("rule"), "project-membership")
    stored(rows.filter("rule IS NOT NULL"), "project-membership-refused")
    return rows


PROJECT_MEMBERSHIP_LOAD_SQL = """
SELECT assignment_id, employee_id, project_id, CASE
  WHEN employee_id IS NULL OR employee_id NOT IN (SELECT emp_id FROM employees) THEN 'employee_exists'
  WHEN project_id IS NULL OR project_id NOT IN (SELECT project_id FROM projects) THEN 'project_exists'
  WHEN assignment_id > MIN(assignment_id) OVER (PARTITION BY employee_id, project_id) THEN 'primary_key' END AS rule
FROM assignments
"""


def departments_without_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of departments that have employees but no project, each once."""
    t = Tables(spark, data_dir)
    return t.employees.select(F.col("dept_id").cast("long").alias("dept_id")).subtract(t.projects.select(F.col("dept_id").cast("long")))


DEPARTMENTS_WITHOUT_PROJECTS_SQL = "SELECT dept_id FROM employees EXCEPT SELECT dept_id FROM projects"


def new_payee_accounts(t: Tables, now: dt.datetime = AS_OF) -> DataFrame:
    """A KZT account for each customer whose salaries fail for want of one; all else takes the table's defaults."""
    accounts = t.bank_accounts
    failing = labelled_payments(t).filter("reason = 'no_kzt_account'").select("iin")
    unpaid = t.bank_customers.join(failing, "iin", "left_semi").select("customer_id", F.lit(BASE_CURRENCY).alias("currency"))
    numbered = assign_ids(accounts, unpaid, "account_id", ["customer_id"])
    # Longer than every number there is, so no other account can have it.
    longest = accounts.select(F.coalesce(F.max(F.length("account_number")), F.lit(0))).scalar()
    number = F.concat(F.lit("KZ"), F.lpad(F.col("account_id").cast("string"), F.greatest(longest, F.lit(20)), F.lit("0")))
    return conform(numbered.withColumn("account_number", number), accounts.schema, declared_defaults(accounts.schema, as_of_literal(now)))


def payee_account_opening(spark: SparkSession, data_dir: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Open the accounts that salary payments lacked, and store the accounts table with them; returns the new ones."""
    t = Tables(spark, data_dir)
    opened = stored(new_payee_accounts(t, now), "accounts-opened")
    stored(t.bank_accounts.unionByName(opened), "accounts")
    return opened
