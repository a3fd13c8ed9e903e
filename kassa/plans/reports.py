"""Department and project reports.

Every child table (employees, projects) is aggregated to one row per department
before it meets the department table, so no report multiplies one child by the
other. The ``*_joined`` columns state what a naive join of both children would
report, computed from the true totals instead of by joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.money import mean_double, mean_rounded
from kassa.functions.text import full_name
from kassa.operators.views import MaterializedView
from kassa.plans.duck_sql import exact_avg, round_div
from kassa.plans.hr import small_departments
from kassa.sources.tables import Tables


def _grade(salary: str = "salary"):
    s = F.col(salary)
    return F.when(s > 60000, "High").when(s > 50000, "Medium").otherwise("Standard")


def report_employee_details(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    d = small_departments(t, "dept_id", "dept_name", "location")
    return t.employees.join(d, t.employees["dept_id"] == d["dept_id"]).select(
        "emp_id", full_name().alias("emp_name"), "salary", "dept_name", "location", _grade().alias("salary_grade")
    )


REPORT_EMPLOYEE_DETAILS_SQL = """
SELECT e.emp_id, e.first_name || ' ' || e.last_name AS emp_name, e.salary, d.dept_name, d.location,
  CASE WHEN e.salary > 60000 THEN 'High' WHEN e.salary > 50000 THEN 'Medium' ELSE 'Standard' END AS salary_grade
FROM employees e JOIN departments d ON d.dept_id = e.dept_id
"""


def report_dept_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    per_dept = t.employees.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("n"),
        mean_double(F.col("salary")).alias("a"),
        F.max("salary").alias("mx"),
        F.min("salary").alias("mn"),
    )
    d = small_departments(t, "dept_id", "dept_name")
    j = d.join(per_dept, d["dept_id"] == per_dept["dept_id"], "left")
    return j.select(
        d["dept_id"],
        "dept_name",
        F.coalesce("n", F.lit(0)).cast("long").alias("employee_count"),
        F.coalesce("a", F.lit(0.0)).alias("avg_salary"),
        F.coalesce("mx", F.lit(0)).cast("decimal(10,2)").alias("max_salary"),
        F.coalesce("mn", F.lit(0)).cast("decimal(10,2)").alias("min_salary"),
    )


REPORT_DEPT_STATISTICS_SQL = """
SELECT d.dept_id, d.dept_name, COUNT(e.emp_id) AS employee_count,
  COALESCE(CAST(SUM(e.salary) AS DOUBLE) / NULLIF(COUNT(e.salary), 0), 0) AS avg_salary,
  CAST(COALESCE(MAX(e.salary), 0) AS DECIMAL(10,2)) AS max_salary,
  CAST(COALESCE(MIN(e.salary), 0) AS DECIMAL(10,2)) AS min_salary
FROM departments d LEFT JOIN employees e ON e.dept_id = d.dept_id GROUP BY d.dept_id, d.dept_name
"""


def report_project_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    heads = t.employees.groupBy(F.col("dept_id").alias("_hd")).agg(F.count(F.lit(1)).alias("_n"))
    d = small_departments(t, "dept_id", "dept_name", "location").withColumnRenamed("dept_id", "_dd")
    p = t.projects.join(d, F.col("dept_id") == F.col("_dd"), "left").join(heads, F.col("_dd") == F.col("_hd"), "left")
    return p.select(
        "project_id",
        "project_name",
        "budget",
        "dept_name",
        "location",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("team_size"),
    )


REPORT_PROJECT_OVERVIEW_SQL = """
SELECT p.project_id, p.project_name, p.budget, d.dept_name, d.location,
  (SELECT COUNT(*) FROM employees e WHERE d.dept_id IS NOT NULL AND e.dept_id = d.dept_id) AS team_size
FROM projects p LEFT JOIN departments d ON d.dept_id = p.dept_id
"""


def report_high_earners(spark: SparkSession, data_dir: str, threshold: int = 55000) -> DataFrame:
    t = Tables(spark, data_dir)
    d = small_departments(t, "dept_id", "dept_name").withColumnRenamed("dept_id", "_dd")
    return (
        t.employees.filter(F.col("salary") > threshold)
        .join(d, F.col("dept_id") == F.col("_dd"), "left")
        .select("emp_id", full_name().alias("emp_name"), "salary", "dept_name")
    )


REPORT_HIGH_EARNERS_SQL = """
SELECT e.emp_id, e.first_name || ' ' || e.last_name AS emp_name, e.salary, d.dept_name
FROM employees e LEFT JOIN departments d ON d.dept_id = e.dept_id WHERE e.salary > 55000
"""


def _child_totals(t: Tables) -> tuple[DataFrame, DataFrame]:
    emp = t.employees.groupBy(F.col("dept_id").alias("_ed")).agg(
        F.count_distinct("emp_id").alias("emp_n"),
        F.sum("salary").alias("sal_sum"),
        mean_rounded(F.col("salary")).alias("sal_mean"),
    )
    proj = t.projects.groupBy(F.col("dept_id").alias("_pd")).agg(
        F.count_distinct("project_id").alias("proj_n"), F.sum("budget").alias("bud_sum")
    )
    return emp, proj


def dept_summary(t: Tables) -> DataFrame:
    emp, proj = _child_totals(t)
    d = small_departments(t, "dept_id", "dept_name")
    j = d.join(emp, F.col("dept_id") == F.col("_ed"), "left").join(proj, F.col("dept_id") == F.col("_pd"), "left")
    ne = F.coalesce(F.col("emp_n"), F.lit(0)).cast("long")
    np_ = F.coalesce(F.col("proj_n"), F.lit(0)).cast("long")
    sal = F.coalesce(F.col("sal_sum"), F.lit(0)).cast("decimal(28,2)")
    bud = F.coalesce(F.col("bud_sum"), F.lit(0)).cast("decimal(28,2)")
    return j.select(
        "dept_id",
        "dept_name",
        ne.alias("total_employees"),
        sal.alias("total_salaries"),
        np_.alias("total_projects"),
        bud.alias("total_budget"),
        (sal * F.greatest(np_, F.lit(1))).cast("decimal(38,2)").alias("salaries_joined"),
        (bud * F.greatest(ne, F.lit(1))).cast("decimal(38,2)").alias("budget_joined"),
    )


def report_dept_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department summary, stored as a table and served from it until the next refresh."""
    view = MaterializedView(spark, "dept-summary", lambda: dept_summary(Tables(spark, data_dir)))
    view.refresh()
    return view.read()


REPORT_DEPT_SUMMARY_SQL = """
WITH e AS (SELECT dept_id, COUNT(DISTINCT emp_id) AS n, SUM(salary) AS s FROM employees GROUP BY dept_id),
p AS (SELECT dept_id, COUNT(DISTINCT project_id) AS n, SUM(budget) AS s FROM projects GROUP BY dept_id)
SELECT d.dept_id, d.dept_name, COALESCE(e.n, 0) AS total_employees,
  CAST(COALESCE(e.s, 0) AS DECIMAL(28,2)) AS total_salaries, COALESCE(p.n, 0) AS total_projects,
  CAST(COALESCE(p.s, 0) AS DECIMAL(28,2)) AS total_budget,
  CAST(COALESCE(e.s, 0) * GREATEST(COALESCE(p.n, 0), 1) AS DECIMAL(38,2)) AS salaries_joined,
  CAST(COALESCE(p.s, 0) * GREATEST(COALESCE(e.n, 0), 1) AS DECIMAL(38,2)) AS budget_joined
FROM departments d LEFT JOIN e ON e.dept_id = d.dept_id LEFT JOIN p ON p.dept_id = d.dept_id
"""


def report_dept_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    emp, proj = _child_totals(t)
    d = small_departments(t, "dept_id", "dept_name", "location")
    j = d.join(emp, F.col("dept_id") == F.col("_ed"), "left").join(proj, F.col("dept_id") == F.col("_pd"), "left")
    ne = F.coalesce(F.col("emp_n"), F.lit(0)).cast("long")
    bud = F.coalesce(F.col("bud_sum"), F.lit(0)).cast("decimal(28,2)")
    return j.select(
        "dept_id",
        "dept_name",
        "location",
        ne.alias("employee_count"),
        F.coalesce("sal_mean", F.lit(0)).cast("decimal(12,2)").alias("avg_salary"),
        F.coalesce(F.col("proj_n"), F.lit(0)).cast("long").alias("active_projects"),
        bud.alias("total_budget"),
        (bud * F.greatest(ne, F.lit(1))).cast("decimal(38,2)").alias("total_budget_joined"),
        F.when(ne > 0, F.round(bud.cast("decimal(28,4)") / ne, 2)).otherwise(F.lit(0)).cast("decimal(28,2)").alias(
            "budget_per_employee"
        ),
    )


REPORT_DEPT_DASHBOARD_SQL = f"""
WITH e AS (SELECT dept_id, COUNT(DISTINCT emp_id) AS n, {exact_avg("salary", "DECIMAL(12,2)")} AS a
           FROM employees GROUP BY dept_id),
p AS (SELECT dept_id, COUNT(DISTINCT project_id) AS n, SUM(budget) AS s FROM projects GROUP BY dept_id),
j AS (SELECT d.dept_id, d.dept_name, d.location, COALESCE(e.n, 0) AS en, COALESCE(e.a, 0) AS ea,
        COALESCE(p.n, 0) AS pn, CAST(COALESCE(p.s, 0) AS DECIMAL(28,2)) AS ps
      FROM departments d LEFT JOIN e ON e.dept_id = d.dept_id LEFT JOIN p ON p.dept_id = d.dept_id)
SELECT dept_id, dept_name, location, en AS employee_count, CAST(ea AS DECIMAL(12,2)) AS avg_salary,
  pn AS active_projects, ps AS total_budget, CAST(ps * GREATEST(en, 1) AS DECIMAL(38,2)) AS total_budget_joined,
  CASE WHEN en > 0 THEN {round_div("ps", "en")} ELSE CAST(0 AS DECIMAL(28,2)) END AS budget_per_employee
FROM j
"""


def report_budget_approval(spark: SparkSession, data_dir: str, threshold: int = 75000) -> DataFrame:
    t = Tables(spark, data_dir)
    d = small_departments(t, "dept_id", "dept_name").withColumnRenamed("dept_id", "_dd")
    b = F.col("budget")
    tier = (
        F.when(b > 150000, "Critical Review Required")
        .when(b > 100000, "Management Approval Needed")
        .otherwise("Standard Process")
    )
    return (
        t.projects.filter(b > threshold)
        .join(d, F.col("dept_id") == F.col("_dd"), "left")
        .select("project_id", "project_name", "budget", "dept_name", tier.alias("approval_status"))
    )


REPORT_BUDGET_APPROVAL_SQL = """
SELECT p.project_id, p.project_name, p.budget, d.dept_name,
  CASE WHEN p.budget > 150000 THEN 'Critical Review Required'
       WHEN p.budget > 100000 THEN 'Management Approval Needed' ELSE 'Standard Process' END AS approval_status
FROM projects p LEFT JOIN departments d ON d.dept_id = p.dept_id WHERE p.budget > 75000
"""

