"""HR queries over employees, departments, projects and time bookings.

Departments are a fixed, small table and are broadcast after a size check;
employees, projects and bookings grow with the business and are aggregated to
their join grain before they are joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.money import mean_double
from kassa.functions.text import blank_if_null, full_name
from kassa.operators.layout import sorted_copy, stored
from kassa.operators.relational import greater_than_any
from kassa.operators.sizing import broadcast_if_small
from kassa.operators.windows import global_rank
from kassa.sources.tables import Tables

SERVICE_AS_OF = dt.date(2026, 1, 1)
DEPARTMENT_BROADCAST_ROWS = 100_000
EMPLOYEE_COLUMNS = ["emp_id", "first_name", "last_name", "email", "dept_id", "salary", "hire_date", "manager_id", "status"]


def small_departments(t: Tables, *cols: str) -> DataFrame:
    d = t.departments.select(*cols) if cols else t.departments
    return broadcast_if_small(d, DEPARTMENT_BROADCAST_ROWS)


def project_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total booked hours per project name (bookings for unknown projects dropped)."""
    t = Tables(spark, data_dir)
    per_project = t.assignments.groupBy("project_id").agg(F.sum("hours_worked").alias("h"))
    return (
        per_project.join(t.projects.select("project_id", "project_name"), "project_id")
        .groupBy("project_name")
        .agg(F.sum("h").cast("decimal(15,1)").alias("total_hours"))
    )


PROJECT_HOURS_SQL = """
SELECT p.project_name, CAST(SUM(a.hours_worked) AS DECIMAL(15,1)) AS total_hours
FROM assignments a JOIN projects p ON p.project_id = a.project_id GROUP BY p.project_name
"""


def projects_over_150_hours(spark: SparkSession, data_dir: str, threshold: int = 150) -> DataFrame:
    t = Tables(spark, data_dir)
    joined = t.assignments.join(t.projects.select("project_id", "project_name"), "project_id")
    return (
        joined.groupBy("project_name")
        .agg(
            F.sum("hours_worked").cast("decimal(15,1)").alias("total_hours"),
            F.count_distinct("employee_id").alias("num_employees"),
        )
        .filter(F.col("total_hours") > threshold)
    )


PROJECTS_OVER_150_HOURS_SQL = """
SELECT p.project_name, CAST(SUM(a.hours_worked) AS DECIMAL(15,1)) AS total_hours,
  COUNT(DISTINCT a.employee_id) AS num_employees
FROM assignments a JOIN projects p ON p.project_id = a.project_id
GROUP BY p.project_name HAVING SUM(a.hours_worked) > 150
"""


def project_budget_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    b = F.col("budget")
    band = F.when(b > 150000, "Large").when(b.between(100000, 150000), "Medium").otherwise("Small")
    return t.projects.select("project_id", "project_name", "budget", band.alias("budget_category"))


PROJECT_BUDGET_BANDS_SQL = """
SELECT project_id, project_name, budget,
  CASE WHEN budget > 150000 THEN 'Large' WHEN budget BETWEEN 100000 AND 150000 THEN 'Medium' ELSE 'Small' END
    AS budget_category
FROM projects
"""


def project_info_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    line = F.concat(
        F.lit("Project: "),
        blank_if_null(F.col("project_name")),
        F.lit(" - Budget: $"),
        blank_if_null(F.col("budget").cast("decimal(12,2)")),
        F.lit(" - Status: "),
        blank_if_null(F.col("status")),
    )
    return t.projects.select("project_id", line.alias("project_info"))


PROJECT_INFO_LINES_SQL = """
SELECT project_id, 'Project: ' || COALESCE(project_name, '') || ' - Budget: $' || COALESCE(CAST(budget AS VARCHAR), '')
  || ' - Status: ' || COALESCE(status, '') AS project_info
FROM projects
"""


def salary_rank_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary rank within the department (NULL salaries first, ties skip) beside mean booked hours."""
    t = Tables(spark, data_dir)
    hours = t.assignments.groupBy("employee_id").agg(mean_double(F.col("hours_worked")).alias("avg_hours"))
    emp = t.employees.select("emp_id", full_name().alias("emp_name"), "dept_id", "salary")
    ranked = global_rank(emp, "salary", "dept_rank", descending=True, by=("dept_id",), nulls_first=True)
    return ranked.join(hours, F.col("emp_id") == F.col("employee_id"), "left").select(
        "emp_id", "emp_name", "dept_id", "avg_hours", "dept_rank"
    )


SALARY_RANK_IN_DEPARTMENT_SQL = """
SELECT e.emp_id, e.first_name || ' ' || e.last_name AS emp_name, e.dept_id, h.avg_hours,
  CAST(RANK() OVER (PARTITION BY e.dept_id ORDER BY e.salary DESC NULLS FIRST) AS INTEGER) AS dept_rank
FROM employees e
LEFT JOIN (SELECT employee_id, CAST(SUM(hours_worked) AS DOUBLE) / NULLIF(COUNT(hours_worked), 0) AS avg_hours
           FROM assignments GROUP BY employee_id) h
  ON h.employee_id = e.emp_id
"""


def top_earner_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dept_id: headcount, mean salary, the true top earner and the greatest name among paid employees."""
    t = Tables(spark, data_dir)
    paid = F.col("salary").isNotNull()
    name = full_name()
    return t.employees.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("total_employees"),
        mean_double(F.col("salary")).alias("avg_salary"),
        F.max_by(F.when(paid, name), F.when(paid, F.struct(F.col("salary"), -F.col("emp_id")))).alias("top_earner"),
        F.max(F.when(paid, name)).alias("literal_max_name"),
    )


TOP_EARNER_PER_DEPARTMENT_SQL = """
SELECT dept_id, COUNT(*) AS total_employees, CAST(SUM(salary) AS DOUBLE) / NULLIF(COUNT(salary), 0) AS avg_salary,
  arg_max(first_name || ' ' || last_name, (salary, -emp_id)) FILTER (WHERE salary IS NOT NULL) AS top_earner,
  MAX(first_name || ' ' || last_name COLLATE "binary") FILTER (WHERE salary IS NOT NULL) AS literal_max_name
FROM employees GROUP BY dept_id
"""


def dept_avg_salary_over_50000(spark: SparkSession, data_dir: str, threshold: int = 50000) -> DataFrame:
    t = Tables(spark, data_dir)
    per_dept = t.employees.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("employee_count"), mean_double(F.col("salary")).alias("avg_salary")
    )
    d = small_departments(t, "dept_id", "dept_name")
    return (
        per_dept.join(d, per_dept["dept_id"] == d["dept_id"])
        .filter(F.col("avg_salary") > threshold)
        .select(d["dept_id"], "dept_name", "employee_count", "avg_salary")
    )


DEPT_AVG_SALARY_OVER_50000_SQL = """
SELECT d.dept_id, d.dept_name, COUNT(*) AS employee_count,
  CAST(SUM(e.salary) AS DOUBLE) / NULLIF(COUNT(e.salary), 0) AS avg_salary
FROM departments d JOIN employees e ON e.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name HAVING CAST(SUM(e.salary) AS DOUBLE) / NULLIF(COUNT(e.salary), 0) > 50000
"""


def employee_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee beside their direct manager's name (one level of the reporting line)."""
    t = Tables(spark, data_dir)
    e = t.employees.select("emp_id", full_name().alias("employee"), "manager_id")
    m = t.employees.select(F.col("emp_id").alias("_mid"), full_name().alias("manager"))
    return e.join(m, F.col("manager_id") == F.col("_mid"), "left").select("emp_id", "employee", "manager_id", "manager")


EMPLOYEE_MANAGER_SQL = """
SELECT e.emp_id, e.first_name || ' ' || e.last_name AS employee, e.manager_id,
  m.first_name || ' ' || m.last_name AS manager
FROM employees e LEFT JOIN employees m ON m.emp_id = e.manager_id
"""


def department_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees without a known department and departments without employees, labelled by side."""
    t = Tables(spark, data_dir)
    d = small_departments(t, "dept_id", "dept_name")
    lonely_emp = t.employees.join(d.select(F.col("dept_id").alias("_d")), F.col("dept_id") == F.col("_d"), "left_anti")
    used = t.employees.select(F.col("dept_id").alias("_d")).filter(F.col("_d").isNotNull()).distinct()
    lonely_dept = d.join(used, F.col("dept_id") == F.col("_d"), "left_anti")
    return lonely_emp.select(F.lit("employee").alias("side"), F.col("emp_id").alias("id"), full_name().alias("name")).unionByName(
        lonely_dept.select(F.lit("department").alias("side"), F.col("dept_id").cast("long").alias("id"), F.col("dept_name").alias("name"))
    )


DEPARTMENT_RECONCILE_SQL = """
SELECT 'employee' AS side, e.emp_id AS id, e.first_name || ' ' || e.last_name AS name
FROM employees e LEFT JOIN departments d ON d.dept_id = e.dept_id WHERE d.dept_id IS NULL
UNION ALL
SELECT 'department', CAST(d.dept_id AS BIGINT), d.dept_name
FROM departments d WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.dept_id = d.dept_id)
"""


def unassigned_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    booked = t.assignments.select(F.col("employee_id"))
    return t.employees.join(booked, F.col("emp_id") == F.col("employee_id"), "left_anti").select(
        "emp_id", "first_name", "last_name", "dept_id"
    )


UNASSIGNED_EMPLOYEES_SQL = """
SELECT emp_id, first_name, last_name, dept_id FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM assignments a WHERE a.employee_id = e.emp_id)
"""


def employees_on_active_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    active = t.projects.filter(F.col("status") == "Active").select("project_id")
    booked = t.assignments.join(active, "project_id", "left_semi").select("employee_id")
    return t.employees.join(booked, F.col("emp_id") == F.col("employee_id"), "left_semi")


EMPLOYEES_ON_ACTIVE_PROJECTS_SQL = """
SELECT * FROM employees e WHERE e.emp_id IN (
  SELECT a.employee_id FROM assignments a JOIN projects p ON p.project_id = a.project_id WHERE p.status = 'Active')
"""


def completed_years(start: Column, as_of: dt.date) -> Column:
    """Whole years from ``start`` to ``as_of``; negative when ``start`` is later.

    A year completes when the calendar reaches the same month and day; for a
    29 February start that is 1 March in non-leap years.
    """
    y, md = as_of.year, as_of.month * 100 + as_of.day
    start_md = F.month(start) * 100 + F.dayofmonth(start)
    forward = F.lit(y) - F.year(start) - F.when(F.lit(md) < start_md, 1).otherwise(0)
    backward = -(F.year(start) - F.lit(y) - F.when(start_md < F.lit(md), 1).otherwise(0))
    return F.when(start <= F.lit(as_of), forward).otherwise(backward).cast("int")


def employee_service_years(spark: SparkSession, data_dir: str, as_of: dt.date = SERVICE_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return t.employees.select(
        "emp_id", full_name().alias("full_name"), completed_years(F.col("hire_date"), as_of).alias("years_with_company")
    )


EMPLOYEE_SERVICE_YEARS_SQL = """
SELECT emp_id, first_name || ' ' || last_name AS full_name,
  CAST(CASE WHEN hire_date <= DATE '2026-01-01'
       THEN 2026 - year(hire_date) - CASE WHEN 101 < month(hire_date) * 100 + day(hire_date) THEN 1 ELSE 0 END
       ELSE -(year(hire_date) - 2026 - CASE WHEN month(hire_date) * 100 + day(hire_date) < 101 THEN 1 ELSE 0 END)
  END AS INTEGER) AS years_with_company
FROM employees
"""


def employee_contact_card(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return t.employees.select(
        "emp_id",
        F.upper(full_name()).alias("full_name_upper"),
        F.length("last_name").cast("int").alias("last_name_length"),
        F.substring("email", 1, 3).alias("email_prefix"),
        F.coalesce(F.col("email"), F.lit("No email provided")).alias("email_info"),
    )


EMPLOYEE_CONTACT_CARD_SQL = """
SELECT emp_id, upper(first_name || ' ' || last_name) AS full_name_upper,
  CAST(length(last_name) AS INTEGER) AS last_name_length, substring(email, 1, 3) AS email_prefix,
  COALESCE(email, 'No email provided') AS email_info
FROM employees
"""


def employee_pay_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    s = F.col("salary")
    return t.employees.select(
        "emp_id",
        "salary",
        (s * F.lit(12)).cast("decimal(13,2)").alias("annual_salary"),
        F.round(s / F.lit(12), 2).cast("decimal(12,2)").alias("monthly_salary"),
        (s * F.lit(0.1).cast("decimal(1,1)")).cast("decimal(13,3)").alias("raise_amount"),
    )


EMPLOYEE_PAY_BREAKDOWN_SQL = """
SELECT emp_id, salary, CAST(salary * 12 AS DECIMAL(13,2)) AS annual_salary,
  CAST(CAST(SIGN(salary) * ((ABS(salary * 100)::HUGEINT * 2 + 12) // 24) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2))
    AS monthly_salary,
  CAST(salary * 0.1 AS DECIMAL(13,3)) AS raise_amount
FROM employees
"""


def salary_above_any_in_dept(spark: SparkSession, data_dir: str, dept_id: int = 1) -> DataFrame:
    t = Tables(spark, data_dir)
    ref = t.employees.filter(F.col("dept_id") == dept_id)
    return greater_than_any(t.employees, "salary", ref, "salary")


SALARY_ABOVE_ANY_IN_DEPT_SQL = """
SELECT * FROM employees WHERE salary > (SELECT MIN(salary) FROM employees WHERE dept_id = 1)
"""


def salary_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return t.employees.agg(
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        F.sum("salary").cast("decimal(20,2)").alias("total_salary"),
    )


SALARY_EXTREMES_SQL = """
SELECT MAX(salary) AS max_salary, MIN(salary) AS min_salary, CAST(SUM(salary) AS DECIMAL(20,2)) AS total_salary
FROM employees
"""


def employees_by_name_prefix(spark: SparkSession, data_dir: str, prefixes: Sequence[str] = ("S", "J")) -> DataFrame:
    t = Tables(spark, data_dir)
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("last_name").startswith(p)
    return t.employees.filter(cond)


EMPLOYEES_BY_NAME_PREFIX_SQL = """
SELECT * FROM employees WHERE last_name LIKE 'S%' OR last_name LIKE 'J%'
"""


def restricted_employee_extract(spark: SparkSession, data_dir: str, location: str = "Almaty") -> DataFrame:
    """The employees of one office's departments, non-sensitive columns only, published as their own table."""
    t = Tables(spark, data_dir)
    office = small_departments(t, "dept_id", "location").filter(F.col("location") == location).select(
        F.col("dept_id").alias("_d")
    )
    extract = t.employees.join(office, F.col("dept_id") == F.col("_d"), "left_semi").select(
        "emp_id", "first_name", "last_name", "dept_id"
    )
    return stored(extract, "employee-extract")


RESTRICTED_EMPLOYEE_EXTRACT_SQL = """
SELECT emp_id, first_name, last_name, dept_id FROM employees
WHERE dept_id IN (SELECT dept_id FROM departments WHERE location = 'Almaty')
"""


def salary_range_filter(spark: SparkSession, data_dir: str, lo: int = 60000, hi: int = 70000) -> DataFrame:
    """Closed salary range, answered from a copy of employees sorted by salary (min/max pruning)."""
    t = Tables(spark, data_dir)
    laid = sorted_copy(t.employees, "employees-by-salary", ["salary"])
    return laid.filter(F.col("salary").between(lo, hi)).select(*EMPLOYEE_COLUMNS)


SALARY_RANGE_FILTER_SQL = """
SELECT * FROM employees WHERE salary BETWEEN 60000 AND 70000
"""
