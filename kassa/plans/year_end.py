"""The yearly HR run: leavers, raises, promotions, department budgets and project dates, in this order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators.changes import delete_where, update_where
from kassa.operators.steps import Steps, files_version
from kassa.plans.maintenance import extend_deadlines, raise_by_budget
from kassa.plans.upkeep import planned_departments
from kassa.session import lasting_location
from kassa.sources.sinks import read_published
from kassa.sources.tables import Tables, table_path

SENIOR_ABOVE = 60_000
SENIOR_HIRED_BEFORE = dt.date(2020, 1, 1)


def promote_long_serving(employees: DataFrame) -> DataFrame:
    """Status 'Senior' for well-paid staff hired long ago; an unknown salary or date leaves the status alone."""
    return update_where(employees, {"status": F.lit("Senior")}, (F.col("salary") > SENIOR_ABOVE) & (F.col("hire_date") < F.lit(SENIOR_HIRED_BEFORE)))


def year_end(spark: SparkSession, data_dir: str, run_root: str | None = None) -> str:
    """Location of the set of tables after the run: employees, departments, projects and removed_employees.

    Every step writes new tables and leaves a marker in the run's folder. A run that failed is called again with the
    same tables and goes on where it stopped; other table files begin a run of their own.
    """
    if run_root is None:
        version = files_version(spark, [table_path(data_dir, name) for name in ("employees", "departments", "projects")])
        run_root = lasting_location(spark, "hr-year-end", f"{data_dir} {version}")
    steps = Steps(spark, run_root, "hr-year-end")
    t = Tables(spark, data_dir)

    def output(where: str, name: str) -> DataFrame:
        return read_published(spark, where, name)

    purged = steps.run("leavers", lambda: dict(zip(("employees", "removed_employees"), delete_where(t.employees, F.col("status") == "Terminated"))))
    raised = steps.run("raises", lambda: {"employees": raise_by_budget(output(purged, "employees"), t.departments)})
    promoted = steps.run("promotions", lambda: {"employees": promote_long_serving(output(raised, "employees"))})
    staff = output(promoted, "employees")
    planned = steps.run("budgets", lambda: dict(zip(("departments", "removed_departments"), planned_departments(staff, t.projects, t.departments))))
    departments = output(planned, "departments")
    extended = steps.run("projects", lambda: {"projects": extend_deadlines(t.projects, departments, staff)})
    return steps.run(
        "result",
        lambda: {"employees": staff, "departments": departments, "projects": output(extended, "projects"), "removed_employees": output(purged, "removed_employees")},
    )


def hr_year_end_run(spark: SparkSession, data_dir: str, run_root: str | None = None) -> DataFrame:
    """The employee table after the yearly run."""
    return read_published(spark, year_end(spark, data_dir, run_root), "employees")


HR_YEAR_END_RUN_SQL = """
WITH raised AS (
  SELECT * REPLACE (CAST(ROUND(salary * CASE WHEN dept_id IN (SELECT dept_id FROM departments WHERE budget > 100000) THEN 1.1 ELSE 1.05 END, 2) AS DECIMAL(10,2)) AS salary)
  FROM employees WHERE status IS DISTINCT FROM 'Terminated')
SELECT * REPLACE (CASE WHEN salary > 60000 AND hire_date < DATE '2020-01-01' THEN 'Senior' ELSE status END AS status) FROM raised
"""
