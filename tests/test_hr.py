import pytest

from kassa.plans import hr, reports
from oracle import assert_same

CASES = [
    (hr.project_hours, hr.PROJECT_HOURS_SQL),
    (hr.projects_over_150_hours, hr.PROJECTS_OVER_150_HOURS_SQL),
    (hr.project_budget_bands, hr.PROJECT_BUDGET_BANDS_SQL),
    (hr.project_info_lines, hr.PROJECT_INFO_LINES_SQL),
    (hr.salary_rank_in_department, hr.SALARY_RANK_IN_DEPARTMENT_SQL),
    (hr.top_earner_per_department, hr.TOP_EARNER_PER_DEPARTMENT_SQL),
    (hr.dept_avg_salary_over_50000, hr.DEPT_AVG_SALARY_OVER_50000_SQL),
    (hr.employee_manager, hr.EMPLOYEE_MANAGER_SQL),
    (hr.department_reconcile, hr.DEPARTMENT_RECONCILE_SQL),
    (hr.unassigned_employees, hr.UNASSIGNED_EMPLOYEES_SQL),
    (hr.employees_on_active_projects, hr.EMPLOYEES_ON_ACTIVE_PROJECTS_SQL),
    (hr.employee_service_years, hr.EMPLOYEE_SERVICE_YEARS_SQL),
    (hr.employee_contact_card, hr.EMPLOYEE_CONTACT_CARD_SQL),
    (hr.employee_pay_breakdown, hr.EMPLOYEE_PAY_BREAKDOWN_SQL),
    (hr.salary_above_any_in_dept, hr.SALARY_ABOVE_ANY_IN_DEPT_SQL),
    (hr.salary_extremes, hr.SALARY_EXTREMES_SQL),
    (hr.employees_by_name_prefix, hr.EMPLOYEES_BY_NAME_PREFIX_SQL),
    (hr.restricted_employee_extract, hr.RESTRICTED_EMPLOYEE_EXTRACT_SQL),
    (hr.salary_range_filter, hr.SALARY_RANGE_FILTER_SQL),
    (reports.report_employee_details, reports.REPORT_EMPLOYEE_DETAILS_SQL),
    (reports.report_dept_statistics, reports.REPORT_DEPT_STATISTICS_SQL),
    (reports.report_project_overview, reports.REPORT_PROJECT_OVERVIEW_SQL),
    (reports.report_high_earners, reports.REPORT_HIGH_EARNERS_SQL),
    (reports.report_dept_summary, reports.REPORT_DEPT_SUMMARY_SQL),
    (reports.report_dept_dashboard, reports.REPORT_DEPT_DASHBOARD_SQL),
    (reports.report_budget_approval, reports.REPORT_BUDGET_APPROVAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    n = assert_same(job(spark, data_dir), data_dir, sql)
    assert n > 0
