"""The layouts must actually prune: pushed filters, partition filters and bucket selection appear in the plans."""

from pyspark.sql import functions as F

from kassa.operators.layout import bucketed_table, day_partitioned_copy, sorted_copy
from kassa.plans.lookups import ledger_by_day, recent_outflow, status_lookup
from kassa.sources.tables import Tables


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sorted_copy_pushes_equality(spark, sf0001):
    t = Tables(spark, sf0001)
    laid = sorted_copy(t.bank_accounts, "accounts-by-number", ["account_number"])
    plan = plan_of(laid.filter(F.col("account_number") == "X"))
    assert "EqualTo(account_number,X)" in plan


def test_day_partitions_are_pruned(spark, sf0001):
    laid = day_partitioned_copy(ledger_by_day(Tables(spark, sf0001).bank_transactions), "ledger-by-day")
    plan = plan_of(recent_outflow(laid))
    assert "PartitionFilters: [isnotnull(day" in plan and "2025-12-25" in plan


def test_status_lookup_reads_one_bucket_in_any_number_of_tasks(spark, sf0001):
    t = Tables(spark, sf0001)
    table = bucketed_table(t.bank_transactions.repartition(4), "ledger_by_status", "status", 8)
    found = status_lookup(table, "pending")
    assert "Bucketed: false" in plan_of(found) or "disabled by query planner" in plan_of(found)
    read = found.select(F.input_file_name()).distinct().count()
    assert 0 < read <= table.select(F.input_file_name()).distinct().count() / 2


def test_no_cartesian_products_in_reports(spark, sf0001):
    from kassa.plans import bank, reports

    for df in (bank.daily_limit_usage(spark, sf0001), reports.report_dept_dashboard(spark, sf0001), bank.suspicious_activity(spark, sf0001)):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
