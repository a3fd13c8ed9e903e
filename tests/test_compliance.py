"""Review of posted transfers and the cases built from all alerts."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from kassa.operators.views import ViewSet
from kassa.plans import bank, compliance
from kassa.sources.tables import SCHEMAS, Tables
from oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_review_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = compliance.posted_transfer_review(spark, data_dir)
    assert assert_same(found, data_dir, compliance.POSTED_TRANSFER_REVIEW_SQL) > 0


def test_status_periods(spark):
    """Made-up changes: two at one moment, an old status that is no text, a customer who never changed."""
    at = lambda day: dt.datetime(2025, 1, day)
    log = [
        (1, "customers", "1", "UPDATE", '{"status": "blocked"}', '{"status": "active"}', None, at(5), None),
        (3, "customers", "1", "UPDATE", '{"status": "x"}', '{"status": "blocked"}', None, at(7), None),
        (2, "customers", "1", "UPDATE", '{"status": "y"}', '{"status": "frozen"}', None, at(7), None),
        (4, "customers", "2", "UPDATE", '{"status": 1}', '{"status": "frozen"}', None, at(7), None),
    ]
    people = [(k, str(k), "n", None, None, "active", at(1), None) for k in (1, 2, 3)]
    got = compliance.status_periods(spark.createDataFrame(log, SCHEMAS["audit_log"]), spark.createDataFrame(people, SCHEMAS["bank_customers"]))
    assert {tuple(r) for r in got.select("customer_id", "status", "since", "until").collect()} == {
        (1, "blocked", None, at(5)), (1, "active", at(5), at(7)), (1, "blocked", at(7), None),
        (2, "active", None, at(7)), (2, "frozen", at(7), None), (3, "active", None, None),
    }


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cases_add_up_the_alerts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    owner = {r.account_id: r.customer_id for r in Tables(spark, data_dir).bank_accounts.collect()}
    want = defaultdict(lambda: [0, 0, 0, {}])
    for k, query in enumerate((bank.suspicious_activity, compliance.posted_transfer_review)):
        for r in query(spark, data_dir).collect():
            if r.from_account_id in owner:
                case = want[owner[r.from_account_id]]
                case[k] += 1
                case[3][r.transaction_id] = r.amount_kzt or Decimal(0)
    for r in bank.daily_limit_usage(spark, data_dir).filter("over_limit").collect():
        want[r.customer_id][2] += 1
    got = compliance.compliance_run(spark, data_dir).collect()
    assert {r.customer_id: tuple(r)[1:] for r in got} == {c: (*v[:3], sum(v[3].values(), Decimal(0))) for c, v in want.items()}
    assert len(got) == len(want) > 0
    stored = ViewSet(spark, compliance.COMPLIANCE).read("alerts")
    assert stored.count() == sum(sum(v[:3]) for v in want.values())
