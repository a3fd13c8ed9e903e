import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from kassa.functions.money import percent
from kassa.plans import upkeep
from kassa.sources.tables import Tables
from oracle import assert_same

JOBS = ["dormant_accounts", "first_time_counterparties", "project_overrun_report", "customer_limit_reset", "pay_band_raise", "project_membership_load", "departments_without_projects"]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(upkeep, job)(spark, data_dir), data_dir, getattr(upkeep, f"{job.upper()}_SQL"))


def test_percentages_are_rounded_once(spark):
    rows = [("1.0049999", "1.00"), ("-1.0049999", "-1.00"), ("1.005", "1.01"), ("-1.005", "-1.01"), ("0.0049999999", "0.00"), ("33.3333", "33.33")]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in rows], "share decimal(28,10), want decimal(28,2)")
    whole = F.lit("100000000.00").cast("decimal(18,2)")
    got = df.select("want", percent(F.col("share") * 1000000, whole).alias("got"), percent(F.lit(1), F.lit(0)).alias("none")).collect()
    assert all(r.got == r.want and r.none is None for r in got)


def _gaps(rates, pair):
    """Walk over the moments at which any rate of the pair starts or ends."""
    spans = [(r.valid_from, r.valid_to) for r in rates if (r.from_currency, r.to_currency) == pair and (r.valid_to is None or r.valid_to > r.valid_from)]
    cuts = [None, *sorted({x for s in spans for x in s if x}), None]
    out = []
    for a, b in zip(cuts, cuts[1:]):
        if not any(a and s <= a and (e is None or e > a) for s, e in spans):
            if out and out[-1][1] == a and a:
                out[-1] = (out[-1][0], b)
            else:
                out.append((a, b))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rate_gaps(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rates = Tables(spark, data_dir).fx_rates.collect()
    found = defaultdict(list)
    for r in upkeep.fx_rate_gaps(spark, data_dir).collect():
        found[r.from_currency, r.to_currency].append((r.gap_start, r.gap_end))
    for a in ("KZT", "USD", "EUR", "RUB"):
        for b in ("KZT", "USD", "EUR", "RUB"):
            if a != b:
                assert sorted(found[a, b], key=str) == sorted(_gaps(rates, (a, b)), key=str)


def test_department_budgets_are_exact(spark, odd):
    t = Tables(spark, odd)
    pay, used = defaultdict(list), {p.dept_id for p in t.projects.collect()}
    for e in t.employees.collect():
        used.add(e.dept_id)
        if e.salary is not None:
            pay[e.dept_id].append(e.salary)
    got = {r.dept_id: r.budget for r in upkeep.department_plan_update(spark, odd).collect()}
    assert got.keys() == {d.dept_id for d in t.departments.collect()} & used
    for dept, budget in got.items():
        if not pay[dept]:
            assert budget is None
            continue
        exact = Fraction(sum(pay[dept])) * 120 / len(pay[dept])
        cents = int(abs(exact) + Fraction(1, 2)) * (1 if exact >= 0 else -1)
        assert budget == (Decimal(cents) / 100).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_backfill_uses_the_rate_at_booking(spark, odd):
    t = Tables(spark, odd)
    rates = [r for r in t.fx_rates.collect() if r.to_currency == "KZT"]
    before = {r.transaction_id: r for r in t.bank_transactions.collect()}
    after = upkeep.ledger_kzt_backfill(spark, odd)
    rows = after.collect()
    assert len(rows) == len(before)
    for r in rows:
        old = before[r.transaction_id]
        if old.amount_kzt is not None:
            assert r == old
            continue
        fits = [x for x in rates if x.from_currency == r.currency and r.created_at and x.valid_from <= r.created_at and (x.valid_to is None or x.valid_to > r.created_at)]
        rate = old.exchange_rate or (Decimal(1) if r.currency == "KZT" else max(fits, key=lambda x: (x.valid_from, x.rate_id)).rate if fits else None)
        assert r.exchange_rate == rate and r.amount_kzt == (rate and (r.amount * rate).quantize(Decimal("0.01"), ROUND_HALF_UP))
    counts = upkeep.backfill_counts(t.bank_transactions, after).first()
    assert counts.filled + counts.lacking == sum(r.amount_kzt is None for r in before.values())
