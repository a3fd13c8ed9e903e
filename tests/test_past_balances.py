"""Balances recovered from row images, against a plain replay of the audit log."""

import datetime as dt
import json
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pytest

from kassa.operators.windows import totals_around

T = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def replay(accounts, log, moment):
    def balance(text):
        try:
            value = json.loads(text or "null", parse_float=Decimal, parse_int=Decimal)
        except ValueError:
            return None
        found = value.get("balance") if isinstance(value, dict) else None
        return found if isinstance(found, Decimal) else None

    out = {}
    for a in accounts:
        images = sorted((r.changed_at, r.log_id, balance(r.old_values), balance(r.new_values)) for r in log
                        if (r.table_name, r.action, r.record_id) == ("accounts", "UPDATE", str(a.account_id)))
        past = [new for at, _, _, new in images if at <= moment and new is not None]
        later = [old for at, _, old, _ in images if at > moment and old is not None]
        value, source = (past[-1], "before") if past else (later[0], "after") if later else (a.balance, "current")
        out[a.account_id] = (value.quantize(Decimal("0.01"), ROUND_HALF_UP), source)
    return out


def test_totals_around_bucket_edges(spark):
    at = lambda s: dt.datetime(2025, 1, 1) + dt.timedelta(seconds=s)
    rows = [(k, at(s), v) for k in (1, 2) for s, v in ((0, 1), (9, 2), (10, None), (10, 4), (11, 8), (40, 16), (50, 32), (51, 64))]
    points = [(k, at(s), s) for k in (1, 3) for s in (10, 50, 60)] + [(None, at(1), 1)]
    got = totals_around(spark.createDataFrame(points, "k int, t timestamp, s int"), spark.createDataFrame(rows, "k int, t timestamp, v int"), "k", "t", "v", 10_000_000, 20_000_000)
    want = {(1, 10): (2, 3, 3, 12), (1, 50): (1, 16, 2, 96), (1, 60): (2, 96, 0, 0)}
    assert {(r.k, r.s): (r.n_before, r.sum_before, r.n_after, r.sum_after) for r in got.collect()} == {(k, s): want.get((k, s), (0, 0, 0, 0)) for k, _, s in points}
