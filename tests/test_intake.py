"""Repairing transfer requests and finding retries."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from kassa.plans import intake
from kassa.sources.tables import SCHEMAS
from oracle import assert_same

T = dt.datetime(2025, 3, 1, 23, 30)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_intake_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = intake.transfer_request_intake(spark, data_dir)
    assert assert_same(found, data_dir, intake.TRANSFER_REQUEST_INTAKE_SQL) > 0
    assert found.filter("retry_of IS NOT NULL").count() > 0


def test_numbers_and_retries(spark):
    """Made-up requests: numbers typed badly or with two meanings, and retries with missing amounts over midnight."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    accounts = [(k, k, number, "KZT", Decimal(5), True, T, None) for k, number in enumerate(["KZ1", "KZ2", "kz2", "Kz3"])]
    requests = [
        (1, " kz1\t", "kZ2", None, "KZT", "a", None, None, T),
        (2, "KZ1", "kZ2", None, "KZT", "b", "x", None, T + dt.timedelta(minutes=10)),
        (3, "KZ1", "kZ2", None, "KZT", "a", None, None, T + dt.timedelta(minutes=40)),
        (4, "KZ1", "kz2", None, "KZT", "a", None, None, T),
        (5, " KZ3\n", "K Z1", Decimal(1), None, "a", None, None, T),
        (6, "Kz3", "K Z1", Decimal(1), None, None, None, None, T),
    ]
    spark.createDataFrame(accounts, SCHEMAS["bank_accounts"]).write.parquet(f"{folder}/bank_accounts.parquet")
    spark.createDataFrame(requests, SCHEMAS["transfer_requests"]).write.parquet(f"{folder}/transfer_requests.parquet")
    got = {r.seq: (r.from_account_number, r.to_account_number, r.initiator, r.retry_of) for r in intake.transfer_request_intake(spark, folder).collect()}
    assert got == {
        1: ("KZ1", "kZ2", "system", None), 2: ("KZ1", "kZ2", "x", 1), 3: ("KZ1", "kZ2", "system", None),
        4: ("KZ1", "kz2", "system", None), 5: ("Kz3", "K Z1", "system", None), 6: ("Kz3", "K Z1", "system", 5),
    }
