"""The streamed copy of the accounts table."""

import datetime as dt
import tempfile
import time
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from kassa.sources.tables import SCHEMAS, Tables
from kassa.streaming import replica_stream
from oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_copy_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same(replica_stream.accounts_replica_stream(spark, data_dir), data_dir, replica_stream.ACCOUNTS_REPLICA_SQL) > 0


def test_late_parts_after_a_stop_give_the_same_copy(spark, sf001):
    log = pq.read_table(f"{sf001}/audit_log.parquet")
    third = -(-log.num_rows // 3)
    folder, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    accounts = Tables(spark, sf001).bank_accounts
    for part in (2, 0, 1):
        pq.write_table(log.slice(part * third, third), f"{folder}/{2 - part}.parquet")
        time.sleep(0.05)
        copy = replica_stream.replica_stream(spark, folder, accounts, f"{root}/run", max_files_per_trigger=1)
    assert assert_same(copy, sf001, replica_stream.ACCOUNTS_REPLICA_SQL) > 0


def test_fields_of_the_last_change(spark):
    """Made-up changes: absent and null fields, times as text, an account not seen before, one deleted and opened again."""
    t = dt.datetime(2025, 1, 1)
    log = [
        (1, "accounts", "1", "UPDATE", None, '{"balance": 7.5, "closed_at": "2025-02-01T10:00:00Z"}', None, t, None),
        (2, "accounts", "2", "UPDATE", None, '{"opened_at": null, "is_active": false}', None, t, None),
        (3, "accounts", "9", "INSERT", None, '{"customer_id": 4, "account_number": "KZ9"}', None, t, None),
        (5, "accounts", "3", "DELETE", None, None, None, t, None),
        (4, "accounts", "3", "UPDATE", None, '{"balance": 1}', None, t, None),
        (7, "accounts", "4", "INSERT", None, '{"balance": 2}', None, t, None),
        (6, "accounts", "4", "DELETE", None, None, None, t, None),
        (8, "accounts", "1", "UPDATE", None, "[1]", None, t, None),
        (9, "accounts", "1", "OTHER", None, '{"balance": 3}', None, t, None),
    ]
    accounts = spark.createDataFrame([(k, k, f"KZ{k}", "KZT", Decimal(5), True, t, None) for k in (1, 2, 3, 4, 5)], SCHEMAS["bank_accounts"])
    changes = replica_stream.last_changes(replica_stream.account_changes(spark.createDataFrame(log, SCHEMAS["audit_log"])))
    got = {r.account_id: tuple(r)[1:] for r in replica_stream.apply_changes(accounts, changes).collect()}
    five = Decimal(5)
    assert got == {
        1: (1, "KZ1", "KZT", Decimal("7.50"), True, t, dt.datetime(2025, 2, 1, 10)),
        2: (2, "KZ2", "KZT", five, False, None, None),
        4: (4, "KZ4", "KZT", Decimal(2), True, t, None),
        5: (5, "KZ5", "KZT", five, True, t, None),
        9: (4, "KZ9", None, None, None, None, None),
    }
