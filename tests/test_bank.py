from decimal import Decimal

import pytest

from kassa.plans import bank
from oracle import assert_same

CASES = [
    (bank.daily_transaction_report, bank.DAILY_TRANSACTION_REPORT_SQL),
    (bank.fx_current_rate, bank.FX_CURRENT_RATE_SQL),
    (bank.fx_convert, bank.FX_CONVERT_SQL),
    (bank.customer_balance_summary, bank.CUSTOMER_BALANCE_SUMMARY_SQL),
    (bank.customer_account_counts, bank.CUSTOMER_ACCOUNT_COUNTS_SQL),
    (bank.daily_limit_usage, bank.DAILY_LIMIT_USAGE_SQL),
    (bank.suspicious_activity, bank.SUSPICIOUS_ACTIVITY_SQL),
    (bank.largest_transactions_top_k, bank.LARGEST_TRANSACTIONS_TOP_K_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    n = assert_same(job(spark, data_dir), data_dir, sql)
    assert n > 0
