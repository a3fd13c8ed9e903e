"""Bank analytics over the ledger, accounts, customers and exchange rates.

All jobs read the raw tables, drop redelivered ledger copies by transaction_id,
and aggregate before any join where the grain allows it. Dimension sides
(rates, and accounts or customers when their row count is below a bound) are
broadcast only after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.functions.fx import AS_OF, BANK_CURRENCIES, BASE_CURRENCY, current_rates, with_rate
from kassa.functions.money import MONEY_TYPE, SUM_TYPE, mean_rounded, money, money_sum, pct_change, percent
from kassa.functions.timeutil import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, utc_day
from kassa.operators.relational import distinct_ledger, top_k_distinct
from kassa.plans.duck_sql import exact_avg, round_div
from kassa.operators.sizing import broadcast_if_small
from kassa.operators.windows import band_count, global_rank
from kassa.session import cut_lineage
from kassa.sources.tables import Tables

DIMENSION_BROADCAST_ROWS = 500_000

# --------------------------------------------------------------------------- daily report


def daily_report(tx: DataFrame) -> DataFrame:
    """Per (UTC day, type): volume, count and mean in KZT, then running volume and change vs. the previous row.

    The windows run over the aggregate, which has one row per day and type, so its
    size is bounded by the calendar, not by the ledger.
    """
    daily = (
        distinct_ledger(tx, ["transaction_id", "created_at", "type", "amount_kzt"])
        .filter(F.col("created_at").isNotNull())
        .groupBy(utc_day(F.col("created_at")).alias("day"), "type")
        .agg(
            money_sum(F.col("amount_kzt")).alias("total_volume"),
            F.count(F.lit(1)).alias("tx_count"),
            mean_rounded(F.col("amount_kzt")).cast(MONEY_TYPE).alias("avg_amount"),
        )
    )
    order = Window.orderBy("day", "type")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("total_volume").over(order)
    return daily.select(
        "day",
        "type",
        "total_volume",
        "tx_count",
        "avg_amount",
        F.sum("total_volume").over(upto).cast(SUM_TYPE).alias("running_total_volume"),
        prev.cast(SUM_TYPE).alias("prev_day_total"),
        pct_change(F.col("total_volume"), prev).alias("day_over_day_pct"),
    )


def daily_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_report(Tables(spark, data_dir).bank_transactions)


DAILY_TRANSACTION_REPORT_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
d AS (
  SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, type,
         CAST(SUM(amount_kzt) AS DECIMAL(28,2)) AS total_volume,
         COUNT(*) AS tx_count,
         {exact_avg("amount_kzt")} AS avg_amount
  FROM t WHERE created_at IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, LAG(total_volume) OVER (ORDER BY day, type) AS prev FROM d)
SELECT day, type, total_volume, tx_count, avg_amount,
  CAST(SUM(total_volume) OVER (ORDER BY day, type ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(28,2)) AS running_total_volume,
  CAST(prev AS DECIMAL(28,2)) AS prev_day_total,
  {round_div("(total_volume - prev) * 100", "prev")} AS day_over_day_pct
FROM p
"""

# --------------------------------------------------------------------------- rates


def fx_current_rate(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The current rate for each of the 16 ordered pairs of the bank's currencies, or a coded error."""
    t = Tables(spark, data_dir)
    pairs = spark.createDataFrame(
        [(a, b) for a in BANK_CURRENCIES for b in BANK_CURRENCIES], "from_currency string, to_currency string"
    )
    rates = current_rates(t.fx_rates, as_of)
    joined = pairs.join(rates, ["from_currency", "to_currency"], "left")
    same = F.col("from_currency") == F.col("to_currency")
    return joined.select(
        "from_currency",
        "to_currency",
        F.when(same, F.lit(1).cast("decimal(18,8)")).otherwise(F.col("rate")).alias("rate"),
        F.when(same, F.lit(None)).otherwise(F.col("rate_id")).cast("int").alias("rate_id"),
        F.when(same, F.lit(None)).otherwise(F.col("valid_from")).cast("timestamp").alias("valid_from"),
        F.when(same | F.col("rate").isNotNull(), F.lit("ok")).otherwise(F.lit("NO_RATE_AVAILABLE")).alias("status"),
    )


CURRENT_RATES_SQL_CTE = """
  cur_rates AS (
    SELECT from_currency, to_currency, rate, rate_id, valid_from FROM (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY from_currency, to_currency
                                   ORDER BY valid_from DESC, rate_id DESC) AS rn
      FROM fx_rates WHERE valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-01-01 00:00:00+00') WHERE rn = 1)
"""

FX_CURRENT_RATE_SQL = (
    "WITH c AS (SELECT unnest(['KZT','USD','EUR','RUB']) AS c),"
    + CURRENT_RATES_SQL_CTE
    + """
SELECT a.c AS from_currency, b.c AS to_currency,
  CASE WHEN a.c = b.c THEN CAST(1 AS DECIMAL(18,8)) ELSE r.rate END AS rate,
  CASE WHEN a.c = b.c THEN NULL ELSE r.rate_id END AS rate_id,
  CASE WHEN a.c = b.c THEN NULL ELSE r.valid_from END AS valid_from,
  CASE WHEN a.c = b.c OR r.rate IS NOT NULL THEN 'ok' ELSE 'NO_RATE_AVAILABLE' END AS status
FROM c a CROSS JOIN c b LEFT JOIN cur_rates r ON r.from_currency = a.c AND r.to_currency = b.c
"""
)


def convert_requests(requests: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Requests with both accounts found and an amount, converted to KZT and to both account currencies."""
    acc = accounts.select("account_number", "currency")
    snd = acc.select(F.col("account_number").alias("_sn"), F.col("currency").alias("sender_currency"))
    rcv = acc.select(F.col("account_number").alias("_rn"), F.col("currency").alias("receiver_currency"))
    r = (
        requests.filter(F.col("amount").isNotNull())
        .join(snd, F.col("from_account_number") == F.col("_sn"))
        .join(rcv, F.col("to_account_number") == F.col("_rn"))
    )
    r = with_rate(r, rates, F.col("currency"), F.lit(BASE_CURRENCY), "_r_kzt")
    r = with_rate(r, rates, F.col("currency"), F.col("sender_currency"), "_r_snd")
    r = with_rate(r, rates, F.col("currency"), F.col("receiver_currency"), "_r_rcv")
    return r.select(
        "seq",
        "amount",
        "currency",
        "sender_currency",
        "receiver_currency",
        money(F.col("amount") * F.col("_r_kzt")).alias("amount_kzt"),
        money(F.col("amount") * F.col("_r_snd")).alias("debit_amount"),
        money(F.col("amount") * F.col("_r_rcv")).alias("credit_amount"),
        (F.col("_r_kzt").isNull() | F.col("_r_snd").isNull() | F.col("_r_rcv").isNull()).alias("rate_missing"),
    )


def fx_convert(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    accounts = broadcast_if_small(t.bank_accounts.select("account_number", "currency"), DIMENSION_BROADCAST_ROWS)
    return convert_requests(t.transfer_requests, accounts, current_rates(t.fx_rates, as_of))


FX_CONVERT_SQL = (
    "WITH"
    + CURRENT_RATES_SQL_CTE
    + """,
 q AS (
  SELECT r.seq, r.amount, r.currency, s.currency AS sender_currency, v.currency AS receiver_currency,
    CASE WHEN r.currency = 'KZT' THEN 1 ELSE k.rate END AS rk,
    CASE WHEN r.currency = s.currency THEN 1 ELSE rs.rate END AS rs_,
    CASE WHEN r.currency = v.currency THEN 1 ELSE rv.rate END AS rv_
  FROM transfer_requests r
  JOIN bank_accounts s ON s.account_number = r.from_account_number
  JOIN bank_accounts v ON v.account_number = r.to_account_number
  LEFT JOIN cur_rates k ON k.from_currency = r.currency AND k.to_currency = 'KZT'
  LEFT JOIN cur_rates rs ON rs.from_currency = r.currency AND rs.to_currency = s.currency
  LEFT JOIN cur_rates rv ON rv.from_currency = r.currency AND rv.to_currency = v.currency
  WHERE r.amount IS NOT NULL)
SELECT seq, amount, currency, sender_currency, receiver_currency,
  CAST(ROUND(amount::DECIMAL(20,2) * rk::DECIMAL(18,8), 2) AS DECIMAL(18,2)) AS amount_kzt,
  CAST(ROUND(amount::DECIMAL(20,2) * rs_::DECIMAL(18,8), 2) AS DECIMAL(18,2)) AS debit_amount,
  CAST(ROUND(amount::DECIMAL(20,2) * rv_::DECIMAL(18,8), 2) AS DECIMAL(18,2)) AS credit_amount,
  (rk IS NULL OR rs_ IS NULL OR rv_ IS NULL) AS rate_missing
FROM q
"""
)

# --------------------------------------------------------------------------- balances


def balance_summary(customers: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Per active account: KZT balance, the customer's total, its share of the daily limit and a global rank."""
    kzt = rates.filter(F.col("to_currency") == BASE_CURRENCY).select(
        F.col("from_currency").alias("_rc"), F.col("rate").alias("_rate")
    )
    acc = (
        accounts.filter(F.col("is_active"))
        .join(customers, "customer_id")
        .join(kzt, F.col("currency") == F.col("_rc"), "left")
        .withColumn("rate_missing", (F.col("currency") != F.lit(BASE_CURRENCY)) & F.col("_rate").isNull())
        .withColumn("_exact", F.col("balance") * F.coalesce(F.col("_rate"), F.lit(1).cast("decimal(18,8)")))
    )
    per_customer = Window.partitionBy("customer_id")
    acc = acc.withColumn("_total", F.sum("_exact").over(per_customer))
    ranked = global_rank(acc, "_total", "balance_rank", descending=True)
    return ranked.select(
        "customer_id",
        "full_name",
        "iin",
        "email",
        "account_id",
        "account_number",
        "currency",
        "balance",
        money(F.col("_exact")).alias("balance_kzt"),
        F.round(F.col("_total"), 2).cast(SUM_TYPE).alias("total_balance_kzt"),
        "daily_limit_kzt",
        percent(F.col("_total"), F.col("daily_limit_kzt")).alias("utilization_pct"),
        "balance_rank",
        "rate_missing",
    )


def customer_balance_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    customers = t.bank_customers.select("customer_id", "full_name", "iin", "email", "daily_limit_kzt")
    return balance_summary(customers, t.bank_accounts, current_rates(t.fx_rates, as_of))


CUSTOMER_BALANCE_SUMMARY_SQL = (
    "WITH"
    + CURRENT_RATES_SQL_CTE
    + f""",
 a AS (
  SELECT c.customer_id, c.full_name, c.iin, c.email, a.account_id, a.account_number, a.currency, a.balance,
    c.daily_limit_kzt, (a.currency <> 'KZT' AND r.rate IS NULL) AS rate_missing,
    a.balance::DECIMAL(20,2) * COALESCE(r.rate, 1)::DECIMAL(18,8) AS ex
  FROM bank_accounts a JOIN bank_customers c ON c.customer_id = a.customer_id
  LEFT JOIN cur_rates r ON r.from_currency = a.currency AND r.to_currency = 'KZT'
  WHERE a.is_active),
 b AS (SELECT *, SUM(ex) OVER (PARTITION BY customer_id) AS tot FROM a)
SELECT customer_id, full_name, iin, email, account_id, account_number, currency, balance,
  CAST(ROUND(ex, 2) AS DECIMAL(18,2)) AS balance_kzt,
  CAST(ROUND(tot, 2) AS DECIMAL(28,2)) AS total_balance_kzt,
  daily_limit_kzt,
  {round_div("tot * 100", "daily_limit_kzt", scale_pow="10000000000")} AS utilization_pct,
  CAST(RANK() OVER (ORDER BY tot DESC) AS INTEGER) AS balance_rank,
  rate_missing
FROM b
"""
)


def customer_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and active accounts per customer, zero included; counts are aggregated before the join."""
    t = Tables(spark, data_dir)
    counts = t.bank_accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("account_count"), F.count_if(F.col("is_active")).alias("active_count")
    )
    return (
        t.bank_customers.select("customer_id", "full_name")
        .join(counts, "customer_id", "left")
        .select(
            "customer_id",
            "full_name",
            F.coalesce("account_count", F.lit(0)).cast("long").alias("account_count"),
            F.coalesce("active_count", F.lit(0)).cast("long").alias("active_count"),
        )
    )


CUSTOMER_ACCOUNT_COUNTS_SQL = """
SELECT c.customer_id, c.full_name, COUNT(a.account_id) AS account_count,
  COUNT(a.account_id) FILTER (WHERE a.is_active) AS active_count
FROM bank_customers c LEFT JOIN bank_accounts a ON a.customer_id = c.customer_id
GROUP BY c.customer_id, c.full_name
"""

# --------------------------------------------------------------------------- limits


def customer_day_outflow(tx: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (customer, UTC day): completed or pending outflow rows and their KZT sum.

    Rows are aggregated per (sender account, day) first, so the hot payroll account
    collapses map-side before the join to owners. Rows that don't count are left out before copies are dropped.
    """
    counting = tx.filter(F.col("status").isin("completed", "pending") & F.col("created_at").isNotNull() & F.col("from_account_id").isNotNull())
    per_account = (
        distinct_ledger(counting, ["transaction_id", "from_account_id", "created_at", "amount_kzt"])
        .groupBy("from_account_id", utc_day(F.col("created_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount_kzt").alias("s"))
    )
    owners = broadcast_if_small(
        accounts.select(F.col("account_id").alias("from_account_id"), "customer_id").join(
            customers.select("customer_id"), "customer_id"
        ),
        DIMENSION_BROADCAST_ROWS,
    )
    return (
        per_account.join(owners, "from_account_id")
        .groupBy("customer_id", "day")
        .agg(F.sum("n").alias("tx_count"), F.coalesce(F.sum("s"), F.lit(0)).cast(SUM_TYPE).alias("spent_kzt"))
    )


def daily_limit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    usage = customer_day_outflow(t.bank_transactions, t.bank_accounts, t.bank_customers)
    limits = t.bank_customers.select("customer_id", "daily_limit_kzt")
    return usage.join(limits, "customer_id").select(
        "customer_id",
        "day",
        F.col("tx_count").cast("long").alias("tx_count"),
        "spent_kzt",
        "daily_limit_kzt",
        F.coalesce(F.col("spent_kzt") > F.col("daily_limit_kzt"), F.lit(False)).alias("over_limit"),
    )


DAILY_LIMIT_USAGE_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions)
SELECT c.customer_id, (t.created_at AT TIME ZONE 'UTC')::DATE AS day, COUNT(*) AS tx_count,
  CAST(COALESCE(SUM(t.amount_kzt), 0) AS DECIMAL(28,2)) AS spent_kzt, c.daily_limit_kzt,
  COALESCE(COALESCE(SUM(t.amount_kzt), 0) > c.daily_limit_kzt, FALSE) AS over_limit
FROM t JOIN bank_accounts a ON a.account_id = t.from_account_id
JOIN bank_customers c ON c.customer_id = a.customer_id
WHERE t.status IN ('completed', 'pending') AND t.created_at IS NOT NULL
GROUP BY c.customer_id, day, c.daily_limit_kzt
"""

# --------------------------------------------------------------------------- suspicious activity

LARGE_KZT = 5_000_000
HOUR_BURST = 10
MINUTE_BURST = 3
SUSPICIOUS_COLUMNS = [
    "transaction_id",
    "from_account_id",
    "to_account_id",
    "amount",
    "currency",
    "amount_kzt",
    "created_at",
    "status",
]


def suspicious_rows(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct ledger rows that are very large or sent in a burst, with the sends around them.

    ``tx_count_hour`` counts the sender customer's rows within an hour, ``seq_count`` the sender account's within a minute.
    Sends are counted per account and moment, without the other columns; only moments with something to flag
    meet the ledger again.
    """
    over = F.col("amount_kzt") > F.lit(LARGE_KZT)
    owners = broadcast_if_small(accounts.select(F.col("account_id").alias("_acc"), F.col("customer_id").alias("_cust")), DIMENSION_BROADCAST_ROWS)
    sends = distinct_ledger(ledger.filter(F.col("from_account_id").isNotNull() & F.col("created_at").isNotNull()), ["transaction_id", "from_account_id", "created_at", "amount_kzt"])
    moments = sends.groupBy("from_account_id", "created_at").agg(F.count(F.lit(1)).alias("_n"), F.max(F.coalesce(over, F.lit(False))).alias("_over"))
    counted = band_count(moments, "from_account_id", "created_at", MICROS_PER_MINUTE, "seq_count", MICROS_PER_HOUR, weight="_n")
    counted = counted.join(owners, F.col("from_account_id") == F.col("_acc"), "left")
    counted = band_count(counted, "_cust", "created_at", MICROS_PER_HOUR, "tx_count_hour", MICROS_PER_DAY, weight="_n")
    burst = (F.col("tx_count_hour") > HOUR_BURST) | (F.col("seq_count") > MINUTE_BURST)
    found = cut_lineage(counted.filter(F.col("_over") | burst).select(F.col("from_account_id").alias("_from"), F.col("created_at").alias("_at"), "tx_count_hour", "seq_count"))
    found = broadcast_if_small(found, DIMENSION_BROADCAST_ROWS)
    rows = ledger.select(*SUSPICIOUS_COLUMNS).join(found, (F.col("from_account_id") == F.col("_from")) & (F.col("created_at") == F.col("_at")), "left")
    flagged = distinct_ledger(rows.filter(F.coalesce(over, F.lit(False)) | burst))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tx_count_hour", "seq_count")]
    return flagged.select(*SUSPICIOUS_COLUMNS, over.alias("over_5m_kzt"), *counts)


def suspicious_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return suspicious_rows(t.bank_transactions, t.bank_accounts)


SUSPICIOUS_ACTIVITY_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, from_account_id, to_account_id, amount, currency, amount_kzt,
                           created_at, status FROM bank_transactions),
o AS (SELECT t.*, a.customer_id AS cust FROM t LEFT JOIN bank_accounts a ON a.account_id = t.from_account_id),
h AS (SELECT o.transaction_id, COUNT(p.transaction_id) AS n FROM o JOIN o p
        ON p.cust = o.cust AND p.created_at BETWEEN o.created_at - INTERVAL 1 HOUR AND o.created_at + INTERVAL 1 HOUR
      GROUP BY o.transaction_id),
m AS (SELECT o.transaction_id, COUNT(p.transaction_id) AS n FROM o JOIN o p
        ON p.from_account_id = o.from_account_id
       AND p.created_at BETWEEN o.created_at - INTERVAL 1 MINUTE AND o.created_at + INTERVAL 1 MINUTE
      GROUP BY o.transaction_id),
r AS (SELECT o.transaction_id, o.from_account_id, o.to_account_id, o.amount, o.currency, o.amount_kzt, o.created_at,
        o.status, o.amount_kzt > 5000000 AS over_5m_kzt, COALESCE(h.n, 0) AS tx_count_hour,
        COALESCE(m.n, 0) AS seq_count
      FROM o LEFT JOIN h USING (transaction_id) LEFT JOIN m USING (transaction_id))
SELECT * FROM r WHERE COALESCE(over_5m_kzt, FALSE) OR tx_count_hour > 10 OR seq_count > 3
"""

# --------------------------------------------------------------------------- top-k


def largest_transactions_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k distinct ledger rows with the largest KZT amount (ties: lower id first).

    ``orderBy().limit(m)`` plans as TakeOrderedAndProject: each task keeps its own
    top m and only m rows per task reach the final merge, so the ledger is never
    shuffled; redelivered copies are dropped among those few rows.
    """
    t = Tables(spark, data_dir)
    order = [F.col("amount_kzt").desc(), F.col("transaction_id").asc()]
    top = top_k_distinct(t.bank_transactions.filter(F.col("amount_kzt").isNotNull()), "transaction_id", order, k)
    w = Window.orderBy(F.col("amount_kzt").desc(), F.col("transaction_id").asc())
    return top.withColumn("rank_no", F.row_number().over(w).cast("int"))


LARGEST_TRANSACTIONS_TOP_K_SQL = """
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY amount_kzt DESC, transaction_id) AS INTEGER) AS rank_no
FROM (SELECT DISTINCT * FROM bank_transactions) WHERE amount_kzt IS NOT NULL
ORDER BY amount_kzt DESC, transaction_id LIMIT 100
"""
