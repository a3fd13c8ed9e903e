"""Current exchange rates from validity-dated rate rows.

A rate row applies when its ``valid_to`` is NULL or later than ``as_of``; among the
applicable rows of one ordered pair, the latest ``valid_from`` wins (a row dated
after ``as_of`` may win too), ties going to the highest ``rate_id``. Equal
currencies convert at 1. No inverse or chained rate is derived.

The table of winners has at most one row per ordered currency pair, so its size is
bounded by the square of the number of currencies, not by the data; it is checked
before being broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.operators.sizing import broadcast_if_small

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
BANK_CURRENCIES = ["KZT", "USD", "EUR", "RUB"]  # the bank's four currencies; KZT is the base
BASE_CURRENCY = "KZT"
MAX_RATE_PAIRS = 10_000


def as_of_literal(as_of: dt.datetime = AS_OF) -> Column:
    return F.lit(as_of).cast("timestamp")


def current_rates(fx: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row per ordered pair that has an applicable rate: from, to, rate, rate_id, valid_from."""
    w = Window.partitionBy("from_currency", "to_currency").orderBy(
        F.col("valid_from").desc(), F.col("rate_id").desc()
    )
    winners = (
        fx.filter(F.col("valid_to").isNull() | (F.col("valid_to") > as_of_literal(as_of)))
        .withColumn("_pick", F.row_number().over(w))
        .filter("_pick = 1")
        .select("from_currency", "to_currency", "rate", "rate_id", "valid_from")
    )
    return broadcast_if_small(winners, MAX_RATE_PAIRS)


def with_rate(
    df: DataFrame,
    rates: DataFrame,
    from_col: Column,
    to_col: Column,
    out: str,
) -> DataFrame:
    """Add column ``out``: the rate from ``from_col`` to ``to_col``; 1 for equal currencies, NULL when missing."""
    r = rates.select(
        F.col("from_currency").alias(f"_{out}_f"),
        F.col("to_currency").alias(f"_{out}_t"),
        F.col("rate").alias(f"_{out}_r"),
    )
    joined = df.join(r, (from_col == F.col(f"_{out}_f")) & (to_col == F.col(f"_{out}_t")), "left")
    return joined.withColumn(
        out,
        F.when(from_col == to_col, F.lit(1).cast("decimal(18,8)")).otherwise(F.col(f"_{out}_r")),
    ).drop(f"_{out}_f", f"_{out}_t", f"_{out}_r")
