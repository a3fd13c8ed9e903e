"""Money arithmetic on Spark decimals.

Money is decimal(18,2) and rates decimal(18,8); their product is exact in Spark
(decimal(37,10)), so rounding happens once, half away from zero, as ``F.round``
does for decimals. Money is never multiplied by a Python float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(18, 2)
SUM_TYPE = DecimalType(28, 2)


def money(c: Column) -> Column:
    """Round half away from zero to cents and store as decimal(18,2)."""
    return F.round(c, 2).cast(MONEY_TYPE)


def money_sum(c: Column) -> Column:
    """Exact sum of money, typed decimal(28,2); NULL when every input is NULL."""
    return F.sum(c).cast(SUM_TYPE)


def percent(part: Column, whole: Column) -> Column:
    """round(part / whole * 100, 2) of the exact quotient; NULL when whole is NULL or 0.

    Division keeps a limited number of digits, so a quotient just below a tie can be
    rounded up to it and then once more. Multiplying back shows that and takes it down.
    """
    exact = part * F.lit(100)
    rounded = F.round(F.try_divide(exact, F.nullif(whole, F.lit(0))), 2).cast(SUM_TYPE)
    half, cent = F.lit("0.005").cast("decimal(4,3)"), F.lit("0.01").cast("decimal(3,2)")
    above = (F.abs(rounded) - half) * F.abs(whole) > F.abs(exact)
    return F.when(above & (rounded > 0), rounded - cent).when(above & (rounded < 0), rounded + cent).otherwise(rounded).cast(SUM_TYPE)


def pct_change(new: Column, old: Column) -> Column:
    """round((new - old) / old * 100, 2); NULL when old is NULL or 0."""
    return percent(new - old, old)


def mean_rounded(c: Column, digits: int = 2) -> Column:
    """round(mean of non-NULL values, digits), divided exactly in decimals; NULL when there are none."""
    return F.round(F.try_divide(F.sum(c).cast("decimal(28,4)"), F.count(c)), digits)


def mean_double(c: Column) -> Column:
    """Mean of non-NULL values as a double: the exact decimal sum converted once, divided by the count.

    Deterministic whatever the partitioning (no floating-point accumulation);
    NULL when there is no value.
    """
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))
