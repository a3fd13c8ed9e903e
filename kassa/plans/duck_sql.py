"""Snippets for the DuckDB statements that state what some jobs return.

DuckDB turns decimal division and AVG into DOUBLE, which rounds 0.005 boundaries
the wrong way. ``round_div`` divides exactly in 128-bit integers and rounds half
away from zero, matching Spark's decimal ``round``.
"""

from __future__ import annotations


def round_div(num: str, den: str, scale_pow: str = "100", digits: int = 2, out: str = "DECIMAL(28,2)") -> str:
    """SQL for round(num / den, digits) computed exactly; num and den must have scale ≤ log10(scale_pow)."""
    ni = f"(({num}) * {scale_pow})::HUGEINT"
    di = f"(({den}) * {scale_pow})::HUGEINT"
    p = 10**digits
    q = f"(SIGN({ni}) * SIGN({di}) * ((2 * ABS({ni}) * {p} + ABS({di})) // NULLIF(2 * ABS({di}), 0)))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * 0.{'0' * (digits - 1)}1 AS {out})"


def exact_avg(col: str, out: str = "DECIMAL(18,2)") -> str:
    return round_div(f"SUM({col})", f"COUNT({col})", out=out)
