"""Declared table rules checked as queries.

Parquet enforces no CHECK, UNIQUE or foreign key, so each rule is a query that
returns its violations as rows ``(rule, table_name, row_key, occurrences)``:

* a row rule gives one row per failing row, keyed by the table's first column;
  a rule whose predicate is NULL passes, as a CHECK constraint does;
* a unique rule gives one row per value held by more than one row, with its
  count; NULL values are exempt;
* a reference rule is a row rule whose failing rows come from an anti join
  against the parent's keys (a NULL reference passes unless stated otherwise).

All rules of one table are evaluated in a single scan where possible.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_SCHEMA = "rule string, table_name string, row_key string, occurrences bigint"


@dataclass(frozen=True)
class RowRule:
    name: str
    fails: Column  # evaluates to true for a violating row; NULL counts as passing


@dataclass(frozen=True)
class UniqueRule:
    name: str
    column: str


@dataclass(frozen=True)
class ReferenceRule:
    name: str
    column: str
    parent: DataFrame
    parent_key: str
    null_passes: bool = True


@dataclass(frozen=True)
class SpanRule:
    """A rule over several columns of a table; rows where one of them is NULL pass unjudged."""

    name: str
    df: DataFrame
    columns: tuple[str, ...]
    fails: Column


@dataclass(frozen=True)
class KeyRule:
    """A unique key of several columns; rows where one of them is NULL are exempt."""

    name: str
    df: DataFrame
    columns: tuple[str, ...]


def _row_key(c: str) -> Column:
    return F.col(c).cast("string")


def row_violations(df: DataFrame, table: str, key: str, rules: Sequence[RowRule]) -> DataFrame:
    """All row rules of one table in one pass: an array of failing rule names per row, exploded."""
    names = F.array(*[F.when(F.coalesce(r.fails, F.lit(False)), F.lit(r.name)) for r in rules])
    return (
        df.select(_row_key(key).alias("row_key"), F.explode(F.filter(names, lambda x: x.isNotNull())).alias("rule"))
        .select("rule", F.lit(table).alias("table_name"), "row_key", F.lit(1).cast("long").alias("occurrences"))
    )


def unique_violations(df: DataFrame, table: str, rule: UniqueRule) -> DataFrame:
    return (
        df.filter(F.col(rule.column).isNotNull())
        .groupBy(rule.column)
        .count()
        .filter(F.col("count") > 1)
        .select(
            F.lit(rule.name).alias("rule"),
            F.lit(table).alias("table_name"),
            _row_key(rule.column).alias("row_key"),
            F.col("count").alias("occurrences"),
        )
    )


def reference_violations(df: DataFrame, table: str, key: str, rule: ReferenceRule) -> DataFrame:
    parent = rule.parent.select(F.col(rule.parent_key).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    child = df.filter(F.col(rule.column).isNotNull()) if rule.null_passes else df
    missing = child.join(parent, F.col(rule.column) == F.col("_pk"), "left_anti")
    return missing.select(
        F.lit(rule.name).alias("rule"),
        F.lit(table).alias("table_name"),
        _row_key(key).alias("row_key"),
        F.lit(1).cast("long").alias("occurrences"),
    )


def check_table(
    df: DataFrame,
    table: str,
    key: str,
    row_rules: Sequence[RowRule] = (),
    unique_rules: Sequence[UniqueRule] = (),
    reference_rules: Sequence[ReferenceRule] = (),
) -> DataFrame:
    parts: list[DataFrame] = []
    if row_rules:
        parts.append(row_violations(df, table, key, row_rules))
    parts += [unique_violations(df, table, r) for r in unique_rules]
    parts += [reference_violations(df, table, key, r) for r in reference_rules]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null(c: str) -> Column:
    return F.col(c).isNull()


def allowed(c: str, values: Sequence[str]) -> Column:
    """Fails for a non-NULL value outside ``values`` (case-sensitive)."""
    return ~F.col(c).isin(list(values))


def longer_than(c: str, n: int) -> Column:
    return F.length(F.col(c)) > n


def counts_per_rule(violations: DataFrame, rules: Sequence[str]) -> DataFrame:
    """One row per rule in ``rules``: the number of violation rows it produced (0 when none)."""
    spark = violations.sparkSession
    names = spark.createDataFrame([(r, i) for i, r in enumerate(rules)], "rule string, _ord int")
    counts = violations.groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    return names.join(counts, "rule", "left").select(
        "rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"), "_ord"
    )


def _judged(rule: SpanRule | KeyRule) -> DataFrame:
    return rule.df.dropna(subset=list(rule.columns))


def rows_checked(rules: Sequence[SpanRule | KeyRule]) -> DataFrame:
    """(rule, rows_checked): rows in which none of the rule's columns is NULL."""
    counts = [_judged(r).agg(F.count(F.lit(1)).alias("rows_checked")).select(F.lit(r.name).alias("rule"), "rows_checked") for r in rules]
    return reduce(DataFrame.unionByName, counts)


def spanning_violations(rules: Sequence[SpanRule | KeyRule]) -> DataFrame:
    """(rule, row_key) of every row that breaks a rule; for a key, that is every row sharing its values with another."""

    def broken(rule: SpanRule | KeyRule) -> DataFrame:
        if isinstance(rule, SpanRule):
            return _judged(rule).filter(rule.fails)
        repeated = _judged(rule).groupBy(*rule.columns).count().filter("count > 1").select(*rule.columns)
        return rule.df.join(repeated, list(rule.columns), "left_semi")

    return reduce(DataFrame.unionByName, [broken(r).select(F.lit(r.name).alias("rule"), _row_key(r.df.columns[0]).alias("row_key")) for r in rules])
