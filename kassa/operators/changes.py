"""Bulk table changes as transformations.

Parquet files are immutable, so an UPDATE, DELETE or INSERT is a function from
the old table to the new one (plus the affected rows, as RETURNING gives them);
the caller writes the new table to a new location. All right-hand sides of an
update see the old row, and a predicate that evaluates to NULL changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kassa.sources.tables import DEFAULT


def _holds(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def update_where(df: DataFrame, assignments: Mapping[str, Column], pred: Column | None = None) -> DataFrame:
    """UPDATE df SET col = expr, ... WHERE pred, as one projection that keeps column order and types."""
    cond = _holds(pred) if pred is not None else F.lit(True)
    out = []
    for field in df.schema.fields:
        c = field.name
        if c in assignments:
            out.append(F.when(cond, assignments[c].cast(field.dataType)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def update_returning(
    df: DataFrame, key: str, col: str, new_value: Column, pred: Column
) -> tuple[DataFrame, DataFrame]:
    """Apply one assignment; return (new table, changed rows as key, old_<col>, new_<col>)."""
    dtype = df.schema[col].dataType
    changed = df.filter(_holds(pred)).select(
        key, F.col(col).alias(f"old_{col}"), new_value.cast(dtype).alias(f"new_{col}")
    )
    return update_where(df, {col: new_value}, pred), changed


def delete_where(df: DataFrame, pred: Column) -> tuple[DataFrame, DataFrame]:
    """DELETE ... WHERE pred RETURNING *: (kept rows, deleted rows); rows where pred is NULL are kept."""
    hit = _holds(pred)
    return df.filter(~hit), df.filter(hit)


def declared_defaults(schema: StructType, now: Column | None = None) -> dict[str, Column]:
    """The defaults declared with a table's schema; ``now`` stands in for the current time."""
    texts = {f.name: f.metadata[DEFAULT] for f in schema.fields if DEFAULT in f.metadata}
    return {c: now if now is not None and text == "current_timestamp()" else F.expr(text) for c, text in texts.items()}


def set_default(df: DataFrame, col: str, default: str | None) -> DataFrame:
    """ALTER COLUMN SET DEFAULT (SQL text) or DROP DEFAULT (None): rows that are there keep their values."""
    metadata = {k: v for k, v in df.schema[col].metadata.items() if k != DEFAULT}
    return df.withMetadata(col, metadata if default is None else {**metadata, DEFAULT: default})


def reset_to_default(df: DataFrame, cols: Sequence[str], pred: Column | None = None) -> DataFrame:
    """UPDATE df SET col = DEFAULT, ... WHERE pred; a column without a default becomes NULL."""
    defaults = declared_defaults(df.schema)
    return update_where(df, {c: defaults.get(c, F.lit(None)) for c in cols}, pred)


def add_column(df: DataFrame, name: str, data_type: str, default: str | None = None, if_not_exists: bool = False) -> DataFrame:
    """ALTER TABLE ADD COLUMN: rows that are there take the default, which also holds for later inserts."""
    if name.lower() in (c.lower() for c in df.columns):
        if if_not_exists:
            return df
        raise ValueError(f"column {name} exists")
    added = df.withColumn(name, (F.lit(None) if default is None else F.expr(default)).cast(data_type))
    return added if default is None else set_default(added, name, default)


def conform(rows: DataFrame, target: StructType, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Shape rows like ``target``: omitted columns take their default or NULL; supplied values, NULL included, stay.

    ``defaults`` come before those declared with the schema.
    """
    defaults = {**declared_defaults(target), **(defaults or {})}
    cols = []
    for f in target.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def insert_rows(table: DataFrame, rows: DataFrame, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """INSERT INTO table (named columns) VALUES/SELECT ...: the new table."""
    return table.unionByName(conform(rows, table.schema, defaults))


def insert_if_absent(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert only rows whose key is not present yet (and once per key); rerunning changes nothing."""
    fresh = rows.dropDuplicates(list(keys)).join(table.select(*keys), list(keys), "left_anti")
    return insert_rows(table, fresh)


def assign_ids(table: DataFrame, rows: DataFrame, id_col: str, order: Sequence[str]) -> DataFrame:
    """Give new rows increasing ids above the table's highest, in ``order``.

    The highest id is a scalar subquery; the numbering of the new rows is a
    distributed rank over ``order`` (no single-partition window).
    """
    from kassa.operators.windows import global_rank

    top = table.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    keyed = rows.withColumn("_ord", F.struct(*[F.col(c) for c in order]))
    ranked = global_rank(keyed, "_ord", "_n", descending=False)
    return ranked.withColumn(id_col, (top + F.col("_n")).cast("long")).drop("_ord", "_n")
