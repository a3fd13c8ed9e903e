"""Deletes that follow declared foreign keys, over any number of levels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.operators.layout import stored


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` refers to ``parent.parent_column``. Deleting a parent row takes its children along, or is refused."""

    child: str
    column: str
    parent: str
    parent_column: str
    cascade: bool = True


class DeleteRefused(ValueError):
    """Rows that must stay refer to rows that would go. ``references`` counts them by foreign key."""

    def __init__(self, references: Mapping[ForeignKey, int]):
        self.references = dict(references)
        super().__init__("; ".join(f"{n} rows of {k.child} refer to {k.parent} by {k.column}" for k, n in references.items()))


def _parents_first(table: str, keys: Sequence[ForeignKey]) -> list[str]:
    """The tables a delete from ``table`` can reach, each after all tables it may be reached from."""
    done: list[str] = []

    def visit(name: str, path: tuple[str, ...]) -> None:
        if name in path:
            raise ValueError(f"foreign keys form a cycle: {' -> '.join((*path, name))}")
        if name not in done:
            for key in keys:
                if key.cascade and key.parent == name:
                    visit(key.child, (*path, name))
            done.insert(0, name)

    visit(table, ())
    return done


def delete_cascading(tables: Mapping[str, DataFrame], keys: Sequence[ForeignKey], table: str, victims: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """(kept rows, deleted rows) of every table that deleting ``victims`` from ``table`` reaches.

    ``victims`` has the columns that identify the rows to delete. A child row goes if any of its parents by a cascading key
    goes; a null reference has no parent. When a row that stays refers to a deleted one by a key that doesn't
    cascade, nothing is deleted and ``DeleteRefused`` says why. Each table is split once and stored, so lower levels read
    the rows found above them.
    """
    marked: dict[str, DataFrame] = {}
    for name in _parents_first(table, keys):
        rows = tables[name].withColumn("_gone", F.lit(False))
        if name == table:
            hit = victims.distinct().withColumn("_hit", F.lit(True))
            rows = rows.join(hit, victims.columns, "left").withColumn("_gone", F.col("_hit").isNotNull()).drop("_hit")
        for key in keys:
            if key.cascade and key.child == name and key.parent in marked:
                hit = marked[key.parent].filter("_gone").select(F.col(key.parent_column).alias("_parent")).distinct()
                rows = rows.join(hit, F.col(key.column) == F.col("_parent"), "left").withColumn("_gone", F.col("_gone") | F.col("_parent").isNotNull()).drop("_parent")
        marked[name] = stored(rows.select(*tables[name].columns, "_gone"), f"delete-{name}")
    refused = {}
    for key in keys:
        if not key.cascade and key.parent in marked:
            gone = marked[key.parent].filter("_gone").select(F.col(key.parent_column).alias("_parent"))
            staying = marked[key.child].filter("NOT _gone") if key.child in marked else tables[key.child]
            refused[key] = staying.join(gone, F.col(key.column) == F.col("_parent"), "left_semi").count()
    if any(refused.values()):
        raise DeleteRefused({k: n for k, n in refused.items() if n})
    return {name: (rows.filter("NOT _gone").drop("_gone"), rows.filter("_gone").drop("_gone")) for name, rows in marked.items()}
