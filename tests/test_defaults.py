"""Column defaults that live with the table: inserts and resets use them, rows that are there keep their values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassa.operators.changes import add_column, insert_rows, reset_to_default, set_default
from kassa.operators.layout import stored


def test_a_changed_default_holds_for_later_rows(spark):
    table = add_column(spark.createDataFrame([(1,)], "id int"), "pay", "decimal(10,2)", "50000")
    table = insert_rows(table, spark.createDataFrame([(2,)], "id int"))
    table = stored(set_default(table, "pay", "60000"), "defaults")
    table = insert_rows(table, spark.createDataFrame([(3, None)], "id int, pay decimal(10,2)"))
    table = insert_rows(table, spark.createDataFrame([(4,)], "id int"))
    assert {r.id: r.pay for r in table.collect()} == {1: Decimal(50000), 2: Decimal(50000), 3: None, 4: Decimal(60000)}
    assert {r.id: r.pay for r in reset_to_default(table, ["pay"], F.col("id") < 2).collect()}[1] == Decimal(60000)
    dropped = insert_rows(set_default(table, "pay", None), spark.createDataFrame([(5,)], "id int"))
    assert dropped.filter("id = 5").first().pay is None


def test_adding_a_column_that_exists(spark):
    table = spark.createDataFrame([(1, "x")], "id int, name string")
    assert add_column(table, "NAME", "string", if_not_exists=True).columns == ["id", "name"]
    with pytest.raises(ValueError, match="exists"):
        add_column(table, "Name", "string")
