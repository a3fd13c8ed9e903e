"""Reports refreshed as one set: later readers see a complete refresh or the one before."""

import tempfile

import pytest
from pyspark.sql import functions as F

from kassa.operators.views import ViewSet
from kassa.plans import reports


@pytest.fixture
def own_output(spark):
    spark.conf.set("spark.kassa.output.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield
    spark.conf.unset("spark.kassa.output.dir")


def test_a_failed_refresh_changes_nothing(spark, own_output):
    views = ViewSet(spark, "some-reports")
    one = spark.range(3).withColumnRenamed("id", "a")
    views.refresh({"first": lambda: one, "second": lambda: one.limit(0)})
    broken = one.select(F.raise_error(F.lit("no rate")).cast("int").alias("a"))
    with pytest.raises(Exception, match="no rate"):
        views.refresh({"first": lambda: one.limit(1), "second": lambda: broken})
    assert views.read("first").count() == 3 and views.read("second").count() == 0
    with pytest.raises(FileNotFoundError):
        views.read("third")
    views.refresh({"first": lambda: one.limit(1), "second": lambda: one})
    assert views.read("first").count() == 1 and views.read("second").count() == 3
