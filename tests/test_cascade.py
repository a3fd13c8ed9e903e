"""Deletes along foreign keys: several levels, several parents, and keys that forbid the delete."""

import pytest

from kassa.operators.cascade import DeleteRefused, ForeignKey, delete_cascading
from kassa.plans import shop
from kassa.sources.tables import table_path
from oracle import duck

KEYS = [ForeignKey("b", "a_id", "a", "id"), ForeignKey("c", "b_id", "b", "id"), ForeignKey("c", "a_id", "a", "id")]


@pytest.fixture
def tables(spark):
    return {
        "a": spark.createDataFrame([(1,), (2,), (3,)], "id int"),
        "b": spark.createDataFrame([(10, 1), (11, 1), (20, 2), (30, None)], "id int, a_id int"),
        "c": spark.createDataFrame([(1, 10, None), (2, 20, 1), (3, 20, 2), (3, 20, 2), (4, None, None)], "id int, b_id int, a_id int"),
        "d": spark.createDataFrame([(1, 3), (2, 4), (3, None)], "id int, c_id int"),
    }


def ids(df):
    return sorted(r.id for r in df.collect())


def test_delete_reaches_every_level(spark, tables):
    out = delete_cascading(tables, KEYS, "a", spark.createDataFrame([(1,), (1,), (9,)], "id int"))
    assert {k: (ids(kept), ids(gone)) for k, (kept, gone) in out.items()} == {
        "a": ([2, 3], [1]), "b": ([20, 30], [10, 11]), "c": ([3, 3, 4], [1, 2]),
    }


def test_a_restricting_key_refuses_the_whole_delete(spark, tables):
    keep = ForeignKey("d", "c_id", "c", "id", cascade=False)
    with pytest.raises(DeleteRefused, match="1 rows of d refer to c by c_id") as refused:
        delete_cascading(tables, [*KEYS, keep], "a", spark.createDataFrame([(2,)], "id int"))
    assert refused.value.references == {keep: 1}
    allowed = delete_cascading(tables, [*KEYS, keep], "a", spark.createDataFrame([(1,)], "id int"))
    assert ids(allowed["c"][1]) == [1, 2]


def test_cycles_are_refused(spark, tables):
    with pytest.raises(ValueError, match="cycle"):
        delete_cascading(tables, [*KEYS, ForeignKey("a", "id", "c", "id")], "a", tables["a"])


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_purge_matches_sql_and_leaves_no_orphans(spark, request, monkeypatch, which):
    data_dir, published = request.getfixturevalue(which), {}

    def note(spark, label, tables):
        published.update(tables)
        return publish(spark, label, tables)

    publish = shop.publish_set
    monkeypatch.setattr(shop, "publish_set", note)
    got = sorted(tuple(r) for r in shop.inactive_customer_purge(spark, data_dir).collect())
    assert got == sorted(duck(data_dir).execute(shop.INACTIVE_CUSTOMER_PURGE_SQL).fetchall()) and got
    gone = {r[0] for r in got}
    assert not published["orders"].filter(published["orders"].o_custkey.isin(gone)).count()
    for name, deleted in zip(("customer", "orders", "lineitem"), (len(got), sum(r[2] for r in got), sum(r[3] for r in got))):
        assert published[name].count() + deleted == spark.read.parquet(table_path(data_dir, name)).count()
