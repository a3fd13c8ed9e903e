import pytest

from kassa.operators.relational import join_earlier


def test_join_earlier(spark):
    late = spark.createDataFrame([(n,) for n in (0, 1, 5, 8, 13, 13)], "n int")
    early = spark.createDataFrame([(m,) for m in (0, 0, 4, 7, 8, 12, 13, 99)], "m bigint")
    got = sorted((r.n, r.m) for r in join_earlier(late, "n", early, "m").collect())
    assert got == sorted((a.n, b.m) for a in late.collect() for b in early.collect() if b.m < a.n)


def _rows_through_joins(df):
    """The most rows that any join of the plan that ran put out."""
    df.collect()
    counts, left = [0], [df._jdf.queryExecution().executedPlan()]
    while left:
        node = left.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            left.append(node.executedPlan())
            continue
        if kind.endswith("QueryStageExec"):
            left.append(node.plan())
            continue
        if "Join" in kind:
            counts.append(node.metrics().apply("numOutputRows").value())
        left += [node.children().apply(k) for k in range(node.children().size())]
    return max(counts)
