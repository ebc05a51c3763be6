import contextlib
import io

from mashtun.operators.joins import broadcast_if_small
from mashtun.operators.partitioning import spread


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_broadcast_only_within_the_row_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only explicit hints may broadcast
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        hinted = facts.join(broadcast_if_small(small, max_rows=10), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        unhinted = facts.join(broadcast_if_small(small, max_rows=9), "k")
        assert "BroadcastHashJoin" not in _plan(unhinted)
        assert hinted.count() == unhinted.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_only_widens_narrow_inputs(spark):
    slots = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow, "id").rdd.getNumPartitions() == slots
    wide = spark.range(100).repartition(slots + 2)
    assert spread(wide, "id") is wide
    assert sorted(r.id for r in spread(narrow, "id").collect()) == list(range(100))
