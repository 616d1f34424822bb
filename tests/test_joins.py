"""Bounded broadcast joins: the side is measured, and the result never depends on the choice."""

from __future__ import annotations

from busgrid.plans.joins import join_small, side_size


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_side_size_counts_rows_and_json_bytes(spark):
    small = spark.createDataFrame([(1, "ab"), (2, None)], "id long, name string")
    n, size = side_size(small)
    assert n == 2
    assert size == len('{"id":1,"name":"ab"}') + len('{"id":2}')


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    big = spark.createDataFrame([(i % 7, i) for i in range(200)], "k long, v long")
    small = spark.createDataFrame([(k, f"name {k}") for k in range(0, 7, 2)] + [(None, "none")], "k long, name string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        broadcast = join_small(big, small, "k", "left")
        shuffled = join_small(big, small, "k", "left", max_bytes=10)
        assert "BroadcastHashJoin" in _plan(broadcast)
        assert "BroadcastHashJoin" not in _plan(shuffled)
        assert _rows(broadcast) == _rows(shuffled)
        assert len(_rows(broadcast)) == 200
        semi = join_small(big, small, "k", "left_semi", max_rows=1)
        assert "BroadcastHashJoin" not in _plan(semi)
        assert _rows(semi) == sorted((i % 7, i) for i in range(200) if i % 7 in (0, 2, 4, 6))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
