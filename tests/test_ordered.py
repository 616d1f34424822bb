"""Chunked per-key scans equal a plain per-key scan, also for a hot key."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from busgrid.plans.ordered import earlier_max, previous_row

SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("v", T.LongType()),
        T.StructField("s", T.StringType()),
    ]
)


def _rows():
    """One key with most rows, a few small keys, a null key and null values."""
    rnd = random.Random(7)
    rows = []
    for key, n in [("hot", 3000), ("a", 5), ("b", 1), (None, 40), ("c", 0)]:
        times = rnd.sample(range(100_000), n)
        for t in times:
            v = None if rnd.random() < 0.1 else rnd.randint(0, 500)
            rows.append((key, t, v, rnd.choice(["x", "y", None])))
    return rows


def _by_key(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for g in groups.values():
        g.sort(key=lambda r: r[1])
    return groups


@pytest.mark.parametrize("partitions", [1, 7, 32])
def test_earlier_max_matches_brute_force(spark, partitions):
    rows = _rows()
    expected = {}
    for key, g in _by_key(rows).items():
        best = None
        for r in g:
            expected[(key, r[1])] = best
            if r[2] is not None:
                best = r[2] if best is None else max(best, r[2])
    df = spark.createDataFrame(rows, SCHEMA)
    got = earlier_max(df, ["k"], "t", "v", "m", partitions=partitions).collect()
    assert len(got) == len(rows)
    assert {(r["k"], r["t"]): r["m"] for r in got} == expected


@pytest.mark.parametrize("partitions", [1, 7, 32])
def test_previous_row_matches_brute_force(spark, partitions):
    rows = _rows()
    expected = {}
    for key, g in _by_key(rows).items():
        prev = None
        for r in g:
            expected[(key, r[1])] = prev
            prev = (r[2], r[3])
    df = spark.createDataFrame(rows, SCHEMA)
    got = previous_row(df, ["k"], "t", ["v", "s"], "p", partitions=partitions).collect()
    assert len(got) == len(rows)
    assert {(r["k"], r["t"]): (None if r["p"] is None else (r["p"]["v"], r["p"]["s"])) for r in got} == expected


def test_hot_key_is_split_over_tasks(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    from busgrid.plans.ordered import _chunked

    chunks = _chunked(df, ["k"], "t", 16).where("k = 'hot'").select("_chunk").distinct().count()
    assert chunks > 8
