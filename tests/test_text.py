"""Durations as whole seconds."""

from pyspark.sql import functions as F

from busgrid.functions.text import run_seconds

DURATIONS = {
    "PT10M30S": 630, " P1DT2H3M4.5S ": 93784, "PT0S": 0, "P2D": 172800, "PT": 0, "10M": None, "": None, None: None,
    "PT99999999999999999999S": 0,
}


def test_run_seconds_reads_each_duration_once(spark):
    rows = spark.createDataFrame([(text,) for text in DURATIONS], "text string").select("text", run_seconds(F.col("text")).alias("n"))
    assert {row["text"]: row["n"] for row in rows.collect()} == DURATIONS
    # One match tells whether it is a duration, one takes it apart.
    assert rows._jdf.queryExecution().analyzed().toString().count("P(?:") == 2
