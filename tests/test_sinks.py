"""Written outputs read back unchanged; timetable files are named and laid out as printed.

Register rows and catalogue entries here are made up for the test.
"""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from busgrid.operators import stop_level as st
from busgrid.operators import timetables as tt
from busgrid.sinks import csv as sink
from busgrid.sinks.named_files import write_named_files
from busgrid.sources.catalogue import CATALOGUE_COLUMNS, ingest_catalogue
from busgrid.sources.register import ingest_register
from tests.conftest import catalogue_pages, dataset
from tests.test_golden_document import make_corpus
from tests.samples import GOLDEN


def test_register_snapshot_keeps_spaces_and_empty_versus_null(spark):
    rows = [
        ("PB0000001/7", "7", "Acme ", None, "Alpha Council ", "north"),
        ("PB0000002/1", "", "  Beta", "PB0000002", "", "south"),
        ("PB0000003/5", "5,5A", 'Say "hi"', "PB0000003", "Gamma\nCouncil", "west"),
    ]
    reg = ingest_register(
        spark.createDataFrame(
            rows, "reg_no string, service_number string, op_name string, lic_no string, auth_description string, region string"
        )
    )
    folder = tempfile.mkdtemp(prefix="sink-")
    path = sink.write_register(reg, folder, "2024-07-01")
    assert path.endswith("register_2024-07-01.csv")
    back = sink.read_csv(spark, path, reg.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, reg.collect()), key=str)


def test_catalogue_csv_cuts_localities(spark):
    many = [{"name": f"Place {i}"} for i in range(450)]
    cat = ingest_catalogue(catalogue_pages(spark, [dataset(1, localities=many), dataset(2)]))
    folder = tempfile.mkdtemp(prefix="sink-")
    path = sink.write_catalogue(cat.select(*CATALOGUE_COLUMNS, "localities"), folder, "2024-07-01")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*CATALOGUE_COLUMNS, "localities"]])
    back = sink.read_csv(spark, path, schema)
    kept = {
        int(r["id"]): r["n"]
        for r in back.select("id", F.size(F.from_json("localities", "array<struct<name:string>>")).alias("n")).collect()
    }
    assert kept == {1: 400, 2: 1}


def test_timetable_files(spark):
    c = make_corpus(spark, (1, GOLDEN))
    headers = tt.timetable_headers(st.journeys_with_days(c.resolved))
    grid = tt.build_timetables(c.stop_times, headers, c.declared_stops)
    lines = c.service_line_areas.select(
        "doc_id", "service_code", "line_name", "operating_days", "revision_number", "file_name"
    ).distinct()
    files = sink.timetable_files(grid, lines, st.vehicle_journeys(c.resolved))
    folder = os.path.join(tempfile.mkdtemp(prefix="sink-"), "timetables")
    summary = {(r["direction"], r["csv_name"]): (r["grid_rows"], r["journey_columns"]) for r in sink.write_timetables(files, folder).collect()}
    assert summary == {
        ("outbound", "PB0000001;7-7_Monday-Friday_RN-3-acme;7"): (9, 2),
        ("outbound", "PB0000001;7-7A_Monday-Friday_RN-3-acme;7"): (9, 2),
        ("inbound", "PB0000001;7-7_Monday-Friday_RN-3-acme;7"): (7, 1),
        ("inbound", "PB0000001;7-7A_Monday-Friday_RN-3-acme;7"): (7, 1),
    }
    written = sorted(os.path.relpath(f, folder) for f in glob.glob(f"{folder}/**", recursive=True) if os.path.isfile(f))
    assert written == sorted(f"{direction}/PB0000001;7/{name}.csv" for direction, name in summary)
    assert os.listdir(os.path.dirname(folder)) == ["timetables"]
    text = open(f"{folder}/outbound/PB0000001;7/PB0000001;7-7_Monday-Friday_RN-3-acme;7.csv", encoding="utf-8").read().splitlines()
    assert text[0] == "Sequence Number,Stop Point Ref,Latitude,Longitude,Common Name,VJ1,VJ2"
    assert text[1] == "Line,->,->,->,->,7,7A"
    assert text[5] == 'Operating Days ,->,->,->,->,Monday-Friday,"Monday,Wednesday,Friday,"'
    assert text[7] == "2,0100BBB,-,-,Market,08:05,00:03"
    assert text[9] == "4,0170DDD,51.53,-2.5,Hilltop,08:19,-"


def test_named_files_appear_together_or_not_at_all(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="sink-"), "out")
    rows = spark.createDataFrame([("a/x.txt", "one\n"), ("a/x.txt", "two\n"), ("b.txt", "é")], "path string, content string").coalesce(1)
    broken = rows.withColumn("content", F.when(F.col("path") == "b.txt", F.raise_error(F.lit("lost input"))).otherwise(F.col("content")))
    with pytest.raises(Exception, match="lost input"):
        write_named_files(broken, folder)
    assert os.listdir(os.path.dirname(folder)) == []
    write_named_files(rows, folder)
    assert open(f"{folder}/a/x.txt", encoding="utf-8").read() == "one\ntwo\n"
    assert open(f"{folder}/b.txt", encoding="utf-8").read() == "é"
    with pytest.raises(Exception, match="exists"):
        write_named_files(rows, folder)
