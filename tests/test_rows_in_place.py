"""Work within documents and journeys moves no rows between tasks."""

from __future__ import annotations

import pytest

from busgrid import jobs
from busgrid.operators import network as net
from busgrid.operators import stop_level as st
from busgrid.operators import timetables as tt
from busgrid.plans.corpus import corpus
from busgrid.sources import landing
from busgrid.storage import TableStore
from tests.conftest import catalogue_pages, dataset, landed
from tests.samples import GOLDEN
from tests.test_golden_document import make_corpus


@pytest.fixture
def plan(spark):
    """The physical plan of a table as text, as planned before it runs."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_timetables_lie_by_document(spark, plan):
    rows = make_corpus(spark, (1, GOLDEN)).timetables.groupBy("doc_id", "direction", "row_order").count()
    assert "Exchange" not in plan(rows)


def test_stop_times_lie_by_document(spark, plan):
    durations = net.journey_durations(make_corpus(spark, (1, GOLDEN)).stop_times)
    assert "Exchange" not in plan(durations)


def test_visits_stay_in_place_while_arrivals_improve(spark, plan):
    rows = [("d", 0, 0, "A", 10), ("d", 0, 1, "B", 20), ("d", 0, 2, "C", 30), ("e", 0, 0, "A", 5), ("e", 0, 1, "C", 15)]
    visits = spark.createDataFrame(rows, "doc_id string, journey_pos int, stop_pos int, stop_ref string, t long")
    visits = TableStore(spark).write_buckets(visits, "visits", "doc_id", 2)
    arrivals = net.next_arrivals(visits, spark.createDataFrame([("A", 7)], "stop_ref string, arrival long"))
    assert "hashpartitioning(doc_id" not in plan(arrivals)
    assert sorted(map(tuple, arrivals.collect())) == [("B", 20), ("C", 30)]


def test_landed_files_are_shuffled_once(spark, plan):
    files = landed(spark, [("a.xml", 1, b"<a/>"), ("b.zip", 1, b"")])
    assert "ReusedExchange" in plan(landing.landed_xml(files, 4))


def test_durations_need_no_row_per_stop(spark):
    c = make_corpus(spark, (1, GOLDEN))
    spans = st.journey_spans(c.resolved)
    found = sorted(map(tuple, net.span_durations(spans).collect()))
    assert "stop_times" not in vars(c)
    assert found == sorted(map(tuple, net.journey_durations(c.stop_times).collect()))
    assert spans.count() == len(found) > 0


def test_one_timetable_is_printed_without_building_all(spark, tmp_path):
    catalogue_pages(spark, [dataset(1), dataset(2)]).write.parquet(str(tmp_path / "catalogue_pages.parquet"))
    fewer = GOLDEN.replace("<Direction>outbound</Direction>", "<Direction>inbound</Direction>")
    landed(spark, [("a/1.xml", 1, fewer.encode()), ("a/2.xml", 2, GOLDEN.encode())]).write.parquet(str(tmp_path / "txc_files.parquet"))
    printed = jobs.timetable_grid_wide(spark, str(tmp_path))
    c = corpus(spark, str(tmp_path))
    assert "timetables" not in vars(c) and "stop_times" not in vars(c)
    assert printed.collect() == tt.wide_grid(c.timetables, "a/2.xml", "outbound").collect() != []
