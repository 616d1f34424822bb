"""The golden document end to end: stop times, day labels, service lines, grids."""

from __future__ import annotations

from datetime import date

import pytest

from busgrid import jobs
from busgrid.operators import network as net
from busgrid.operators import stop_level as st
from busgrid.operators import timetables as tt
from busgrid.plans.corpus import Corpus
from tests.conftest import catalogue_pages, dataset, landed
from tests.samples import GOLDEN, SERVICE_PROFILE, variant


def make_corpus(spark, *docs_by_dataset):
    """A corpus over the given (dataset_id, xml text) documents, all datasets published."""
    files = [(f"landing/dataset_id={d}/20240101/doc{i}.xml", d, x.encode("utf-8")) for i, (d, x) in enumerate(docs_by_dataset)]
    ids = sorted({d for d, _ in docs_by_dataset})
    return Corpus(
        spark,
        tables={
            "txc_files": landed(spark, files),
            "catalogue_pages": catalogue_pages(spark, [dataset(i) for i in ids]),
        },
    )


@pytest.fixture(scope="module")
def golden_corpus(spark):
    return make_corpus(spark, (1, GOLDEN))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_stop_times_match_the_worked_example(golden_corpus):
    got = sorted(
        rows(
            golden_corpus.stop_times,
            "vehicle_journey_code", "direction", "line", "operating_days", "sequence_number", "stop_ref",
            "offset_seconds", "clock_time",
        ),
        key=lambda r: (r[0], r[6], r[4]),
    )
    assert got == [
        ("VJ1", "outbound", "7", "Monday-Friday", 1, "0100AAA", 28800, "08:00"),
        ("VJ1", "outbound", "7", "Monday-Friday", 2, "0100BBB", 29100, "08:05"),
        ("VJ1", "outbound", "7", "Monday-Friday", 3, "0170CCC", 29340, "08:09"),
        ("VJ1", "outbound", "7", "Monday-Friday", 4, "0170DDD", 29970, "08:19"),
        ("VJ2", "outbound", "7A", "Monday,Wednesday,Friday,", 1, "0100AAA", 86280, "23:58"),
        ("VJ2", "outbound", "7A", "Monday,Wednesday,Friday,", 2, "0100BBB", 86580, "00:03"),
        ("VJ2", "outbound", "7A", "Monday,Wednesday,Friday,", 3, "0170CCC", 86580, "00:03"),
        ("VJ3", "inbound", "7", "GoodFriday, BoxingDay", 1, "0170DDD", 32445, "09:00"),
        ("VJ3", "inbound", "7", "GoodFriday, BoxingDay", 2, "0100AAA", 33675, "09:21"),
    ]


def test_stop_names_and_coordinates(golden_corpus):
    got = {r["stop_ref"]: (r["common_name"], r["latitude"], r["longitude"]) for r in golden_corpus.stop_times.collect()}
    assert got["0100BBB"] == ("Market", None, None)
    assert got["0100AAA"] == ("Harbour", 51.45, -2.6)


def test_offsets_never_decrease(golden_corpus):
    by_journey = {}
    for r in golden_corpus.stop_times.collect():
        by_journey.setdefault((r["doc_id"], r["journey_pos"]), []).append((r["stop_pos"], r["offset_seconds"]))
    for visits in by_journey.values():
        offsets = [o for _, o in sorted(visits)]
        assert offsets == sorted(offsets)


def test_n_links_give_n_plus_one_visits(golden_corpus):
    links = {}
    for r in st.journey_run_times(golden_corpus.resolved).collect():
        links[r["journey_pos"]] = links.get(r["journey_pos"], 0) + 1
    visits = {}
    for r in golden_corpus.stop_times.collect():
        visits[r["journey_pos"]] = visits.get(r["journey_pos"], 0) + 1
    assert {k: v + 1 for k, v in links.items()} == visits


def test_vehicle_journeys(golden_corpus):
    got = sorted(rows(st.vehicle_journeys(golden_corpus.resolved), "journey_pos", "journey_code", "line", "departure_seconds", "pattern_id", "route_ref", "service_code"))
    assert got == [
        (0, "0800", "7", 28800, "JP1", "R1", "PB0000001:7"),
        (1, None, "7A", 86280, "JP2", "R2", "PB0000001:7"),
        (2, None, "7", 32445, "JP3", "R3", "PB0000001:7"),
    ]


def test_pattern_links_follow_section_reference_order(golden_corpus):
    got = sorted(rows(st.pattern_links(golden_corpus.resolved), "pattern_id", "link_pos", "link_id", "run_seconds"))
    assert got == [
        ("JP1", 0, "L1", 300),
        ("JP1", 1, "L2", 0),
        ("JP1", 2, "L3", 630),
        ("JP2", 0, "L1", 300),
        ("JP2", 1, "L2", 0),
        ("JP3", 0, "L4", 1230),
    ]


def test_override_used_only_where_pattern_time_is_zero(golden_corpus):
    got = sorted(rows(st.journey_run_times(golden_corpus.resolved), "journey_pos", "link_pos", "run_seconds"))
    assert got[:3] == [(0, 0, 300), (0, 1, 240), (0, 2, 630)]


def test_service_lines_and_areas(golden_corpus):
    sla = golden_corpus.service_line_areas
    got = sorted(rows(sla, "line_name", "la_code"))
    assert got == [("7", "010"), ("7", "017"), ("7A", "010"), ("7A", "017")]
    lines = golden_corpus.service_lines(date(2024, 6, 29)).collect()
    assert len(lines) == 2
    assert {r["operating_days"] for r in lines} == {"Monday-Friday"}
    assert {r["expired"] for r in lines} == {False}
    assert {r["expired"] for r in golden_corpus.service_lines(date(2024, 6, 30)).collect()} == {True}
    first = sla.collect()[0]
    assert first["file_name"] == "exports\\acme:7.xml"
    assert first["operating_period_end_date"] == date(2024, 6, 30)
    assert first["dq_score"] == 100.0


def test_outbound_grid(golden_corpus):
    headers = tt.timetable_headers(st.journeys_with_days(golden_corpus.resolved))
    grid = tt.build_timetables(golden_corpus.stop_times, headers, golden_corpus.declared_stops)
    out = [r for r in grid.collect() if r["direction"] == "outbound"]
    cells = {}
    for r in out:
        cells.setdefault(r["row_order"], {})[r["journey_pos"]] = r["cell"]
    labels = {r["row_order"]: r["row_label"] for r in out}
    assert [labels[i] for i in range(1, 10)] == [
        "Line", "RouteID", "Journey Code", "Journey Pattern ", "Operating Days ", "1", "2", "3", "4",
    ]
    assert [cells[i][0] for i in range(1, 10)] == [
        "7", "R1", "0800", "JP1", "Monday-Friday", "08:00", "08:05", "08:09", "08:19",
    ]
    assert [cells[i][1] for i in range(1, 10)] == [
        "7A", "R2", "-", "JP2", "Monday,Wednesday,Friday,", "23:58", "00:03", "00:03", "-",
    ]


def test_wide_grid_has_one_column_per_journey(golden_corpus):
    headers = tt.timetable_headers(st.journeys_with_days(golden_corpus.resolved))
    grid = tt.build_timetables(golden_corpus.stop_times, headers, golden_corpus.declared_stops)
    doc = golden_corpus.stop_times.first()["doc_id"]
    wide = tt.wide_grid(grid, doc, "outbound")
    assert wide.columns[-2:] == ["journey_0", "journey_1"]
    assert wide.count() == 9


def test_route_traces_and_durations(golden_corpus):
    traces = {r["journey_pos"]: r for r in tt.route_traces(golden_corpus.stop_times).collect()}
    assert [s["stop_ref"] for s in traces[0]["stops"]] == ["0100AAA", "0100BBB", "0170CCC", "0170DDD"]
    durations = {r["journey_pos"]: r["duration_seconds"] for r in net.journey_durations(golden_corpus.stop_times).collect()}
    assert durations == {0: 1170, 1: 300, 2: 1230}


@pytest.mark.parametrize(
    "change, expected_vj1_days, expected_service_days",
    [
        ((("<Monday/><Tuesday/><Wednesday/><Thursday/><Friday/>", "<MondayToFriday/>"),), "MondayToFriday", "Other"),
        (((SERVICE_PROFILE, ""),), "Days Not Found", "Monday,Wednesday,Friday,"),
    ],
)
def test_day_label_edge_cases(spark, change, expected_vj1_days, expected_service_days):
    c = make_corpus(spark, (1, variant(*change)))
    days = {r["journey_pos"]: r["operating_days"] for r in st.journey_operating_days(c.resolved).collect()}
    assert days[0] == expected_vj1_days
    from busgrid.operators import service_lines as sl

    assert sl.service_operating_days(c.current_documents).first()["operating_days"] == expected_service_days


def test_removing_an_override_falls_back_to_zero(spark):
    doc = variant(
        (
            "<VehicleJourneyTimingLink><JourneyPatternTimingLinkRef>L2</JourneyPatternTimingLinkRef><RunTime>PT4M</RunTime></VehicleJourneyTimingLink>",
            "",
        )
    )
    c = make_corpus(spark, (1, doc))
    got = sorted(r["clock_time"] for r in c.stop_times.collect() if r["vehicle_journey_code"] == "VJ1")
    assert got == ["08:00", "08:05", "08:05", "08:15"]


def test_missing_sequence_numbers_default_to_position(spark):
    import re

    doc = re.sub(r' SequenceNumber="\d+"', "", GOLDEN)
    c = make_corpus(spark, (1, doc))
    got = sorted(r["sequence_number"] for r in c.stop_times.collect() if r["vehicle_journey_code"] == "VJ1")
    assert got == [0, 1, 2, 3]


def test_other_direction_kept_in_stop_times_but_not_in_grids(spark):
    doc = variant(("<Direction>inbound</Direction>", "<Direction>circular</Direction>"))
    c = make_corpus(spark, (1, doc))
    assert c.stop_times.count() == 9
    headers = tt.timetable_headers(st.journeys_with_days(c.resolved))
    grid = tt.build_timetables(c.stop_times, headers, c.declared_stops)
    assert {r["direction"] for r in grid.collect()} == {"outbound"}


def test_unknown_pattern_is_an_error_and_drops_the_journey(spark):
    doc = variant(("<JourneyPatternRef>JP3</JourneyPatternRef>", "<JourneyPatternRef>JP9</JourneyPatternRef>"))
    c = make_corpus(spark, (1, doc))
    assert c.stop_times.count() == 7
    errors = [r for r in c.ingest_errors().collect() if r["stage"] == "unresolved"]
    assert [(e["item"]) for e in errors] == [2]


def test_second_operator_gives_position_aligned_rows(spark):
    doc = variant(
        (
            "</Operator>\n  </Operators>",
            "</Operator>\n    <Operator id=\"O2\"><NationalOperatorCode>BETA</NationalOperatorCode></Operator>\n  </Operators>",
        )
    )
    c = make_corpus(spark, (1, doc))
    sla = c.service_line_areas.collect()
    assert len(sla) == 8
    assert sum(1 for r in sla if r["service_code"] is None) == 4


def test_missing_schema_version_reads_not_found(spark):
    doc = variant((' SchemaVersion="2.4"', ""))
    c = make_corpus(spark, (1, doc))
    assert {r["schema_version"] for r in c.service_line_areas.collect()} == {"Not Found"}


def test_same_document_in_two_datasets_never_joins_across_files(spark):
    c = make_corpus(spark, (1, GOLDEN), (2, GOLDEN))
    assert c.stop_times.count() == 18


def test_empty_end_date_gives_null_expiry(spark):
    c = make_corpus(spark, (1, variant(("<EndDate>2024-06-30</EndDate>", "<EndDate></EndDate>"))))
    assert {r["expired"] for r in c.service_lines(date(2024, 7, 1)).collect()} == {None}


def test_document_without_lines_is_reported_empty(spark):
    import re

    doc = re.sub(r"<Lines>.*?</Lines>", "", GOLDEN, flags=re.S)
    c = make_corpus(spark, (1, doc))
    assert c.service_line_areas.count() == 0
    assert [r["stage"] for r in c.ingest_errors().collect()] == ["empty"]


def test_service_lines_are_the_same_with_and_without_journeys_parsed(spark):
    days_of_journeys = GOLDEN.replace("<DaysOfWeek>", "<Days>", 1).replace("</DaysOfWeek>", "</Days>", 1)
    files = (1, GOLDEN), (1, days_of_journeys), (2, GOLDEN[:-20])
    short, full = make_corpus(spark, *files), make_corpus(spark, *files)
    assert full.parsed.count() == 3
    lines = sorted(short.service_line_areas.collect(), key=repr)
    assert "parsed_with_errors" not in vars(short)
    assert lines == sorted(full.service_line_areas.collect(), key=repr) != []


def test_journeys_and_durations_are_the_same_with_and_without_stops_parsed(spark, monkeypatch):
    files = (1, GOLDEN), (1, variant(("<DepartureTime>", "<DepartureTime>x"))), (2, GOLDEN[:-20])
    short, full = make_corpus(spark, *files), make_corpus(spark, *files)
    assert full.resolved.count() == 2
    for job in (jobs.vehicle_journeys, jobs.journey_durations):
        found = []
        for corpus in (short, full):
            monkeypatch.setattr(jobs, "corpus", lambda *_, corpus=corpus: corpus)
            found.append(sorted(job(spark, "").collect(), key=repr))
        assert found[0] == found[1] != []
    assert "parsed_with_errors" not in vars(short)
