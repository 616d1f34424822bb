"""Waits worked out by hand; service levels and shared runs against a count of every single run. All documents are made up."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from busgrid.operators.calendar import daily_levels, double_published, journey_days, scheduled_runs
from busgrid.operators.stop_level import waits_by_stop
from tests.samples import variant
from tests.test_calendar import HOLIDAYS
from tests.test_golden_document import make_corpus

END_B, START_B = '<To SequenceNumber="2"><StopPointRef>0100BBB</StopPointRef></To>', '<From SequenceNumber="2"><StopPointRef>0100BBB</StopPointRef></From>'
START_C = '<From SequenceNumber="3"><StopPointRef>0170CCC</StopPointRef></From>'


def waiting(text, wait):
    """The end of a link with a wait."""
    return (text, text.replace("<StopPointRef>", f"<WaitTime>{wait}</WaitTime><StopPointRef>"))


def test_waits_of_both_ends_and_overrides(spark):
    document = variant(
        waiting(END_B, "PT1M"),
        waiting(START_B, "PT30S"),
        waiting(START_C, "PT2M"),
        # The first wait of a journey counts for nothing, nor does an empty one.
        waiting('<From SequenceNumber="1"><StopPointRef>0100AAA</StopPointRef></From>', "PT9M"),
        (
            "<JourneyPatternTimingLinkRef>L1</JourneyPatternTimingLinkRef>",
            "<JourneyPatternTimingLinkRef>L1</JourneyPatternTimingLinkRef><To><WaitTime>PT0S</WaitTime></To>",
        ),
        (
            "<JourneyPatternTimingLinkRef>L2</JourneyPatternTimingLinkRef>",
            "<JourneyPatternTimingLinkRef>L2</JourneyPatternTimingLinkRef><From><WaitTime></WaitTime></From>",
        ),
    )
    found = {r["stop_ref"]: tuple(r)[1:] for r in waits_by_stop(make_corpus(spark, (1, document)).resolved).collect()}
    # VJ1 replaces the minute at the end of L1 by zero and keeps the half minute; VJ2 keeps both.
    assert found == {"0100BBB": (2, 2, 90, 60.0), "0170CCC": (1, 1, 120, 120.0)}


@pytest.fixture(scope="module")
def published(spark):
    late = variant(("<DepartureTime>08:00:00</DepartureTime>", "<DepartureTime>08:00:00</DepartureTime><DepartureDayShift>1</DepartureDayShift>"))
    shorter = variant(("<EndDate>2024-06-30</EndDate>", "<EndDate>2024-02-10</EndDate>"), ("0170CCC", "0290CCC"))
    nowhere = variant(("<StopPointRef>0100BBB</StopPointRef></To>", "<StopPointRef></StopPointRef></To>"))
    c = make_corpus(spark, (1, variant()), (1, variant(("RevisionNumber=\"3\"", "RevisionNumber=\"2\""))), (2, variant()), (3, late), (4, shorter), (5, nowhere), (6, nowhere))
    holidays = spark.createDataFrame(HOLIDAYS, "holiday string, holiday_date date")
    visits = defaultdict(list)
    for r in sorted(c.stop_times.collect(), key=lambda r: r["stop_pos"]):
        visits[r["doc_id"], r["journey_pos"]].append((r["stop_ref"], r["offset_seconds"]))
    runs = [
        (int(r["doc_id"].split("dataset_id=")[1].split("/")[0]), r["departure_date"], visits[r["doc_id"], r["journey_pos"]])
        for r in journey_days(c.resolved, holidays, "2024-12-31").collect()
    ]
    return scheduled_runs(c.resolved, holidays, "2024-12-31"), runs


def test_levels_of_every_date(published):
    table, runs = published
    first, last = min(d for _, d, _ in runs), max(d for _, d, _ in runs)
    expected = defaultdict(lambda: [0, 0, set()])
    for _, day, calls in runs:
        for area in {stop[:3] for stop, _ in calls if stop}:
            here = [stop for stop, _ in calls if stop and stop[:3] == area]
            level = expected[area, day]
            level[0], level[1] = level[0] + 1, level[1] + len(here)
            level[2] |= set(here)
    for area in {a for a, _ in expected}:
        for i in range((last - first).days + 1):
            expected[area, first + timedelta(i)]
    found = {(r[0], r[1]): tuple(r)[2:] for r in daily_levels(table).collect()}
    assert found == {key: (n, m, len(stops)) for key, (n, m, stops) in expected.items()}
    assert 0 in {r[0] for r in found.values()}


def test_runs_of_two_datasets(published):
    table, runs = published
    held = defaultdict(set)
    for dataset, day, calls in runs:
        held[dataset].add((day, tuple(calls)))
    expected = {}
    for a, b in combinations(sorted(held), 2):
        if shared := held[a] & held[b]:
            days = [d for d, _ in shared]
            expected[a, b] = (len(shared), min(days), max(days))
    assert {(r[0], r[1]): tuple(r)[2:] for r in double_published(table).collect()} == expected
    assert (1, 2) in expected and (5, 6) in expected and (1, 4) not in expected


def test_no_runs(published):
    none = published[0].limit(0)
    assert daily_levels(none).collect() == double_published(none).collect() == []
