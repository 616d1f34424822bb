"""The feed of a made-up document, with times worked out by hand."""

import tempfile

import pytest
from pyspark.sql import functions as F

from busgrid.sinks.gtfs import feed_journeys, feed_tables, write_feed
from tests.samples import variant
from tests.test_calendar import HOLIDAYS
from tests.test_golden_document import make_corpus
from tests.test_service_levels import END_B, waiting


@pytest.fixture(scope="module")
def feed(spark):
    document = variant(waiting(END_B, "PT3M"), ("<DepartureTime>09:00:45", "<DepartureDayShift>1</DepartureDayShift><DepartureTime>09:00:45"))
    c = make_corpus(spark, (1, document))
    holidays = spark.createDataFrame(HOLIDAYS, "holiday string, holiday_date date")
    # Harbour, Mill Lane and Hilltop are placed by the document; the gazetteer places Market.
    stops = spark.createDataFrame([("0100BBB", "Market", -2.58, 51.46), ("0100AAA", "Old", 0.0, 0.0)], "atco_code string, common_name string, longitude double, latitude double")
    journeys = feed_journeys(c.resolved, holidays, "2024-12-31")
    return feed_tables(journeys, c.catalogue, stops, "Europe/London"), feed_tables(journeys, c.catalogue, stops.limit(0), "Europe/London")


def test_stop_times_read_back(spark, feed):
    written = write_feed(spark, feed[0], tempfile.mkdtemp(prefix="gtfs-"))
    rows = sorted((r["trip_id"][-1], r["stop_sequence"], r["stop_id"], r["arrival_time"], r["departure_time"]) for r in written["stop_times"].collect())
    assert rows == [
        ("0", 0, "0100AAA", "08:00:00", "08:00:00"),
        ("0", 1, "0100BBB", "08:05:00", "08:08:00"),
        ("0", 2, "0170CCC", "08:12:00", "08:12:00"),
        ("0", 3, "0170DDD", "08:22:30", "08:22:30"),
        ("1", 0, "0100AAA", "23:58:00", "23:58:00"),
        ("1", 1, "0100BBB", "24:03:00", "24:06:00"),
        ("1", 2, "0170CCC", "24:06:00", "24:06:00"),
        ("2", 0, "0170DDD", "09:00:45", "09:00:45"),
        ("2", 1, "0100AAA", "09:21:15", "09:21:15"),
    ]
    trips = {r["trip_id"][-1]: r["service_id"] for r in written["trips"].collect()}
    days = [r["date"] for r in written["calendar_dates"].where(F.col("service_id") == trips["2"]).collect()]
    assert days == ["20240330"]
    assert written["stops"].where("stop_id = '0100AAA'").first()["stop_lat"] == 51.45


def test_stops_without_a_place_still_take_time(feed):
    rows = sorted((r["trip_id"][-1], r["stop_sequence"], r["arrival_time"]) for r in feed[1]["stop_times"].collect())
    assert rows[:3] == [("0", 0, "08:00:00"), ("0", 2, "08:12:00"), ("0", 3, "08:22:30")]


def test_a_broken_reference_fails_the_check(spark, feed):
    broken = {**feed[0], "stops": feed[0]["stops"].where("stop_id <> '0100BBB'")}
    with pytest.raises(ValueError, match="0100BBB"):
        write_feed(spark, broken, tempfile.mkdtemp(prefix="gtfs-"))
