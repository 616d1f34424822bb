"""Running dates against a walk through every day; profiles and holidays are made up for the tests."""

from datetime import date, timedelta

import pytest

from busgrid.functions.days import WEEKDAYS
from busgrid.operators.calendar import journey_days
from tests.samples import SERVICE_PROFILE, variant
from tests.test_golden_document import make_corpus

HOLIDAYS = [("BoxingDay", date(2024, 12, 26)), ("GoodFriday", date(2024, 3, 29)), ("GoodFriday", date(2024, 3, 29)), ("MayDay", date(2024, 5, 6))]
OWN_PROFILE = "<OperatingProfile><RegularDayType><DaysOfWeek><Friday/><Monday/><Wednesday/></DaysOfWeek></RegularDayType></OperatingProfile>"


def profile(days="", on="", off=""):
    def tags(names):
        return "".join(f"<{n}/>" for n in names.split())

    return (
        f"<OperatingProfile><RegularDayType><DaysOfWeek>{tags(days)}</DaysOfWeek></RegularDayType><BankHolidayOperation>"
        f"<DaysOfOperation>{tags(on)}</DaysOfOperation><DaysOfNonOperation>{tags(off)}</DaysOfNonOperation></BankHolidayOperation></OperatingProfile>"
    )


def walk(first, last, weekdays, on=(), off=()):
    """Every date from ``first`` to ``last`` on which a journey with these days runs."""
    fixed = {name: {d for n, d in HOLIDAYS if n == name} for name, _ in HOLIDAYS}
    out, day = [], first
    while day <= last:
        runs = WEEKDAYS[day.weekday()] in weekdays or any(day in fixed[n] for n in on)
        if runs and not any(day in fixed[n] for n in off):
            out.append(day)
        day += timedelta(1)
    return out


def calendar(spark, document, horizon="2024-12-31"):
    holidays = spark.createDataFrame(HOLIDAYS, "holiday string, holiday_date date")
    found = {}
    for row in journey_days(make_corpus(spark, (1, document)).resolved, holidays, horizon).collect():
        found.setdefault(row["journey_pos"], []).append((row["operating_date"], row["departure_date"]))
    return {k: sorted(v) for k, v in found.items()}


@pytest.mark.parametrize(
    ("tags", "weekdays"),
    [
        ("MondayToFriday", WEEKDAYS[:5]),
        ("TuesdayToThursday Sunday", [*WEEKDAYS[1:4], "Sunday"]),
        ("Weekend", WEEKDAYS[5:]),
        ("NotMonday", WEEKDAYS[1:]),
        ("Monday Someday", ["Monday"]),
        ("", []),
    ],
)
def test_weekday_tags_with_holidays(spark, tags, weekdays):
    document = variant((OWN_PROFILE, profile(tags, on="BoxingDay GoodFriday Unheard", off="MayDay")))
    days = [d for d, _ in calendar(spark, document)[1]]
    assert days == walk(date(2024, 1, 1), date(2024, 6, 30), weekdays, on=("GoodFriday", "BoxingDay"), off=("MayDay",))


def test_service_profile_open_end_and_day_shift(spark):
    document = variant(
        ("<EndDate>2024-06-30</EndDate>", "<EndDate></EndDate>"),
        ("<DepartureTime>08:00:00</DepartureTime>", "<DepartureTime>08:00:00</DepartureTime><DepartureDayShift>1</DepartureDayShift>"),
    )
    found = calendar(spark, document, "2024-12-31")
    every = walk(date(2024, 1, 1), date(2024, 12, 31), WEEKDAYS[:5])
    assert found[0] == [(d, d + timedelta(1)) for d in every]
    # The holidays-only journey.
    assert found[2] == [(date(2024, 3, 29),) * 2, (date(2024, 12, 26),) * 2]


def test_no_rows_without_start_or_profile(spark):
    assert calendar(spark, variant(("<StartDate>2024-01-01</StartDate>", ""))) == {}
    assert set(calendar(spark, variant((SERVICE_PROFILE, "")))) == {1, 2}
