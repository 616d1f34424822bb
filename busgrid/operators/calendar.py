"""The dates on which journeys run, from weekday tags, bank holidays and operating periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busgrid.functions.days import child_tags, weekday_mask
from busgrid.operators.stop_level import computed_once, resolvable_journeys, timed_journeys


def holiday_dates(holidays: DataFrame) -> Column:
    """A map from each holiday's name to its dates, as one value.

    ``holidays`` (``holiday``, ``holiday_date``) has a few dozen rows a decade, so the map fits any plan.
    """
    dates = holidays.where("holiday is not null").groupBy("holiday").agg(F.collect_set("holiday_date").alias("dates"))
    return dates.agg(F.map_from_entries(F.collect_list(F.struct("holiday", "dates")))).scalar()


def with_departure_dates(journeys: DataFrame, holidays: DataFrame, horizon: str) -> DataFrame:
    """Add ``operating_dates`` (an array in order) and ``day_shift`` to rows of a journey ``j`` and its pattern ``p``.

    A journey follows its own operating profile, else its service's. Within the
    service's operating period it runs on the profile's weekdays and on the bank
    holidays it names, but never on those it excludes. A period without a readable end
    lasts until ``horizon``. Journeys without a profile, a start date or any date are left out.

    Weekdays are a bit mask and holidays short lists of dates, so each date is
    decided inside its journey's row, without a join or a shuffle.
    """
    j, p = F.col("j"), F.col("p")
    profile = F.coalesce(j["profile"], p["service_profile"])
    by_name = F.coalesce(holiday_dates(holidays), F.create_map().cast("map<string,array<date>>"))

    def dates(part: str) -> Column:
        named = F.transform(child_tags(profile["BankHolidayOperation"][part]), lambda tag: F.try_element_at(F.col("holidays"), tag))
        return F.flatten(F.filter(named, lambda found: found.isNotNull()))

    rows = journeys.withColumn("holidays", by_name).select(
        *journeys.columns,
        p["service_start"].alias("first"),
        F.coalesce(p["service_end"], F.lit(horizon).cast("date")).alias("last"),
        weekday_mask(child_tags(profile["RegularDayType"]["DaysOfWeek"])).alias("weekdays"),
        dates("DaysOfOperation").alias("on"),
        dates("DaysOfNonOperation").alias("off"),
    )
    rows = computed_once(rows.where("first <= last"))

    def runs(day: Column) -> Column:
        regular = F.get(F.array(*[F.col("weekdays").bitwiseAND(1 << i) != 0 for i in range(7)]), F.weekday(day))
        return (regular | F.array_contains("on", day)) & ~F.array_contains("off", day)

    days = F.filter(F.sequence("first", "last"), runs)
    rows = computed_once(rows.select(*journeys.columns, days.alias("operating_dates"), j["day_shift"].alias("day_shift")))
    return rows.where(F.size("operating_dates") > 0)


def journey_days(resolved: DataFrame, holidays: DataFrame, horizon: str) -> DataFrame:
    """One row per resolvable journey and date on which it runs.

    Returns ``doc_id``, ``journey_pos``, ``operating_date`` and ``departure_date``, which is
    later for journeys that leave after midnight but belong to the day before.
    """
    rows = with_departure_dates(resolvable_journeys(resolved), holidays, horizon)
    rows = rows.select(
        "doc_id", F.col("j.journey_pos").cast("int").alias("journey_pos"), "day_shift", F.explode("operating_dates").alias("operating_date")
    )
    return rows.select("doc_id", "journey_pos", "operating_date", F.date_add("operating_date", F.col("day_shift")).alias("departure_date"))


def scheduled_runs(resolved: DataFrame, holidays: DataFrame, horizon: str) -> DataFrame:
    """Journeys with visits and dates: ``doc_id``, ``dataset_id``, ``journey_pos``, ``refs``, ``offsets`` and ``dates`` of departure.

    One row stands for a run on each of its dates.
    """
    rows = with_departure_dates(timed_journeys(resolved), holidays, horizon)
    return rows.select(
        "doc_id",
        "dataset_id",
        F.col("j.journey_pos").cast("int").alias("journey_pos"),
        F.transform(F.col("p.visits"), lambda v: v["stop_ref"]).alias("refs"),
        "offsets",
        F.transform("operating_dates", lambda d: F.date_add(d, F.col("day_shift"))).alias("dates"),
    )


def daily_levels(runs: DataFrame) -> DataFrame:
    """Runs, visits and visited stops of every admin area on every date from the first to the last of all runs.

    Takes ``scheduled_runs``. Journeys share few different sets of dates, so visits
    are counted by area and set, and only these counts are spread over the dates. Stops
    are counted the same way, by the dates on which anything calls there.
    """
    days = F.xxhash64("dates", F.lit("dates"))
    runs = computed_once(runs.select(days.alias("days"), "dates", F.filter("refs", lambda r: r.isNotNull()).alias("refs")))
    sets = runs.groupBy("days").agg(F.first("dates").alias("dates"))
    span = sets.agg(F.min(F.array_min("dates")).alias("first"), F.max(F.array_max("dates")).alias("last"))

    calls = runs.select("days", F.explode("refs").alias("stop_ref")).withColumn("area_code", F.substring("stop_ref", 1, 3))
    by_stop = calls.groupBy("days", "area_code", "stop_ref").agg(F.count(F.lit(1)).alias("visits"))
    areas = F.array_distinct(F.transform("refs", lambda r: F.substring(r, 1, 3)))
    by_area = runs.select("days", F.explode(areas).alias("area_code")).groupBy("days", "area_code").agg(F.count(F.lit(1)).alias("runs"))
    counts = by_stop.groupBy("days", "area_code").agg(F.sum("visits").alias("visits")).join(by_area, ["days", "area_code"])
    spread = counts.join(sets, "days").select("area_code", F.explode("dates").alias("service_date"), "runs", "visits", F.lit(0).alias("stops"))

    served = by_stop.join(sets, "days").groupBy("area_code", "stop_ref").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("dates")))).alias("dates")
    )
    alike = served.groupBy("area_code", "dates").agg(F.count(F.lit(1)).alias("stops"))
    stops = alike.select("area_code", F.explode("dates").alias("service_date"), F.lit(0).alias("runs"), F.lit(0).alias("visits"), "stops")

    first, last = span.select("first").scalar(), span.select("last").scalar()
    every = by_area.select("area_code").distinct().select("area_code", first.alias("first"), last.alias("last"))
    every = every.select("area_code", F.explode(F.sequence("first", "last")).alias("service_date"), *[F.lit(0).alias(c) for c in ("runs", "visits", "stops")])
    return every.unionByName(spread).unionByName(stops).groupBy("area_code", "service_date").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("runs", "visits", "stops")]
    )


def double_published(runs: DataFrame) -> DataFrame:
    """Pairs of datasets that publish the same runs: equal stops at equal times on the same date.

    Takes ``scheduled_runs``. Returns ``dataset_a`` below ``dataset_b``, ``shared_runs``,
    ``first_date`` and ``last_date``. Only journeys that several datasets hold are spread
    over their dates. Runs held by the same set of datasets are counted before the
    set is split into pairs, so pairs grow with the different sets and not with the runs.
    """
    journey = F.sha2(F.to_json(F.struct("refs", "offsets"), {"ignoreNullFields": "false"}), 256)
    held = runs.select(journey.alias("journey"), "dataset_id", "dates")
    several = held.groupBy("journey").agg(F.min("dataset_id").alias("low"), F.max("dataset_id").alias("high")).where("low < high")
    dated = held.join(several.select("journey"), "journey", "left_semi").select("journey", "dataset_id", F.explode("dates").alias("day"))
    holders = dated.groupBy("journey", "day").agg(F.array_sort(F.collect_set("dataset_id")).alias("holders")).where(F.size("holders") > 1)
    sets = holders.groupBy("holders").agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("first_date"), F.max("day").alias("last_date"))
    first = sets.select("*", F.posexplode("holders").alias("at", "dataset_a"))
    rest = F.slice("holders", F.col("at") + 2, F.size("holders"))
    pairs = first.select("dataset_a", F.explode(rest).alias("dataset_b"), "n", "first_date", "last_date")
    return pairs.groupBy("dataset_a", "dataset_b").agg(
        F.sum("n").alias("shared_runs"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    )
