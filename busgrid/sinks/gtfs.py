"""The published timetables as one feed in the GTFS format, for journey planners.

Every file of the feed is written as a folder of CSV parts with a header each,
by many tasks: stop times of a country do not pass through one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busgrid.operators.calendar import with_departure_dates
from busgrid.operators.stop_level import computed_once, timed_journeys, visit_waits
from busgrid.plans.joins import join_small
from busgrid.sinks.csv import read_csv, write_csv

#: Which column of a file names rows of which other file by which column.
REFERENCES = [
    ("routes", "agency_id", "agency"),
    ("trips", "route_id", "routes"),
    ("trips", "service_id", "calendar_dates"),
    ("stop_times", "trip_id", "trips"),
    ("stop_times", "stop_id", "stops"),
]
BUS = 3


def feed_time(seconds: Column) -> Column:
    """HH:MM:SS since the start of the service day, going on past 24 hours."""
    return F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)


def feed_journeys(resolved: DataFrame, holidays: DataFrame, horizon: str) -> DataFrame:
    """One row per journey that runs on some date, with its departure dates and its visits in order.

    A visit arrives a link's run time after the stop before it was left, and
    leaves after its wait. Dates move with the journey's day shift, times do not.
    """
    rows = with_departure_dates(timed_journeys(resolved), holidays, horizon)
    j, p = F.col("j"), F.col("p")
    waited = F.aggregate("waits", F.array(F.lit(0).cast("bigint")), lambda total, w: F.concat(total, F.array(F.element_at(total, -1) + w)))
    rows = computed_once(rows.withColumn("waits", visit_waits(j, p)))
    rows = computed_once(rows.withColumn("waited", waited))

    def visit(v: Column, k: Column) -> Column:
        arrival = F.get("offsets", k) + F.get("waited", k)
        return F.struct(
            k.cast("int").alias("stop_sequence"),
            v["stop_ref"].alias("stop_id"),
            v["common_name"].alias("stop_name"),
            v["latitude"].alias("latitude"),
            v["longitude"].alias("longitude"),
            arrival.alias("arrival"),
            (arrival + F.get("waits", k)).alias("departure"),
        )

    parts = [F.col("dataset_id").cast("string"), *[F.coalesce(c, F.lit("")) for c in (p["service_code"], j["line"])]]
    dates = F.transform("operating_dates", lambda d: F.date_add(d, F.col("day_shift")))
    return rows.select(
        F.concat_ws("#", "doc_id", j["journey_pos"].cast("string")).alias("trip_id"),
        F.concat_ws("#", *parts).alias("route_id"),
        F.col("dataset_id").alias("agency_id"),
        j["line"].alias("line"),
        F.when(p["direction"] == "inbound", 1).otherwise(0).alias("direction_id"),
        dates.alias("dates"),
        F.hex(F.xxhash64(dates)).alias("service_id"),
        F.transform(p["visits"], visit).alias("visits"),
    )


def feed_tables(journeys: DataFrame, catalogue: DataFrame, gazetteer: DataFrame, timezone: str) -> dict[str, DataFrame]:
    """The files of the feed by name, from ``feed_journeys``, the dataset catalogue and the national stops.

    A stop is placed by its document, else by the gazetteer. Visits at stops that
    neither places are left out; the journey still takes their time.
    """
    visits = journeys.select("trip_id", F.inline("visits")).where("stop_id is not null")
    known = gazetteer.where("latitude is not null and longitude is not null").select(
        F.col("atco_code").alias("stop_id"), F.col("common_name").alias("known_name"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    own = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    placed = join_small(visits, known, "stop_id", "left").select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        "arrival",
        "departure",
        F.coalesce("stop_name", "known_name", "stop_id").alias("stop_name"),
        F.when(own, F.col("latitude")).otherwise(F.col("lat")).alias("stop_lat"),
        F.when(own, F.col("longitude")).otherwise(F.col("lon")).alias("stop_lon"),
    )
    placed = placed.where("stop_lat is not null")
    stop = F.min(F.struct("stop_name", "stop_lat", "stop_lon")).alias("s")
    publishers = catalogue.select(F.col("id").alias("agency_id"), F.coalesce("operator_name", "name", F.lit("unknown")).alias("agency_name"), F.col("url").alias("agency_url"))
    return {
        "agency": journeys.select("agency_id").distinct().join(publishers, "agency_id").withColumn("agency_timezone", F.lit(timezone)),
        "stops": placed.groupBy("stop_id").agg(stop).select("stop_id", "s.*"),
        "routes": journeys.groupBy("route_id", "agency_id").agg(F.first("line").alias("route_short_name")).withColumn("route_type", F.lit(BUS)),
        "trips": journeys.select("route_id", "service_id", "trip_id", "direction_id"),
        "calendar_dates": journeys.groupBy("service_id").agg(F.first("dates").alias("dates")).select(
            "service_id", F.explode("dates").alias("day")
        ).select("service_id", F.date_format("day", "yyyyMMdd").alias("date"), F.lit(1).alias("exception_type")),
        "stop_times": placed.select(
            "trip_id", feed_time(F.col("arrival")).alias("arrival_time"), feed_time(F.col("departure")).alias("departure_time"), "stop_id", "stop_sequence"
        ),
    }


def broken_references(feed: dict[str, DataFrame]) -> DataFrame:
    """Values that name no row of the file they refer to: ``file``, ``column``, ``value``."""
    broken = []
    for file, column, target in REFERENCES:
        used = feed[file].select(F.col(column).cast("string").alias("value")).distinct()
        there = feed[target].select(F.col(column).cast("string").alias("value")).distinct()
        broken.append(used.join(there, "value", "left_anti").select(F.lit(file).alias("file"), F.lit(column).alias("column"), "value"))
    out = broken[0]
    for part in broken[1:]:
        out = out.unionByName(part)
    return out


def write_feed(spark: SparkSession, feed: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each file as ``<folder>/<name>.txt``, read the feed back and check it.

    Raises ``ValueError`` when a reference between the written files does not resolve.
    """
    for name, table in feed.items():
        write_csv(table, f"{folder}/{name}.txt")
    written = {name: read_csv(spark, f"{folder}/{name}.txt", table.schema) for name, table in feed.items()}
    if wrong := broken_references(written).limit(5).collect():
        raise ValueError(f"references that do not resolve, such as {[tuple(row) for row in wrong]}")
    return written
