"""The service register, the authority-to-area lookup and the stop gazetteer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busgrid.schemas import AREA_LOOKUP, REGISTER_COLUMNS


def _snake(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def read_register_csvs(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read regional register CSV files, binding columns by header name.

    Each file is read on its own and the results are unioned by name, so files
    whose headers come in different orders never swap values. Headers are
    lower-cased with spaces turned into '_'. Every value stays the string it is, with
    white space and line breaks; an empty field is null, a quoted empty one an empty text.
    Without files the register is empty.
    """
    options = {"header": True, "inferSchema": False, "multiLine": True, "escape": '"', "nullValue": "\0", "emptyValue": ""}
    frames = [spark.createDataFrame([], ", ".join(f"{c} string" for c in REGISTER_COLUMNS))] if not paths else []
    for path in paths:
        df = spark.read.options(**options).csv(path)
        frames.append(df.toDF(*[_snake(c) for c in df.columns]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def ingest_register(rows: DataFrame) -> DataFrame:
    """One distinct register with a service code comparable to published codes.

    The region a row came from is dropped, then rows equal in every other column
    collapse (nulls equal), so a registration listed in two regions appears
    once. ``service_code`` is ``reg_no`` with every '/' replaced by ':'.
    """
    kept = [c for c in rows.columns if c != "region"]
    distinct = rows.select(*kept).distinct()
    ordered = ["service_code"] + [c for c in REGISTER_COLUMNS if c in kept] + [c for c in kept if c not in REGISTER_COLUMNS]
    return distinct.withColumn("service_code", F.translate("reg_no", "/", ":")).select(*ordered)


def read_area_lookup(rows: DataFrame) -> DataFrame:
    """The authority-to-area lookup, exactly as supplied, every value a string."""
    return rows.select(*[F.col(f.name).cast("string").alias(f.name) for f in AREA_LOOKUP.fields])


def read_area_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The lookup from its CSV form (byte-order mark and CRLF tolerated)."""
    raw = spark.read.option("header", True).option("inferSchema", False).option("encoding", "UTF-8").csv(path)
    names = [c.lstrip("﻿").strip() for c in raw.columns]
    raw = raw.toDF(*names)
    return raw.select(
        F.col(names[0]).alias("auth_description"),
        F.col(names[1]).alias("area_name"),
        F.col(names[2]).alias("atco_area_code"),
    )


def read_stop_gazetteer(stops: DataFrame) -> DataFrame:
    """National stops cut to id, name and coordinates; every status is kept."""
    return stops.select("atco_code", "common_name", "longitude", "latitude")


def variation_history(snapshots: DataFrame) -> DataFrame:
    """How each registration's variation, status and effective date change between snapshots.

    One row per registration and longest unbroken run of snapshots that hold it in
    the same state. ``valid_to`` is the first snapshot after the run; ``outcome`` says
    whether that one holds the registration in another state ('changed'), no longer
    lists it ('dropped') or does not exist yet ('current'). When a snapshot has
    several lines of a registration, the highest variation counts. Lines collapse
    to one state per snapshot before the window, which then holds at most one row
    per snapshot.
    """
    day, month, year = (F.split_part("effective_date", F.lit("/"), F.lit(i)) for i in (1, 2, 3))
    written = F.col("effective_date").rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
    line = F.struct(
        F.when(F.col("variation_number").rlike(r"\A[0-9]+\z"), F.col("variation_number").try_cast("int")).alias("variation_number"),
        F.when(written, F.concat_ws("-", year, month, day).try_cast("date")).alias("effective_date"),
        F.col("registration_status"),
    )
    dates = snapshots.agg(F.array_sort(F.collect_set("snapshot_date")).alias("dates"))
    states = snapshots.groupBy("reg_no", "snapshot_date").agg(F.max(line).alias("state"))
    states = states.withColumn("dates", dates.scalar()).select(
        "reg_no",
        "snapshot_date",
        "state",
        F.array_position("dates", F.col("snapshot_date")).alias("position"),
        F.try_element_at("dates", (F.array_position("dates", F.col("snapshot_date")) + 1).cast("int")).alias("following"),
    )
    in_order = Window.partitionBy("reg_no").orderBy("position")
    continues = (F.lag("position").over(in_order) == F.col("position") - 1) & F.lag("state").over(in_order).eqNullSafe(F.col("state"))
    runs = states.select(
        "*",
        F.when(continues, 0).otherwise(1).alias("starts"),
        F.coalesce(F.lead("position").over(in_order) == F.col("position") + 1, F.lit(False)).alias("stays"),
    ).withColumn("run", F.sum("starts").over(in_order))
    last = F.max(F.struct("position", "following", "stays"))
    return (
        runs.groupBy("reg_no", "run")
        .agg(F.min("snapshot_date").alias("valid_from"), last.alias("last"), F.first("state").alias("state"))
        .select(
            "reg_no",
            "valid_from",
            F.col("last.following").alias("valid_to"),
            "state.variation_number",
            "state.registration_status",
            "state.effective_date",
            F.when(F.col("last.following").isNull(), "current").when(F.col("last.stays"), "changed").otherwise("dropped").alias("outcome"),
        )
    )


# --- reference SQL ------------------------------------------------------------------
# DuckDB statements of what the register and lookup jobs return.

REGISTER_SQL = """
SELECT DISTINCT replace(reg_no, '/', ':') AS service_code, reg_no, service_number, op_name, lic_no,
       auth_description, variation_number, registration_status, service_type_description, start_point,
       finish_point, via, effective_date, received_date
FROM service_register
"""

REGISTER_LICENCES_SQL = f"""
SELECT service_code, split_part(service_code, ':', 1) AS licence FROM ({REGISTER_SQL})
"""

AREA_LOOKUP_SQL = "SELECT auth_description, area_name, atco_area_code FROM authority_areas"

STOP_GAZETTEER_SQL = "SELECT atco_code, common_name, longitude, latitude FROM stop_points"

VARIATION_HISTORY_SQL = r"""
WITH dates AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS following
    FROM (SELECT DISTINCT snapshot_date FROM register_snapshots)
), lines AS (
    SELECT reg_no, snapshot_date, registration_status,
           CASE WHEN regexp_full_match(variation_number, '[0-9]+') THEN try_cast(variation_number AS INTEGER) END AS variation_number,
           CASE WHEN regexp_full_match(effective_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(effective_date, '%d/%m/%Y') AS DATE) END AS effective_date
    FROM register_snapshots
), states AS (
    SELECT * FROM lines JOIN dates USING (snapshot_date)
    QUALIFY row_number() OVER (PARTITION BY reg_no, snapshot_date ORDER BY variation_number DESC NULLS LAST,
                               effective_date DESC NULLS LAST, registration_status DESC NULLS LAST) = 1
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY reg_no, variation_number, registration_status, effective_date ORDER BY n) AS island
    FROM states
), runs AS (
    SELECT reg_no, min(snapshot_date) AS valid_from, arg_max(struct_pack(d := following), n).d AS valid_to,
           variation_number, registration_status, effective_date
    FROM islands GROUP BY reg_no, variation_number, registration_status, effective_date, island
)
SELECT reg_no, valid_from, valid_to, variation_number, registration_status, effective_date,
       CASE WHEN valid_to IS NULL THEN 'current'
            WHEN (reg_no, valid_to) IN (SELECT (reg_no, snapshot_date) FROM states) THEN 'changed' ELSE 'dropped' END AS outcome
FROM runs
"""
