"""Timetable layout: header cells, grids, labels and route traces.

Grids are kept in long form (one row per grid row and journey). Pivoting the
whole corpus by journey would give data-dependent columns and exceed Spark's
pivot limit; :func:`wide_grid` pivots a single timetable, whose journey list is
known and small, for printing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = ["outbound", "inbound"]

# Header rows of a printed timetable, in order. The last two labels end in a
# space, as in the published timetable files.
HEADERS = [
    (1, "Line", "line"),
    (2, "RouteID", "route_ref"),
    (3, "Journey Code", "journey_code"),
    (4, "Journey Pattern ", "pattern_id"),
    (5, "Operating Days ", "operating_days"),
]

DASH = "-"


def timetable_headers(journeys: DataFrame) -> DataFrame:
    """Five header cells per outbound or inbound journey (null cells shown as '-')."""
    j = journeys.where(F.col("direction").isin(DIRECTIONS))
    cells = F.array(
        *[
            F.struct(F.lit(order).alias("row_order"), F.lit(label).alias("header"), F.coalesce(F.col(src), F.lit(DASH)).alias("cell"))
            for order, label, src in HEADERS
        ]
    )
    return j.select("doc_id", "direction", "journey_pos", F.inline(cells)).select(
        "doc_id", "direction", "journey_pos", F.col("row_order").cast("int"), "header", "cell"
    )


def build_timetables(stop_times: DataFrame, headers: DataFrame, declared: DataFrame) -> DataFrame:
    """Long-form grids: one row per (document, direction, grid row, journey).

    Stop rows are the distinct (sequence number, stop) pairs of the direction's
    stop times, numbered from 6 after the five header rows; a journey's cell is
    its clock time at the lowest matching visit, or '-'. The stop×journey cross
    product is formed per (document, direction) only, from the grid's own
    rows and columns. Stop fields are attached to the distinct stop rows
    before the cross product, so the grid itself is shuffled once, to meet
    its cells.
    """
    st = stop_times.where(F.col("direction").isin(DIRECTIONS))
    keys = ["doc_id", "direction"]
    stop_rows = st.select(*keys, "sequence_number", "stop_ref").distinct()
    w = Window.partitionBy(*keys).orderBy(F.col("sequence_number").asc_nulls_last(), F.col("stop_ref").asc_nulls_last())
    stop_rows = stop_rows.withColumn("row_order", (F.row_number().over(w) + 5).cast("int")).join(
        declared.select("doc_id", "stop_ref", "latitude", "longitude", "common_name"), ["doc_id", "stop_ref"], "left"
    )
    journeys = st.select(*keys, "journey_pos").distinct()
    cells = st.groupBy(*keys, "sequence_number", "stop_ref", "journey_pos").agg(
        F.min_by("clock_time", "stop_pos").alias("cell")
    )
    # A visit without a stop ref has its own grid row, so nulls match each other here.
    seen = cells.toDF("c_doc", "c_direction", "c_number", "c_ref", "c_journey", "cell")
    same = (
        (F.col("doc_id") == F.col("c_doc"))
        & (F.col("direction") == F.col("c_direction"))
        & (F.col("journey_pos") == F.col("c_journey"))
        & F.col("sequence_number").eqNullSafe(F.col("c_number"))
        & F.col("stop_ref").eqNullSafe(F.col("c_ref"))
    )
    grid = (
        stop_rows.join(journeys, keys)
        .join(seen, same, "left")
        .select(
            *keys,
            "row_order",
            F.col("sequence_number").cast("string").alias("row_label"),
            "stop_ref",
            "latitude",
            "longitude",
            "common_name",
            "journey_pos",
            F.coalesce("cell", F.lit(DASH)).alias("cell"),
        )
    )
    head = headers.join(journeys, [*keys, "journey_pos"], "left_semi").select(
        *keys,
        "row_order",
        F.col("header").alias("row_label"),
        F.lit(None).cast("string").alias("stop_ref"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        F.lit(None).cast("string").alias("common_name"),
        "journey_pos",
        "cell",
    )
    return head.unionByName(grid)


def timetable_labels(extract: DataFrame) -> DataFrame:
    """Distinct service lines with their 'dataset_service_line_revision' label."""
    rows = extract.select("dataset_id", "doc_id", "service_code", "line_name", "revision_number").distinct()
    label = F.concat_ws("_", F.col("dataset_id").cast("string"), "service_code", "line_name", "revision_number")
    return rows.withColumn("label", label)


def filter_timetables(extract: DataFrame, text: str) -> DataFrame:
    return timetable_labels(extract).where(F.col("label").contains(F.lit(text)))


def route_traces(stop_times: DataFrame) -> DataFrame:
    """Each journey's ordered stops with coordinates and clock times."""
    visit = F.struct(
        F.col("stop_pos"),
        F.col("stop_ref"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("clock_time"),
    )
    return (
        stop_times.groupBy("doc_id", "journey_pos")
        .agg(
            F.first("line").alias("line"),
            F.first("direction").alias("direction"),
            F.array_sort(F.collect_list(visit)).alias("stops"),
        )
        .select("doc_id", "journey_pos", "line", "direction", "stops")
    )


def wide_grid(grid: DataFrame, doc_id: str, direction: str) -> DataFrame:
    """One timetable as printed: stop rows by one column per journey.

    The journey columns are read from the timetable itself (one document and
    direction), so the pivot's value list is small and known before pivoting.
    """
    one = grid.where((F.col("doc_id") == doc_id) & (F.col("direction") == direction))
    positions = sorted(r["journey_pos"] for r in one.select("journey_pos").distinct().collect())
    head = F.col("row_order") <= 5
    keys = [
        F.col("row_order"),
        F.col("row_label").alias("sequence_number"),
        F.when(head, F.lit("->")).otherwise(F.col("stop_ref")).alias("stop_point_ref"),
        F.when(head, F.lit("->")).otherwise(F.coalesce(F.col("latitude").cast("string"), F.lit(DASH))).alias("latitude"),
        F.when(head, F.lit("->")).otherwise(F.coalesce(F.col("longitude").cast("string"), F.lit(DASH))).alias("longitude"),
        F.when(head, F.lit("->")).otherwise(F.coalesce(F.col("common_name"), F.lit(DASH))).alias("common_name"),
    ]
    wide = (
        one.groupBy(*keys)
        .pivot("journey_pos", positions)
        .agg(F.first("cell"))
        .orderBy("row_order")
    )
    renamed = [F.col(str(p)).alias(f"journey_{p}") for p in positions]
    return wide.select("row_order", "sequence_number", "stop_point_ref", "latitude", "longitude", "common_name", *renamed)
