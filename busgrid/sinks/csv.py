"""CSV sinks: dated snapshots and per-timetable files.

Every sink takes an explicit output folder. Snapshots are written with Spark's CSV
writer, timetables under names of their own; each executor writes its own files and
nothing is gathered on the driver. Text is written without trimming, and nested values as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busgrid.sinks.named_files import write_named_files

# Options that keep leading/trailing spaces and tell empty strings from nulls:
# a null is written as \N and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "escape": '"',
    "multiLine": "true",
}

# Locality lists longer than this are cut in the saved catalogue.
MAX_LOCALITIES = 400


def dated_name(stem: str, as_of) -> str:
    return f"{stem}_{as_of}.csv"


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def write_catalogue(catalogue: DataFrame, folder: str, as_of) -> str:
    """Save the catalogue with nested values as JSON and localities cut to 400."""
    out = catalogue.select(
        *[
            F.to_json(F.col(c)).alias(c) if isinstance(catalogue.schema[c].dataType, (T.ArrayType, T.StructType)) else F.col(c)
            for c in catalogue.columns
            if c != "localities"
        ],
        F.to_json(F.slice(F.col("localities"), 1, MAX_LOCALITIES)).alias("localities"),
    )
    path = f"{folder.rstrip('/')}/{dated_name('catalogue', as_of)}"
    write_csv(out, path)
    return path


def expiry_label(expired):
    return F.when(expired.isNull(), F.lit("No End Date")).when(expired, F.lit("True")).otherwise(F.lit("False"))


def write_service_lines(service_lines: DataFrame, folder: str, as_of) -> str:
    out = service_lines.withColumn("expired", expiry_label(F.col("expired")))
    path = f"{folder.rstrip('/')}/{dated_name('service_lines', as_of)}"
    write_csv(out, path)
    return path


def write_register(register: DataFrame, folder: str, as_of) -> str:
    path = f"{folder.rstrip('/')}/{dated_name('register', as_of)}"
    write_csv(register, path)
    return path


def save_extract(extract: DataFrame, path: str) -> None:
    """Save an extract as Parquet, which keeps its schema, types and nulls."""
    extract.write.mode("overwrite").parquet(path)


def reload_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


# --- timetable files --------------------------------------------------------------


def _csv_cell(c):
    """Quote a value for CSV when it holds a separator, quote or line break."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    needs = s.rlike('[",\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(s, '"', '""'), F.lit('"'))).otherwise(s)


def timetable_file_name(code, line, days, revision, file_name):
    """'{code}-{line}_{days}_RN-{revision}-{file}' with ':' as ';' in code and file."""
    f = F.regexp_replace(F.substring_index(F.coalesce(file_name, F.lit("None")), "\\", -1), r"\.xml$", "")
    f = F.translate(f, ":", ";")
    f = F.when(F.length(f) > 80, F.substring(f, 1, 77)).otherwise(f)
    def part(x):
        return F.coalesce(x.cast("string"), F.lit("None"))
    return F.concat(
        F.translate(part(code), ":", ";"),
        F.lit("-"),
        part(line),
        F.lit("_"),
        part(days),
        F.lit("_RN-"),
        part(revision),
        F.lit("-"),
        f,
    )


STOP_KEY_HEADERS = ["Sequence Number", "Stop Point Ref", "Latitude", "Longitude", "Common Name"]


def timetable_files(grid: DataFrame, service_lines: DataFrame, journeys: DataFrame) -> DataFrame:
    """One row per CSV line of every timetable file, ready to be written.

    ``grid`` is the long-form timetable table; ``service_lines`` the distinct
    (doc_id, service_code, line_name, operating_days, revision_number,
    file_name); ``journeys`` gives each journey's code for the column header.
    A document's grid is written once per service line of the document; equal
    names within one direction and service give one file.
    """
    named = service_lines.select(
        "doc_id",
        "service_code",
        timetable_file_name(
            F.col("service_code"), F.col("line_name"), F.col("operating_days"), F.col("revision_number"), F.col("file_name")
        ).alias("csv_name"),
    )
    grids = grid.select("doc_id", "direction").distinct()
    files = (
        named.join(grids, "doc_id")
        .groupBy("direction", "service_code", "csv_name")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    head = F.col("row_order") <= 5
    key_cells = [
        F.col("row_label"),
        F.when(head, F.lit("->")).otherwise(F.coalesce(F.col("stop_ref"), F.lit("-"))),
        F.when(head, F.lit("->")).otherwise(F.coalesce(F.col("latitude").cast("string"), F.lit("-"))),
        F.when(head, F.lit("->")).otherwise(F.coalesce(F.col("longitude").cast("string"), F.lit("-"))),
        F.when(head, F.lit("->")).otherwise(F.coalesce(F.col("common_name"), F.lit("-"))),
    ]
    rows = grid.groupBy("doc_id", "direction", "row_order").agg(
        F.first(F.struct(*[c.alias(f"k{i}") for i, c in enumerate(key_cells)])).alias("keys"),
        F.array_sort(F.collect_list(F.struct("journey_pos", "cell"))).alias("cells"),
        F.count(F.lit(1)).alias("n_journeys"),
    )
    body = rows.select(
        "doc_id",
        "direction",
        "row_order",
        F.concat_ws(
            ",",
            *[_csv_cell(F.col("keys")[f"k{i}"]) for i in range(len(key_cells))],
            F.array_join(F.transform("cells", lambda c: _csv_cell(c["cell"])), ","),
        ).alias("value"),
        "n_journeys",
    )
    cols = grid.select("doc_id", "direction", "journey_pos").distinct().join(
        journeys.select("doc_id", "journey_pos", "vehicle_journey_code"), ["doc_id", "journey_pos"], "left"
    )
    w = Window.partitionBy("doc_id", "direction", "vehicle_journey_code").orderBy("journey_pos")
    cols = cols.withColumn("nth", F.row_number().over(w)).withColumn(
        "label",
        F.when(F.col("nth") == 1, F.coalesce("vehicle_journey_code", F.lit("journey"))).otherwise(
            F.concat(F.coalesce("vehicle_journey_code", F.lit("journey")), F.lit("."), (F.col("nth") - 1).cast("string"))
        ),
    )
    header = cols.groupBy("doc_id", "direction").agg(
        F.array_sort(F.collect_list(F.struct("journey_pos", "label"))).alias("labels"),
        F.count(F.lit(1)).alias("n_journeys"),
    ).select(
        "doc_id",
        "direction",
        F.lit(0).alias("row_order"),
        F.concat_ws(
            ",",
            *[F.lit(h) for h in STOP_KEY_HEADERS],
            F.array_join(F.transform("labels", lambda c: _csv_cell(c["label"])), ","),
        ).alias("value"),
        "n_journeys",
    )
    lines = header.unionByName(body)
    return files.join(lines, ["doc_id", "direction"]).select(
        "doc_id",
        "direction",
        F.translate(F.coalesce("service_code", F.lit("None")), ":", ";").alias("service"),
        "service_code",
        "csv_name",
        "row_order",
        "value",
        "n_journeys",
    )


def write_timetables(lines: DataFrame, folder: str) -> DataFrame:
    """Write each timetable as ``<folder>/<direction>/<service>/<csv_name>.csv``; the folder must be new.

    Each file's lines meet in one task and are numbered there, so its header comes
    first. They are of one document, so lines that lie by document stay in place. A '/' inside a name is written as '%2F'. All files
    appear together when the last one is complete. Returns one row per file.
    """
    parts = [F.replace(part, F.lit("/"), F.lit("%2F")) for part in ("direction", "service", "csv_name")]
    path = F.concat(F.concat_ws("/", *parts), F.lit(".csv"))
    rows = lines.select("doc_id", path.alias("path"), "row_order", F.concat("value", F.lit("\n")).alias("content"))
    # Unlike a repartition, the numbering moves lines only if they do not lie by document yet.
    line = F.row_number().over(Window.partitionBy("doc_id", "path").orderBy("row_order"))
    rows = rows.withColumn("line", line).where("line > 0").sortWithinPartitions("doc_id", "path", "row_order")
    write_named_files(rows, folder)
    return lines.groupBy("direction", "service_code", "csv_name").agg(
        (F.count(F.lit(1)) - 1).cast("int").alias("grid_rows"),
        F.max("n_journeys").cast("int").alias("journey_columns"),
    )
