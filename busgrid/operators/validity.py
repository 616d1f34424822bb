"""When services run by their documents, and which document governs a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busgrid.functions.text import iso_date, nullif_blank
from busgrid.sources.documents import revision_number


def service_periods(documents: DataFrame) -> DataFrame:
    """Each service of each parsed document that has a code and a readable start date.

    ``end_date`` is null where the document gives no readable one. Only these fields are read.
    """
    services = "txc.Services.Service"
    fields = F.arrays_zip(f"{services}.ServiceCode", f"{services}.OperatingPeriod.StartDate", f"{services}.OperatingPeriod.EndDate")
    return (
        documents.select("dataset_id", "doc_id", "path", "landed_at", revision_number().alias("revision"), F.inline(fields).alias("code", "start", "end"))
        .select(
            "dataset_id",
            "doc_id",
            "path",
            "landed_at",
            "revision",
            nullif_blank(F.col("code")).alias("service_code"),
            iso_date(F.col("start")).alias("start_date"),
            iso_date(F.col("end")).alias("end_date"),
        )
        .where("service_code IS NOT NULL AND start_date IS NOT NULL")
    )


def since_first_landing(periods: DataFrame, files: DataFrame) -> DataFrame:
    """``service_periods`` with the time at which each file first landed, however often it was delivered again."""
    return periods.drop("landed_at").join(files.groupBy("path").agg(F.min("landed_at").alias("landed_at")), "path")


def timetables_in_force(documents: DataFrame) -> DataFrame:
    """The document that governs each service of a dataset on each date, as unbroken runs of dates.

    Where periods overlap, the highest revision counts, then the latest landing,
    then the greatest ``doc_id``. ``valid_to`` is null for a run without an end.

    Equal periods are first reduced to their best document. The rest is decided
    only at the dates on which some period of the service starts or has ended, so
    neither the length of a period nor the number of files of a service makes a large group.
    """
    service = ["dataset_id", "service_code"]
    periods = (
        service_periods(documents)
        .where("end_date IS NULL OR start_date <= end_date")
        .groupBy(*service, "start_date", "end_date")
        .agg(F.max(F.struct("revision", "landed_at", "doc_id")).alias("document"))
    )
    turns = F.array_union(F.collect_set("start_date"), F.collect_set(F.date_add("end_date", 1)))
    turns = periods.groupBy(*service).agg(F.array_sort(turns).alias("turns"))
    within = F.filter("turns", lambda day: (day >= F.col("start_date")) & (F.col("end_date").isNull() | (day <= F.col("end_date"))))
    following = F.try_element_at("turns", (F.array_position("turns", F.col("day")) + 1).cast("int"))
    governed = (
        periods.join(turns, service)
        .select(*service, "document", "turns", F.explode(within).alias("day"))
        .select(*service, "document", "day", following.alias("until"))
        .groupBy(*service, "day", "until")
        .agg(F.max("document")["doc_id"].alias("doc_id"))
    )
    in_order = Window.partitionBy(*service).orderBy("day")
    goes_on = (F.lag("until").over(in_order) == F.col("day")) & (F.lag("doc_id").over(in_order) == F.col("doc_id"))
    runs = governed.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(in_order))
    return (
        runs.groupBy(*service, "run", "doc_id")
        .agg(F.min("day").alias("valid_from"), F.max_by("until", "day").alias("until"))
        .select(*service, "valid_from", F.date_sub("until", 1).alias("valid_to"), "doc_id")
    )
