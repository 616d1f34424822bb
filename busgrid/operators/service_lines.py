"""Service-line extraction: document fields, operating days, areas and the extract.

All per-document work is done inside the document row with built-in array
functions, so nothing here shuffles except the catalogue join (whose small side
is broadcast when its size allows) and the final ``distinct`` of
:func:`service_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busgrid.functions.days import child_tags, weekday_label
from busgrid.functions.text import clean_list, element_texts, iso_date, nullif_blank

NOT_FOUND = "Not Found"



def _empty() -> Column:
    return F.array().cast("array<string>")


def _services() -> Column:
    return F.coalesce(F.col("txc.Services.Service"), F.array())


def _operator_field(name: str) -> Column:
    return clean_list(element_texts(F.col("txc.Operators"), name))


def _over_services(field) -> Column:
    return clean_list(F.transform(_services(), field))


def field_columns() -> list[Column]:
    """The header, operator and service fields of a document row, named.

    Lists hold one entry per element present, in document order; empty elements
    give null entries. Operator fields are read at any depth under ``Operators``.
    """
    t = F.col("txc")
    line_names = F.flatten(
        F.transform(
            _services(),
            lambda s: F.coalesce(F.transform(s["Lines"]["Line"], lambda line: line["LineName"]), _empty()),
        )
    )
    return [
        F.coalesce(t["_FileName"], F.lit(NOT_FOUND)).alias("file_name"),
        F.coalesce(t["_SchemaVersion"], F.lit(NOT_FOUND)).alias("schema_version"),
        F.coalesce(t["_RevisionNumber"], F.lit(NOT_FOUND)).alias("revision_number"),
        _operator_field("NationalOperatorCode").alias("nocs"),
        _operator_field("TradingName").alias("trading_names"),
        _operator_field("LicenceNumber").alias("licence_numbers"),
        _operator_field("OperatorShortName").alias("operator_short_names"),
        _operator_field("OperatorCode").alias("operator_codes"),
        _over_services(lambda s: s["ServiceCode"]).alias("service_codes"),
        clean_list(line_names).alias("line_names"),
        _over_services(lambda s: s["PublicUse"]).alias("public_uses"),
        _over_services(lambda s: s["StandardService"]["Origin"]).alias("origins"),
        _over_services(lambda s: s["StandardService"]["Destination"]).alias("destinations"),
        _over_services(lambda s: s["OperatingPeriod"]["StartDate"]).alias("start_dates"),
        _over_services(lambda s: s["OperatingPeriod"]["EndDate"]).alias("end_dates"),
    ]


def document_fields(documents: DataFrame) -> DataFrame:
    """Header, operator and service fields of each document as ordered lists."""
    return documents.select("doc_id", *field_columns())


def operating_days_label() -> Column:
    """Weekday label of a document: its services' DaysOfWeek tags, else its journeys'."""
    service_tags = F.flatten(
        F.transform(_services(), lambda s: child_tags(s["OperatingProfile"]["RegularDayType"]["DaysOfWeek"]))
    )
    journeys = F.coalesce(F.col("txc.VehicleJourneys.VehicleJourney"), F.array())
    journey_tags = F.flatten(
        F.transform(journeys, lambda v: child_tags(v["OperatingProfile"]["RegularDayType"]["DaysOfWeek"]))
    )
    tags = F.when(F.size(service_tags) > 0, service_tags).otherwise(journey_tags)
    return weekday_label(tags)


def service_operating_days(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", operating_days_label().alias("operating_days"))


def area_codes() -> Column:
    """Distinct first three characters of every declared stop ref, in first-seen order."""
    refs = F.transform(
        F.coalesce(F.col("txc.StopPoints.AnnotatedStopPointRef"), F.array()),
        lambda s: nullif_blank(s["StopPointRef"]),
    )
    return F.array_distinct(F.transform(F.filter(refs, lambda r: r.isNotNull()), lambda r: F.substring(r, 1, 3)))


def document_areas(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.explode(area_codes()).alias("la_code"))


_ALIGNED = [
    ("nocs", "noc"),
    ("trading_names", "trading_name"),
    ("licence_numbers", "licence_number"),
    ("operator_short_names", "operator_short_name"),
    ("operator_codes", "operator_code"),
    ("service_codes", "service_code"),
    ("public_uses", "public_use"),
    ("days_list", "operating_days"),
    ("origins", "origin"),
    ("destinations", "destination"),
    ("start_dates", "start_date"),
    ("end_dates", "end_date"),
]

CATALOGUE_FIELDS = [
    "url",
    "operator_name",
    "description",
    "comment",
    "status",
    "dq_score",
    "dq_rag",
    "standard_compliance",
    "filetype",
]

SERVICE_LINE_AREA_COLUMNS = [
    "dataset_id",
    *CATALOGUE_FIELDS,
    "doc_id",
    "file_name",
    "noc",
    "trading_name",
    "licence_number",
    "operator_short_name",
    "operator_code",
    "service_code",
    "line_name",
    "public_use",
    "operating_days",
    "origin",
    "destination",
    "operating_period_start_date",
    "operating_period_end_date",
    "schema_version",
    "revision_number",
    "la_code",
]


def document_rows(documents: DataFrame) -> DataFrame:
    """Per document: position-aligned operator/service rows crossed with lines and areas.

    Lists are aligned by position, not by parent element; shorter lists pad with
    null, and the document's operating-day label is a one-entry list among
    them. Every aligned row is crossed with every line name and every area code,
    so a document without lines or without declared stops gives nothing.
    """
    f = documents.select(
        "doc_id",
        "dataset_id",
        *field_columns(),
        F.array(operating_days_label()).alias("days_list"),
        area_codes().alias("la_codes"),
    )
    zipped = F.arrays_zip(*[F.col(src).alias(dst) for src, dst in _ALIGNED])
    rows = f.select(
        "doc_id",
        "dataset_id",
        "file_name",
        "schema_version",
        "revision_number",
        "line_names",
        "la_codes",
        F.explode(zipped).alias("r"),
    )
    rows = rows.select("*", F.explode("line_names").alias("line_name"))
    rows = rows.select("*", F.explode("la_codes").alias("la_code"))
    return rows.select(
        "dataset_id",
        "doc_id",
        "file_name",
        *[F.col("r")[dst].alias(dst) for _, dst in _ALIGNED if dst not in ("start_date", "end_date")],
        "line_name",
        iso_date(F.col("r.start_date")).alias("operating_period_start_date"),
        iso_date(F.col("r.end_date")).alias("operating_period_end_date"),
        "schema_version",
        "revision_number",
        "la_code",
    )


def empty_documents(documents: DataFrame) -> DataFrame:
    """Ingest errors for documents with no line name or no declared stop."""
    lines = F.filter(
        F.flatten(
            F.transform(
                _services(),
                lambda s: F.coalesce(F.transform(s["Lines"]["Line"], lambda line: line["LineName"]), _empty()),
            )
        ),
        lambda x: x.isNotNull(),
    )
    no_lines = F.size(lines) == 0
    no_stops = F.size(area_codes()) == 0
    reason = F.when(no_lines & no_stops, F.lit("no LineName and no declared StopPointRef")).when(
        no_lines, F.lit("no LineName")
    ).when(no_stops, F.lit("no declared StopPointRef"))
    return documents.select(
        "path",
        "member",
        F.lit("empty").alias("stage"),
        F.lit(None).cast("int").alias("item"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def filter_service_areas(extract: DataFrame, atco_codes: list[str]) -> DataFrame:
    """Rows whose area code is one of ``atco_codes`` exactly; row multiplicity kept."""
    return extract.where(F.col("la_code").isin(list(atco_codes)))


def service_lines(extract: DataFrame, as_of) -> DataFrame:
    """Distinct service lines (area and document dropped), flagged when expired.

    ``expired`` is true when the period ended on or before ``as_of``, false
    after it and null without an end date.
    """
    distinct = extract.drop("la_code", "doc_id").distinct()
    return distinct.withColumn(
        "expired", F.col("operating_period_end_date") <= F.lit(as_of).cast("date")
    )
