"""Parsing TransXChange documents into a typed nested table.

The XML is parsed by Spark's built-in ``from_xml`` against the declared schema
in :mod:`busgrid.schemas`, with namespaces ignored. A document that is not
well-formed lands in ``_corrupt_record`` and is reported instead of failing the
run. Every repeated element is an array in document order, so positions can be
recovered later with ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from busgrid.functions.text import file_name_of
from busgrid.plans.ordered import earlier_max
from busgrid.schemas import TXC_DOCUMENT, XML_OPTIONS
from busgrid.sources.landing import decode_xml

DOCUMENT_KEYS = ["doc_id", "path", "member", "dataset_id", "landed_at", "byte_size"]


def text_after_root(text: Column) -> Column:
    """Whether anything but comments and processing instructions follows the root element.

    The XML reader stops at the end of the root, so it does not notice.
    """
    before_root = r"(?s)^\s*(?:<\?.*?\?>\s*|<!--.*?-->\s*|<!DOCTYPE[^>]*>\s*)*"
    root = F.regexp_extract(text, before_root + r"<([^\s/>!?]+)", 1)
    end = F.call_function("substring_index", text, F.concat(F.lit("</"), root), F.lit(-1))
    rest = F.regexp_replace(end, r"(?s)<!--.*?-->|<\?.*?\?>", "")
    return text.contains(F.concat(F.lit("</"), root)) & ~rest.rlike(r"^\s*>\s*$")


def parse_xml(xml_files: DataFrame, schema: StructType = TXC_DOCUMENT) -> DataFrame:
    """Decode and parse each document; the result still holds malformed ones.

    ``schema`` names the parts to keep. The whole text is read in any case.
    ``txc`` is null for a malformed document and ``error`` says why. Rows that
    carry an ``archive_error`` (no content) pass through unparsed, keeping it.
    """
    from_archive = "archive_error" in xml_files.columns
    failed = F.col("archive_error") if from_archive else F.lit(None).cast("string")
    text = decode_xml(F.col("content"))
    parsed = xml_files.select(
        *DOCUMENT_KEYS,
        failed.alias("archive_error"),
        F.from_xml(text, schema, XML_OPTIONS).alias("txc"),
        text_after_root(text).alias("goes_on"),
    )
    malformed = F.col("txc").isNull() | F.col("txc._corrupt_record").isNotNull() | F.col("goes_on")
    cols = [
        *DOCUMENT_KEYS,
        F.when(~malformed, F.col("txc").dropFields("_corrupt_record")).alias("txc"),
        F.when(F.col("archive_error").isNotNull(), F.col("archive_error"))
        .when(malformed, F.lit("not well-formed XML"))
        .alias("error"),
    ]
    if from_archive:
        cols.append("archive_error")
    return parsed.select(*cols)


def without_archive_errors(parsed: DataFrame) -> DataFrame:
    """The document rows of a parse (well-formed or malformed), archive failures left out."""
    if "archive_error" not in parsed.columns:
        return parsed
    return parsed.where(F.col("archive_error").isNull()).drop("archive_error")


def archive_errors(parsed: DataFrame) -> DataFrame:
    """Ingest errors for unreadable archives and archive members."""
    return parsed.where(F.col("archive_error").isNotNull()).select(
        "path",
        "member",
        F.lit("archive").alias("stage"),
        F.lit(None).cast("int").alias("item"),
        F.col("archive_error").alias("reason"),
    )


def malformed_errors(parsed: DataFrame) -> DataFrame:
    return without_archive_errors(parsed).where(F.col("txc").isNull()).select(
        "path",
        "member",
        F.lit("malformed").alias("stage"),
        F.lit(None).cast("int").alias("item"),
        F.col("error").alias("reason"),
    )


def document_summary(documents: DataFrame) -> DataFrame:
    """One row per well-formed document summarising its header and element counts."""
    t = F.col("txc")

    def count(arr):
        return F.coalesce(F.size(arr), F.lit(0)).cast("int")

    return documents.select(
        "doc_id",
        t["_FileName"].alias("file_name"),
        t["_SchemaVersion"].alias("schema_version"),
        t["_RevisionNumber"].alias("revision_number"),
        count(t["StopPoints"]["AnnotatedStopPointRef"]).alias("stop_point_count"),
        F.coalesce(
            F.aggregate(
                t["JourneyPatternSections"]["JourneyPatternSection"],
                F.lit(0),
                lambda acc, s: acc + F.coalesce(F.size(s["JourneyPatternTimingLink"]), F.lit(0)),
            ),
            F.lit(0),
        )
        .cast("int")
        .alias("timing_link_count"),
        count(t["Services"]["Service"]).alias("service_count"),
        F.coalesce(
            F.aggregate(
                t["Services"]["Service"],
                F.lit(0),
                lambda acc, s: acc + F.coalesce(F.size(s["StandardService"]["JourneyPattern"]), F.lit(0)),
            ),
            F.lit(0),
        )
        .cast("int")
        .alias("pattern_count"),
        count(t["VehicleJourneys"]["VehicleJourney"]).alias("journey_count"),
        F.coalesce(F.regexp_count(t["Operators"], F.lit(r"<(?:[\w.\-]+:)?(?:Licensed)?Operator[\s/>]")), F.lit(0))
        .cast("int")
        .alias("operator_count"),
    )


def revision_number() -> Column:
    """The root's revision number; -1 when absent or not an integer."""
    return F.coalesce(F.trim(F.col("txc._RevisionNumber")).try_cast("int"), F.lit(-1))


def versioned(documents: DataFrame) -> DataFrame:
    """Well-formed documents with the key and revision used to pick current versions.

    ``file_key`` is the lower-cased file name; ``revision`` the root
    RevisionNumber as an integer, -1 when absent or not an integer.
    """
    return documents.select(
        "dataset_id",
        F.lower(file_name_of(F.col("path"), F.col("member"))).alias("file_key"),
        "doc_id",
        revision_number().alias("revision"),
        "landed_at",
    )


def current_documents(documents: DataFrame) -> DataFrame:
    """The current version of every timetable file.

    Per (dataset_id, file_key) the highest revision wins, then the latest
    landing, then the greatest doc_id, so a late older revision never replaces
    a newer one and re-deliveries change nothing. The aggregate is a plain
    max over a struct, which Spark combines map-side before the shuffle.
    """
    v = versioned(documents)
    best = v.groupBy("dataset_id", "file_key").agg(
        F.max(F.struct("revision", "landed_at", "doc_id")).alias("best")
    )
    return best.select(
        "dataset_id",
        "file_key",
        F.col("best.doc_id").alias("doc_id"),
        F.col("best.revision").alias("revision"),
        F.col("best.landed_at").alias("landed_at"),
    )


def revision_history(documents: DataFrame) -> DataFrame:
    """Revisions landed per file and whether an older one arrived after a newer one.

    ``out_of_order`` compares the lowest revision landed at each time with the
    highest revision among versions that landed strictly earlier. That running
    max is scanned in chunks, so a file delivered very many times is spread
    over several tasks instead of one.
    """
    v = versioned(documents)
    keys = ["dataset_id", "file_key"]
    per_time = v.groupBy(*keys, "landed_at").agg(F.min("revision").alias("min_rev"), F.max("revision").alias("max_rev"))
    scanned = earlier_max(per_time, keys, "landed_at", "max_rev", "earlier_max")
    late = scanned.groupBy(*keys).agg(F.max(F.col("min_rev") < F.col("earlier_max")).alias("ooo"))
    stats = v.groupBy(*keys).agg(
        F.count_distinct("doc_id").cast("bigint").alias("versions"),
        F.min("revision").alias("min_revision"),
        F.max("revision").alias("max_revision"),
    )
    return stats.join(late, keys).select(
        *keys,
        "versions",
        "min_revision",
        "max_revision",
        F.coalesce("ooo", F.lit(False)).alias("out_of_order"),
    )


def merge_current(existing: DataFrame, arriving: DataFrame) -> DataFrame:
    """Upsert newly arrived versions into a current-documents table.

    Both inputs have the current-documents columns. The ordering rule is the
    same as :func:`current_documents`, so merging in any batch order gives the
    same table as one pass over everything.
    """
    cols = ["dataset_id", "file_key", "doc_id", "revision", "landed_at"]
    both = existing.select(*cols).unionByName(arriving.select(*cols))
    best = both.groupBy("dataset_id", "file_key").agg(F.max(F.struct("revision", "landed_at", "doc_id")).alias("best"))
    return best.select(
        "dataset_id",
        "file_key",
        F.col("best.doc_id").alias("doc_id"),
        F.col("best.revision").alias("revision"),
        F.col("best.landed_at").alias("landed_at"),
    )
