"""Runnable jobs: one function per report or extract, each ``(spark, folder)``.

``folder`` holds the landed inputs as Parquet tables (``catalogue_pages``,
``txc_files``, ``service_register``, ``authority_areas``, ``stop_points``).
Each job builds on the shared stage tables of :class:`busgrid.plans.corpus.Corpus`,
so running several jobs in one session parses the XML corpus once.

Parameters default to the values the project's reports use; each job documents
what it returns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busgrid.operators import network as net
from busgrid.operators import reconcile as rc
from busgrid.operators import reports as rp
from busgrid.operators import service_lines as sl
from busgrid.operators import stop_level as st
from busgrid.operators import timetables as tt
from busgrid.operators import validity
from busgrid.operators.calendar import daily_levels, double_published, journey_days, scheduled_runs
from busgrid.plans.corpus import corpus
from busgrid.sinks import csv as sink
from busgrid.sinks import gtfs
from busgrid.sources import catalogue as cat
from busgrid.sources import documents as docs
from busgrid.sources import landing
from busgrid.sources import register as reg

AS_OF = "2024-07-01"
SCHEMA_VERSION = "2.4"
HORIZON = "2024-12-31"

# --- catalogue -----------------------------------------------------------------------


def ingest_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The current catalogue, one row per dataset id from its latest fetch."""
    return corpus(spark, folder).catalogue.select(*cat.CATALOGUE_COLUMNS)


def catalogue_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue pages that could not be used, with the reason."""
    return cat.quarantined_pages(corpus(spark, folder).catalogue_pages)


def filter_catalogue(
    spark: SparkSession,
    folder: str,
    status: str | None = "published",
    nocs: list[str] | None = None,
    atco_codes: list[str] | None = None,
    search: str | None = "bus",
    limit: int | None = None,
    offset: int = 0,
    compliant_only: bool = True,
) -> DataFrame:
    """Datasets an extraction would download; see :func:`busgrid.operators.catalogue.filter_catalogue`."""
    from busgrid.operators.catalogue import filter_catalogue as f

    out = f(corpus(spark, folder).catalogue, status, nocs, atco_codes, search, limit, offset, compliant_only)
    return out.select("id", "name", "operator_name", "status", "standard_compliance")


def page_catalogue(spark: SparkSession, folder: str, limit: int = 100, offset: int = 20) -> DataFrame:
    from busgrid.operators.catalogue import page_catalogue as f

    return f(corpus(spark, folder).catalogue, limit, offset)


def catalogue_area_codes(spark: SparkSession, folder: str) -> DataFrame:
    from busgrid.operators.catalogue import catalogue_area_codes as f

    return f(corpus(spark, folder).catalogue)


def catalogue_history(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalogue_history(corpus(spark, folder).catalogue_pages)


# --- landed files and documents ----------------------------------------------------


def classify_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return landing.classify_payloads(corpus(spark, folder).landed_files)


def expand_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per XML document (bare file or archive member), malformed included."""
    return corpus(spark, folder).parsed.select("doc_id", "path", "member", "dataset_id", "landed_at", "byte_size")


def parse_documents(spark: SparkSession, folder: str) -> DataFrame:
    return docs.document_summary(corpus(spark, folder).documents)


def ingest_errors(spark: SparkSession, folder: str) -> DataFrame:
    return corpus(spark, folder).ingest_errors()


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    c = corpus(spark, folder)
    files = c.parsed.select(
        "doc_id",
        "dataset_id",
        F.substring_index(F.coalesce("member", "path"), "/", -1).alias("file_name"),
        "byte_size",
    )
    urls = c.catalogue.select(F.col("id").alias("dataset_id"), "url")
    from busgrid.plans.joins import join_small

    return join_small(files, urls, "dataset_id", "left").select("doc_id", "dataset_id", "file_name", "byte_size", "url")


def current_documents(spark: SparkSession, folder: str) -> DataFrame:
    return corpus(spark, folder).current


def duplicate_file_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Paths that landed more than once; only their contents are read and compared."""
    files = corpus(spark, folder).landed_files
    repeated = (
        files.groupBy("path")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("deliveries") > 1)
    )
    contents = (
        files.select("path", "content")
        .join(repeated.select("path"), "path", "left_semi")
        .groupBy("path")
        .agg((F.count_distinct(F.sha2("content", 256)) == 1).alias("same_content"))
    )
    return repeated.join(contents, "path")


def dataset_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    return docs.revision_history(corpus(spark, folder).documents)


def late_file_report(spark: SparkSession, folder: str, max_days: int = 7) -> DataFrame:
    d = corpus(spark, folder).documents
    text = F.trim(F.col("txc._ModificationDateTime"))
    # The attribute carries no zone; it is read as UTC whatever the session zone.
    modified = F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
        F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )
    lag = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("modified"))
    return (
        d.select("doc_id", "dataset_id", modified.alias("modified"), "landed_at")
        .where(F.col("modified").isNotNull())
        .where(lag > F.lit(max_days * 86400 * 1_000_000))
        .withColumn("lag_days", F.floor(lag / F.lit(86400 * 1_000_000)).cast("int"))
    )


def revision_journey_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each current file against its previous revision: journeys and codes."""
    c = corpus(spark, folder)
    v = docs.versioned(c.documents)
    cur = c.current.select(
        "dataset_id", "file_key", F.col("doc_id").alias("current_doc_id"), F.col("revision").alias("cur_rev")
    )
    older = v.join(cur, ["dataset_id", "file_key"]).where(F.col("revision") < F.col("cur_rev"))
    prev = older.groupBy("dataset_id", "file_key", "current_doc_id").agg(
        F.max(F.struct("revision", "landed_at", "doc_id")).alias("best")
    ).select("dataset_id", "file_key", "current_doc_id", F.col("best.doc_id").alias("previous_doc_id"))
    journeys = c.documents.select(
        "doc_id",
        F.coalesce(F.size("txc.VehicleJourneys.VehicleJourney"), F.lit(0)).cast("int").alias("n"),
        F.array_distinct(
            F.filter(
                F.transform(F.coalesce(F.col("txc.VehicleJourneys.VehicleJourney"), F.array()), lambda j: j["VehicleJourneyCode"]),
                lambda x: x.isNotNull(),
            )
        ).alias("codes"),
    )
    cj = journeys.select(F.col("doc_id").alias("current_doc_id"), F.col("n").alias("current_journeys"), F.col("codes").alias("cc"))
    pj = journeys.select(F.col("doc_id").alias("previous_doc_id"), F.col("n").alias("previous_journeys"), F.col("codes").alias("pc"))
    return (
        prev.join(cj, "current_doc_id")
        .join(pj, "previous_doc_id")
        .select(
            "dataset_id",
            "file_key",
            "current_doc_id",
            "previous_doc_id",
            "current_journeys",
            "previous_journeys",
            F.size(F.array_except("cc", "pc")).cast("int").alias("added_codes"),
            F.size(F.array_except("pc", "cc")).cast("int").alias("removed_codes"),
        )
    )


# --- register and lookups ------------------------------------------------------------


def read_stop_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    return reg.read_stop_gazetteer(corpus(spark, folder).gazetteer)


def register_variation_history(spark: SparkSession, folder: str) -> DataFrame:
    return reg.variation_history(corpus(spark, folder).table("register_snapshots"))


def ingest_register(spark: SparkSession, folder: str) -> DataFrame:
    return corpus(spark, folder).register


def read_area_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return corpus(spark, folder).area_lookup


# --- service-line extraction --------------------------------------------------------


def document_fields(spark: SparkSession, folder: str) -> DataFrame:
    return sl.document_fields(corpus(spark, folder).current_documents)


def service_operating_days(spark: SparkSession, folder: str) -> DataFrame:
    return sl.service_operating_days(corpus(spark, folder).current_documents)


def document_areas(spark: SparkSession, folder: str) -> DataFrame:
    return sl.document_areas(corpus(spark, folder).current_documents)


def extract_service_line_areas(spark: SparkSession, folder: str, **selection) -> DataFrame:
    """One row per service line and area; ``selection`` takes the filters of :func:`filter_catalogue`."""
    return corpus(spark, folder, **selection).service_line_areas


def filter_service_areas(spark: SparkSession, folder: str, atco_codes: list[str] | None = None) -> DataFrame:
    """Extract rows in the given areas (default: every area of the lookup)."""
    c = corpus(spark, folder)
    if atco_codes is None:
        codes = c.area_lookup.select(F.col("atco_area_code").alias("la_code")).distinct()
        rows = c.service_line_areas.join(codes, "la_code", "left_semi")
    else:
        rows = sl.filter_service_areas(c.service_line_areas, atco_codes)
    return rows.select("doc_id", "service_code", "line_name", "la_code")


def extract_service_lines(spark: SparkSession, folder: str, as_of: str = AS_OF, **selection) -> DataFrame:
    """Distinct service lines; ``selection`` takes the filters of :func:`filter_catalogue`."""
    return corpus(spark, folder, **selection).service_lines(as_of)


def extract_selection(
    spark: SparkSession, folder: str, save_to: str | None = None, stop_times: bool = False, as_of: str = AS_OF, **selection
) -> DataFrame:
    """Service lines of the datasets that the filters of :func:`filter_catalogue` pick.

    Only their files are opened. With ``atco_codes``, only rows in those areas stay.
    ``save_to`` names a new folder that keeps the extract as ``service_line_areas``,
    and with ``stop_times`` also the stop times; reports of any later session can
    read them from there.
    """
    c = corpus(spark, folder, **selection)
    if save_to and stop_times:
        # These need the documents parsed in full, which then serve the service lines too.
        c.stop_times.write.parquet(f"{save_to}/stop_times")
    extract = c.service_line_areas
    if selection.get("atco_codes") is not None:
        extract = sl.filter_service_areas(extract, selection["atco_codes"])
    if save_to:
        extract.write.parquet(f"{save_to}/service_line_areas")
    return sl.service_lines(extract, as_of)


def extract_chosen_datasets(spark: SparkSession, folder: str, search: str = "services") -> DataFrame:
    """Service lines of published datasets that match ``search``, in the areas of the authority lookup."""
    lookup = corpus(spark, folder).area_lookup.where("atco_area_code IS NOT NULL")
    codes = sorted(row[0] for row in lookup.select("atco_area_code").distinct().collect())
    return extract_selection(spark, folder, status="published", search=search, atco_codes=codes, compliant_only=True)


# --- stop level ------------------------------------------------------------------------


def declared_stops(spark: SparkSession, folder: str) -> DataFrame:
    return corpus(spark, folder).declared_stops


def vehicle_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return st.vehicle_journeys(corpus(spark, folder).resolved_journeys)


def pattern_links(spark: SparkSession, folder: str) -> DataFrame:
    return st.pattern_links(corpus(spark, folder).resolved)


def journey_run_times(spark: SparkSession, folder: str) -> DataFrame:
    return st.journey_run_times(corpus(spark, folder).resolved)


def journey_operating_days(spark: SparkSession, folder: str) -> DataFrame:
    return st.journey_operating_days(corpus(spark, folder).resolved)


def extract_stop_times(spark: SparkSession, folder: str, **selection) -> DataFrame:
    """Every journey's time at every stop; ``selection`` takes the filters of :func:`filter_catalogue`."""
    return corpus(spark, folder, **selection).stop_times


def timetable_headers(spark: SparkSession, folder: str) -> DataFrame:
    return tt.timetable_headers(st.journeys_with_days(corpus(spark, folder).resolved))


def build_timetables(spark: SparkSession, folder: str) -> DataFrame:
    return corpus(spark, folder).timetables


def filter_timetables(spark: SparkSession, folder: str, text: str = "PF1000001:1") -> DataFrame:
    return tt.filter_timetables(corpus(spark, folder).service_line_areas, text)


def route_traces(spark: SparkSession, folder: str, text: str | None = None) -> DataFrame:
    c = corpus(spark, folder)
    stops = c.stop_times
    if text is not None:
        docs_kept = tt.filter_timetables(c.service_line_areas, text).select("doc_id").distinct()
        stops = stops.join(docs_kept, "doc_id", "left_semi")
    return tt.route_traces(stops)


def timetable_grid_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The outbound timetable of the document with the most journeys, printed wide."""
    c = corpus(spark, folder)
    pick = (
        st.journey_spans(c.resolved)
        .where(F.col("direction") == "outbound")
        .groupBy("doc_id")
        .agg(F.count_distinct("journey_pos").alias("n"))
        .orderBy(F.col("n").desc(), F.col("doc_id"))
        .limit(1)
        .collect()
    )
    if not pick:
        return c.timetables.limit(0)
    return tt.wide_grid(c.timetable(pick[0]["doc_id"]), pick[0]["doc_id"], "outbound")


# --- running dates -----------------------------------------------------------------------


def journey_day_calendar(spark: SparkSession, folder: str, horizon: str = HORIZON) -> DataFrame:
    """Every date on which each journey of the timed files runs; services without an end run up to ``horizon``."""
    c = corpus(spark, folder, files="timed_files")
    return journey_days(c.resolved, c.table("bank_holidays"), horizon)


def _scheduled_runs(spark: SparkSession, folder: str, horizon: str) -> DataFrame:
    c = corpus(spark, folder, files="timed_files")
    return c.store.write(scheduled_runs(c.resolved, c.table("bank_holidays"), horizon), f"scheduled-runs-{horizon}")


def timetables_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Which of a dataset's timed files governs each service on each date."""
    return validity.timetables_in_force(corpus(spark, folder, files="timed_files").selected_documents)


def stop_dwell_and_wait_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long journeys of the timed files wait at each stop on their way."""
    return st.waits_by_stop(corpus(spark, folder, files="timed_files").resolved)


def daily_service_levels(spark: SparkSession, folder: str, horizon: str = HORIZON) -> DataFrame:
    """Runs, visits and visited stops of each admin area on every date, also on those without service."""
    return daily_levels(_scheduled_runs(spark, folder, horizon))


def double_published_runs(spark: SparkSession, folder: str, horizon: str = HORIZON) -> DataFrame:
    """Pairs of datasets that both publish the same bus runs, which totals would count twice."""
    return double_published(_scheduled_runs(spark, folder, horizon))


# --- sinks ------------------------------------------------------------------------------


def _export_folder(spark: SparkSession, folder: str, name: str) -> str:
    return corpus(spark, folder).store.path(f"exports/{name}")


def export_timetable_csvs(spark: SparkSession, folder: str, text: str | None = None) -> DataFrame:
    c = corpus(spark, folder)
    grid = build_timetables(spark, folder)
    lines = c.service_line_areas
    if text is not None:
        keys = ("doc_id", "service_code", "line_name")
        found = tt.filter_timetables(lines, text).select(*[F.col(key).alias(f"found_{key}") for key in keys])
        same = [F.col(key).eqNullSafe(F.col(f"found_{key}")) for key in keys]
        lines = lines.join(found, same, "left_semi")
    service_lines = lines.select("doc_id", "service_code", "line_name", "operating_days", "revision_number", "file_name").distinct()
    files = sink.timetable_files(grid, service_lines, st.vehicle_journeys(c.resolved))
    return sink.write_timetables(files, _export_folder(spark, folder, f"timetables-{uuid.uuid4().hex[:12]}")).select(
        "direction", "service_code", "csv_name", "grid_rows", "journey_columns"
    )


def export_gtfs_feed(spark: SparkSession, folder: str, horizon: str = HORIZON, timezone: str = "Europe/London") -> DataFrame:
    """Write the timed files as a GTFS feed, check its references, and return its stop times as written."""
    c = corpus(spark, folder, files="timed_files")
    journeys = c.store.write(gtfs.feed_journeys(c.resolved, c.table("bank_holidays"), horizon), f"gtfs-journeys-{horizon}")
    feed = gtfs.feed_tables(journeys, c.catalogue, c.gazetteer, timezone)
    written = gtfs.write_feed(spark, feed, _export_folder(spark, folder, f"gtfs-{uuid.uuid4().hex[:12]}"))
    return written["stop_times"].select("trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time")


def write_catalogue_csv(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    c = corpus(spark, folder)
    path = sink.write_catalogue(c.catalogue.select(*cat.CATALOGUE_COLUMNS, "localities"), _export_folder(spark, folder, "catalogue"), as_of)
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in [*cat.CATALOGUE_COLUMNS, "localities"]]
    )
    back = sink.read_csv(spark, path, schema)
    kept = F.size(F.from_json("localities", "array<struct<name:string>>"))
    return back.select(
        F.col("id").cast("bigint").alias("id"),
        "operator_name",
        "status",
        F.coalesce(kept, F.lit(0)).cast("int").alias("localities_kept"),
    )


def write_service_lines_csv(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    c = corpus(spark, folder)
    lines = c.service_lines(as_of)
    path = sink.write_service_lines(lines, _export_folder(spark, folder, "service_lines"), as_of)
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if f.name == "expired" else f.dataType)
            for f in lines.schema.fields
        ]
    )
    back = sink.read_csv(spark, path, schema)
    return back.select("dataset_id", "service_code", "line_name", "operating_period_end_date", "expired")


def write_register_snapshot(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    c = corpus(spark, folder)
    path = sink.write_register(c.register, _export_folder(spark, folder, "register"), as_of)
    back = sink.read_csv(spark, path, c.register.schema)
    return back.select("service_code", "reg_no", "op_name", "lic_no", "auth_description")


def reload_saved_extract(spark: SparkSession, folder: str) -> DataFrame:
    c = corpus(spark, folder)
    path = _export_folder(spark, folder, "service_line_areas")
    extract = c.service_line_areas
    sink.save_extract(extract, path)
    return sink.reload_extract(spark, path, extract.schema).select(
        "doc_id", "dataset_id", "service_code", "line_name", "la_code", "operating_period_end_date"
    )


# --- reports -------------------------------------------------------------------------------


def red_quality_datasets(spark: SparkSession, folder: str) -> DataFrame:
    return rp.red_quality_datasets(corpus(spark, folder).catalogue)


def low_quality_datasets(spark: SparkSession, folder: str, score: float = 90) -> DataFrame:
    return rp.low_quality_datasets(corpus(spark, folder).catalogue, score)


def missing_licences(spark: SparkSession, folder: str) -> DataFrame:
    return rp.missing_licences(corpus(spark, folder).service_line_areas)


def operator_count(spark: SparkSession, folder: str) -> DataFrame:
    return rp.operator_count(corpus(spark, folder).catalogue)


def service_code_count(spark: SparkSession, folder: str) -> DataFrame:
    return rp.service_code_count(corpus(spark, folder).service_line_areas)


def valid_service_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rp.valid_service_rows(corpus(spark, folder).service_line_areas)


def invalid_service_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rp.invalid_service_rows(corpus(spark, folder).service_line_areas)


def service_schema_share(spark: SparkSession, folder: str, version: str = SCHEMA_VERSION) -> DataFrame:
    return rp.service_schema_share(corpus(spark, folder).service_line_areas, version)


def dataset_schema_share(spark: SparkSession, folder: str, version: str = SCHEMA_VERSION) -> DataFrame:
    return rp.dataset_schema_share(corpus(spark, folder).service_line_areas, version)


def publishing_summary(spark: SparkSession, folder: str) -> DataFrame:
    c = corpus(spark, folder)
    return rp.publishing_summary(c.catalogue, c.service_line_areas, SCHEMA_VERSION)


def expiring_services(spark: SparkSession, folder: str, as_of: str = AS_OF, days: int = 28) -> DataFrame:
    return rp.expiring_services(corpus(spark, folder).service_lines(as_of), as_of, days)


def cross_area_services(spark: SparkSession, folder: str) -> DataFrame:
    return rp.cross_area_services(corpus(spark, folder).service_line_areas)


def area_service_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rp.area_service_rollup(corpus(spark, folder).service_line_areas)


def approx_distinct_codes_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return rp.approx_distinct_codes_by_area(corpus(spark, folder).service_line_areas)


# --- reconciliation ------------------------------------------------------------------------


def register_licences(spark: SparkSession, folder: str) -> DataFrame:
    return rc.register_licences(corpus(spark, folder).register)


def _licence_counts(spark: SparkSession, folder: str) -> DataFrame:
    c = corpus(spark, folder)
    return rc.licence_publication_counts(c.register, c.service_lines(AS_OF))


def licence_publication_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _licence_counts(spark, folder)


def published_licences(spark: SparkSession, folder: str) -> DataFrame:
    return rc.published_licences(_licence_counts(spark, folder))


def unpublished_licences(spark: SparkSession, folder: str) -> DataFrame:
    return rc.unpublished_licences(_licence_counts(spark, folder))


def published_licence_share(spark: SparkSession, folder: str) -> DataFrame:
    return rc.published_licence_share(_licence_counts(spark, folder))


def registered_not_published(spark: SparkSession, folder: str) -> DataFrame:
    c = corpus(spark, folder)
    return rc.registered_not_published(c.register, c.service_lines(AS_OF))


def published_not_registered(spark: SparkSession, folder: str) -> DataFrame:
    c = corpus(spark, folder)
    return rc.published_not_registered(c.service_lines(AS_OF), c.register)


def area_coverage(spark: SparkSession, folder: str) -> DataFrame:
    c = corpus(spark, folder)
    return rc.area_coverage(c.register, c.service_line_areas, c.area_lookup)


def area_coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rc.area_coverage_summary(area_coverage(spark, folder))


def registered_area_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return rc.registered_area_coverage(area_coverage(spark, folder))


def registered_area_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rc.registered_area_summary(area_coverage(spark, folder))


def operator_publishing_scorecard(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    c = corpus(spark, folder)
    return rc.operator_publishing_scorecard(c.register, c.service_lines(as_of))


def suggest_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Which registration each published but unregistered service probably is, to correct wrong codes."""
    c = corpus(spark, folder)
    return rc.suggest_registrations(c.register, c.service_lines(AS_OF))


def register_changes_followed(spark: SparkSession, folder: str) -> DataFrame:
    """How long after each registered change a timetable for it was published, by any document ever landed."""
    c = corpus(spark, folder)
    periods = validity.since_first_landing(validity.service_periods(c.documents), c.landed_files)
    return rc.register_changes_followed(register_variation_history(spark, folder), periods)


# --- stop and network analytics ---------------------------------------------------------


def stop_departure_counts(spark: SparkSession, folder: str) -> DataFrame:
    return net.stop_departure_counts(corpus(spark, folder).stop_times)


def busiest_stops_topk(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    c = corpus(spark, folder)
    return net.busiest_stops(net.stop_departure_counts(c.stop_times), c.gazetteer, k)


def journey_durations(spark: SparkSession, folder: str) -> DataFrame:
    return net.span_durations(st.journey_spans(corpus(spark, folder).resolved_journeys))


def approx_journey_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return net.approx_journey_duration_quantiles(journey_durations(spark, folder))


def first_last_departures(spark: SparkSession, folder: str) -> DataFrame:
    return net.first_last_departures(st.journeys_with_days(corpus(spark, folder).resolved))


def stop_headways(spark: SparkSession, folder: str) -> DataFrame:
    return net.stop_headways(corpus(spark, folder).stop_times)


def _hops(spark: SparkSession, folder: str) -> DataFrame:
    return corpus(spark, folder).hops


def link_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    return net.link_travel_times(_hops(spark, folder))


def scheduled_distance_and_speed(spark: SparkSession, folder: str) -> DataFrame:
    c = corpus(spark, folder)
    return net.scheduled_distance_and_speed(st.line_hops(c.resolved), c.gazetteer)


def unknown_stop_refs(spark: SparkSession, folder: str) -> DataFrame:
    c = corpus(spark, folder)
    return net.unknown_stop_refs(c.stop_times, c.declared_stops, c.gazetteer)


def stop_gazetteer_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    c = corpus(spark, folder)
    return net.stop_gazetteer_mismatch(c.declared_stops, c.gazetteer)


def stop_area_coverage(spark: SparkSession, folder: str) -> DataFrame:
    c = corpus(spark, folder)
    return net.stop_area_coverage(c.gazetteer, c.stop_times)


def approx_stop_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return net.approx_stop_heavy_hitters(corpus(spark, folder).stop_times)


def service_pattern_variants(spark: SparkSession, folder: str) -> DataFrame:
    c = corpus(spark, folder)
    return net.service_pattern_variants(st.unique_patterns(c.resolved), st.vehicle_journeys(c.resolved))


def stop_network_components(spark: SparkSession, folder: str) -> DataFrame:
    return net.stop_network_components(_hops(spark, folder), corpus(spark, folder).stop_times)


def _busiest_stop(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_stops_topk(spark, folder, 1).select("stop_ref")


def shortest_scheduled_times(spark: SparkSession, folder: str) -> DataFrame:
    links = link_travel_times(spark, folder).checkpoint()
    return net.shortest_scheduled_times(links, _busiest_stop(spark, folder))


def reachable_with_transfers(
    spark: SparkSession, folder: str, start_seconds: int = 7 * 3600, day: str = "Monday"
) -> DataFrame:
    """Earliest arrival from the busiest stop at 07:00 on a Monday, with changes."""
    arrivals = net.earliest_arrivals(corpus(spark, folder).stop_times, _busiest_stop(spark, folder), start_seconds, day)
    return arrivals.select(
        "stop_ref",
        F.col("arrival").alias("arrival_seconds"),
        F.format_string("%02d:%02d", (F.col("arrival") / 3600).cast("int"), (F.pmod("arrival", F.lit(3600)) / 60).cast("int")).alias("arrival_time"),
        F.col("legs").cast("int").alias("journeys_used"),
    )
