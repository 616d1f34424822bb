"""The extraction pipeline over one folder of landed inputs.

A :class:`Corpus` wires the stages together and writes the expensive ones once
as Parquet stage tables under the shared checkpoint folder:

``catalogue_pages`` → catalogue → selected datasets
``txc_files`` → distinct landings → XML documents → parsed ``documents`` →
``current_documents`` → ``resolved_documents`` → (selected) ``stop_times``,
``hops`` and ``timetables``; ``service_documents`` → ``service_line_areas``;
``journey_documents`` → journeys and their durations.

Each written table cuts lineage, so an executor lost late in a run only costs
the stage it was working on, and every report reads the stage tables instead
of parsing XML again. Shuffles: one keyed by path to collapse re-deliveries
(sized by the landed bytes), one that spreads archive members over the parse
tasks, one keyed by file to keep current versions; everything from a selected
document to its stop times and timetables is narrow. Archives are opened once: their
failures are rows of the parsed-documents table.
"""

from __future__ import annotations

import math
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from busgrid.operators import service_lines as sl
from busgrid.operators import stop_level as st
from busgrid.operators import timetables as tt
from busgrid.operators.catalogue import filter_catalogue
from busgrid.plans.joins import join_small
from busgrid.schemas import JOURNEY_DOCUMENT, SERVICE_DOCUMENT
from busgrid.sources import catalogue as cat
from busgrid.sources import documents as docs
from busgrid.sources import landing
from busgrid.sources import register as reg
from busgrid.storage import TableStore

ERROR_COLUMNS = ["path", "member", "stage", "item", "reason"]

# Raw XML bytes per task for the CPU-heavy parse and id resolution. Parsed
# documents are several times larger in memory than their text.
BYTES_PER_PARTITION = 16 * 1024 * 1024

# Spark refuses tables of more than 100,000 buckets.
MAX_BUCKETS = 50_000


class Corpus:
    """All derived tables of one folder of inputs (``<folder>/<table>.parquet``)."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        store: TableStore | None = None,
        tables: dict[str, DataFrame] | None = None,
        selection: dict | None = None,
        files: str = "txc_files",
    ):
        """Inputs come from ``<folder>/<table>.parquet``, or from ``tables`` by name.

        ``selection`` holds arguments of :func:`busgrid.operators.catalogue.filter_catalogue`.
        Only files of the datasets it picks are then opened. Without it all files
        are read, and extracts cover published, compliant datasets. ``files`` names
        the table of landed timetable files.
        """
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self.store = store or TableStore(spark)
        self.tables = dict(tables or {})
        self.selection = selection
        self.files = files

    # --- inputs -------------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        if self.folder is None:
            raise KeyError(f"no input table {name!r}")
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def landed_files(self) -> DataFrame:
        files = self.table(self.files)
        if not self.selection:
            return files
        ids = self.selected_catalogue.select(F.col("id").alias("dataset_id"))
        return join_small(files, ids, "dataset_id", "left_semi")

    @property
    def catalogue_pages(self) -> DataFrame:
        return self.table("catalogue_pages")

    # --- catalogue ----------------------------------------------------------------

    @cached_property
    def catalogue(self) -> DataFrame:
        return self.store.write(cat.ingest_catalogue(self.catalogue_pages), "catalogue")

    @cached_property
    def selected_catalogue(self) -> DataFrame:
        if not self.selection:
            return cat.selected_catalogue(self.catalogue)
        return self.store.write(filter_catalogue(self.catalogue, **self.selection), "selected_catalogue")

    # --- documents ----------------------------------------------------------------

    @cached_property
    def partitions(self) -> int:
        """Task count for document-level stages, from the landed bytes.

        Reads only the ``length`` column. At least two tasks per core, so the
        parse is never squeezed onto a few cores when files are small.
        """
        total = self.landed_files.agg(F.sum("length")).first()[0] or 0
        cores = self.spark.sparkContext.defaultParallelism
        tasks = max(2 * cores, math.ceil(total / BYTES_PER_PARTITION))
        files = math.ceil(tasks / MAX_BUCKETS)
        return files * math.ceil(tasks / files)

    @property
    def buckets(self) -> int:
        """Buckets of the document table, a divisor of the task count.

        Tasks and buckets follow the same hash of the document, so each task then
        writes one file of one bucket, however many tasks a bucket has.
        """
        return self.partitions // math.ceil(self.partitions / MAX_BUCKETS)

    def by_document(self, rows: DataFrame, name: str) -> DataFrame:
        """Write a stage table in the buckets of the document table: work within documents then needs no shuffle."""
        return self.store.write_buckets(rows, name, "doc_id", self.buckets)

    @cached_property
    def parsed_with_errors(self) -> DataFrame:
        """Every landed XML document parsed (or marked malformed), plus archive failures.

        Archives are opened once: their failures are rows of the same table. It
        is bucketed by document, as its tasks already are, so picking documents
        by id later moves the ids and not the documents.
        """
        xml_files = landing.landed_xml(self.landed_files, self.partitions)
        return self.by_document(docs.parse_xml(xml_files), "documents")

    @property
    def parsed(self) -> DataFrame:
        """Every XML document (bare or archive member), parsed or marked malformed."""
        return docs.without_archive_errors(self.parsed_with_errors)

    @property
    def archive_errors(self) -> DataFrame:
        return docs.archive_errors(self.parsed_with_errors)

    @property
    def documents(self) -> DataFrame:
        """Well-formed parsed documents."""
        return self.parsed.where(F.col("txc").isNotNull())

    @cached_property
    def current(self) -> DataFrame:
        return self.store.write(docs.current_documents(self.documents), "current_documents")

    @property
    def current_documents(self) -> DataFrame:
        """Parsed current documents (one per dataset and file name), read from their buckets."""
        keep = self.current.select("doc_id").hint("shuffle_hash")
        return self.documents.join(keep, "doc_id", "left_semi")

    @cached_property
    def selected_documents(self) -> DataFrame:
        """Current documents of published, standard-compliant datasets."""
        ids = self.selected_catalogue.select(F.col("id").alias("dataset_id"))
        return join_small(self.current_documents, ids, "dataset_id", "left_semi")

    def partly_parsed(self, schema: StructType, name: str) -> DataFrame:
        """The selected documents with the parts in ``schema``.

        Keeping fewer parts makes parsing much faster, but documents that are parsed in full already are not parsed again.
        """
        if "parsed_with_errors" in vars(self):
            return self.selected_documents
        xml_files = landing.landed_xml(self.landed_files, self.partitions)
        parsed = self.by_document(docs.parse_xml(xml_files, schema), name)
        documents = docs.without_archive_errors(parsed).where(F.col("txc").isNotNull())
        current = self.store.write(docs.current_documents(documents), f"current_{name}")
        kept = documents.join(current.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")
        ids = self.selected_catalogue.select(F.col("id").alias("dataset_id"))
        return join_small(kept, ids, "dataset_id", "left_semi")

    @cached_property
    def service_documents(self) -> DataFrame:
        """The selected documents with the parts that service lines need."""
        return self.partly_parsed(SERVICE_DOCUMENT, "service_documents")

    @cached_property
    def journey_documents(self) -> DataFrame:
        """The selected documents with the parts that journeys and their run times need."""
        return self.partly_parsed(JOURNEY_DOCUMENT, "journey_documents")

    @property
    def resolved_journeys(self) -> DataFrame:
        """Patterns and journeys of the selected documents, without stops and days."""
        if "resolved_current" in vars(self):
            return self.resolved
        return st.resolve_journeys(self.journey_documents)

    @cached_property
    def resolved_current(self) -> DataFrame:
        """Every current document with its ids resolved (stops, patterns, journeys).

        Resolution is the costliest step after parsing and every stop-level
        job reads it, so it is written once; the error report needs it for
        all current documents, the extracts for the selected ones.
        """
        return self.by_document(st.resolve_documents(self.current_documents), "resolved_documents")

    @cached_property
    def resolved(self) -> DataFrame:
        """Resolved current documents of the selected datasets."""
        ids = self.selected_catalogue.select(F.col("id").alias("dataset_id"))
        return join_small(self.resolved_current, ids, "dataset_id", "left_semi")

    # --- extracts -----------------------------------------------------------------

    @cached_property
    def service_line_areas(self) -> DataFrame:
        rows = sl.document_rows(self.service_documents)
        catalogue = self.selected_catalogue.select(F.col("id").alias("dataset_id"), *sl.CATALOGUE_FIELDS)
        extract = join_small(rows, catalogue, "dataset_id", "inner").select(*sl.SERVICE_LINE_AREA_COLUMNS)
        return self.store.write(extract, "service_line_areas")

    def service_lines(self, as_of) -> DataFrame:
        return sl.service_lines(self.service_line_areas, as_of)

    @cached_property
    def stop_times(self) -> DataFrame:
        return self.by_document(st.stop_times(self.resolved), "stop_times")

    @cached_property
    def hops(self) -> DataFrame:
        """Consecutive stop pairs of every journey with their scheduled time."""
        return self.store.write(st.journey_hops(self.resolved), "hops")

    @cached_property
    def timetables(self) -> DataFrame:
        """Long-form outbound and inbound grids of every selected document."""
        headers = tt.timetable_headers(st.journeys_with_days(self.resolved))
        grids = tt.build_timetables(self.stop_times, headers, self.declared_stops)
        return self.by_document(grids, "timetables")

    def timetable(self, doc_id: str) -> DataFrame:
        """The grids of one selected document, without building those of all others."""
        one = self.resolved.where(F.col("doc_id") == doc_id)
        headers = tt.timetable_headers(st.journeys_with_days(one))
        return self.store.write(tt.build_timetables(st.stop_times(one), headers, st.declared_stops(one)), f"timetable-{uuid.uuid4().hex[:8]}")

    @cached_property
    def declared_stops(self) -> DataFrame:
        return st.declared_stops(self.resolved)

    # --- register and lookups ---------------------------------------------------

    @cached_property
    def register(self) -> DataFrame:
        return self.store.write(reg.ingest_register(self.table("service_register")), "register")

    @property
    def area_lookup(self) -> DataFrame:
        return reg.read_area_lookup(self.table("authority_areas"))

    @property
    def gazetteer(self) -> DataFrame:
        return self.table("stop_points")

    # --- errors -------------------------------------------------------------------

    def ingest_errors(self) -> DataFrame:
        """Every input the run could not use, with the stage that rejected it."""
        parts = [
            landing.unsupported_files(self.landed_files),
            self.archive_errors,
            docs.malformed_errors(self.parsed_with_errors),
            sl.empty_documents(self.current_documents),
            st.unresolved_journeys(self.resolved_current),
        ]
        out = parts[0].select(*ERROR_COLUMNS)
        for p in parts[1:]:
            out = out.unionByName(p.select(*ERROR_COLUMNS))
        return out


_CORPORA: dict[tuple, Corpus] = {}


def folder_state(spark: SparkSession, folder: str) -> tuple:
    """What changes when files land in the input folder: per table its time, bytes and number of files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return ()
    state = []
    for table in fs.listStatus(path):
        content = fs.getContentSummary(table.getPath())
        state.append((table.getPath().getName(), table.getModificationTime(), content.getLength(), content.getFileCount()))
    return tuple(sorted(state))


def corpus(spark: SparkSession, folder: str, files: str = "txc_files", **selection) -> Corpus:
    """The session's corpus for ``folder`` and a table of landed files; stage tables are built once and anew when files have landed."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), files, repr(sorted(selection.items())), folder_state(spark, folder))
    if key not in _CORPORA:
        _CORPORA[key] = Corpus(spark, folder, selection=selection, files=files)
    return _CORPORA[key]
