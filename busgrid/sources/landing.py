"""Landed timetable files: classification, archive expansion and decoding.

Bare UTF-8 files never leave the JVM. Only zip archives and files in another
encoding pass through Python, because Spark has no zip reader and its decoder
fails on damaged text: ``mapInArrow`` opens each archive with the standard library
and streams its members out in batches bounded by bytes, so a large archive never
has to be held as one Arrow batch.
"""

from __future__ import annotations

import codecs
import io
import re
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busgrid.schemas import ARCHIVE_MEMBER

# Members are emitted in Arrow batches of at most this many bytes of content.
MEMBER_BATCH_BYTES = 8 * 1024 * 1024


def payload_kind(path: Column) -> Column:
    """'zip', 'xml' or 'unsupported' from the file extension, ignoring case."""
    p = F.lower(path)
    return F.when(p.endswith(".zip"), "zip").when(p.endswith(".xml"), "xml").otherwise("unsupported")


def distinct_landings(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per landed path; exact re-deliveries of a path collapse.

    Rows equal in path are copies, so any one of them stands for the path. The
    shuffle this needs is keyed by path, which also spreads one large dataset's
    files over many tasks for the parsing that follows. With ``partitions`` the
    shuffle has exactly that many tasks (adaptive execution keeps an explicit
    count), sized by the caller to the bytes to parse.
    """
    if partitions:
        files = files.repartition(partitions, "path")
    return files.dropDuplicates(["path"])


def classify_payloads(files: DataFrame) -> DataFrame:
    return distinct_landings(files.select("path", "dataset_id", "length")).select(
        "path", "dataset_id", payload_kind(F.col("path")).alias("kind"), "length"
    )


# Encodings whose files are UTF-8 as they are.
UTF8_NAMES = ("", "UTF-8", "UTF8", "US-ASCII", "ASCII")
_DECLARED = re.compile(rb"\s*<\?xml[^>]*?encoding\s*=\s*[\"']([A-Za-z0-9._\-]+)[\"']")
# First bytes that tell UTF-16, with and without a byte-order mark.
_UTF16 = {b"\xff\xfe": "utf-16-le", b"\xfe\xff": "utf-16-be", b"<\0": "utf-16-le", b"\0<": "utf-16-be"}


def needs_recoding(content: Column) -> Column:
    """Whether a file's first bytes or its XML declaration name another encoding than UTF-8."""
    head = F.decode(F.substring(content, F.lit(1), F.instr(content.cast("string"), "?>")), "ISO-8859-1")
    declared = F.upper(F.regexp_extract(head, r"^\s*<\?xml[^>]*?encoding\s*=\s*[\"']([A-Za-z0-9._\-]+)[\"']", 1))
    two = F.hex(F.substring(content, 1, 2))
    marked = F.hex(F.substring(content, 1, 3)) == "EFBBBF"
    other = two.isin([k.hex().upper() for k in _UTF16]) | ~declared.isin(*UTF8_NAMES)
    return F.coalesce(~marked & other, F.lit(False))


def as_utf8(content: bytes) -> bytes:
    """Recode a document by byte-order mark, else declared encoding, else leave it; damaged text gets U+FFFD."""
    if content.startswith(codecs.BOM_UTF8):
        return content
    declared = _DECLARED.match(content)
    encoding = _UTF16.get(content[:2]) or (declared[1].decode() if declared else "utf-8")
    if encoding.upper() in UTF8_NAMES:
        return content
    try:
        return content.decode(encoding, "replace").removeprefix("\ufeff").encode()
    except (LookupError, UnicodeError):  # an encoding nobody knows: the XML parser decides
        return content


def _expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: dict[str, list] = {name: [] for name in _ARROW_MEMBER.names}
    held = 0

    def emit(path, member, dataset_id, landed_at, content, size, error):
        out["path"].append(path)
        out["member"].append(member)
        out["dataset_id"].append(dataset_id)
        out["landed_at"].append(landed_at)
        out["content"].append(content)
        out["byte_size"].append(size)
        out["error"].append(error)

    def flush():
        nonlocal out, held
        batch = pa.RecordBatch.from_pydict(out, schema=_ARROW_MEMBER)
        out = {name: [] for name in _ARROW_MEMBER.names}
        held = 0
        return batch

    for batch in batches:
        # One file at a time leaves Arrow's memory, so a batch is never held twice.
        for path, dataset_id, landed_at, content in (tuple(x.as_py() for x in row) for row in zip(*batch.columns)):
            if path.lower().endswith(".xml"):
                emit(path, None, dataset_id, landed_at, as_utf8(content), len(content), None)
                held += len(content)
                if held >= MEMBER_BATCH_BYTES:
                    yield flush()
                continue
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in archive.infolist():
                        if info.is_dir() or not info.filename.lower().endswith(".xml"):
                            continue
                        try:
                            data = archive.read(info)
                        except Exception as exc:  # a damaged member is reported, the rest carries on
                            emit(path, info.filename, dataset_id, landed_at, None, None, f"unreadable member: {exc}")
                            continue
                        emit(path, info.filename, dataset_id, landed_at, as_utf8(data), len(data), None)
                        held += len(data)
                        if held >= MEMBER_BATCH_BYTES:
                            yield flush()
            except Exception as exc:  # not a readable archive
                emit(path, None, dataset_id, landed_at, None, None, f"unreadable archive: {type(exc).__name__}: {exc}")
    if out["path"]:
        yield flush()


_ARROW_MEMBER = pa.schema(
    [
        ("path", pa.string()),
        ("member", pa.string()),
        ("dataset_id", pa.int64()),
        ("landed_at", pa.timestamp("us", tz="UTC")),
        ("content", pa.binary()),
        ("byte_size", pa.int64()),
        ("error", pa.string()),
    ]
)


# Ship this module's archive reader with the task by value, so executors run it
# without the package installed on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def archive_members(zips: DataFrame) -> DataFrame:
    """One row per '.xml' member of each archive, in UTF-8; unreadable archives give an error row.

    A bare XML file gives one row without a member.
    """
    return zips.select("path", "dataset_id", "landed_at", "content").mapInArrow(_expand_batches, ARCHIVE_MEMBER)


def landed_xml(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Turn landed files into XML documents, in one pass over the archives.

    A document row holds ``doc_id`` (the path, or path '!' member), the path,
    member, dataset id, landing time, stored byte size and the raw bytes, with
    a null ``archive_error``. An unreadable archive or member gives a row with
    no content and the reason in ``archive_error``, so archives are opened
    once and their errors travel with the documents.
    """
    # Both kinds of file are told apart before the shuffle, so that they share it.
    told = files.withColumns({"kind": payload_kind(F.col("path")), "recode": needs_recoding(F.col("content"))})
    landed = distinct_landings(told.where("kind != 'unsupported'"), partitions)
    recode = F.col("recode")
    bare = landed.where((F.col("kind") == "xml") & ~recode).select(
        F.col("path").alias("doc_id"),
        "path",
        F.lit(None).cast("string").alias("member"),
        "dataset_id",
        "landed_at",
        F.octet_length("content").cast("bigint").alias("byte_size"),
        "content",
        F.lit(None).cast("string").alias("archive_error"),
    )
    members = archive_members(landed.where((F.col("kind") == "zip") | ((F.col("kind") == "xml") & recode)))
    from_zip = members.select(
        F.when(F.col("error").isNull(), F.concat_ws("!", "path", "member")).alias("doc_id"),
        "path",
        "member",
        "dataset_id",
        "landed_at",
        "byte_size",
        "content",
        F.col("error").alias("archive_error"),
    )
    if partitions:
        # One archive is opened by one task, but its members are spread over
        # all parse tasks, so a dataset shipped as one huge archive does not
        # leave a single task parsing all of it.
        from_zip = from_zip.repartition(partitions, "doc_id")
    return bare.unionByName(from_zip)


def unsupported_files(files: DataFrame) -> DataFrame:
    """Landed files that are neither zip archives nor XML documents."""
    return (
        distinct_landings(files.select("path"))
        .where(payload_kind(F.col("path")) == "unsupported")
        .select(
            "path",
            F.lit(None).cast("string").alias("member"),
            F.lit("unsupported").alias("stage"),
            F.lit(None).cast("int").alias("item"),
            F.lit("neither a zip archive nor an XML document").alias("reason"),
        )
    )


def decode_xml(content: Column) -> Column:
    """The text of UTF-8 bytes, without a byte-order mark.

    Invalid byte sequences become U+FFFD instead of failing the task; the
    document is then judged by the XML parser like any other.
    """
    marked = F.hex(F.substring(content, 1, 3)) == "EFBBBF"
    body = F.when(marked, F.substring(content, F.lit(4), F.octet_length(content))).otherwise(content)
    return F.make_valid_utf8(body.cast("string"))


# --- reference SQL ------------------------------------------------------------------
# DuckDB statements of what the landing-table jobs return.

CLASSIFY_PAYLOADS_SQL = """
SELECT path, any_value(dataset_id) AS dataset_id,
       CASE WHEN lower(path) LIKE '%.zip' THEN 'zip' WHEN lower(path) LIKE '%.xml' THEN 'xml'
            ELSE 'unsupported' END AS kind,
       any_value(length) AS length
FROM txc_files GROUP BY path
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT path, COUNT(*) AS deliveries, MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at,
       COUNT(DISTINCT md5(content)) = 1 AS same_content
FROM txc_files GROUP BY path HAVING COUNT(*) > 1
"""

DAILY_LANDINGS_SQL = """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, dataset_id, COUNT(*) AS files, SUM(length) AS bytes
FROM txc_files GROUP BY ALL
"""
