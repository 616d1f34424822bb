"""Write rows into files that carry their own names, all of them or none.

Spark's own writers choose the file names. This data source takes them from the
rows: ``path`` (relative to the target folder) and ``content`` (text or bytes).
Rows of one file must follow each other in one partition; they are written one
after the other, so no file has to fit into memory.
"""

from __future__ import annotations

import os
import sys
import uuid
from dataclasses import dataclass

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of content that a task holds at a time, or one row if that is longer.
BATCH_BYTES = 8 * 1024 * 1024

# Tasks get this module by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, given as a URI or as an absolute path, and the path there."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


@dataclass
class FilesWritten(WriterCommitMessage):
    files: int


class NamedFilesWriter(DataSourceWriter):
    """Tasks fill a folder beside the target, which takes the target's name when all are done.

    A file gets its name only when it is complete. A task that runs again writes
    the same names, and a failed run removes the folder it made.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.staging = f"{self.folder}.{uuid.uuid4().hex}.partial"

    def write(self, iterator) -> FilesWritten:
        files, root = filesystem(self.staging)
        name, stream, partial, count = None, None, "", 0

        def finish():
            if stream is not None:
                stream.close()
                files.move(partial, f"{root}/{name}")

        for row in iterator:
            if row["path"] != name:
                finish()
                name, count = row["path"], count + 1
                parent = os.path.dirname(f"{root}/{name}")
                files.create_dir(parent, recursive=True)
                partial = f"{parent}/.{uuid.uuid4().hex}"
                stream = files.open_output_stream(partial)
            content = row["content"]
            stream.write(content.encode() if isinstance(content, str) else bytes(content or b""))
        finish()
        return FilesWritten(count)

    def commit(self, messages) -> None:
        files, target = filesystem(self.folder)
        staging = filesystem(self.staging)[1]
        files.create_dir(staging, recursive=True)
        files.move(staging, target)

    def abort(self, messages) -> None:
        files, staging = filesystem(self.staging)
        if files.get_file_info(staging).type == fs.FileType.Directory:
            files.delete_dir(staging)


class NamedFiles(DataSource):
    """``df.write.format("named_files").mode("append").save(folder)``; the folder must be new."""

    @classmethod
    def name(cls) -> str:
        return "named_files"

    def writer(self, schema, overwrite: bool) -> NamedFilesWriter:
        folder = self.options["path"]
        files, target = filesystem(folder)
        if files.get_file_info(target).type != fs.FileType.NotFound:
            raise FileExistsError(f"{folder} exists")
        return NamedFilesWriter(folder)


def write_named_files(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` (``path``, ``content``) as files under ``folder``, which must not exist yet."""
    spark = rows.sparkSession
    spark.dataSource.register(NamedFiles)
    before = spark.conf.get(BATCH_SETTING)
    # Tasks get rows in batches; without this bound, thousands of whole files at once.
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        rows.select("path", "content").write.format("named_files").mode("append").save(folder)
    finally:
        spark.conf.set(BATCH_SETTING, before)
