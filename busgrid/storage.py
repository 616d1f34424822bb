"""Where intermediate tables live.

Stage tables (parsed documents, the catalogue, stop times, ...) are written as
Parquet under the shared folder the cluster names in ``spark.checkpoint.dir``.
Writing a stage cuts its lineage, so a lost executor only recomputes work since
the last written table, and later jobs reuse it instead of re-parsing XML.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

BUCKET_SETTINGS = {
    # Files that a task fills at a time; only beyond that it sorts its rows by bucket.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Tables in buckets of one key also stay in place when they are joined on more keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Only a single-machine session (``local`` master) without a configured
    folder gets a scratch folder of its own; on a cluster the setting is
    required, because executors must share what is written.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="busgrid-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: stage tables need a shared folder "
            "that every executor can read and write"
        )
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() (used by the iterative graph jobs) writes here.
        sc.setCheckpointDir(root)
    return root.rstrip("/")


class TableStore:
    """Writes stage tables once per run under ``<root>/busgrid/<run>/<name>``."""

    def __init__(self, spark: SparkSession, root: str | None = None, run: str | None = None):
        self.spark = spark
        self.root = (root or shared_root(spark)).rstrip("/")
        self.run = run or uuid.uuid4().hex[:12]

    def path(self, name: str) -> str:
        return f"{self.root}/busgrid/{self.run}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the named table and return the table read back."""
        target = self.path(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def write_buckets(self, df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
        """Write ``df`` as a table bucketed by ``key``, so that joins and groups on it leave its rows in place."""
        table = f"busgrid_{self.run}_{name}"
        before = {setting: self.spark.conf.get(setting) for setting in BUCKET_SETTINGS}
        for setting, value in BUCKET_SETTINGS.items():
            self.spark.conf.set(setting, value)
        try:
            df.write.mode("overwrite").bucketBy(buckets, key).option("path", self.path(name)).saveAsTable(table)
        finally:
            for setting, value in before.items():
                self.spark.conf.set(setting, value)
        return self.spark.table(table)
