"""Ordered per-key scans that stay balanced when one key is hot.

A window partitioned by a key puts all of that key's rows in one task. When a
single file or dataset holds a large share of all rows (many re-deliveries of
one file, one dataset fetched over and over), that task holds the whole group
and the job waits on it. These scans split each key's ordered rows into
contiguous chunks with a range shuffle on (key, order), scan every chunk on its
own, and carry the running state across chunk boundaries from a per-chunk
summary, which has at most one row per chunk.

Both scans expect at most one row per (key, order) value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busgrid.storage import TableStore

CHUNK = "_chunk"


def _chunked(df: DataFrame, keys: list[str], order: str, partitions: int | None) -> DataFrame:
    """Rows range-partitioned by (keys, order), tagged with their chunk number.

    Range partitioning keeps equal (key, order) values in one chunk and cuts a
    hot key's rows into contiguous runs spread over many tasks. Chunk borders are
    drawn from a sample, so the rows are written with their chunk number: the scan
    and the summary must see the same borders.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = df.repartitionByRange(n, *[F.col(k) for k in keys], F.col(order)).withColumn(
        CHUNK, F.spark_partition_id()
    )
    return TableStore(df.sparkSession).write(chunks, "ordered-chunks")


def earlier_max(
    df: DataFrame, keys: list[str], order: str, value: str, out: str, partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the max of ``value`` over the key's rows with a smaller ``order``.

    Null when no earlier row exists (or all earlier values are null);
    ``greatest`` skips nulls, so a chunk with no earlier rows of its own takes
    the carried value.
    """
    c = _chunked(df, keys, order, partitions)
    in_chunk = Window.partitionBy(*keys, CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = c.withColumn("_local", F.max(value).over(in_chunk))
    summary = c.groupBy(*keys, CHUNK).agg(F.max(value).alias("_cmax"), F.min(order).alias("_cstart"))
    before = Window.partitionBy(*keys).orderBy("_cstart").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, CHUNK, F.max("_cmax").over(before).alias("_carry"))
    return (
        _attach(local, carried, keys)
        .withColumn(out, F.greatest(F.col("_local"), F.col("_carry")))
        .drop("_local", "_carry", CHUNK)
    )


def previous_row(
    df: DataFrame, keys: list[str], order: str, columns: list[str], out: str, partitions: int | None = None
) -> DataFrame:
    """Add ``out``: a struct of ``columns`` from the key's previous row by ``order``.

    Null on the key's first row.
    """
    c = _chunked(df, keys, order, partitions)
    in_chunk = Window.partitionBy(*keys, CHUNK).orderBy(order)
    row = F.struct(*[F.col(x) for x in columns])
    local = c.withColumn("_local", F.lag(row).over(in_chunk)).withColumn(
        "_first", F.row_number().over(in_chunk) == 1
    )
    summary = c.groupBy(*keys, CHUNK).agg(
        F.max_by(row, F.col(order)).alias("_last"), F.min(order).alias("_cstart")
    )
    chunks = Window.partitionBy(*keys).orderBy("_cstart")
    carried = summary.select(*keys, CHUNK, F.lag("_last").over(chunks).alias("_carry"))
    return (
        _attach(local, carried, keys)
        .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_local")))
        .drop("_local", "_first", "_carry", CHUNK)
    )


def _attach(rows: DataFrame, carried: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join each row to its chunk's carried state; null keys match each other."""
    c = carried.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col(CHUNK).alias("_kc"), "_carry")
    cond = [rows[k].eqNullSafe(c[f"_k{i}"]) for i, k in enumerate(keys)] + [rows[CHUNK] == c["_kc"]]
    return rows.join(c, cond, "left").drop(*[f"_k{i}" for i in range(len(keys))], "_kc")
