"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\v\f\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; pure ASCII texts take the built-in fast path."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def slices(batch: pa.RecordBatch, most_bytes: int | None) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive parts of about ``most_bytes``; a longer row is a part of its own."""
    if not most_bytes or batch.nbytes <= most_bytes or batch.num_rows < 2:
        yield batch
        return
    middle = batch.num_rows // 2
    yield from slices(batch.slice(0, middle), most_bytes)
    yield from slices(batch.slice(middle), most_bytes)


def map_rows(
    df: DataFrame,
    schema: str,
    make: Callable[[], Callable[[dict[str, list]], dict[str, list]]],
    batch_bytes: int | None = None,
) -> DataFrame:
    """Map column lists to column lists, one Arrow batch at a time.

    ``make`` runs once per task and returns the function for its batches, so
    that dictionaries and models are built once, not per batch. The output has
    the columns of ``schema``, which the function returns as equally long lists.
    With ``batch_bytes``, larger batches are handed over in parts of that size, so
    that memory follows the bytes and not the number of rows.
    """

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch, batch_bytes):
                out = work({name: part.column(i).to_pylist() for i, name in enumerate(part.schema.names)})
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)
