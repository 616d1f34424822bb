"""Join helpers that broadcast only sides of a proven size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows and its rows, as
# JSON text, at most this many bytes. Dimension tables here (datasets,
# authorities, areas, current document ids) hold one row per real-world entity;
# above either bound the join falls back to a shuffled join.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def side_size(small: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of ``small`` in one pass; bytes are the rows' JSON text length.

    JSON text is never shorter than the values it holds, so the byte figure is
    an upper estimate of what a broadcast ships.
    """
    row = F.to_json(F.struct(*[F.col(c) for c in small.columns]))
    r = small.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length(row)).alias("b")).first()
    return int(r["n"]), int(r["b"] or 0)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only after measuring it.

    The measurement runs on ``small`` alone, which is a stage table or a
    projection of one, so the check is cheap. Above either bound Spark plans the
    join itself (sort-merge, or a broadcast that adaptive execution proves safe
    at run time).
    """
    n, size = side_size(small)
    side = F.broadcast(small) if n <= max_rows and size <= max_bytes else small
    return big.join(side, on, how)
