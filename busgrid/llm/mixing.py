"""Mixing of sources in an order that follows target weights throughout.

Each source is cut into blocks of about equal size. If all sources ran side by
side, each as fast as its weight says, every block would start and end at a known
time. Pfair scheduling then lays all blocks in one sequence: a block may not start
before the slot in which it would start there and must be done by the slot in
which it would end, and of the blocks that may start, the one with the earliest
deadline is next. At every slot each source is then less than one block away from
its share. When a source runs out, the others go on by their weights among
themselves, so nothing is left out.

Small sources are too many to schedule one by one, so those of similar size share
blocks. Each spreads its documents evenly over the time it would run by its own
weight, and a shared block starts and ends when its documents do. So a source has
its own share whether it is mixed alone or with others.
"""

from __future__ import annotations

import heapq
import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busgrid.llm.common import table
from busgrid.storage import TableStore

BLOCKS = 2000
PIECES_PER_BLOCK = 16
#: Sources below this share of all bytes share blocks, so at most 1000 others are scheduled one by one.
SMALLEST_STREAM = 0.001
#: Steps in which the documents of a small source are spread over its time.
STEPS = 1 << 40


def lay_blocks(ends: dict[str, list[Fraction]]) -> list[tuple[str, int]]:
    """Lay all blocks in order, given when each block of a stream would end if all streams ran side by side."""
    # How many blocks are done at a time is a straight line until a stream changes its speed.
    bends = []
    for times in ends.values():
        start, offset, speed = Fraction(0), Fraction(0), Fraction(0)
        for block, end in enumerate(times):
            new = 1 / (end - start)
            if new != speed:
                bends.append((start, block - start * new - offset, new - speed))
                offset, speed = block - start * new, new
            start = end
        bends.append((start, len(times) - offset, -speed))
    bends.sort()
    done, offset, speed, k = {}, Fraction(0), Fraction(0), 0
    for time in sorted({Fraction(0)}.union(*ends.values())):
        while k < len(bends) and bends[k][0] <= time:
            offset, speed, k = offset + bends[k][1], speed + bends[k][2], k + 1
        done[time] = offset + speed * time
    waiting = sorted(
        (math.floor(done[start]), math.ceil(done[end]), stream, block)
        for stream, times in ends.items()
        for block, (start, end) in enumerate(zip([Fraction(0), *times], times, strict=False))
    )
    order, ready, k = [], [], 0
    while len(order) < len(waiting):
        while k < len(waiting) and waiting[k][0] <= len(order):
            heapq.heappush(ready, waiting[k][1:])
            k += 1
        order.append(heapq.heappop(ready)[1:])
    return order


def pfair_order(
    blocks: dict[str, int], weights: dict[str, float], shared: dict[str, list[Fraction]] | None = None
) -> list[tuple[str, int]]:
    """Lay all blocks in order: (stream, block number from 0) by slot.

    Weights are relative, and release times and deadlines exact. Streams without a
    weight or with one of zero or less follow when the others have run out, and
    weigh 1 each. For streams of several sources, ``shared`` has the times at
    which their blocks end, in blocks by weight.
    """
    shared = shared or {}
    share = {s: Fraction(weights[s]) for s in blocks if weights.get(s, 0) > 0}

    def ends(stream: str) -> list[Fraction]:
        return shared.get(stream) or [i / share.get(stream, Fraction(1)) for i in range(1, blocks[stream] + 1)]

    return lay_blocks({s: ends(s) for s in blocks if s in share}) + lay_blocks({s: ends(s) for s in blocks if s not in share})


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, blocks: int = BLOCKS) -> DataFrame:
    """Give every document a place in the mixture: ``doc_id``, ``source``, ``stream``, ``block``, ``slot``.

    ``slot`` is the place of the document's block in the whole sequence, from 0.
    ``weights`` maps sources to relative target weights; without them a source
    weighs the square root of its bytes, which lifts small sources. ``blocks`` is
    about how many blocks the corpus is cut into. Null sources mix as one source.
    Null and empty texts count 1 byte. Each row gives one row; repeated rows
    share a block. Documents of a source are spread over its blocks by hash.

    Rows are only counted and joined with the sequence, whose size ``blocks``
    bounds; a source with a third of all rows is no larger task than others.
    """
    spark = documents.sparkSession
    store = TableStore(spark)
    rows = documents.select(
        "doc_id", "source", F.greatest(F.octet_length("text"), F.lit(1)).cast("long").alias("bytes")
    )
    rows = store.write(rows, "mixing-sizes")
    sources = rows.groupBy(F.col("source").alias("name")).agg(F.sum("bytes").alias("source_bytes"))
    sources = store.write(sources, "mixing-sources")
    total = sources.agg(F.sum("source_bytes")).first()[0] or 0
    size = max(1, total // blocks)

    def pieces(size_in_bytes):
        return F.greatest(F.lit(1), F.ceil(size_in_bytes * PIECES_PER_BLOCK / size))

    named = F.lit(False) if not weights else F.coalesce(F.col("name").isin([s for s in weights if s is not None]), F.lit(None in weights))
    is_large = named | (F.col("source_bytes") >= SMALLEST_STREAM * total)
    large, same = F.broadcast(sources.where(is_large)), F.col("source").eqNullSafe(F.col("name"))
    alone = rows.join(large, same).select(
        "doc_id",
        "source",
        "bytes",
        F.concat(F.lit("source "), F.coalesce("source", F.lit("not named"))).alias("stream"),
        F.lit(None).cast("double").alias("piece_time"),
        F.pmod(F.xxhash64("doc_id"), pieces(F.col("source_bytes"))).alias("piece"),
    )
    # Small sources whose bytes have the same length in binary share a stream. It lasts as long as its largest source could.
    small = sources.where(~is_large).withColumn("bits", F.length(F.bin("source_bytes")))
    streams = small.groupBy("bits").agg(pieces(F.sum("source_bytes")).alias("pieces"))
    power = 1.0 if weights else 0.5  # bytes by weight, where the weight is 1 or the root of the bytes
    small = small.join(F.broadcast(streams), "bits").select(
        "name",
        F.concat(F.lit("small sources "), F.col("bits").cast("string")).alias("stream"),
        (F.pow(F.lit(2.0), F.col("bits") * power) / F.col("pieces")).alias("piece_time"),
        F.pow("source_bytes", F.lit(power)).alias("time"),
    )
    moment = (F.pmod(F.xxhash64("doc_id", "source"), F.lit(STEPS)) / STEPS) * F.col("time")
    together = rows.join(large, same, "left_anti").join(small, same).select(
        "doc_id", "source", "bytes", "stream", "piece_time", F.floor(moment / F.col("piece_time")).alias("piece")
    )
    placed = alone.unionByName(together)
    piece_sizes = placed.groupBy("stream", "piece").agg(F.sum("bytes").alias("bytes"), F.max("piece_time").alias("piece_time"))
    before = Window.partitionBy("stream").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("bytes").over(before), F.lit(0))
    cut = piece_sizes.select("stream", "piece", "bytes", "piece_time", F.floor(start / size).alias("cut"))
    numbered = cut.select(
        "stream",
        "piece",
        "bytes",
        "piece_time",
        (F.dense_rank().over(Window.partitionBy("stream").orderBy("cut")) - 1).alias("block"),
    )
    numbered = store.write(numbered, "mixing-blocks")
    supply, bytes_of, shared = {}, {}, {}
    found = numbered.groupBy("stream", "block").agg(
        F.sum("bytes").alias("bytes"), F.max("piece").alias("last"), F.max("piece_time").alias("piece_time")
    )
    for r in sorted(found.collect(), key=lambda r: (r["stream"], r["block"])):
        supply[r["stream"]] = r["block"] + 1
        bytes_of[r["stream"]] = bytes_of.get(r["stream"], 0) + r["bytes"]
        if r["piece_time"] is not None:
            shared.setdefault(r["stream"], []).append((r["last"] + 1) * Fraction(r["piece_time"]) / size)
    wanted = {s: math.sqrt(n) for s, n in bytes_of.items()}
    if weights:
        wanted = {f"source {'not named' if s is None else s}": w for s, w in weights.items()}
    order = pfair_order(supply, wanted, shared)
    slots = spark.createDataFrame(
        [(s, b, slot) for slot, (s, b) in enumerate(order)], "stream string, block int, slot int"
    )
    place = numbered.select("stream", "piece", "block").join(F.broadcast(slots), ["stream", "block"])
    return placed.join(place, ["stream", "piece"]).select("doc_id", "source", "stream", "block", "slot")


def mix_documents(spark, folder: str) -> DataFrame:
    """The place of every document in a mixture that lifts small sources."""
    return mix_sources(table(spark, folder, "documents"))
