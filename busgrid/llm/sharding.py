"""Sharding by a k-d tree over document metadata.

The corpus is split at weighted medians, each time along the metadata dimension
in which the part at hand is widest, until every leaf holds its share of the
bytes. Documents of similar language, source and length so end up together, and
copies of a text in one shard unless they alone outweigh it, while shards stay
equally large. Medians come from histograms that Spark counts; only
the cuts, one per split, reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busgrid.llm.common import table
from busgrid.storage import TableStore

DIMENSIONS = ("language", "origin", "length")
BINS = 4096
ROW_OVERHEAD = 16
#: Share of a shard's bytes that a split may be off for the sake of keeping equal texts together.
TOLERANCE = 0.01
SHARDS = 40


@dataclass
class Split:
    """How the part of ``shards`` shards from number ``first`` on is cut in two.

    ``cut`` is the last place of the left half: a bin of the dimension, a bin of
    text checksums in it, and a bin of document ids in that.
    """

    first: int
    shards: int
    dimension: int = 0
    cut: tuple[int, ...] = ()

    @property
    def left_shards(self) -> int:
        return self.shards // 2


def coordinates(documents: DataFrame) -> DataFrame:
    """Size, checksum and metadata coordinates, each from 0 to 4095, of every document."""
    text = F.coalesce("text", F.lit(""))
    bits = (1 << 32) // BINS

    def hashed(column: str) -> Column:
        return (F.crc32(F.coalesce(F.col(column), F.lit("")).cast("binary")) / bits).cast("int")

    return documents.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        hashed("lang").alias("language"),
        hashed("source").alias("origin"),
        F.least(F.lit(BINS - 1), F.floor(F.log2(F.octet_length(text) + F.lit(1.0)) * (BINS / 32))).cast("int").alias("length"),
        (F.crc32(text.cast("binary")) / bits).cast("int").alias("text_bin"),
        F.pmod(F.xxhash64("doc_id"), F.lit(BINS)).cast("int").alias("id_bin"),
    )


def place_copies_alike(rows: DataFrame) -> DataFrame:
    """Give copies of a text, whatever their language and source say, the same coordinates.

    Only texts whose copies differ in them are joined back, so most rows stay as they are.
    """
    both = F.col("language") * BINS + F.col("origin")
    copies = rows.groupBy("text_crc32", "size").agg(F.min(both).alias("least"), F.max(both).alias("most"))
    differing = copies.where("least < most").select("text_crc32", "size", "least")
    joined = rows.join(differing, ["text_crc32", "size"], "left")
    return joined.withColumn("language", F.coalesce(F.floor(F.col("least") / BINS).cast("int"), "language")).withColumn(
        "origin", F.coalesce((F.col("least") % BINS).cast("int"), "origin")
    ).drop("least")


def of_part(values: dict[int, float], shards: int) -> Column:
    """The value that belongs to a row's part; parts are numbered by their first shard."""
    listed = ", ".join(f"{values.get(i, 0)}{'D' * isinstance(values.get(i), float)}" for i in range(shards))
    return F.expr(f"get(array({listed}), part)")


def find_cuts(rows: DataFrame, splits: list[Split], shards: int) -> None:
    """Set each split's dimension and cut, for all parts of a level in the same passes.

    A first pass finds the dimension in which a part is widest. Three more narrow
    its weighted median down: to a bin of that dimension, to text checksums within
    the bin, which keeps equal texts together, and to document ids within those.
    Ids only split checksums that weigh more than ``TOLERANCE`` of a shard, such
    as those of a very frequent text; lighter ones stay whole on the nearer side.
    """
    widths = [(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]
    spans = {r["part"]: r for r in rows.groupBy("part").agg(F.sum("size").alias("bytes"), *widths).collect()}
    short, light = {}, {}
    for s in splits:
        span = spans.get(s.first)
        short[s.first] = span["bytes"] * s.left_shards / s.shards if span else 0.0
        s.dimension = max(range(len(DIMENSIONS)), key=lambda d: span[DIMENSIONS[d]]) if span else 0
    places = place(splits, shards)
    for depth, value in enumerate(places):
        inside = of_part({s.first: 1 for s in splits}, shards) == 1
        for outer in range(depth):
            inside &= places[outer] == of_part({s.first: s.cut[outer] for s in splits}, shards)
        bins = rows.where(inside).groupBy("part", value.alias("bin")).agg(F.sum("size").alias("bytes"))
        upto = F.sum("bytes").over(Window.partitionBy("part").orderBy("bin"))
        reached = bins.withColumn("upto", upto).where(F.col("upto") >= of_part(short, shards))
        first = reached.groupBy("part").agg(F.min(F.struct("bin", "upto", "bytes")).alias("b"))
        found = {r["part"]: r["b"] for r in first.collect()}
        for s in splits:
            at = found.get(s.first)
            if not at:
                s.cut += (0,)
                continue
            nearer_without = at["upto"] - short[s.first] > at["bytes"] / 2
            if depth == 1 and at["bytes"] <= TOLERANCE * spans[s.first]["bytes"] / s.shards:
                light[s.first] = -1 if nearer_without else BINS
            s.cut += (at["bin"] - (nearer_without and depth == 2),)
            short[s.first] -= float(at["upto"] - at["bytes"])
    for s in splits:
        s.cut = (*s.cut[:2], light.get(s.first, s.cut[2]))


def place(splits: list[Split], shards: int) -> list[Column]:
    """Where a row lies in its part: bin of the part's dimension, of the text, of the document id."""
    dimension = of_part({s.first: s.dimension for s in splits}, shards)
    return [F.get(F.array(*DIMENSIONS), dimension), F.col("text_bin"), F.col("id_bin")]


def grow_tree(rows: DataFrame, shards: int, store: TableStore) -> DataFrame:
    """Split level by level until every part is one shard; returns the rows with their ``part``."""
    rows, parts, level = rows.withColumn("part", F.lit(0)), [(0, shards)], 0
    while splits := [Split(first, n) for first, n in parts if n > 1]:
        find_cuts(rows, splits, shards)
        cuts = [of_part({s.first: s.cut[i] for s in splits}, shards) for i in range(3)]
        here = F.struct(*[p.alias(f"p{i}") for i, p in enumerate(place(splits, shards))])
        left = here <= F.struct(*[c.alias(f"p{i}") for i, c in enumerate(cuts)])
        step = of_part({s.first: s.left_shards for s in splits}, shards)
        moved = F.when(left, F.col("part")).otherwise(F.col("part") + step)
        rows = store.write(rows.withColumn("part", moved), f"shard-level-{level}")
        halves = [((s.first, s.left_shards), (s.first + s.left_shards, s.shards - s.left_shards)) for s in splits]
        parts, level = [half for pair in halves for half in pair], level + 1
    return rows


def shard_by_metadata(documents: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """Put every document into a shard: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    Takes ``doc_id``, ``text``, ``lang`` and ``source``. Without ``shards`` there
    are as many as bring each near ``target_bytes``. ``size`` is the text's UTF-8
    bytes plus 16 for the row. ``slot`` numbers a shard's rows from 0 without
    gaps. Null texts count as empty, null metadata as an empty value. Each row
    gives one row, repeated ones too; which of two equal rows comes first is open.
    """
    store = TableStore(documents.sparkSession)
    rows = store.write(coordinates(documents), "shard-coordinates")
    rows = store.write(place_copies_alike(rows), "shard-places")
    total, n = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    placed = grow_tree(rows, shards or max(1, round((total or 0) / target_bytes)), store)
    runs_per_shard = 1 + (n or 0) // 10_000_000
    placed = placed.withColumnRenamed("part", "shard").withColumn("run", F.pmod("id_bin", F.lit(runs_per_shard)))
    runs = placed.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id"))
    return (
        placed.withColumn("inside", inside)
        .join(starts, ["shard", "run"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("inside") - 1).cast("long").alias("slot"))
    )


def shard_documents(spark, folder: str) -> DataFrame:
    """All documents in forty shards of nearly equal bytes."""
    return shard_by_metadata(table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
