"""Line deduplication over the whole corpus.

Hashes of lines are range-partitioned and sorted, so that all holders of a line
follow each other, the document that keeps it first. One pass over each range
decides which positions go. Its result is a compressed bitmap per document that
says which lines stay; texts are only touched when a bitmap is applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busgrid.llm.common import SPACE, map_rows, table
from busgrid.storage import TableStore

MIN_CHARS = 20
MIN_DOCUMENTS = 3

DECISION = pa.schema(
    [
        ("kind", pa.string()),
        ("high", pa.int64()),
        ("low", pa.int64()),
        ("doc_id", pa.int64()),
        ("positions", pa.list_(pa.int32())),
        ("holders", pa.int64()),
    ]
)


def line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct long line: the line's 128-bit hash and its positions."""

    def make():
        def keys(rows):
            out: dict[str, list] = {"high": [], "low": [], "doc_id": [], "positions": []}
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                places: dict[int, list[int]] = {}
                for i, line in enumerate(text.split("\n")):
                    line = line.strip(SPACE)
                    if len(line) >= min_chars:
                        places.setdefault(xxhash.xxh3_128_intdigest(line.encode().lower()), []).append(i)
                for key, positions in places.items():
                    out["high"].append((key >> 64) - (1 << 63))
                    out["low"].append((key & ((1 << 64) - 1)) - (1 << 63))
                    out["doc_id"].append(doc_id)
                    out["positions"].append(positions)
            return out

        return keys

    known = documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    return map_rows(known.select("doc_id", "text"), "high long, low long, doc_id long, positions array<int>", make)


class RangeScan:
    """Streams one sorted range of line keys and decides which positions are dropped.

    Holders of a key come in falling order of doc_id. A key that lies inside the
    range is decided here. The range's first and last key may go on in its
    neighbours: for those it reports how many holders it saw and the largest
    (``holders`` rows), and leaves undecided rows ``open``.
    """

    def __init__(self, min_documents: int):
        self.need = min_documents
        self.key, self.first, self.top, self.last, self.seen = None, True, None, None, 0
        self.waiting: list[tuple[int, list[int]]] = []
        self.out: list[tuple] = []

    def add(self, key: tuple[int, int], doc_id: int, positions: list[int]) -> None:
        if key != self.key:
            if self.key is not None:
                self.close(edge=self.first)
                self.first = False
            self.key, self.top, self.last, self.seen, self.waiting = key, doc_id, None, 0, []
        self.seen += doc_id != self.last
        self.last = doc_id
        if self.first:
            self.out.append(("open", *key, doc_id, positions, None))
        elif self.seen < self.need:
            self.waiting.append((doc_id, positions))
        else:
            self.decide()
            if doc_id != self.top:
                self.out.append(("drop", *key, doc_id, positions, None))

    def decide(self) -> None:
        self.out += [("drop", *self.key, doc, places, None) for doc, places in self.waiting if doc != self.top]
        self.waiting = []

    def close(self, edge: bool) -> None:
        """End the current key; at an edge of the range, report it instead of deciding."""
        if edge and self.key is not None:
            self.out += [("open", *self.key, doc, places, None) for doc, places in self.waiting]
            self.out.append(("holders", *self.key, self.top, None, self.seen))
        self.waiting = []

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.out, strict=True)) or [[] for _ in DECISION]
        self.out = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(columns, DECISION, strict=True)], schema=DECISION
        )


def scan_ranges(keys: DataFrame, min_documents: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = RangeScan(min_documents)
        for batch in batches:
            high, low, docs, places = (batch.column(i).to_pylist() for i in range(4))
            for row in zip(zip(high, low, strict=True), docs, places, strict=True):
                scan.add(*row)
            yield scan.take()
        scan.close(edge=True)
        yield scan.take()

    order = ["high", "low", F.col("doc_id").desc()]
    return (
        keys.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(run, "kind string, high long, low long, doc_id long, positions array<int>, holders long")
    )


def pack(positions: list[int]) -> bytes:
    """A compressed bitmap with a set bit for each dropped line, up to the last of them."""
    bits = np.zeros(max(positions) + 1, dtype=bool)
    bits[positions] = True
    return zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1)


def dropped_lines(bitmap: bytes | None) -> set[int]:
    if not bitmap:
        return set()
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8), bitorder="little")
    return set(np.flatnonzero(bits).tolist())


def repeated_line_bitmaps(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Find lines that many documents share; return ``doc_id`` and ``drop_bitmap`` of documents that lose some.

    Lines count as equal apart from outer white space and the case of A-Z. A line
    of ``min_chars`` code points or more that ``min_documents`` documents hold
    stays in the one with the largest doc_id, at each of its positions, and goes
    everywhere else. Documents without a row keep all lines, among them those
    with a null text or doc_id. Rows with the same doc_id count as one document.

    The holders of a very frequent line spread over many ranges. Each range
    reports at most two keys that may go on elsewhere, so the table that settles
    them is tiny and is broadcast.
    """
    decisions = TableStore(documents.sparkSession).write(
        scan_ranges(line_keys(documents, min_chars), min_documents), "line-decisions"
    )
    key = ["high", "low"]
    # Neighbouring ranges never share a (line, doc_id) pair, so their counts add up.
    settled = (
        decisions.where("kind = 'holders'")
        .groupBy(*key)
        .agg(F.sum("holders").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents)
    )
    late = decisions.where("kind = 'open'").join(F.broadcast(settled), key).where("doc_id <> keeper")
    dropped = decisions.where("kind = 'drop'").select("doc_id", "positions").unionByName(late.select("doc_id", "positions"))
    grouped = dropped.groupBy("doc_id").agg(F.flatten(F.collect_list("positions")).alias("positions"))

    def make():
        return lambda rows: {"doc_id": rows["doc_id"], "drop_bitmap": [pack(p) for p in rows["positions"]]}

    return map_rows(grouped, "doc_id long, drop_bitmap binary", make)


def apply_line_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Cut the dropped lines out: ``doc_id``, ``n_lines`` (before), ``n_dropped`` and the remaining ``text``.

    A null or empty text is one empty line and gives an empty text.
    """

    def make():
        def cut(rows):
            out: dict[str, list] = {"doc_id": rows["doc_id"], "n_lines": [], "n_dropped": [], "text": []}
            for text, bitmap in zip(rows["text"], rows["drop_bitmap"], strict=True):
                drop = dropped_lines(bitmap)
                lines = (text or "").split("\n")
                kept = [line for i, line in enumerate(lines) if i not in drop] if drop else lines
                out["n_lines"].append(len(lines))
                out["n_dropped"].append(len(lines) - len(kept))
                out["text"].append("\n".join(kept) if drop else text or "")
            return out

        return cut

    marked = documents.select("doc_id", "text").join(bitmaps, "doc_id", "left")
    return map_rows(marked, "doc_id long, n_lines long, n_dropped long, text string", make)


def drop_repeated_lines(spark, folder: str) -> DataFrame:
    """How many lines each document loses as repeated elsewhere, and the digest of what stays."""
    documents = table(spark, folder, "documents")
    kept = apply_line_bitmaps(documents, repeated_line_bitmaps(documents))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
