"""Approximate nearest vectors by inner product, with balanced posting lists.

A bounded sample is halved again and again at the median, which gives centroids
of about equally many vectors. Every vector goes to the list of its nearest
centroid, and near a border to some more lists. A query walks a graph of the
centroids to the nearest ones and reads the lists that are not much farther than
the nearest. How much farther is measured: it is the least ratio at which sample
queries find the wanted share of their true neighbours. Copies of a vector count
once in all this, so frequent vectors do not hide what the others need.

The largest inner product becomes the smallest distance by one more dimension,
which lifts every vector to the length of the longest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from busgrid.llm.common import table
from busgrid.storage import TableStore

NEIGHBOURS = 20
#: Vectors per list to aim at; small tables still get up to ``LEAST_LISTS`` lists.
LIST_SIZE = 4096
LEAST_LISTS, MOST_LISTS = 64, 16_384
#: Vectors that the centroids and the ratio are fitted on, per list and at least.
SAMPLE_PER_LIST, LEAST_SAMPLE = 8, 20_000
#: A vector is copied to at most this many lists whose centroids are this much farther than the nearest.
COPIES, BORDER = 4, 1.1
#: Share of the true neighbours that sample queries must find.
RECALL = 0.99
SAMPLE_QUERIES = 500
DEGREE = 16
#: A longer list is searched in pieces of this many vectors, each against so many queries at a time.
PIECE_VECTORS, PIECE_QUERIES = 65_536, 16_384


def halved(sample: np.ndarray, parts: int) -> np.ndarray:
    """Means of ``parts`` equally large parts; the largest is cut at the median of its widest direction."""
    groups = [np.arange(len(sample))]
    while len(groups) < parts:
        groups.sort(key=len)
        rows = groups.pop()
        around = sample[rows] - sample[rows].mean(axis=0)
        widest = around[np.argmax((around**2).sum(axis=1))]
        for _ in range(5):
            widest = around.T @ (around @ widest)
            widest /= np.linalg.norm(widest) or 1.0
        order = rows[np.argsort(around @ widest, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    return np.array([sample[rows].mean(axis=0) for rows in groups])


def _squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of each vector to its own row of centroids (rows, some, dimensions)."""
    return ((centroids - vectors[:, None]) ** 2).sum(axis=2)


class CentroidGraph:
    """Centroids, each linked to its nearest ones, searched from the nearest of some that lie all over.

    Links rarely leave a dense group of centroids, so one start would not do.
    """

    def __init__(self, centroids: np.ndarray, degree: int = DEGREE):
        self.centroids = centroids
        lists = len(centroids)
        squares = (centroids**2).sum(axis=1)
        near = []
        for start in range(0, lists, 1024):
            part = centroids[start : start + 1024]
            near.append(np.argsort(squares - 2 * part @ centroids.T, axis=1)[:, : degree + 1])
        # A ring through all centroids keeps every one within reach.
        self.links = np.c_[np.concatenate(near), (np.arange(lists) + 1) % lists]
        self.entries = np.arange(0, lists, max(1, lists // max(LEAST_LISTS, 4 * math.isqrt(lists))))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each vector and their distances, nearest first.

        Each step opens the nearest centroid not yet opened among the best ``width``.
        """
        rows = np.arange(len(vectors))
        width = min(width, len(self.centroids))
        seen = np.zeros((len(vectors), len(self.centroids)), dtype=bool)
        seen[:, self.entries] = True
        starts = self.centroids[self.entries]
        first = self.entries[np.argsort((starts**2).sum(axis=1) - 2 * vectors @ starts.T, axis=1)[:, :width]]
        best = np.full((len(vectors), width), self.entries[0])
        best[:, : first.shape[1]] = first
        far = np.full((len(vectors), width), np.inf)
        far[:, : first.shape[1]] = _squares(vectors, self.centroids[first])
        opened = np.isinf(far)
        while len(rows):
            at = np.argmin(opened[rows], axis=1)
            rows_at = (rows, at)
            links = self.links[best[rows_at]]
            opened[rows_at] = True
            known = seen[rows[:, None], links]
            # The ring may repeat a link; only its first copy counts.
            known[:, -1] |= (links[:, :-1] == links[:, -1:]).any(axis=1)
            seen[rows[:, None], links] = True
            found = np.where(known, np.inf, _squares(vectors[rows], self.centroids[links]))
            distance = np.c_[far[rows], found]
            order = np.argsort(distance, axis=1, kind="stable")[:, :width]
            far[rows] = np.take_along_axis(distance, order, axis=1)
            best[rows] = np.take_along_axis(np.c_[best[rows], links], order, axis=1)
            done = np.c_[opened[rows], np.isinf(found)]
            opened[rows] = np.take_along_axis(done, order, axis=1)
            rows = rows[~opened[rows].all(axis=1)]
        return best, np.sqrt(far)


@dataclass
class PostingLists:
    """What tasks need to know of the index: the centroids' graph, the longest vector and the pruning ratio."""

    graph: CentroidGraph
    longest: float
    ratio: float = 1.0
    width: int = 1

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0)
        return np.c_[vectors, np.sqrt(rest)]

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists that hold each vector, as pairs of row and list.

        A further list takes a copy only if the vector is nearer to its centroid
        than that is to the ones chosen before; lists side by side would not help a search.
        """
        lifted = self.lifted(vectors)
        best, far = self.graph.search(lifted, 4 * COPIES)
        centroids = self.graph.centroids
        chosen = np.zeros(best.shape, dtype=bool)
        chosen[:, 0] = True
        for k in range(1, best.shape[1]):
            fits = (far[:, k] <= BORDER * far[:, 0]) & (chosen.sum(axis=1) < COPIES)
            apart = np.sqrt(_squares(centroids[best[:, k]], centroids[best[:, :k]]))
            chosen[:, k] = fits & ~(chosen[:, :k] & (apart < far[:, k : k + 1])).any(axis=1)
        rows, at = np.nonzero(chosen)
        return rows, best[rows, at]

    def lists_for(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists to read for each query, as pairs of row and list."""
        best, far = self.graph.search(np.c_[queries, np.zeros(len(queries))], self.width)
        rows, at = np.nonzero(far <= self.ratio * far[:, :1])
        return rows, best[rows, at]


def fit_lists(
    sample: np.ndarray, queries: np.ndarray, longest: float, lists: int, neighbours: int = NEIGHBOURS, recall: float = RECALL
) -> PostingLists:
    """Centroids of the sample, and the pruning ratio at which the queries find their neighbours in it.

    Centroids are nearer to the vectors they come from than to others, and neighbours
    are farther apart in a sample, so this ratio errs on the side of reading more lists.
    """
    distinct, place = np.unique(np.r_[sample, queries], axis=0, return_inverse=True)
    place = place.reshape(-1)
    drawn, asked = np.unique(place[: len(sample)]), np.unique(place[len(sample) :])
    sample, queries = distinct[drawn], distinct[asked]
    lists = min(lists, max(1, len(sample)))
    index = PostingLists(CentroidGraph(np.zeros((1, distinct.shape[1] + 1))), longest)
    index.graph = CentroidGraph(halved(index.lifted(sample), lists))
    count = min(neighbours, len(sample) - 1)
    if count < 1 or lists < 2 or not len(queries):
        index.ratio, index.width = np.inf, lists
        return index
    scores = queries @ sample.T
    scores[asked[:, None] == drawn] = -np.inf
    true = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    held = np.zeros((len(sample), lists), dtype=bool)
    for start in range(0, len(sample), 2048):
        rows, at = index.lists_of(sample[start : start + 2048])
        held[start + rows, at] = True
    centroids = index.graph.centroids
    from_query = np.array([np.sqrt(((centroids - q) ** 2).sum(axis=1)) for q in np.c_[queries, np.zeros(len(queries))]])
    # For each true neighbour, the ratio at which the first of its lists is read.
    ratio = from_query / np.maximum(from_query.min(axis=1, keepdims=True), 1e-300)
    needed = np.sort([np.where(held[near], far, np.inf).min(axis=1) for near, far in zip(true, ratio, strict=True)], axis=None)
    index.ratio = float(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)]) * (1 + 1e-12)
    index.width = int((ratio <= index.ratio).sum(axis=1).max())
    # A narrow search of the graph can miss near lists; it is widened until the queries find their share.
    while index.width < lists:
        read = np.zeros((len(queries), lists), dtype=bool)
        read[index.lists_for(queries)] = True
        if np.mean([(held[near] & some).any(axis=1).mean() for near, some in zip(true, read, strict=True)]) >= recall:
            break
        index.width = min(2 * index.width, lists)
    return index


def usable(vector: Column, size: int | None = None) -> Column:
    """Whether a vector has finite components only, not all zero, and the given number of them."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    right_size = F.size(vector) == size if size else F.size(vector) > 0
    return F.coalesce(right_size & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _drawn(vectors: DataFrame, share: float) -> np.ndarray:
    """About this share of the vectors, chosen by a hash of the id."""
    chosen = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))
    return _matrix(vectors.where(chosen).select("id", "vector").toArrow().sort_by("id")["vector"])


def in_lists(vectors: DataFrame, index: PostingLists, reading: bool) -> DataFrame:
    """Each vector with the lists that hold it or, for ``reading``, that a query reads: ``list``, ``id``, ``vector``."""

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                rows, lists = (index.lists_for if reading else index.lists_of)(_matrix(part.column(1)))
                taken = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int32()), *taken.columns], ["list", "id", "vector"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(run, f"list int, id long, vector {kind}")


def nearest_in_piece(queries: pa.Table, vectors: pa.Table, neighbours: int) -> pa.Table:
    """The nearest vectors of one piece of a list for each of its queries, ties to the smaller id."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and vectors.num_rows:
        ids = vectors["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, held = ids[order], _matrix(vectors["vector"])[order]
        firsts = np.flatnonzero(np.r_[True, np.diff(ids) > 0])
        asked, points = queries["id"].to_numpy(), _matrix(queries["vector"])
        step = max(1, (1 << 22) // len(ids))
        for start in range(0, len(asked), step):
            some, who = points[start : start + step], asked[start : start + step]
            scores = some @ held.T
            scores[who[:, None] == ids] = -np.inf
            # An id with several vectors counts once, by the nearest.
            by_id = np.maximum.reduceat(scores, firsts, axis=1) if len(firsts) < len(ids) else scores
            count = min(neighbours, by_id.shape[1])
            least = -np.partition(-by_id, count - 1, axis=1)[:, count - 1 : count]
            # Products of a matrix are rounded differently by place, so close ones are computed again, alike for all.
            margin = 1e-12 * np.linalg.norm(some, axis=1, keepdims=True) * np.sqrt((held**2).sum(axis=1).max())
            row, at = np.nonzero((scores >= least - margin) & (scores > -np.inf))
            out.append((who[row], ids[at], (some[row] * held[at]).sum(axis=1)))
    query, found, score = (np.concatenate(x) for x in zip(*out, strict=True)) if out else ([], [], [])
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(found, pa.int64()), "score": pa.array(score, pa.float64())})


def nearest_vectors(
    queries: DataFrame, vectors: DataFrame, neighbours: int = NEIGHBOURS, lists: int | None = None, recall: float = RECALL
) -> DataFrame:
    """The vectors with the largest inner product with each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; further columns are ignored. A
    vector is no neighbour of a query with the same id. Ties go to the smaller
    ``vec_id``. Every vector is indexed; only the centroids and the pruning ratio
    come from a sample (``SAMPLE_PER_LIST``, ``LEAST_SAMPLE``). Neighbours are
    exact among the lists a query reads, which hold the share ``recall`` of the true ones on the sample.

    Rows take no part whose id or vector is null, whose vector is zero or holds a
    null or non-finite component, or whose length is not the table's most frequent
    one. Rows that repeat an id count as one, by the vector nearest to the query.
    Queries without any candidate have no row. An empty table gives an empty result.

    A list that holds many vectors, such as copies of one, is searched in pieces by several tasks.
    """
    store = TableStore(vectors.sparkSession)
    found = "query_id long, rank int, vec_id long, score double"
    rows, asked = (
        df.where("vec_id is not null").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")) for df in (vectors, queries)
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    sizes = rows.where(usable(F.col("vector"))).groupBy(F.size("vector").alias("size"))
    common = sizes.agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest")).agg(F.max(F.struct("n", "size", "longest")).alias("m")).first()["m"]
    if not common:
        return vectors.sparkSession.createDataFrame([], found)
    total, size, longest = common
    rows, asked = (df.where(usable(F.col("vector"), size)) for df in (rows, asked))
    lists = lists or max(1, min(total // LEAST_LISTS, max(LEAST_LISTS, total // LIST_SIZE), MOST_LISTS))
    drawn = _drawn(rows, max(LEAST_SAMPLE, SAMPLE_PER_LIST * lists) / total)
    index = fit_lists(drawn, _drawn(asked, SAMPLE_QUERIES / max(1, asked.count())), longest, lists, neighbours, recall)

    held = store.write(in_lists(rows, index, reading=False), "posting-lists")
    read = store.write(in_lists(asked, index, reading=True), "lists-to-read")
    # One row per list, so at most MOST_LISTS.
    pieces = held.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PIECE_VECTORS).cast("int").alias("pieces"))
    blocks = read.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PIECE_QUERIES).cast("int").alias("blocks"))
    cuts = F.broadcast(store.write(pieces.join(blocks, "list"), "list-cuts"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), own).cast("int").alias(own)
        all_others = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return df.join(cuts, "list").select("list", mine, "id", "vector", other).select("list", own, "id", "vector", all_others)

    keys = ["list", "pieces", "blocks"]
    near = (
        dealt(read, "blocks", "pieces")
        .groupBy(*keys)
        .cogroup(dealt(held, "pieces", "blocks").groupBy(*keys))
        .applyInArrow(lambda q, v: nearest_in_piece(q, v, neighbours), "query_id long, vec_id long, score double")
    )
    # Copies of a vector meet here: all hits of a query are in one place, and each id counts once.
    best = near.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def neighbours_of_sampled_vectors(spark, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)
