"""Vector search against all inner products."""

import numpy as np
import pytest

from busgrid.llm import neighbours
from busgrid.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, id long, vector string, list int, score double"


def vectors(spark, rows):
    """An embeddings table with clashing extra columns."""
    full = [(i, v if v is None else [x if x is None else float(x) for x in v], 1, "x", 2, 3.0) for i, v in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def clustered(count, size=12, seed=3):
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(size=(30, size)) * rnd.uniform(0.5, 2, (30, 1))
    return (centres[rnd.integers(0, 30, count)] + 0.3 * rnd.normal(size=(count, size))).astype(np.float32)


def all_products(rows, asked, k):
    """The k nearest of every query, by exact double products; an id with several vectors counts by its nearest."""
    out = {}
    for q, x in asked:
        best = {}
        for i, v in rows:
            if i != q:
                score = float((np.array(x, dtype=np.float32).astype(float) * np.array(v, dtype=np.float32).astype(float)).sum())
                best[i] = max(score, best.get(i, -np.inf))
        for i, score in best.items():
            out.setdefault(q, {})[i] = max(score, out.get(q, {}).get(i, -np.inf))
    return {q: sorted(near.items(), key=lambda n: (-n[1], n[0]))[:k] for q, near in out.items()}


def found(df):
    out = {}
    for row in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        near = out.setdefault(row["query_id"], [])
        near.append((row["vec_id"], row["score"]))
        assert row["rank"] == len(near)
    return out


def test_recall_and_exact_scores(spark):
    rows = list(enumerate(clustered(3000)))
    table = vectors(spark, rows)
    near = found(nearest_vectors(table.where("vec_id % 20 = 0"), table, 20))
    true = all_products(rows, rows[::20], 20)
    assert near.keys() == true.keys() and all(len(n) == 20 for n in near.values())
    shared = [len(dict(near[q]).keys() & dict(true[q]).keys()) for q in true]
    assert np.mean(shared) >= 0.9 * 20
    held = dict(rows)
    for q, hits in near.items():
        assert all(s == pytest.approx(float(held[q].astype(float) @ held[i].astype(float)), abs=1e-9) for i, s in hits)


def test_every_list_read_is_exact_with_copies_in_pieces(spark, monkeypatch):
    # Half of the rows are one vector, so its list is searched in many pieces.
    monkeypatch.setattr(neighbours, "PIECE_VECTORS", 40)
    monkeypatch.setattr(neighbours, "PIECE_QUERIES", 15)
    points = clustered(400)
    rows = list(enumerate(points)) + [(1000 + i, points[7]) for i in range(400)]
    table = vectors(spark, rows)
    near = found(nearest_vectors(table.where("vec_id % 10 = 0"), table, 7, lists=5, recall=1.0))
    true = all_products(rows, [r for r in rows if r[0] % 10 == 0], 7)
    assert near.keys() == true.keys()
    assert np.mean([[i for i, _ in near[q]] == [i for i, _ in true[q]] for q in true]) > 0.95


def test_rows_that_take_no_part(spark):
    good = [(1, [1, 0]), (2, [0.5, 0.5]), (2, [3, 0]), (3, [-1, 0]), (3, [-1, 0]), (4, [0, 2])]
    bad = [(5, None), (6, []), (7, [0, 0]), (8, [None, 1]), (9, [float("nan"), 1]), (10, [float("inf"), 1]), (11, [1, 2, 3]), (None, [9, 9])]
    table = vectors(spark, good + bad)
    assert found(nearest_vectors(table, table)) == all_products(good, good, 20)


def test_no_candidates(spark):
    for rows in ([], [(1, None)], [(1, [1, 2])]):
        table = vectors(spark, rows)
        assert nearest_vectors(table, table).collect() == []


def test_frequent_copies_do_not_hide_other_neighbours(spark):
    points = clustered(12_000, size=32)
    points[np.random.default_rng(4).random(len(points)) < 0.6] = points[3]
    table = vectors(spark, list(enumerate(points)))
    near = found(nearest_vectors(table.where("vec_id % 20 = 0"), table))
    share = []
    for q in range(0, len(points), 20):
        scores = points.astype(float) @ points[q].astype(float)
        scores[q] = -np.inf
        least = np.sort(scores)[-20]
        share.append(np.mean([score >= least - 1e-9 for _, score in near[q]]))
    assert np.mean(share) >= 0.95
