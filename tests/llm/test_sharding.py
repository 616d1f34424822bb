"""Shards hold equal bytes, number their rows without gaps and keep copies together."""

from collections import Counter, defaultdict

from busgrid.llm.sharding import shard_by_metadata
from tests.llm.rows import awkward, documents, prose


def test_balance_slots_and_copies(spark):
    rows = [(i, prose(i, 5 + i % 40), f"s{i % 7}", ("en", "de", None)[i % 3]) for i in range(3000)]
    rows += [(5000 + i, prose(i // 4, 30), f"s{i % 5}", "en") for i in range(400)]
    # One text holds a third of all rows: it has to be split.
    rows += [(9000 + i, "the same text everywhere " * 6, f"s{i % 9}", "en") for i in range(1700)]
    placed = shard_by_metadata(documents(spark, rows), 7).collect()
    assert Counter(r["doc_id"] for r in placed) == Counter(r[0] for r in rows)
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in placed:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[r["text_crc32"]].add(r["shard"])
    mean = sum(size.values()) / 7
    assert sorted(size) == list(range(7))
    assert all(abs(n / mean - 1) < 0.05 for n in size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) > 1 for h in homes.values()) <= 12


def test_awkward_rows_and_targets(spark):
    table = documents(spark, awkward())
    total = sum(len((t or "").encode()) + 16 for _, t, *_ in awkward())
    placed = shard_by_metadata(table, 4).collect()
    assert len(placed) == len(awkward())
    assert sum(r["size"] for r in placed) == total
    assert {r["text_crc32"] for r in placed if r["doc_id"] in (3, 4)} == {0}
    assert {r["shard"] for r in shard_by_metadata(table, target_bytes=2 * total).collect()} == {0}
    assert shard_by_metadata(documents(spark, []), 4).collect() == []
