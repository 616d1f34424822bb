"""Mixing order: exact shares at every slot, all blocks and rows present."""

from collections import Counter

from busgrid.llm.mixing import mix_sources, pfair_order
from tests.llm.rows import awkward, documents, prose


def test_shares_are_less_than_one_block_off():
    weights = {"a": 5, "b": 3, "c": 1.5, "d": 0.5}
    blocks = {s: round(100 * w) for s, w in weights.items()}
    order, seen = pfair_order(blocks, weights), Counter()
    for slot, (stream, block) in enumerate(order, 1):
        assert block == seen[stream]
        seen[stream] += 1
        assert all(abs(seen[s] - slot * w / 10) < 1 for s, w in weights.items())
    assert seen == blocks


def test_weights_are_not_rounded():
    order = pfair_order({"a": 4998, "b": 2}, {"a": 0.9996, "b": 0.0004})
    assert order.index(("b", 0)) < 2500 <= order.index(("b", 1))


def test_streams_that_run_out_or_have_no_weight():
    order = pfair_order({"a": 2, "b": 10, "none": 3}, {"a": 1, "b": 1, "none": 0, "absent": 9})
    assert Counter(s for s, _ in order) == {"a": 2, "b": 10, "none": 3}
    assert [s for s, _ in order[-3:]] == ["none"] * 3
    assert pfair_order({}, {"a": 1}) == []


def test_every_row_gets_its_block(spark):
    rows = awkward(30) + [(100 + i, prose(i, 20), "large") for i in range(200)] + [(500 + i, prose(i, 20), "small") for i in range(50)]
    placed = mix_sources(documents(spark, rows), {"large": 1, "small": 1}, blocks=40).collect()
    assert Counter(r["doc_id"] for r in placed) == Counter(r[0] for r in rows)
    slots = {(r["stream"], r["block"]): r["slot"] for r in placed}
    assert sorted(slots.values()) == list(range(len(slots)))
    first = [s for (s, _), slot in slots.items() if slot < 8]
    assert abs(first.count("source large") - first.count("source small")) <= 1


def test_many_small_sources_have_their_own_shares(spark):
    small = [(i, "x" * 400, f"small {i}") for i in range(1500)]
    large = [(10_000 + i, "x" * 400, "large") for i in range(1500)]
    placed = mix_sources(documents(spark, small + large), blocks=200).collect()
    assert len(placed) == 3000
    # By the roots of their bytes, the small sources weigh 30,000 and the large one 775.
    early = Counter(r["source"].split()[0] for r in placed if r["slot"] < 80)
    assert early["large"] < 0.05 * early["small"]


def test_empty_table(spark):
    assert mix_sources(documents(spark, [])).collect() == []
