"""Line deduplication against plain Python."""

import random
from collections import defaultdict

import pytest

from busgrid.llm.common import SPACE, UPPER
from busgrid.llm.lines import apply_line_bitmaps, repeated_line_bitmaps
from tests.llm.rows import awkward, collected, documents, prose

LOWER = str.maketrans(UPPER, UPPER.lower())


def without_repeats(rows):
    holders = defaultdict(set)

    def key(line):
        return line.strip(SPACE).translate(LOWER)

    for doc_id, text, *_ in rows:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines if doc_id is None or len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc_id == max(holders[key(x)])
        ]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("partitions", [1, 8, 64])
def test_lines_shared_by_many_documents(spark, partitions):
    rnd = random.Random(5)
    shared = [prose(50 + i, 4) for i in range(12)] + ["short one", "É" + "é" * 18, "É" + "é" * 19, ""]
    rows = [r for r in awkward() if r[0] != 9]
    for i in range(300):
        lines = rnd.choices(shared, k=rnd.randint(0, 6)) + [prose(1000 + i, 5)]
        lines = [rnd.choice((x, x.upper() if x.isascii() else x, f" \t{x}\r")) for x in lines]
        # One line is in nearly all documents, so its holders span several ranges.
        rows.append((500 + i, "\n".join(["Accept all cookies to go on", *lines] if i % 10 else lines)))
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = documents(spark, rows)
        assert collected(apply_line_bitmaps(table, repeated_line_bitmaps(table))) == without_repeats(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_table(spark):
    table = documents(spark, [])
    assert apply_line_bitmaps(table, repeated_line_bitmaps(table)).collect() == []
