"""Exact deduplication against grouping in plain Python."""

import hashlib
from collections import defaultdict

from busgrid.llm.common import UPPER
from busgrid.llm.exact_dedup import exact_duplicates
from tests.llm.rows import awkward, collected, documents, prose

LOWER = str.maketrans(UPPER, UPPER.lower())


def grouped(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return sorted(out, key=repr)


def test_awkward_rows_and_long_common_beginnings(spark):
    start = prose(9, 400)
    rows = awkward() + [(20 + i, start + " x" * (i % 3)) for i in range(9)]
    # The same ids and endings below different beginnings, so only the branch tells them apart.
    rows += [(90, c * 64 + "same end " + d) for c in "ab" for d in "pq"]
    rows += [(None, c * 64 + "same end " + d) for c in "cd" for d in "pq"]
    assert collected(exact_duplicates(documents(spark, rows))) == grouped(rows)


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
