"""Periodic runs against a plain search of every start and period."""

import random

import numpy as np
import pytest

from busgrid.llm.periodic_runs import periodic_runs, runs_of, scan_lags
from tests.llm.rows import awkward, documents


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if all(words[i] == words[i + q] for i in range(len(words) - q)))


def every_run(words):
    """All runs, by trying each period from each place."""
    n, runs = len(words), set()
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(6, 4 * q) and smallest_period(words[i : i + length]) == q:
                runs.add((i, length, q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_random_word_lists(letters):
    rnd = random.Random(letters)
    texts = []
    for _ in range(300):
        words = rnd.choices([b"a", b"b", b"c", b"d", b"e", b"f"][:letters], k=rnd.randint(0, 40))
        block = rnd.choices([b"a", b"b", b"x"], k=rnd.randint(1, 5))
        at = rnd.randint(0, len(words))
        texts.append(words[:at] + (block * 9)[: rnd.randint(0, 30)] + words[at:])
    assert runs_of(texts) == [every_run(text) for text in texts]


def test_rare_words_split_until_nothing_changes():
    # "x" is frequent in the whole text but rare in every part that "y" leaves.
    text = b"x a x y x b x y x c x y".split() + b"k l m".split() * 5 + b"x q".split()
    assert runs_of([text]) == [[(12, 15, 3)]]


def test_long_repetitive_texts_stay_cheap():
    one_word = np.zeros(300_000, dtype=np.int64)
    assert scan_lags(one_word) == [(0, 300_000, 1)]
    # A sequence without any cube, on which hashes by powers are known to collide.
    thue_morse = np.array([bin(i).count("1") % 2 for i in range(1 << 15)])
    assert scan_lags(thue_morse) == []


def test_table_with_awkward_rows(spark):
    rows = [*awkward(3000), (20, "well well well well well well said"), (21, "go  on\ngo on\tgo on go on then")]
    out = {}
    for row in periodic_runs(documents(spark, rows)).collect():
        out.setdefault(row["doc_id"], []).append(([tuple(r) for r in row["runs"]], row["collapsed"]))
    assert sum(map(len, out.values())) == len(rows)
    assert out[20] == [([(0, 6, 1)], "well said")]
    assert out[21] == [([(0, 8, 2)], "go on then")]
    assert out[3] == out[4] == out[5] == [([], "")]
    assert out[6] == [([], dict(r[:2] for r in rows)[6])]


def test_empty_table(spark):
    assert periodic_runs(documents(spark, [])).collect() == []
