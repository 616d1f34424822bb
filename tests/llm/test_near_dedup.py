"""Near-duplicate groups against all pairs compared in plain Python."""

import random

import pytest

from busgrid.llm.near_dedup import band_count, least_matches, near_duplicates
from tests.llm.rows import awkward, collected, documents, prose


def all_pairs(rows, shingle, percent):
    """Component and set size of every row from comparing each pair of documents."""
    sets = {}
    for i, (_, text, *_) in enumerate(rows):
        words = (text or "").encode().lower().split()
        span = min(shingle, len(words))
        sets[i] = {tuple(words[k : k + span]) for k in range(len(words) - span + 1)} if words else set()
    label = {i: rows[i][0] for i in sets}
    links = [
        (i, j)
        for i in sets
        for j in range(i)
        if None not in (label[i], label[j]) and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return sorted(((r[0], len(sets[i]), label[i], r[0] == label[i]) for i, r in enumerate(rows)), key=repr)


def edited(text, changes, seed):
    """The text with some words replaced."""
    rnd, words = random.Random(seed), text.split()
    for place in rnd.sample(range(len(words)), changes):
        words[place] = f"new{rnd.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("shingle", "similarity"), [(5, 0.8), (3, 0.85)])
def test_groups_chains_and_crowds(spark, shingle, similarity):
    rows = [r for r in awkward(3000) if r[0] != 9]
    for g in range(12):
        text = prose(100 + g, 150)
        for k in range(4):
            text = edited(text, k, 10 * g + k)
            rows.append((1000 - 10 * g - k, text))
    # A large group whose members share most of their text, far beyond what is compared pair by pair.
    common = prose(7, 300)
    rows += [(2000 + i, edited(common, i % 9, i)) for i in range(60)]
    found = near_duplicates(documents(spark, rows), shingle, similarity)
    assert collected(found) == all_pairs(rows, shingle, round(100 * similarity))


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_bounds_follow_the_miss_probability():
    assert (1 - 0.8**5) ** band_count(0.8, 1e-5) <= 1e-5
    steps = least_matches(0.8, 1e-5, 128)
    assert all(m < 0.8 * n for n, m in steps)
    assert [m for _, m in steps] == sorted(m for _, m in steps)
