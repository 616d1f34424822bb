"""Stretches of a text that repeat the same words over and over.

A run with period q repeats its words every q places, four times or more, so each
of its words occurs at least four times in it. Words that are rarer than that in
their segment therefore belong to no run and split the segment; the parts are
counted again, and so on until nothing changes. In natural text that leaves next to nothing.
What is left is scanned lag by lag: a run with period q covers three whole blocks
that start at multiples of q and are equal, so only those places are looked at.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busgrid.llm.common import map_rows

#: A run repeats its period this often at least, and has at least this many words.
MIN_REPEATS = 4
MIN_WORDS = 6
#: Rounds of splitting end when one removes less than this share of the words.
STABLE_SHARE = 0.02
BATCH_BYTES = 4 << 20

RUNS = "array<struct<start: long, length: long, period: long>>"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def frequent_segments(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Parts (start, end) of the segments between ``bounds`` in which each word occurs often enough for a run.

    All segments are split at the same time. The lag scan is exact on whatever
    is left, so the last few words need not each take a round of their own.
    """
    place = np.arange(len(words))
    segment = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    while len(place):
        key = segment * (int(words.max()) + 1) + words[place]
        _, which, count = np.unique(key, return_inverse=True, return_counts=True)
        stay = count[which] >= MIN_REPEATS
        place, segment, before = place[stay], segment[stay], len(place)
        if not len(place):
            break
        # A removed word, or the border of an old segment, starts a new one.
        starts = np.r_[True, (np.diff(place) > 1) | (np.diff(segment) > 0)]
        segment = np.cumsum(starts) - 1
        size = np.bincount(segment)
        long_enough = size[segment] >= MIN_WORDS
        place, segment = place[long_enough], segment[long_enough]
        if before - len(place) <= STABLE_SHARE * before:
            break
    if not len(place):
        return []
    first = np.flatnonzero(np.r_[True, np.diff(segment) > 0])
    last = np.r_[first[1:], len(place)] - 1
    return list(zip(place[first].tolist(), (place[last] + 1).tolist(), strict=True))


def _agreeing(one: np.ndarray, two: np.ndarray) -> int:
    """How many values agree from the start on."""
    done, step = 0, 64
    while done < len(one):
        differ = one[done : done + step] != two[done : done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return len(one)


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) of a segment, by a scan of each lag.

    Lags up to twice the first one are looked at together. Three equal blocks are
    found by a hash of their words and then measured word by word. Blocks inside a
    run of a smaller period repeat that run only, so they are passed over; this
    keeps the work near n log n also where one word fills the whole text.
    """
    n = len(words)
    values = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE)], dtype=np.uint64)
        # Sums of value times a falling power of an odd base can be aligned by one multiplication.
        sums = np.r_[np.uint64(0), np.cumsum(values * powers[:n], dtype=np.uint64)]
    reach = np.zeros(n, dtype=np.int64)
    runs, low = [], 1
    while MIN_REPEATS * low <= n:
        lags = np.arange(low, min(2 * low, n // MIN_REPEATS + 1))
        per_lag = n // lags - 2
        lag = np.repeat(lags, per_lag)
        start = (np.arange(len(lag)) - np.repeat(np.cumsum(per_lag) - per_lag, per_lag)) * lag
        with np.errstate(over="ignore"):
            one, two, three = (sums[start + (k + 1) * lag] - sums[start + k * lag] for k in range(3))
            shift = powers[lag]
            equal = (one * shift == two) & (two * shift == three)
        lag, start = lag[equal], start[equal]
        new = reach[start] < start + 3 * lag
        for q, at in zip(lag[new].tolist(), start[new].tolist(), strict=True):
            if reach[at] >= at + 3 * q:
                continue
            left = _agreeing(words[:at][::-1], words[q : at + q][::-1])
            right = _agreeing(words[at : n - q], words[at + q :])
            length = left + right + q
            if right >= 2 * q:
                begin = at - left
                covered = reach[begin : begin + length]
                np.maximum(covered, begin + length, out=covered)
                if length >= max(MIN_WORDS, MIN_REPEATS * q):
                    runs.append((begin, length, q))
        low *= 2
    return runs


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each word list, by start and period."""
    known: dict[bytes, int] = {}
    words = np.array([known.setdefault(w, len(known)) for text in texts for w in text], dtype=np.int64)
    bounds = np.r_[0, np.cumsum([len(text) for text in texts], dtype=np.int64)]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end in frequent_segments(words, bounds):
        text = int(np.searchsorted(bounds, start, side="right")) - 1
        offset = start - int(bounds[text])
        found[text] += [(at + offset, length, period) for at, length, period in scan_lags(words[start:end])]
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapse(text: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, each run cut to its first period."""
    keep = np.ones(len(text), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join([text[i] for i in np.flatnonzero(keep)] if runs else text).decode()


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Find every run of repeated words; return ``doc_id``, ``runs`` and the ``collapsed`` text.

    Takes ``doc_id`` and ``text``; further columns are ignored. Words lie between
    ASCII white space and are compared as they are. A run is a stretch of words with smallest period q that
    no neighbouring word extends and that has at least 6 and at least 4 q words.
    ``runs`` holds its first word's number (from 0), its length and its period,
    ordered by start and period. In ``collapsed`` the words of each run after its
    first period are left out, and the others are joined by single spaces.

    One row comes back per input row, also for repeated rows and null ids. Null,
    empty and blank texts have no runs and an empty ``collapsed``. An empty table
    gives an empty result.
    """

    def make():
        def find(rows):
            texts = [(text or "").encode().split() for text in rows["text"]]
            runs = runs_of(texts)
            return {
                "doc_id": rows["doc_id"],
                "runs": [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs],
                "collapsed": [collapse(*pair) for pair in zip(texts, runs, strict=True)],
            }

        return find

    return map_rows(documents.select("doc_id", "text"), f"doc_id long, runs {RUNS}, collapsed string", make, BATCH_BYTES)


def strongest_run(runs: Column) -> Column:
    """The run that repeats its period most often; of equal ones the first, then the one with the smallest period."""
    ranked = F.transform(
        runs, lambda r: F.struct((-r["length"] / r["period"]).alias("rank"), r["start"], r["period"], r["length"])
    )
    return F.array_min(ranked)
