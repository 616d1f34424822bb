"""Small tables with awkward rows for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

# Columns beyond those an operator needs, named like ones that operators use themselves.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "size long, branch string, band long, part int, slot int, bytes long, host string, positions string"
)


def documents(spark, rows):
    """A documents table from (doc_id, text[, source[, lang]]) tuples, with clashing extra columns."""
    full = []
    for doc_id, text, *more in rows:
        source, lang = [*more, "site", "en"][:2] if len(more) < 2 else more
        full.append((doc_id, text, lang, source, None, 1, "x", 2, 3, 4, 5, "y", "z"))
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def prose(seed: int, words: int) -> str:
    """Words that hardly repeat between seeds."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefghijklmnop", k=rnd.randint(3, 9))) for _ in range(words))


def awkward(long_words: int = 20_000):
    """Null ids, texts and sources, empty and blank texts, repeated rows, repeated ids, and a very long text."""
    text = prose(1, 60)
    return [
        (1, text),
        (2, text.upper()),
        (2, text.upper()),
        (3, None),
        (4, ""),
        (5, " \t\n "),
        (6, prose(2, long_words)),
        (7, "one two", None, None),
        (8, "one two", None, None),
        (None, text),
        (None, prose(3, 40)),
        (9, prose(4, 40) + " first end"),
        (9, prose(5, 40) + " other end"),
        (10, "é" * 70 + "Ä tail"),
        (11, "É" * 70 + "Ä tail"),
    ]


def collected(df):
    """Rows as tuples in a stable order."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
