"""Quality measures against plain Python, and host verdicts from hand-made hosts."""

import re
from collections import Counter

from busgrid.llm.quality import prior_strength, quality_rules
from tests.llm.rows import awkward, collected, documents, prose


def measured(doc_id, text, *_):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures(spark):
    part = prose(21, 10)
    rows = [
        *awkward(),
        (40, f"{part}\n{part}\n\n \n{part} {part} # * $ | <b>"),
        (41, "a " * 50),
        (42, prose(22, 60) + " " + part + " " + prose(23, 8) + " " + part),
        (43, "a b c d e f g h"),
        (44, "a b c d e f g h a b c d e f g h"),
        (45, "\x0b" + "w\x0cv " * 12 + "   "),
    ]
    found = quality_rules(documents(spark, rows))
    assert collected(found.drop("kept")) == sorted((measured(*r) for r in rows), key=repr)


def test_hosts_condemn_and_spare_documents(spark):
    good = [(i, prose(i, 30), "good") for i in range(40)]
    bad = [(100 + i, prose(i, 30) if i < 4 else "too short", "bad") for i in range(40)]
    few = [(200, prose(200, 30), "few"), (201, "too short", "few"), (202, prose(202, 30), None)]
    kept = {r["doc_id"] for r in quality_rules(documents(spark, good + bad + few)).where("kept").collect()}
    assert kept == {*range(40), 200, 202}


def test_junk_fails_and_condemns_its_host(spark):
    # All texts have enough words and no repeated window; they are made up to look like junk.
    symbols = [(i, " # | ".join(prose(i, 40).split()), "symbols") for i in range(30)]
    lines = [(100 + i, "\n".join(["top", "top", "top", "top", *(prose(i, 40)[k : k + 60] for k in (0, 60, 120))]), "lines") for i in range(30)]
    short = [(200 + i, " ".join(prose(i, 400).replace(" ", "")[:60]), "letters") for i in range(30)]
    good = [(300 + i, prose(i, 40), "good") for i in range(30)] + [(400, prose(400, 40), "symbols")]
    unspaced = [(500, " ".join(chr(0x4E00 + 20 * i + k) * 12 for i, k in enumerate(range(30))), None)]
    found = quality_rules(documents(spark, symbols + lines + short + good + unspaced)).collect()
    assert not any(r["base_failed"] for r in found)
    assert {r["doc_id"] for r in found if r["kept"]} == {*range(300, 330), 500}


def test_empty_table_and_prior(spark):
    assert quality_rules(documents(spark, [])).collect() == []
    assert prior_strength(0.5, 100, 1, 25.0, 10_000.0) == 1.0
    # Ten hosts of 100 documents, all failing or none: hosts say much, so the prior is weak.
    assert prior_strength(0.5, 1000, 10, 500.0, 100_000.0) == 1.0
    # All hosts fail alike: the prior outweighs single hosts.
    assert prior_strength(0.5, 1000, 10, 250.0, 100_000.0) == 1000.0
