"""The filter audit against a run of every order over every document."""

from itertools import permutations

from busgrid.llm.filter_audit import failure_combinations, filter_orders
from tests.llm.rows import awkward, documents, prose

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failures(rows, doc_id, text):
    words = text.encode().split()
    out = set()
    if len(words) < 200:
        out.add("A")
    if 100 * len(set(words)) < 50 * len(words):
        out.add("B")
    if 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text):
        out.add("C")
    if set("#$%&*|") & set(text):
        out.add("D")
    if doc_id is not None and any(r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in rows):
        out.add("E")
    return out


def every_order(rows, labels):
    judged = [(r[0], (r[3] if len(r) > 3 else "en") or "", failures(rows, r[0], r[1] or "")) for r in rows]
    out, shapley = {}, {}
    for part in {p for _, p, _ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for i, p, f in judged if p == part]
            everyone = list(left)
            for step, name in enumerate(order, 1):
                removed = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                fails = sum(name in f for _, f in everyone)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i, _ in removed) for k in (0, 1)]
                out[part, order, step] = (
                    len(left), len(removed), fails - len(removed), sum(f == {name} for _, f in everyone), *lost
                )
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_all_orders(spark):
    long = prose(40, 220)
    rows = [
        *awkward(3000),
        (30, long, "a", "de"),
        (31, long, "a", "de"),
        (32, long + " 5%", "a", None),
        (33, long + " 5%", "a", "de"),
        (34, long.upper(), "a", "de"),
        (35, "again and " * 150 + "|", "a", "de"),
        *[(100 + i, "Accept all cookies", "a", "de") for i in range(40)],
    ]
    labels = {2: (1, 0), 7: (0, 1), 30: (1, 0), 31: (1, 1), 33: (1, 0), 35: (0, 1), 105: (None, 1), None: (1, 1)}
    table = spark.createDataFrame([(k, *v, "x") for k, v in labels.items()], "doc_id long, quality int, toxic int, text string")
    del labels[None]
    out = filter_orders(failure_combinations(documents(spark, rows), table)).collect()
    found = {(r["part"], r["filter_order"], r["step"]): (*(r[c] for c in COLUMNS), r["shapley"]) for r in out}
    assert len(out) == len(found)
    assert found == every_order(rows, labels)


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_orders(failure_combinations(documents(spark, []), labels)).collect() == []
    only = filter_orders(failure_combinations(documents(spark, [(1, None)]), labels)).collect()
    assert len(only) == 600
