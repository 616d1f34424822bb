"""Stop and network analytics checked against brute-force versions on small inputs.

The stop ids, journeys and times are generated for the test.
"""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import pytest

from busgrid.operators import network as net

STOP_TIME_SCHEMA = (
    "doc_id string, journey_pos int, stop_pos int, stop_ref string, offset_seconds bigint, "
    "direction string, operating_days string"
)


def random_journeys(seed: int, stops: int = 12, journeys: int = 30):
    rng = random.Random(seed)
    rows = []
    for j in range(journeys):
        doc = f"doc{j % 4}"
        t = rng.randrange(5 * 3600, 22 * 3600)
        length = rng.randrange(2, 6)
        for k in range(length):
            ref = f"S{rng.randrange(stops):02d}" if rng.random() > 0.05 else None
            rows.append((doc, j, k, ref, t, rng.choice(["outbound", "inbound", None]), rng.choice(["Monday-Friday", "Saturday", None])))
            t += rng.randrange(0, 600)
    return rows


def hops_of(rows):
    by_journey = defaultdict(list)
    for doc, j, k, ref, t, *_ in rows:
        by_journey[(doc, j)].append((k, ref, t))
    out = []
    for (doc, j), visits in by_journey.items():
        visits.sort()
        for (k, a, ta), (_, b, tb) in zip(visits, visits[1:]):
            out.append((doc, j, k, a, b, tb - ta))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_stop_departure_counts(spark, seed):
    rows = random_journeys(seed)
    df = spark.createDataFrame(rows, STOP_TIME_SCHEMA)
    got = {r["stop_ref"]: (r["visits"], r["journeys"], r["documents"]) for r in net.stop_departure_counts(df).collect()}
    want = {}
    for ref in {r[3] for r in rows if r[3] is not None}:
        mine = [r for r in rows if r[3] == ref]
        want[ref] = (len(mine), len({(r[0], r[1]) for r in mine}), len({r[0] for r in mine}))
    assert got == want


def test_stop_headways(spark):
    rows = random_journeys(7)
    df = spark.createDataFrame(rows, STOP_TIME_SCHEMA)
    got = {(r["doc_id"], r["stop_ref"], r["direction"], r["operating_days"]): (r["visits"], r["min_gap"], r["max_gap"]) for r in net.stop_headways(df).collect()}
    groups = defaultdict(list)
    for doc, j, k, ref, t, d, days in rows:
        groups[(doc, ref, d, days)].append(t)
    for key, times in groups.items():
        times.sort()
        gaps = [b - a for a, b in zip(times, times[1:])]
        assert got[key] == (len(times), min(gaps) if gaps else None, max(gaps) if gaps else None)


def test_stop_headways_hot_stop_over_many_chunks(spark):
    # One stop carries most visits, with repeated times, spread over 8 chunks.
    rng = random.Random(5)
    rows = [("D1", j, k, "HOT", rng.randrange(0, 3000, 30), "outbound", "Mon") for j in range(120) for k in range(3)]
    rows += [("D1", j, 0, "QUIET", 600 * j, "outbound", "Mon") for j in range(4)]
    rows += [("D2", 0, 0, "HOT", 100, "inbound", None), ("D2", 1, 0, "HOT", 100, "inbound", None)]
    df = spark.createDataFrame(rows, STOP_TIME_SCHEMA)
    got = {(r["doc_id"], r["stop_ref"], r["direction"], r["operating_days"]): (r["visits"], r["min_gap"], r["max_gap"], r["mean_gap"]) for r in net.stop_headways(df).collect()}
    groups = defaultdict(list)
    for doc, j, k, ref, t, d, days in rows:
        groups[(doc, ref, d, days)].append(t)
    assert set(got) == set(groups)
    for key, times in groups.items():
        times.sort()
        gaps = [b - a for a, b in zip(times, times[1:])]
        visits, lo, hi, mean = got[key]
        assert (visits, lo, hi) == (len(times), min(gaps), max(gaps))
        assert mean == pytest.approx(sum(gaps) / len(gaps))


@pytest.mark.parametrize("seed", [11, 12, 13, 14])
def test_connected_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    nodes = [f"N{i:03d}" for i in range(60)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in {x for e in edges for x in e}:
        members[find(n)].append(n)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    hops = spark.createDataFrame([(a, b) for a, b in edges], "from_ref string, to_ref string")
    # A stop whose neighbours have no ref has no link but is part of the network.
    want["alone"] = ("alone", 1)
    visits = spark.createDataFrame([(n,) for n in [*want, *want, None]], "stop_ref string")
    got = {r["stop_ref"]: (r["component"], r["component_size"]) for r in net.stop_network_components(hops, visits).collect()}
    assert got == want


@pytest.mark.parametrize("seed", [21, 22, 23])
def test_shortest_times_match_dijkstra(spark, seed):
    rng = random.Random(seed)
    nodes = [f"S{i:02d}" for i in range(25)]
    edges = {}
    for _ in range(70):
        a, b = rng.choice(nodes), rng.choice(nodes)
        w = rng.choice([0, 30, 60, 90, 120, 300])
        edges[(a, b)] = min(w, edges.get((a, b), w))
    links = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "from_ref string, to_ref string, min_seconds bigint")
    source = nodes[0]
    adj = defaultdict(list)
    for (a, b), w in edges.items():
        adj[a].append((b, w))
    best = {source: (0, 0)}
    heap = [(0, 0, source)]
    while heap:
        s, h, u = heapq.heappop(heap)
        if best.get(u, (1e18, 0)) < (s, h):
            continue
        for v, w in adj[u]:
            cand = (s + w, h + 1)
            if cand < best.get(v, (1e18, 0)):
                best[v] = cand
                heapq.heappush(heap, (cand[0], cand[1], v))
    src = spark.createDataFrame([(source,)], "stop_ref string")
    got = {r["stop_ref"]: (r["seconds"], r["hops"]) for r in net.shortest_scheduled_times(links, src).collect()}
    assert got == best


def test_earliest_arrival_matches_brute_force(spark):
    rows = random_journeys(5, stops=8, journeys=40)
    rows = [r[:6] + ("Monday-Friday",) for r in rows]
    df = spark.createDataFrame(rows, STOP_TIME_SCHEMA)
    start, source = 6 * 3600, "S00"
    journeys = defaultdict(list)
    for doc, j, k, ref, t, *_ in rows:
        if ref is not None:
            journeys[(doc, j)].append((k, ref, t))
    arrival = {source: start}
    changed = True
    while changed:
        changed = False
        for visits in journeys.values():
            visits.sort()
            boarded = False
            for k, ref, t in visits:
                if boarded and t < arrival.get(ref, float("inf")):
                    arrival[ref] = t
                    changed = True
                if not boarded and ref in arrival and t >= arrival[ref]:
                    boarded = True
    src = spark.createDataFrame([(source,)], "stop_ref string")
    got = {r["stop_ref"]: r["arrival"] for r in net.earliest_arrivals(df, src, start, "Monday").collect()}
    assert got == arrival


def test_heavy_hitters_bounds(spark):
    rows = [("d", i, 0, "HUB", 0, None, None) for i in range(60)]
    rows += [("d", 100 + i, 0, f"S{i:03d}", 0, None, None) for i in range(940)]
    df = spark.createDataFrame(rows, STOP_TIME_SCHEMA)
    got = {r["stop_ref"]: r["approx_visits"] for r in net.approx_stop_heavy_hitters(df).collect()}
    assert got == {"HUB": 60.0}


def test_link_travel_times(spark):
    rows = random_journeys(9)
    hops = spark.createDataFrame(hops_of(rows), "doc_id string, journey_pos int, from_pos int, from_ref string, to_ref string, seconds bigint")
    got = {(r["from_ref"], r["to_ref"]): (r["hops"], r["min_seconds"], r["max_seconds"]) for r in net.link_travel_times(hops).collect()}
    want = defaultdict(list)
    for *_, a, b, s in hops_of(rows):
        if a is not None and b is not None:
            want[(a, b)].append(s)
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}
