"""Extraction of chosen datasets and line speeds, against plain rereadings of the tables."""

from __future__ import annotations

import math
from collections import defaultdict

from busgrid import jobs
from busgrid.operators import reports


def _km(a, b):
    (la, lo), (lb, ob) = (tuple(map(math.radians, x)) for x in (a, b))
    cosine = math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(lo - ob)
    return 6371.0088 * math.acos(min(1.0, cosine))


def test_speeds_equal_a_walk_along_each_journey(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    places = {r.atco_code: (r.latitude, r.longitude) for r in spark.read.parquet(f"{folder}/stop_points.parquet").collect()}
    journeys = defaultdict(list)
    for v in jobs.extract_stop_times(spark, folder).collect():
        journeys[v.doc_id, v.journey_pos].append(v)
    want = defaultdict(lambda: [0, 0, 0, 0.0, 0])
    for visits in journeys.values():
        visits.sort(key=lambda v: v.stop_pos)
        total = want[visits[0].doc_id, visits[0].service_code, visits[0].line, visits[0].direction]
        total[0] += 1
        for a, b in zip(visits, visits[1:]):
            total[1] += 1
            ends = [(v.latitude, v.longitude) if None not in (v.latitude, v.longitude) else places.get(v.stop_ref, (None,)) for v in (a, b)]
            if None in ends[0] + ends[1]:
                total[2] += 1
            else:
                total[3] += _km(*ends)
                total[4] += b.offset_seconds - a.offset_seconds
    got = jobs.scheduled_distance_and_speed(spark, folder).collect()
    assert len(got) == len(want) > 0
    for r in got:
        n, hops, unmeasured, km, seconds = want[r.doc_id, r.service_code, r.line, r.direction]
        assert (r.journeys, r.hops, r.unmeasured_hops) == (n, hops, unmeasured)
        assert math.isclose(r.distance_km, km, rel_tol=1e-4, abs_tol=1e-3)
        assert (r.mean_speed_kmh is None) == (seconds == 0)
        if seconds:
            assert math.isclose(r.mean_speed_kmh, r.distance_km * 3600 / seconds, rel_tol=1e-9)


def test_a_chosen_extract_can_be_saved_and_reported_on(spark, data_dir, tmp_path):
    folder, saved = f"{data_dir}/sf0.001", f"{tmp_path}/mine"
    everything = jobs.extract_service_lines(spark, folder)
    chosen = jobs.extract_selection(spark, folder, save_to=saved, stop_times=True, status="published", compliant_only=True)
    assert sorted(map(str, chosen.collect())) == sorted(map(str, everything.collect()))
    kept = spark.read.parquet(f"{saved}/service_line_areas")
    assert reports.service_code_count(kept).first()[0] == chosen.where("service_code IS NOT NULL").select("service_code").distinct().count()
    assert spark.read.parquet(f"{saved}/stop_times").count() == jobs.extract_stop_times(spark, folder).count()
    assert jobs.extract_selection(spark, folder, limit=0).isEmpty()
