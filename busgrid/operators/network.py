"""Stop and network analytics over stop times.

Stop refs are national ids, so stop-level figures group across documents. One
interchange stop can carry a large share of all visits; every per-stop figure
is therefore pre-aggregated per journey or per document before the per-stop
shuffle, so the hot stop reaches its reducer as a handful of partial rows.

Graph algorithms (connected components, shortest times, earliest arrival) run
as iterated DataFrame joins to a fixed point, cutting lineage every round with
``checkpoint()`` into the configured checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busgrid.functions.days import runs_on
from busgrid.functions.geo import great_circle_m
from busgrid.plans.joins import join_small
from busgrid.storage import TableStore


def stop_departure_counts(stop_times: DataFrame) -> DataFrame:
    per_journey = (
        stop_times.where(F.col("stop_ref").isNotNull())
        .groupBy("stop_ref", "doc_id", "journey_pos")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    per_doc = per_journey.groupBy("stop_ref", "doc_id").agg(
        F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("journeys")
    )
    return per_doc.groupBy("stop_ref").agg(
        F.sum("visits").cast("bigint").alias("visits"),
        F.sum("journeys").cast("bigint").alias("journeys"),
        F.count(F.lit(1)).cast("bigint").alias("documents"),
    )


def busiest_stops(counts: DataFrame, gazetteer: DataFrame, k: int = 20) -> DataFrame:
    """The k stops with most visits (ties by stop_ref), named from the gazetteer.

    ``orderBy().limit(k)`` plans as a per-partition top-k with a k-row merge,
    never a full sort; the k-row result is then broadcast to the gazetteer.
    """
    top = counts.select("stop_ref", "visits").orderBy(F.col("visits").desc(), F.col("stop_ref")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("visits").desc(), F.col("stop_ref"))).cast("int")
    )
    names = gazetteer.select(F.col("atco_code").alias("stop_ref"), "common_name")
    names = names.join(F.broadcast(top.select("stop_ref")), "stop_ref")
    return ranked.join(names, "stop_ref", "left").select("rank", "stop_ref", "visits", "common_name")


def journey_durations(stop_times: DataFrame) -> DataFrame:
    """Scheduled duration and number of stops of every journey in a table of stop times."""
    pos, offset = F.col("stop_pos"), F.col("offset_seconds")
    ends = {"first_pos": pos, "last_pos": pos, "first_offset": offset, "last_offset": offset, "stops": F.lit(1)}
    return span_durations(stop_times.withColumns(ends))


def span_durations(spans: DataFrame) -> DataFrame:
    """Durations of journeys from stretches of their visits, as :func:`busgrid.operators.stop_level.journey_spans` gives them."""
    g = spans.groupBy("doc_id", "journey_pos").agg(
        F.first("line").alias("line"),
        F.first("direction").alias("direction"),
        F.first("service_code").alias("service_code"),
        F.min_by("first_offset", "first_pos").alias("first_offset"),
        F.max_by("last_offset", "last_pos").alias("last_offset"),
        F.sum("stops").cast("int").alias("stops"),
    )
    return g.select(
        "doc_id",
        "journey_pos",
        "line",
        "direction",
        "service_code",
        "first_offset",
        "last_offset",
        F.greatest(F.col("last_offset") - F.col("first_offset"), F.lit(0)).cast("bigint").alias("duration_seconds"),
        "stops",
    )


def approx_journey_duration_quantiles(durations: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy)
    return (
        durations.groupBy("service_code", "direction")
        .agg(F.count(F.lit(1)).alias("journeys"), q.alias("q"))
        .select(
            "service_code",
            "direction",
            F.col("journeys").cast("bigint"),
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
        )
    )


def first_last_departures(journeys: DataFrame) -> DataFrame:
    return journeys.groupBy("doc_id", "line", "direction", "operating_days").agg(
        F.count(F.lit(1)).cast("bigint").alias("journeys"),
        F.min("departure_seconds").cast("bigint").alias("first_departure"),
        F.max("departure_seconds").cast("bigint").alias("last_departure"),
    )


def stop_headways(stop_times: DataFrame) -> DataFrame:
    """Visits and gaps between consecutive visits per stop, document, direction and day label.

    A group lies within one document, so no stop is too busy for one task. Equal
    times give a gap of 0 whichever of them comes first.
    """
    keys = ["doc_id", "stop_ref", "direction", "operating_days"]
    before = F.lag("offset_seconds").over(Window.partitionBy(*keys).orderBy("offset_seconds"))
    gaps = stop_times.select(*keys, (F.col("offset_seconds") - before).alias("gap"))
    return gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("visits"),
        F.min("gap").cast("bigint").alias("min_gap"),
        F.max("gap").cast("bigint").alias("max_gap"),
        F.avg("gap").alias("mean_gap"),
    )


def link_travel_times(hops: DataFrame) -> DataFrame:
    return (
        hops.where(F.col("from_ref").isNotNull() & F.col("to_ref").isNotNull())
        .groupBy("from_ref", "to_ref")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("hops"),
            F.min("seconds").cast("bigint").alias("min_seconds"),
            F.max("seconds").cast("bigint").alias("max_seconds"),
            F.avg("seconds").alias("mean_seconds"),
        )
    )


def unknown_stop_refs(stop_times: DataFrame, declared: DataFrame, gazetteer: DataFrame) -> DataFrame:
    visited = (
        stop_times.where(F.col("stop_ref").isNotNull())
        .groupBy("doc_id", "stop_ref")
        .agg(F.count(F.lit(1)).cast("bigint").alias("visits"))
    )
    unknown = visited.join(declared.select("doc_id", "stop_ref"), ["doc_id", "stop_ref"], "left_anti")
    known = gazetteer.select(F.col("atco_code").alias("stop_ref"), F.lit(True).alias("in_gazetteer")).distinct()
    return join_small(unknown, known, "stop_ref", "left").select(
        "doc_id", "stop_ref", "visits", F.coalesce("in_gazetteer", F.lit(False)).alias("in_gazetteer")
    )


def stop_gazetteer_mismatch(declared: DataFrame, gazetteer: DataFrame, max_distance_m: float = 250.0) -> DataFrame:
    g = gazetteer.select(
        F.col("atco_code").alias("stop_ref"),
        F.col("common_name").alias("g_name"),
        F.col("latitude").alias("g_lat"),
        F.col("longitude").alias("g_lon"),
        F.col("status").alias("g_status"),
        F.lit(True).alias("g_found"),
    )
    j = join_small(declared, g, "stop_ref", "left")
    distance = great_circle_m(F.col("latitude"), F.col("longitude"), F.col("g_lat"), F.col("g_lon"))
    found = F.col("g_found").isNotNull()
    issues = F.array_sort(
        F.filter(
            F.array(
                F.when(~found, F.lit("missing")),
                F.when(found & ~F.coalesce(F.col("g_status") == "active", F.lit(False)), F.lit("inactive")),
                F.when(
                    found & ~F.lower(F.trim(F.col("common_name"))).eqNullSafe(F.lower(F.trim(F.col("g_name")))),
                    F.lit("name"),
                ),
                F.when(distance > max_distance_m, F.lit("location")),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return (
        j.select("doc_id", "stop_ref", issues.alias("issues"), distance.alias("distance_m"))
        .where(F.size("issues") > 0)
    )


def stop_area_coverage(gazetteer: DataFrame, stop_times: DataFrame) -> DataFrame:
    active = gazetteer.where(F.col("status") == "active").select("atco_code", "admin_area_code")
    served = stop_times.where(F.col("stop_ref").isNotNull()).select(F.col("stop_ref").alias("atco_code")).distinct()
    flagged = active.join(served.withColumn("served", F.lit(1)), "atco_code", "left")
    return flagged.groupBy("admin_area_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_stops"),
        F.count("served").cast("bigint").alias("served_stops"),
    ).withColumn("served_share", 100.0 * F.col("served_stops") / F.col("active_stops"))


def approx_stop_heavy_hitters(stop_times: DataFrame, share: float = 0.0045) -> DataFrame:
    """Stops holding at least ``share`` of all visits, with their visit counts.

    Counts are exact: the hash aggregate combines map-side, so each task ships
    at most one row per distinct stop, and the threshold sits between the
    reporting bound (0.5 %) and the exclusion bound (0.4 %).
    """
    counts = stop_times.groupBy("stop_ref").agg(F.count(F.lit(1)).alias("visits"))
    total = stop_times.agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.where(F.col("stop_ref").isNotNull())
        .where(F.col("visits") >= total.scalar() * share)
        .select("stop_ref", F.col("visits").cast("double").alias("approx_visits"))
    )


def service_pattern_variants(patterns: DataFrame, journeys: DataFrame) -> DataFrame:
    used = journeys.groupBy("doc_id", "pattern_id").agg(F.count(F.lit(1)).alias("journeys"))
    with_links = patterns.where(F.size("links") > 0)
    stops = F.concat(F.array(F.col("links")[0]["from_ref"]), F.transform("links", lambda lk: lk["to_ref"]))
    return (
        with_links.select("doc_id", "pattern_id", "direction", stops.alias("stops"))
        .join(used, ["doc_id", "pattern_id"], "left")
        .select("doc_id", "pattern_id", "direction", "stops", F.coalesce("journeys", F.lit(0)).cast("bigint").alias("journeys"))
    )


# --- graph algorithms ---------------------------------------------------------------


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select("u", "v").where(F.col("u").isNotNull() & F.col("v").isNotNull())
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return e.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(e: DataFrame) -> DataFrame:
    low = e.where(F.col("v") <= F.col("u"))
    m = low.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = low.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    out = out.unionByName(m.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components by alternating large-star and small-star rounds.

    The method of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (SoCC 2014): O(log^2 n) rounds of joins and group-bys, each
    round's edge set checkpointed. Returns (node, component) with the
    component's smallest node as its label.
    """
    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node")))
    nodes = nodes.where(F.col("node").isNotNull()).distinct().checkpoint()
    e = _undirected(edges).where(F.col("u") != F.col("v")).checkpoint()
    while True:
        nxt = _undirected(_small_star(_undirected(_large_star(e)))).checkpoint()
        stable = nxt.join(e, ["u", "v"], "left_anti").isEmpty() and e.join(nxt, ["u", "v"], "left_anti").isEmpty()
        e = nxt
        if stable:
            break
    label = e.groupBy("u").agg(F.min("v").alias("m"))
    return nodes.join(label, F.col("node") == F.col("u"), "left").select(
        "node", F.least(F.coalesce("m", "node"), F.col("node")).alias("component")
    )


def stop_network_components(hops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Every visited stop with its connected part of the network and that part's size.

    A stop whose neighbours have no ref is a part of its own.
    """
    edges = hops.where(F.col("from_ref").isNotNull() & F.col("to_ref").isNotNull()).select(
        F.col("from_ref").alias("u"), F.col("to_ref").alias("v")
    ).distinct()
    stops = stop_times.where(F.col("stop_ref").isNotNull()).select(F.col("stop_ref").alias("node")).distinct()
    comp = stops.join(connected_components(edges), "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("stop_ref"), "component", "component_size")


def shortest_times(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Single-source shortest (seconds, hops) by frontier Bellman-Ford.

    ``edges`` has (src, dst, w) with w >= 0; ``source`` one row (node). Paths
    compare by total weight, then by edge count. Each round relaxes only edges
    leaving nodes improved in the previous round; the loop ends when no node
    improves. Distances and frontier are checkpointed every round.
    """
    e = edges.groupBy("src", "dst").agg(F.min("w").alias("w")).checkpoint()
    dist = source.select(F.col("node"), F.lit(0).cast("bigint").alias("seconds"), F.lit(0).alias("hops")).checkpoint()
    frontier = dist
    while not frontier.isEmpty():
        cand = (
            frontier.join(e, frontier["node"] == e["src"])
            .select(F.col("dst").alias("node"), (F.col("seconds") + F.col("w")).alias("seconds"), (F.col("hops") + 1).alias("hops"))
            .groupBy("node")
            .agg(F.min(F.struct("seconds", "hops")).alias("best"))
            .select("node", F.col("best.seconds").alias("seconds"), F.col("best.hops").alias("hops"))
        )
        improved = (
            cand.join(dist.select("node", F.struct("seconds", "hops").alias("cur")), "node", "left")
            .where(F.col("cur").isNull() | (F.struct("seconds", "hops") < F.col("cur")))
            .select("node", "seconds", "hops")
            .checkpoint()
        )
        dist = (
            dist.join(improved.select("node"), "node", "left_anti").unionByName(improved).checkpoint()
        )
        frontier = improved
    return dist


def shortest_scheduled_times(links: DataFrame, source_stop: DataFrame) -> DataFrame:
    edges = links.select(F.col("from_ref").alias("src"), F.col("to_ref").alias("dst"), F.col("min_seconds").alias("w"))
    d = shortest_times(edges, source_stop.select(F.col("stop_ref").alias("node")))
    return d.select(F.col("node").alias("stop_ref"), F.col("seconds").cast("bigint"), F.col("hops").cast("int"))


def next_arrivals(visits: DataFrame, best: DataFrame) -> DataFrame:
    """Earliest arrival at each stop by one more journey, boarded at the first stop where it can still be caught."""
    journey = Window.partitionBy("doc_id", "journey_pos")
    board = F.min(F.when(F.col("t") >= F.col("arrival"), F.col("stop_pos"))).over(journey)
    met = join_small(visits, best.select("stop_ref", "arrival"), "stop_ref", "left").withColumn("board_pos", board)
    return met.where(F.col("stop_pos") > F.col("board_pos")).groupBy("stop_ref").agg(F.min("t").alias("arrival"))


def earliest_arrivals(stop_times: DataFrame, source: DataFrame, start_seconds: int, day: str) -> DataFrame:
    """Earliest arrival at every stop from a source stop and time on a weekday.

    A rider may board any journey running on ``day`` at a stop it reaches no
    earlier than the journey's scheduled time there, and ride it to any later
    stop; changing journeys at a stop takes no time. Rounds of boarding repeat
    until no arrival improves (round r covers r - 1 changes).
    """
    visits = (
        stop_times.where(runs_on(F.col("operating_days"), day) & F.col("stop_ref").isNotNull())
        .select("doc_id", "journey_pos", "stop_pos", "stop_ref", F.col("offset_seconds").alias("t"))
    )
    # Kept by document, the visits stay in place in every round; only the arrivals at stops move.
    spark = stop_times.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    visits = TableStore(spark).write_buckets(visits.repartition(buckets, "doc_id"), "visits", "doc_id", buckets)
    best = source.select(
        F.col("stop_ref"), F.lit(int(start_seconds)).cast("bigint").alias("arrival"), F.lit(0).alias("legs")
    ).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        reach = next_arrivals(visits, best)
        improved = (
            reach.join(best.select("stop_ref", F.col("arrival").alias("cur")), "stop_ref", "left")
            .where(F.col("cur").isNull() | (F.col("arrival") < F.col("cur")))
            .select("stop_ref", "arrival", F.lit(rounds).alias("legs"))
            .checkpoint()
        )
        if improved.isEmpty():
            return best
        best = best.join(improved.select("stop_ref"), "stop_ref", "left_anti").unionByName(improved).checkpoint()


def scheduled_distance_and_speed(line_hops: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Distance and mean speed that each line of a document is scheduled to run.

    Stops lie where the document says, else where the gazetteer does. Hops with an
    end at an unknown position are counted, but add neither distance nor time.
    """
    known = gazetteer.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    placed = line_hops
    for end in ("origin", "target"):
        stop = F.col(end)
        places = known.select(F.col("atco_code").alias(f"{end}_ref"), F.struct("latitude", "longitude").alias(f"{end}_place"))
        declared = F.when(
            stop["latitude"].isNotNull() & stop["longitude"].isNotNull(), F.struct(stop["latitude"], stop["longitude"])
        )
        placed = placed.join(places, stop["stop_ref"] == F.col(f"{end}_ref"), "left").withColumn(
            f"{end}_place", F.coalesce(declared, f"{end}_place")
        )
    metres = great_circle_m(
        F.col("origin_place.latitude"), F.col("origin_place.longitude"), F.col("target_place.latitude"), F.col("target_place.longitude")
    )
    totals = placed.withColumn("km", metres / 1000).groupBy("doc_id", "service_code", "line", "direction").agg(
        F.sum("starts").alias("journeys"),
        F.sum("hops").alias("hops"),
        F.coalesce(F.sum(F.when(F.col("km").isNull(), F.col("hops"))), F.lit(0)).alias("unmeasured_hops"),
        F.coalesce(F.sum(F.col("km") * F.col("hops")), F.lit(0.0)).alias("distance_km"),
        F.sum(F.when(F.col("km").isNotNull(), F.col("seconds"))).alias("seconds"),
    )
    speed = F.when(F.col("seconds") != 0, F.col("distance_km") / (F.col("seconds") / 3600))
    return totals.withColumn("mean_speed_kmh", speed).drop("seconds")
