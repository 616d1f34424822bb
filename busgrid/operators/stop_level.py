"""Stop-level extraction: when does each journey reach each stop?

Ids in a TransXChange document (stops, sections, patterns, links) resolve only
inside that document, so a document is the natural unit of work. Every lookup
here runs inside the document row with built-in higher-order functions
(``filter``, ``transform``, ``aggregate``): going from parsed documents to stop
times is a narrow transformation with no shuffle, and a task never holds more
than one document's worth of journeys. At a national scale this is what keeps
stop-level extraction in bounded memory.

Resolution rules:

* a duplicated id resolves to its *last* declaration (stops, sections, patterns);
* a journey whose pattern is unknown, whose pattern names an undefined section,
  or whose departure time is not ``HH:MM:SS`` is unresolved and reported whole;
* pattern links are ordered by section reference, then by position inside the
  section; sequence numbers play no part in the order;
* a journey's own run time replaces the pattern's only where the pattern's is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busgrid.functions.days import journey_day_label
from busgrid.functions.text import iso_date, nullif_blank, run_seconds

_DEPARTURE = r"^(\d{2}):(\d{2}):(\d{2})$"


def _last_match(arr: Column, pred) -> Column:
    """The last element of ``arr`` satisfying ``pred``, or null."""
    return F.try_element_at(F.filter(arr, pred), F.lit(-1))


def _backwards(arr: Column, key: str) -> Column:
    """The keys of ``arr``, last first, for :func:`_last_index`."""
    return F.reverse(F.transform(arr, lambda x: x[key]))


def _last_index(backwards: Column, key: Column) -> Column:
    """Where a key stands last, counted from 0; the array's size if nowhere, null for a null key.

    One native search instead of a comparison by expression for each element.
    """
    return (F.size(backwards) - F.array_position(backwards, key)).cast("int")


def _dedupe_last(arr: Column, key: str) -> Column:
    """Elements of ``arr`` with a non-null ``key`` not repeated later in the array."""
    return F.filter(
        arr,
        lambda x, i: x[key].isNotNull()
        & ~F.exists(F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))), lambda y: y[key] == x[key]),
    )


def _stops(t: Column) -> Column:
    return F.transform(
        F.coalesce(t["StopPoints"]["AnnotatedStopPointRef"], F.array()),
        lambda s: F.struct(
            nullif_blank(s["StopPointRef"]).alias("stop_ref"),
            F.trim(s["CommonName"]).alias("common_name"),
            F.trim(s["Location"]["Latitude"]).try_cast("double").alias("latitude"),
            F.trim(s["Location"]["Longitude"]).try_cast("double").alias("longitude"),
        ),
    )


def _link(link: Column) -> Column:
    return F.struct(
        link["_id"].alias("link_id"),
        nullif_blank(link["From"]["StopPointRef"]).alias("from_ref"),
        nullif_blank(link["To"]["StopPointRef"]).alias("to_ref"),
        F.trim(link["From"]["_SequenceNumber"]).try_cast("int").alias("from_sequence"),
        F.trim(link["To"]["_SequenceNumber"]).try_cast("int").alias("to_sequence"),
        F.coalesce(run_seconds(link["RunTime"]), F.lit(0).cast("bigint")).alias("run_seconds"),
    )


def _link_with_waits(link: Column) -> Column:
    waits = {f"{end.lower()}_wait": run_seconds(link[end]["WaitTime"]) for end in ("From", "To")}
    return _link(link).withField("from_wait", waits["from_wait"]).withField("to_wait", waits["to_wait"])


def _link_time(link: Column) -> Column:
    return F.struct(
        link["_id"].alias("link_id"),
        F.coalesce(run_seconds(link["RunTime"]), F.lit(0).cast("bigint")).alias("run_seconds"),
    )


def _service_days(service: Column) -> list[Column]:
    return [
        service["OperatingProfile"].alias("service_profile"),
        iso_date(service["OperatingPeriod"]["StartDate"]).alias("service_start"),
        iso_date(service["OperatingPeriod"]["EndDate"]).alias("service_end"),
    ]


def _patterns(t: Column, section_ids: Column, of_link, of_service) -> Column:
    """All journey patterns of the document in document order, resolved.

    Each carries its service's code and what ``of_service`` takes from the service,
    whether all its section references are defined, and its ordered links, read by ``of_link``.
    """
    sections = F.coalesce(t["JourneyPatternSections"]["JourneyPatternSection"], F.array())
    services = F.coalesce(t["Services"]["Service"], F.array())

    def resolve(p: Column, s: Column) -> Column:
        refs = F.transform(F.coalesce(p["JourneyPatternSectionRefs"], F.array()), lambda r: F.trim(r))
        defined = F.forall(refs, lambda r: F.coalesce(F.array_contains(section_ids, r), F.lit(False)))
        found = F.transform(refs, lambda r: F.get(sections, _last_index(section_ids, r)))
        links = F.transform(
            F.flatten(F.transform(found, lambda x: F.coalesce(x["JourneyPatternTimingLink"], F.array()))),
            of_link,
        )
        links = F.when(defined, links).otherwise(F.array())
        return F.struct(
            F.trim(p["_id"]).alias("pattern_id"),
            p["Direction"].alias("direction"),
            p["RouteRef"].alias("route_ref"),
            s["ServiceCode"].alias("service_code"),
            *of_service(s),
            defined.alias("defined"),
            links.alias("links"),
        )

    return F.flatten(
        F.transform(
            services,
            lambda s: F.transform(F.coalesce(s["StandardService"]["JourneyPattern"], F.array()), lambda p: resolve(p, s)),
        )
    )


def _with_visits(patterns: Column, stops: Column, stop_refs: Column) -> Column:
    """The patterns with their n+1 visits, each with the declared stop's name and coordinates."""

    def with_visits(p: Column) -> Column:
        links = p["links"]
        points = F.when(
            F.size(links) > 0,
            F.concat(
                F.array(F.struct(links[0]["from_ref"].alias("ref"), links[0]["from_sequence"].alias("seq"))),
                F.transform(links, lambda lk: F.struct(lk["to_ref"].alias("ref"), lk["to_sequence"].alias("seq"))),
            ),
        ).otherwise(F.array())
        visits = F.transform(
            points,
            lambda v, k: _visit(v, k, F.get(stops, _last_index(stop_refs, v["ref"]))),
        )
        return p.withField("visits", visits)

    return F.transform(patterns, with_visits)


def _visit(v: Column, k: Column, stop: Column) -> Column:
    return F.struct(
        k.alias("stop_pos"),
        F.coalesce(v["seq"], k).alias("sequence_number"),
        v["ref"].alias("stop_ref"),
        stop["common_name"].alias("common_name"),
        stop["latitude"].alias("latitude"),
        stop["longitude"].alias("longitude"),
    )


def _line(line_ref: Column) -> Column:
    parts = F.split(line_ref, ":")
    return F.when(line_ref.endswith(":"), F.try_element_at(parts, F.lit(-2))).otherwise(
        F.try_element_at(parts, F.lit(-1))
    )


def _departure_seconds(text: Column) -> Column:
    d = F.trim(text)

    def part(i: int) -> Column:
        return F.regexp_extract(d, _DEPARTURE, i).cast("bigint")

    return F.when(d.rlike(_DEPARTURE), part(1) * 3600 + part(2) * 60 + part(3))


def _journey_days(journey: Column) -> list[Column]:
    return [
        journey["OperatingProfile"].alias("profile"),
        F.coalesce(F.trim(journey["DepartureDayShift"]).try_cast("int"), F.lit(0)).alias("day_shift"),
    ]


def _journeys(vehicle_journeys: Column, pattern_ids: Column, of_journey) -> Column:
    """All journeys in document order, each with the number of its pattern (from 1, or 0) and what ``of_journey`` takes."""
    vjs = F.coalesce(vehicle_journeys, F.array())

    def journey(v: Column, i: Column) -> Column:
        ref = F.trim(v["JourneyPatternRef"])
        last = _last_index(pattern_ids, ref)
        idx = F.when(last < F.size(pattern_ids), last + 1)
        return F.struct(
            i.alias("journey_pos"),
            v["VehicleJourneyCode"].alias("vehicle_journey_code"),
            v["Operational"]["TicketMachine"]["JourneyCode"].alias("journey_code"),
            _line(v["LineRef"]).alias("line"),
            ref.alias("pattern_ref"),
            v["DepartureTime"].alias("departure_time"),
            _departure_seconds(v["DepartureTime"]).alias("departure_seconds"),
            F.coalesce(idx, F.lit(0)).alias("pattern_idx"),
            *of_journey(v),
            F.coalesce(v["VehicleJourneyTimingLink"], F.array()).alias("overrides"),
        )

    return F.transform(vjs, journey)


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column evaluated once per row.

    Catalyst merges adjacent projections and would inline a costly array
    expression into each lambda that reads it (once per journey instead of
    once per document). A one-element ``inline`` is a generator, which
    projections are never merged across, so the columns are computed here once.
    ``doc_id`` passes by it, so rows that lie together by document are known to stay so.
    """
    keys = [c for c in df.columns if c == "doc_id"]
    return df.select(*keys, F.inline(F.array(F.struct(*[F.col(c) for c in df.columns if c not in keys]))))


def resolve_documents(documents: DataFrame, waits: bool = True) -> DataFrame:
    """Per document: declared stops, resolved patterns and journeys, as arrays.

    Input: parsed documents with ``doc_id``, ``path``, ``member`` and ``txc``;
    ``dataset_id`` is carried along when present. Without ``waits``, links come
    without them, which is enough for stop times and for documents parsed with ``STOP_TIME_DOCUMENT``.
    """
    t = F.col("txc")
    keys = [k for k in ("doc_id", "dataset_id", "path", "member") if k in documents.columns]
    base = computed_once(documents.select(*keys, _stops(t).alias("stops_all"), "txc"))
    sections = F.coalesce(t["JourneyPatternSections"]["JourneyPatternSection"], F.array())
    base = computed_once(
        base.select("*", _backwards(F.col("stops_all"), "stop_ref").alias("stop_refs"), _backwards(sections, "_id").alias("section_ids"))
    )
    base = computed_once(
        base.select(
            *keys,
            "stops_all",
            "stop_refs",
            _with_visits(
                _patterns(t, F.col("section_ids"), _link_with_waits if waits else _link, _service_days), F.col("stops_all"), F.col("stop_refs")
            ).alias("patterns"),
            F.col("txc.VehicleJourneys.VehicleJourney").alias("vjs"),
        )
    )
    base = computed_once(base.select("*", _backwards(F.col("patterns"), "pattern_id").alias("pattern_ids")))
    return computed_once(
        base.select(
            *keys,
            F.filter("stops_all", lambda stop, i: _last_index(F.col("stop_refs"), stop["stop_ref"]) == i).alias("stops"),
            "patterns",
            _journeys(F.col("vjs"), F.col("pattern_ids"), _journey_days).alias("journeys"),
        )
    )


def resolve_journeys(documents: DataFrame) -> DataFrame:
    """Per document: patterns and journeys as in :func:`resolve_documents`, without stops, visits and days.

    This is enough for journeys and their run times, and for documents parsed with ``JOURNEY_DOCUMENT``.
    """
    t = F.col("txc")
    sections = F.coalesce(t["JourneyPatternSections"]["JourneyPatternSection"], F.array())
    keys = [k for k in ("doc_id", "path", "member") if k in documents.columns]
    base = computed_once(documents.select(*keys, "txc", _backwards(sections, "_id").alias("section_ids")))
    patterns = _patterns(t, F.col("section_ids"), _link_time, lambda service: [])
    base = computed_once(base.select(*keys, patterns.alias("patterns"), F.col("txc.VehicleJourneys.VehicleJourney").alias("vjs")))
    base = computed_once(base.select("*", _backwards(F.col("patterns"), "pattern_id").alias("pattern_ids")))
    journeys = _journeys(F.col("vjs"), F.col("pattern_ids"), lambda journey: [])
    return computed_once(base.select(*keys, "patterns", journeys.alias("journeys")))


def declared_stops(resolved: DataFrame) -> DataFrame:
    return resolved.select("doc_id", F.inline("stops")).select(
        "doc_id", "stop_ref", "common_name", "latitude", "longitude"
    )


def _resolvable(j: Column, pattern: Column) -> Column:
    return pattern.isNotNull() & pattern["defined"] & j["departure_seconds"].isNotNull()


def _journeys_with_patterns(resolved: DataFrame) -> DataFrame:
    """One row per journey, carrying its own resolved pattern (or null)."""
    paired = F.transform(
        F.col("journeys"),
        lambda j: F.struct(
            j.alias("j"),
            F.when(j["pattern_idx"] > 0, F.element_at(F.col("patterns"), j["pattern_idx"])).alias("p"),
        ),
    )
    keys = [k for k in ("doc_id", "dataset_id", "path", "member") if k in resolved.columns]
    return resolved.select(*keys, F.inline(paired))


def unresolved_journeys(resolved: DataFrame) -> DataFrame:
    """Ingest errors for journeys that cannot be placed on a pattern and a clock."""
    jp = _journeys_with_patterns(resolved)
    j, p = F.col("j"), F.col("p")
    reason = (
        F.when(p.isNull(), F.concat(F.lit("JourneyPatternRef names no pattern: "), F.coalesce(j["pattern_ref"], F.lit("null"))))
        .when(~p["defined"], F.lit("pattern names an undefined section"))
        .when(j["departure_seconds"].isNull(), F.concat(F.lit("DepartureTime is not HH:MM:SS: "), F.coalesce(j["departure_time"], F.lit("null"))))
    )
    return jp.select(
        "path",
        "member",
        F.lit("unresolved").alias("stage"),
        j["journey_pos"].cast("int").alias("item"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def resolvable_journeys(resolved: DataFrame) -> DataFrame:
    jp = _journeys_with_patterns(resolved)
    return jp.where(_resolvable(F.col("j"), F.col("p")))


def vehicle_journeys(resolved: DataFrame) -> DataFrame:
    jp = resolvable_journeys(resolved)
    j, p = F.col("j"), F.col("p")
    return jp.select(
        "doc_id",
        j["journey_pos"].cast("int").alias("journey_pos"),
        j["vehicle_journey_code"].alias("vehicle_journey_code"),
        j["journey_code"].alias("journey_code"),
        j["line"].alias("line"),
        j["departure_seconds"].alias("departure_seconds"),
        p["pattern_id"].alias("pattern_id"),
        p["direction"].alias("direction"),
        p["route_ref"].alias("route_ref"),
        p["service_code"].alias("service_code"),
    )


def journey_operating_days(resolved: DataFrame) -> DataFrame:
    jp = resolvable_journeys(resolved)
    j, p = F.col("j"), F.col("p")
    label = journey_day_label(F.coalesce(j["profile"], p["service_profile"]), p["service_profile"])
    return jp.select("doc_id", j["journey_pos"].cast("int").alias("journey_pos"), label.alias("operating_days"))


def unique_patterns(resolved: DataFrame) -> DataFrame:
    """One row per pattern id of each document (the last declaration wins)."""
    return resolved.select("doc_id", F.inline(_dedupe_last(F.col("patterns"), "pattern_id")))


def pattern_links(resolved: DataFrame) -> DataFrame:
    pats = unique_patterns(resolved).where(F.col("defined"))
    return pats.select("doc_id", "pattern_id", F.posexplode("links").alias("link_pos", "l")).select(
        "doc_id",
        "pattern_id",
        F.col("link_pos").cast("int").alias("link_pos"),
        F.col("l.link_id").alias("link_id"),
        F.col("l.from_ref").alias("from_ref"),
        F.col("l.to_ref").alias("to_ref"),
        F.col("l.from_sequence").alias("from_sequence"),
        F.col("l.to_sequence").alias("to_sequence"),
        F.col("l.run_seconds").alias("run_seconds"),
    )


def _run_times(j: Column, p: Column) -> Column:
    """Per link of the pattern: its time, or the journey's override where it is 0."""
    return F.transform(
        p["links"],
        lambda lk: F.when(lk["run_seconds"] != 0, lk["run_seconds"]).otherwise(
            F.coalesce(
                run_seconds(
                    _last_match(j["overrides"], lambda o: F.trim(o["JourneyPatternTimingLinkRef"]) == lk["link_id"])[
                        "RunTime"
                    ]
                ),
                F.lit(0).cast("bigint"),
            )
        ),
    )


def journey_run_times(resolved: DataFrame) -> DataFrame:
    jp = resolvable_journeys(resolved)
    j, p = F.col("j"), F.col("p")
    zipped = F.arrays_zip(F.transform(p["links"], lambda lk: lk["link_id"]).alias("link_id"), _run_times(j, p).alias("run_seconds"))
    return jp.select("doc_id", j["journey_pos"].cast("int").alias("journey_pos"), F.posexplode(zipped).alias("link_pos", "r")).select(
        "doc_id",
        "journey_pos",
        F.col("link_pos").cast("int").alias("link_pos"),
        F.col("r.link_id").alias("link_id"),
        F.col("r.run_seconds").alias("run_seconds"),
    )


def visit_waits(j: Column, p: Column) -> Column:
    """Seconds that a journey waits at each of its visits.

    At a stop between two links this is the wait at the end of the one and at the
    start of the other. A wait that the journey gives for the same end of a link
    replaces the pattern's, also by zero. Nothing waits at the first and last stop.
    """

    def wait(link: Column, end: str) -> Column:
        own = F.transform(
            F.filter(j["overrides"], lambda o: F.trim(o["JourneyPatternTimingLinkRef"]) == link["link_id"]),
            lambda o: run_seconds(o[end]["WaitTime"]),
        )
        given = F.try_element_at(F.filter(own, lambda seconds: seconds.isNotNull()), F.lit(-1))
        return F.coalesce(given, link[f"{end.lower()}_wait"], F.lit(0).cast("bigint"))

    links, none = p["links"], F.array(F.lit(0).cast("bigint"))
    leaving = F.slice(links, F.lit(2), F.greatest(F.size(links) - 1, F.lit(0)))
    arriving = F.slice(links, F.lit(1), F.greatest(F.size(links) - 1, F.lit(0)))
    both = F.zip_with(arriving, leaving, lambda a, b: wait(a, "To") + wait(b, "From"))
    return F.concat(none, both, none)


def waits_by_stop(resolved: DataFrame) -> DataFrame:
    """How long journeys wait at each stop between arriving and leaving, first and last visits left out.

    Returns ``stop_ref``, ``calls``, ``waiting_calls`` (with a wait), ``max_wait_seconds`` and ``mean_wait_seconds``.
    """
    jp = resolvable_journeys(resolved).where(F.size("p.links") > 1)
    refs = F.transform(F.col("p.visits"), lambda v: v["stop_ref"])
    jp = computed_once(jp.select(refs.alias("refs"), visit_waits(F.col("j"), F.col("p")).alias("waits")))
    calls = jp.select(F.size("refs").alias("n"), F.posexplode(F.arrays_zip("refs", "waits")).alias("at", "call"))
    calls = calls.where("at > 0 and at < n - 1").select(F.col("call.refs").alias("stop_ref"), F.col("call.waits").alias("wait"))
    return calls.where("stop_ref is not null").groupBy("stop_ref").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("wait") > 0).alias("waiting_calls"),
        F.max("wait").alias("max_wait_seconds"),
        F.avg("wait").alias("mean_wait_seconds"),
    )


def timed_journeys(resolved: DataFrame) -> DataFrame:
    """Resolvable journeys with links, with per-link run times and n+1 offsets.

    Run times and offsets are materialised as columns in successive projections
    so each is computed once per journey rather than re-evaluated inside the
    lambdas that read them.
    """
    jp = resolvable_journeys(resolved).where(F.size("p.links") > 0)
    j, p = F.col("j"), F.col("p")
    keys = [k for k in ("doc_id", "dataset_id") if k in resolved.columns]
    with_runs = computed_once(jp.select(*keys, "j", "p", _run_times(j, p).alias("runs")))
    return computed_once(
        with_runs.select(*keys, "j", "p", "runs", _offsets(j["departure_seconds"], F.col("runs")).alias("offsets"))
    )


def journey_spans(resolved: DataFrame) -> DataFrame:
    """When each journey with stop times starts and ends: one row per journey, without a row per stop.

    ``first_pos`` and ``last_pos`` are the places of its first and last visit, ``stops`` counts all visits.
    """
    jp = resolvable_journeys(resolved).where(F.size("p.links") > 0)
    j, p = F.col("j"), F.col("p")
    start = j["departure_seconds"]
    return jp.select(
        "doc_id",
        j["journey_pos"].cast("int").alias("journey_pos"),
        j["line"].alias("line"),
        p["direction"].alias("direction"),
        p["service_code"].alias("service_code"),
        F.lit(0).alias("first_pos"),
        F.size(p["links"]).alias("last_pos"),
        start.alias("first_offset"),
        F.aggregate(_run_times(j, p), start, lambda time, run: time + run).alias("last_offset"),
        (F.size(p["links"]) + 1).alias("stops"),
    )


def _offsets(departure: Column, runs: Column) -> Column:
    """Departure plus the cumulative run time before each of the n+1 visits.

    One pass over the run times: each step appends the last offset plus the
    next run time.
    """
    return F.aggregate(
        runs,
        F.array(departure.cast("bigint")),
        lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
    )


def clock_time(offset_seconds: Column) -> Column:
    """HH:MM of an offset in seconds, wrapped at midnight, seconds dropped."""
    day = F.pmod(offset_seconds, F.lit(86400))
    hours, minutes = (day / 3600).cast("int"), (F.pmod(day, F.lit(3600)) / 60).cast("int")
    return F.concat(F.lpad(hours.cast("string"), 2, "0"), F.lit(":"), F.lpad(minutes.cast("string"), 2, "0"))


STOP_TIME_COLUMNS = [
    "doc_id",
    "journey_pos",
    "stop_pos",
    "vehicle_journey_code",
    "journey_code",
    "line",
    "route_ref",
    "pattern_id",
    "direction",
    "service_code",
    "operating_days",
    "sequence_number",
    "stop_ref",
    "common_name",
    "latitude",
    "longitude",
    "offset_seconds",
    "clock_time",
]


def stop_times(resolved: DataFrame) -> DataFrame:
    """The scheduled time of every resolvable journey at every stop it visits.

    n links give n+1 visits; ``offset_seconds`` is unwrapped, ``clock_time``
    wraps at midnight. Every direction is kept.
    """
    jp = timed_journeys(resolved)
    j, p = F.col("j"), F.col("p")
    label = journey_day_label(F.coalesce(j["profile"], p["service_profile"]), p["service_profile"])
    visits = F.arrays_zip(p["visits"].alias("v"), F.col("offsets").alias("offset_seconds"))
    # Journey-level fields are computed once per journey, before the explode:
    # in the same projection as the generator they would be evaluated, and the
    # whole journey and pattern structs copied, once per visit.
    journey_fields = [
        "journey_pos",
        "vehicle_journey_code",
        "journey_code",
        "line",
        "route_ref",
        "pattern_id",
        "direction",
        "service_code",
        "operating_days",
    ]
    per_journey = computed_once(
        jp.select(
            "doc_id",
            j["journey_pos"].cast("int").alias("journey_pos"),
            j["vehicle_journey_code"].alias("vehicle_journey_code"),
            j["journey_code"].alias("journey_code"),
            j["line"].alias("line"),
            p["route_ref"].alias("route_ref"),
            p["pattern_id"].alias("pattern_id"),
            p["direction"].alias("direction"),
            p["service_code"].alias("service_code"),
            label.alias("operating_days"),
            visits.alias("visits"),
        )
    )
    rows = per_journey.select("doc_id", *journey_fields, F.explode("visits").alias("x"))
    return rows.select(
        "doc_id",
        "journey_pos",
        F.col("x.v.stop_pos").cast("int").alias("stop_pos"),
        "vehicle_journey_code",
        "journey_code",
        "line",
        "route_ref",
        "pattern_id",
        "direction",
        "service_code",
        "operating_days",
        F.col("x.v.sequence_number").cast("int").alias("sequence_number"),
        F.col("x.v.stop_ref").alias("stop_ref"),
        F.col("x.v.common_name").alias("common_name"),
        F.col("x.v.latitude").alias("latitude"),
        F.col("x.v.longitude").alias("longitude"),
        F.col("x.offset_seconds").alias("offset_seconds"),
        clock_time(F.col("x.offset_seconds")).alias("clock_time"),
    )


def journey_hops(resolved: DataFrame) -> DataFrame:
    """Consecutive visit pairs of every resolvable journey with their scheduled time.

    Built from the same in-row offsets as :func:`stop_times`, so no window or
    self-join over the stop-times table is needed.
    """
    jp = timed_journeys(resolved)
    j, p = F.col("j"), F.col("p")
    offsets = F.col("offsets")
    hops = F.transform(
        F.sequence(F.lit(1), F.size(p["links"])),
        lambda k: F.struct(
            (k - 1).alias("from_pos"),
            F.element_at(p["visits"], k)["stop_ref"].alias("from_ref"),
            F.element_at(p["visits"], k + 1)["stop_ref"].alias("to_ref"),
            (F.element_at(offsets, k + 1) - F.element_at(offsets, k)).alias("seconds"),
        ),
    )
    return jp.select("doc_id", j["journey_pos"].cast("int").alias("journey_pos"), F.inline(hops))


def line_hops(resolved: DataFrame) -> DataFrame:
    """Hops of each line between declared stop positions, with how often and how long they run.

    Equal hops of a document's journeys are summed, so what follows works on the
    few distinct ones. ``starts`` counts the journeys that begin with the hop.
    """
    jp = timed_journeys(resolved)
    j, p = F.col("j"), F.col("p")

    def stop(k: Column) -> Column:
        visit = F.element_at(p["visits"], k)
        return F.struct(*[visit[name].alias(name) for name in ("stop_ref", "latitude", "longitude")])

    hops = F.transform(
        F.sequence(F.lit(1), F.size(p["links"])),
        lambda k: F.struct(
            (k == 1).alias("first"),
            stop(k).alias("origin"),
            stop(k + 1).alias("target"),
            (F.element_at(F.col("offsets"), k + 1) - F.element_at(F.col("offsets"), k)).alias("seconds"),
        ),
    )
    line = [p["service_code"].alias("service_code"), j["line"].alias("line"), p["direction"].alias("direction")]
    return (
        jp.select("doc_id", *line, F.inline(hops))
        .groupBy("doc_id", "service_code", "line", "direction", "origin", "target")
        .agg(F.count_if("first").alias("starts"), F.count(F.lit(1)).alias("hops"), F.sum("seconds").alias("seconds"))
    )


def journeys_with_days(resolved: DataFrame) -> DataFrame:
    """Resolvable journeys with their pattern fields and day label, in one pass."""
    jp = resolvable_journeys(resolved)
    j, p = F.col("j"), F.col("p")
    label = journey_day_label(F.coalesce(j["profile"], p["service_profile"]), p["service_profile"])
    return jp.select(
        "doc_id",
        j["journey_pos"].cast("int").alias("journey_pos"),
        j["line"].alias("line"),
        j["departure_seconds"].alias("departure_seconds"),
        p["pattern_id"].alias("pattern_id"),
        p["direction"].alias("direction"),
        p["route_ref"].alias("route_ref"),
        j["journey_code"].alias("journey_code"),
        p["service_code"].alias("service_code"),
        label.alias("operating_days"),
    )
