"""Declared schemas for every input the engine reads.

Nothing is inferred: catalogue pages are parsed with a fixed JSON schema and
timetable documents with a fixed XML schema, so a malformed input can never
change the shape of a table. Every XML leaf is a string; typing happens in the
operators, where unreadable values become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


# --- catalogue API pages -------------------------------------------------------

CATALOGUE_ENTRY = _struct(
    ("id", T.LongType()),
    ("created", S),
    ("modified", S),
    ("operator_name", S),
    ("nocs", T.ArrayType(S)),
    ("name", S),
    ("description", S),
    ("comment", S),
    ("status", S),
    ("url", S),
    ("extension", S),
    ("admin_areas", T.ArrayType(_struct(("atco_code", S), ("name", S)))),
    ("localities", T.ArrayType(_struct(("name", S)))),
    ("dq_score", S),
    ("dq_rag", S),
    ("standard_compliance", T.BooleanType()),
)

CATALOGUE_PAGE = _struct(
    ("count", T.LongType()),
    ("next", S),
    ("previous", S),
    ("results", T.ArrayType(CATALOGUE_ENTRY)),
    ("_corrupt_record", S),
)

# --- TransXChange documents -----------------------------------------------------
#
# Day sets (DaysOfWeek, DaysOfOperation, ...) are declared as strings: the XML
# reader then returns the element's inner XML, from which the child tag names are
# read in document order. A map type would lose that order. Operators are kept as
# inner XML for the same reason: both kinds of operator may alternate and nest.

OPERATING_PROFILE = _struct(
    ("RegularDayType", _struct(("DaysOfWeek", S), ("HolidaysOnly", S))),
    ("BankHolidayOperation", _struct(("DaysOfOperation", S), ("DaysOfNonOperation", S))),
)

STOP_REF = _struct(
    ("_SequenceNumber", S),
    ("StopPointRef", S),
    ("WaitTime", S),
    ("Activity", S),
    ("TimingStatus", S),
)

JOURNEY_PATTERN = _struct(
    ("_id", S),
    ("DestinationDisplay", S),
    ("OperatorRef", S),
    ("Direction", S),
    ("RouteRef", S),
    ("JourneyPatternSectionRefs", T.ArrayType(S)),
)

SERVICE = _struct(
    ("ServiceCode", S),
    ("Lines", _struct(("Line", T.ArrayType(_struct(("_id", S), ("LineName", S)))))),
    ("OperatingPeriod", _struct(("StartDate", S), ("EndDate", S))),
    ("OperatingProfile", OPERATING_PROFILE),
    ("RegisteredOperatorRef", S),
    ("PublicUse", S),
    (
        "StandardService",
        _struct(
            ("Origin", S),
            ("Destination", S),
            ("UseAllPoints", S),
            ("JourneyPattern", T.ArrayType(JOURNEY_PATTERN)),
        ),
    ),
)

TIMING_LINK = _struct(
    ("_id", S),
    ("From", STOP_REF),
    ("To", STOP_REF),
    ("RouteLinkRef", S),
    ("RunTime", S),
)

VEHICLE_JOURNEY = _struct(
    ("Operational", _struct(("TicketMachine", _struct(("JourneyCode", S))))),
    ("OperatingProfile", OPERATING_PROFILE),
    ("VehicleJourneyCode", S),
    ("ServiceRef", S),
    ("LineRef", S),
    ("JourneyPatternRef", S),
    ("DepartureTime", S),
    ("DepartureDayShift", S),
    ("OperatorRef", S),
    (
        "VehicleJourneyTimingLink",
        T.ArrayType(
            _struct(
                ("_id", S),
                ("JourneyPatternTimingLinkRef", S),
                ("From", _struct(("WaitTime", S))),
                ("To", _struct(("WaitTime", S))),
                ("RunTime", S),
            )
        ),
    ),
)

TXC_DOCUMENT = _struct(
    ("_FileName", S),
    ("_SchemaVersion", S),
    ("_RevisionNumber", S),
    ("_CreationDateTime", S),
    ("_ModificationDateTime", S),
    (
        "StopPoints",
        _struct(
            (
                "AnnotatedStopPointRef",
                T.ArrayType(
                    _struct(
                        ("StopPointRef", S),
                        ("CommonName", S),
                        ("Location", _struct(("Longitude", S), ("Latitude", S))),
                    )
                ),
            ),
        ),
    ),
    (
        "JourneyPatternSections",
        _struct(
            (
                "JourneyPatternSection",
                T.ArrayType(_struct(("_id", S), ("JourneyPatternTimingLink", T.ArrayType(TIMING_LINK)))),
            ),
        ),
    ),
    ("Operators", S),
    ("Services", _struct(("Service", T.ArrayType(SERVICE)))),
    ("VehicleJourneys", _struct(("VehicleJourney", T.ArrayType(VEHICLE_JOURNEY)))),
    ("_corrupt_record", S),
)

# What service lines need of a document: neither links nor journeys, except the days these run on.
JOURNEY_PROFILES = _struct(("VehicleJourney", T.ArrayType(_struct(("OperatingProfile", OPERATING_PROFILE)))))
SERVICE_DOCUMENT = _struct(
    *[
        (part.name, JOURNEY_PROFILES if part.name == "VehicleJourneys" else part.dataType)
        for part in TXC_DOCUMENT.fields
        if part.name != "JourneyPatternSections"
    ]
)

def _without(part: T.DataType, names: set[str]) -> T.DataType:
    """The schema without the elements called so, and without those that held nothing else."""
    if isinstance(part, T.ArrayType):
        return T.ArrayType(_without(part.elementType, names))
    if not isinstance(part, T.StructType):
        return part
    kept = [(field.name, _without(field.dataType, names)) for field in part.fields if field.name not in names]
    return _struct(*[(name, kind) for name, kind in kept if kind != T.StructType([])])


# What stop times need of a document: no waits, operators or descriptions.
STOP_TIME_DOCUMENT = _without(
    TXC_DOCUMENT,
    {
        *("WaitTime", "Activity", "TimingStatus", "RouteLinkRef", "DestinationDisplay", "Lines", "Origin", "Destination"),
        *("Operators", "OperatorRef", "RegisteredOperatorRef", "PublicUse", "UseAllPoints", "ServiceRef"),
    },
)

# What journeys and their run times need of a document: no stops, days, waits or operators.
TIMED_LINK = _struct(("_id", S), ("RunTime", S))
TIMED_PATTERN = _struct(("_id", S), ("Direction", S), ("RouteRef", S), ("JourneyPatternSectionRefs", T.ArrayType(S)))
TIMED_SERVICE = _struct(("ServiceCode", S), ("StandardService", _struct(("JourneyPattern", T.ArrayType(TIMED_PATTERN)))))
TIMED_SECTION = _struct(("_id", S), ("JourneyPatternTimingLink", T.ArrayType(TIMED_LINK)))
TIMED_JOURNEY = _struct(
    ("Operational", _struct(("TicketMachine", _struct(("JourneyCode", S))))),
    ("VehicleJourneyCode", S),
    ("LineRef", S),
    ("JourneyPatternRef", S),
    ("DepartureTime", S),
    ("VehicleJourneyTimingLink", T.ArrayType(_struct(("JourneyPatternTimingLinkRef", S), ("RunTime", S)))),
)
JOURNEY_DOCUMENT = _struct(
    ("_RevisionNumber", S),
    ("JourneyPatternSections", _struct(("JourneyPatternSection", T.ArrayType(TIMED_SECTION)))),
    ("Services", _struct(("Service", T.ArrayType(TIMED_SERVICE)))),
    ("VehicleJourneys", _struct(("VehicleJourney", T.ArrayType(TIMED_JOURNEY)))),
    ("_corrupt_record", S),
)

# What tells versions of a document apart.
DOCUMENT_HEADER = _struct(("_RevisionNumber", S))

XML_OPTIONS = {
    "ignoreNamespace": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# --- landed files and the archive expansion ----------------------------------

LANDED_FILE = _struct(
    ("path", S),
    ("dataset_id", T.LongType()),
    ("landed_at", T.TimestampType()),
    ("length", T.LongType()),
    ("content", T.BinaryType()),
)

ARCHIVE_MEMBER = _struct(
    ("path", S),
    ("member", S),
    ("dataset_id", T.LongType()),
    ("landed_at", T.TimestampType()),
    ("content", T.BinaryType()),
    ("byte_size", T.LongType()),
    ("error", S),
)

# --- register and lookups ------------------------------------------------------

REGISTER_COLUMNS = [
    "reg_no",
    "service_number",
    "op_name",
    "lic_no",
    "auth_description",
    "variation_number",
    "registration_status",
    "service_type_description",
    "start_point",
    "finish_point",
    "via",
    "effective_date",
    "received_date",
]

AREA_LOOKUP = _struct(("auth_description", S), ("area_name", S), ("atco_area_code", S))
