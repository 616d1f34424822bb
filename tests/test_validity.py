"""Governing documents day by day, followed changes and suggested registrations. All documents and codes are made up."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from busgrid.operators.reconcile import PUBLISHED_IDENTITY, register_changes_followed, suggest_registrations
from busgrid.operators.validity import service_periods, since_first_landing, timetables_in_force
from tests.samples import variant
from tests.test_golden_document import make_corpus

PERIOD = "<StartDate>2024-01-01</StartDate><EndDate>2024-06-30</EndDate>"


def document(revision, start, end):
    period = f"<StartDate>{start}</StartDate><EndDate>{end}</EndDate>"
    return variant((PERIOD, period), ('RevisionNumber="3"', f'RevisionNumber="{revision}"'), ("exports\\acme:7.xml", f"{revision}{start}.xml"))


def test_documents_in_force_equal_a_walk_over_all_days(spark):
    periods = [
        (1, "2024-01-01", "2024-03-31"),
        (3, "2024-02-01", "2024-02-10"),
        (2, "2024-02-05", "2024-02-20"),
        (1, "2024-05-01", "2024-05-01"),
        (4, "2024-05-02", "2024-04-01"),  # ends before it starts
        (0, "2024-05-20", "soon"),  # no readable end
        (5, "2024-06-01", "2024-06-02"),
        (5, "2024-06-03", "2024-06-04"),
        (9, "", "2024-12-31"),
    ]
    documents = make_corpus(spark, *[(1, document(*p)) for p in periods], (2, document(*periods[0]))).selected_documents
    found = timetables_in_force(documents).where("dataset_id = 1").collect()
    by_day = {}
    for r in found:
        day, last = r["valid_from"], r["valid_to"] or date(2024, 12, 31)
        while day <= last:
            assert day not in by_day
            by_day[day] = r["doc_id"]
            day += timedelta(1)
    ids = {int(r["doc_id"].split("/doc")[1].split(".")[0]): r["doc_id"] for r in documents.where("dataset_id = 1").select("doc_id").collect()}
    expected = {}
    for n in range(366):
        day = date(2024, 1, 1) + timedelta(n)
        open_ones = [
            (revision, ids[i]) for i, (revision, start, end) in enumerate(periods) if start and start <= str(day) and (end == "soon" or str(day) <= end)
        ]
        if open_ones:
            expected[day] = max(open_ones)[1]
    assert by_day == expected
    # Each run is as long as it can be: the first document counts again after the others.
    assert len(found) == 9
    assert [r["valid_from"] for r in found if r["valid_to"] is None] == [date(2024, 6, 5)]
    assert timetables_in_force(documents.limit(0)).collect() == []


def test_changes_are_followed_by_later_starts(spark):
    c = make_corpus(spark, (1, variant()), (1, document(4, "2024-03-01", "")))
    again = c.landed_files.withColumn("landed_at", F.expr("landed_at + INTERVAL 90 DAYS"))
    periods = since_first_landing(service_periods(c.documents), again.unionByName(c.landed_files))
    history = spark.createDataFrame(
        [
            ("PB0000001/7", date(2024, 1, 1), 1, date(2023, 1, 1)),  # the first state is no change
            ("PB0000001/7", date(2024, 2, 1), 2, date(2024, 3, 1)),
            ("PB0000001/7", date(2024, 3, 1), 2, date(2024, 3, 2)),
            ("PB0000001/7", date(2024, 4, 1), 3, date(2024, 3, 2)),
            ("PB0000001/7", date(2024, 5, 1), None, date(2024, 1, 1)),
            ("PB0000001/7", date(2024, 6, 1), 5, date(2024, 1, 1)),
        ],
        "reg_no string, valid_from date, variation_number int, effective_date date",
    )
    found = {r["variation_number"]: r["days_late"] for r in register_changes_followed(history, periods).collect()}
    assert found == {2: (date(2024, 1, 2) - date(2024, 3, 1)).days, 3: None}


def test_registrations_like_published_services(spark):
    register = spark.createDataFrame(
        [
            ("PA1:1", " 7 |7a"),
            ("PA1:1", "7A|8"),
            ("PA1:2", "7"),
            ("PA1:3", "7A"),
            ("PA1:4", "9"),
            ("PB1:1", "7"),
            ("PA1:5", None),
            ("PA1:6", "||"),
        ],
        "service_code string, service_number string",
    ).selectExpr("*", "'x' AS op_name", "'x' AS lic_no", "'x' AS auth_description")
    lines = [
        ("pa1 ", "PA1:90", "7"),
        ("pa1 ", "PA1:90", "7a"),
        ("PA1", "PA1:4", "9"),  # registered
        ("PA1", "PA1:91", "9"),  # only a published registration has this line
        ("PA1", "PA1:92", ""),
        (None, "PA1:93", "7"),
    ]
    published = spark.createDataFrame(lines, "licence_number string, service_code string, line_name string")
    published = published.selectExpr("*", *[f"'x' AS {c}" for c in PUBLISHED_IDENTITY if c not in published.columns])
    found = {tuple(r) for r in suggest_registrations(register, published).collect()}
    assert found == {
        ("pa1 ", "PA1:90", "PA1:1", 2 / 3),
        ("PA1", "PA1:91", None, 0.0),
        ("PA1", "PA1:92", None, 0.0),
    }
