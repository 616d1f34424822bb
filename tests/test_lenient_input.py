"""Awkward values cost neither their page nor their document; all values are made up for the tests."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from busgrid.functions.codes import is_valid_service_code
from busgrid.functions.days import runs_on
from busgrid.operators.service_lines import document_fields
from busgrid.plans import corpus as plans
from busgrid.sources.catalogue import ingest_catalogue, quarantined_pages
from tests.conftest import catalogue_pages, dataset
from tests.samples import variant
from tests.test_golden_document import make_corpus


def page(spark, body):
    when = datetime(2024, 6, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([("p", when, 200, body)], "page_url string, fetched_at timestamp, http_status int, body string")


def test_a_badly_typed_value_costs_only_itself(spark):
    pages = catalogue_pages(spark, [dataset(1, nocs="ACME"), dataset(2)])
    found = {r["id"]: r for r in ingest_catalogue(pages).collect()}
    assert found[1]["nocs"] is None and found[1]["operator_name"] == "Acme"
    assert found[2]["nocs"] == ["ACME"]
    assert quarantined_pages(pages).count() == 0


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        ('{"results": []} and more', "body is not valid JSON"),
        ('{"results": []}, {}', "body is not valid JSON"),
        ('{"results": [', "body is not valid JSON"),
        ("", "body is not valid JSON"),
        ('{"results": 5}', "no results array"),
        ("[1]", "no results array"),
    ],
)
def test_unusable_bodies(spark, body, reason):
    assert [r["reason"] for r in quarantined_pages(page(spark, body)).collect()] == [reason]
    assert ingest_catalogue(page(spark, body)).count() == 0


def test_long_pages_are_read(spark):
    body = json.dumps({"results": [dataset(i, localities=[{"name": "Town"}] * 50) for i in range(300)]})
    assert ingest_catalogue(page(spark, body)).count() == 300


def test_white_space_around_operator_fields(spark):
    document = variant(
        ("<OperatorCode>AC</OperatorCode>", "<OperatorCode>\n\t AC\r\n</OperatorCode>"),
        ("<LicenceNumber>PB0000001</LicenceNumber>", "<LicenceNumber>\n</LicenceNumber>"),
    )
    row = document_fields(make_corpus(spark, (1, document)).current_documents).first().asDict(recursive=True)
    values = [v for v in row.values() if isinstance(v, list)]
    assert ["AC"] in values and [None] in values


def test_codes_with_a_line_break_at_the_end(spark):
    codes = spark.createDataFrame([("PB0000001:7",), ("PB0000001:7\n",), ("UZ1234567:a",), (None,)], "code string")
    assert [r[0] for r in codes.select(is_valid_service_code(F.col("code"))).collect()] == [True, False, True, False]


def test_compound_day_labels(spark):
    labels = spark.createDataFrame([("MondayToSaturday",), ("Monday-Friday",), ("Monday,Wednesday,",), ("Sunday",), ("BoxingDay",)], "label string")
    assert [r[0] for r in labels.select(runs_on(F.col("label"), "Wednesday")).collect()] == [True, True, True, False, False]


def test_more_parse_tasks_than_buckets(spark, monkeypatch):
    documents = [(i % 3, variant(("<OperatorCode>AC</OperatorCode>", f"<OperatorCode>{i}</OperatorCode>"))) for i in range(12)]
    expected = sorted(r["doc_id"] for r in make_corpus(spark, *documents).current_documents.collect())
    monkeypatch.setattr(plans, "MAX_BUCKETS", 5)
    monkeypatch.setattr(plans, "BYTES_PER_PARTITION", 4000)
    small = make_corpus(spark, *documents)
    assert small.partitions > 5 >= small.buckets and small.partitions % small.buckets == 0
    assert sorted(r["doc_id"] for r in small.current_documents.collect()) == expected
