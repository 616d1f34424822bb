"""Reports and register reconciliation on a small hand-built extract.

Every dataset, code, operator and council name here is made up for the test.
"""

from __future__ import annotations

from datetime import date

import pytest

from busgrid.operators import reconcile as rc
from busgrid.operators import reports as rp
from busgrid.operators import service_lines as sl
from busgrid.sources.catalogue import ingest_catalogue
from busgrid.sources.register import ingest_register
from tests.conftest import catalogue_pages, dataset

EXTRACT = [
    (1, "PB0000001:7", "7", "010", "2.4", "PB0000001", "Acme"),
    (1, "PB0000001:7", "7A", "010", "2.4", "PB0000001", "Acme"),
    (1, "PB0000001:7", "7", "017", "2.4", "PB0000001", "Acme"),
    (1, "PB0000001:7", "7A", "017", "2.4", "PB0000001", "Acme"),
    (2, "PB0000003:5", "5", "999", "2.1", "PB0000003", "Comet"),
    (3, "UZ000DART:X1", "X1", "017", "2.4", None, "Dart"),
    (3, "BAD1", "9", "010", "2.1", None, "Dart"),
]

REGISTER_COLUMNS = (
    "reg_no string, service_number string, op_name string, lic_no string, auth_description string, region string"
)


@pytest.fixture(scope="module")
def extract(spark):
    rows = [
        (d, f"doc{d}", code, line, area, ver, lic, op, True, "ACME", None, None, None, date(2024, 6, 30))
        for d, code, line, area, ver, lic, op in EXTRACT
    ]
    return spark.createDataFrame(
        rows,
        "dataset_id bigint, doc_id string, service_code string, line_name string, la_code string, "
        "schema_version string, licence_number string, operator_name string, standard_compliance boolean, "
        "noc string, trading_name string, operator_short_name string, operator_code string, "
        "operating_period_end_date date",
    )


@pytest.fixture(scope="module")
def catalogue(spark):
    pages = catalogue_pages(
        spark,
        [
            dataset(1, "Acme", score="100%", rag="green"),
            dataset(2, "Comet", score="90%", rag="amber"),
            dataset(3, "Dart", score="62%", rag="red"),
        ],
    )
    return ingest_catalogue(pages)


@pytest.fixture(scope="module")
def register(spark):
    rows = [
        ("PB0000001/7", "7|7A", "Acme", "PB0000001", "Alpha Council", "north"),
        ("PB0000001/7", "7|7A", "Acme", "PB0000001", "Alpha Council", "south"),
        ("PB0000002/1", "1", "Acme", "PB0000002", "Gamma Council", "north"),
        ("PB0000003/5", "5", "Comet", "PB0000003", "Unlisted Council", "west"),
    ]
    return ingest_register(spark.createDataFrame(rows, REGISTER_COLUMNS))


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [
        ("Alpha Council", "Alpha", "010"),
        ("Beta Council", "Beta", "017"),
        ("Beta Town Council", "Beta", "017"),
        ("Gamma Council", "Gamma North", "290"),
        ("Gamma Council", "Gamma South", "291"),
    ]
    return spark.createDataFrame(rows, "auth_description string, area_name string, atco_area_code string")


def test_quality_reports(catalogue):
    red = rp.red_quality_datasets(catalogue).collect()
    assert [(r["id"], r["red_datasets"], r["red_operators"]) for r in red] == [(3, 1, 1)]
    low = rp.low_quality_datasets(catalogue, 90).collect()
    assert [r["id"] for r in low] == [3]
    assert rp.operator_count(catalogue).first()["operators"] == 3


def test_extract_reports(extract):
    missing = rp.missing_licences(extract).collect()
    assert len(missing) == 2 and {(r["missing_rows"], r["missing_datasets"]) for r in missing} == {(2, 1)}
    assert rp.service_code_count(extract).first()["service_codes"] == 4
    valid = rp.valid_service_rows(extract).collect()
    invalid = rp.invalid_service_rows(extract).collect()
    assert len(valid) == 6 and valid[0]["valid_codes"] == 3
    assert [r["service_code"] for r in invalid] == ["BAD1"]
    share = rp.service_schema_share(extract, "2.4").first()
    assert share["share"] == pytest.approx(100 * 5 / 7) and share["matching_rows"] == 5 and share["other_rows"] == 2
    ds = rp.dataset_schema_share(extract, "2.4").first()
    assert ds["share"] == pytest.approx(100 / 3) and ds["datasets_total"] == 3


def test_valid_and_invalid_partition_the_input(extract):
    assert rp.valid_service_rows(extract).count() + rp.invalid_service_rows(extract).count() == extract.count()


@pytest.mark.parametrize(
    "code, ok",
    [
        ("PB0000001:7", True),
        ("pb0000001:7", True),
        ("UZ000ACME:X1", True),
        ("PB0000001:7A", False),
        ("PB0000001:", False),
        ("PB000001:7", False),
        ("P10000001:7", False),
        ("PB0000001/7", False),
        ("uz000ACME:1", False),
        (None, False),
    ],
)
def test_service_code_rule(spark, code, ok):
    from pyspark.sql import functions as F

    from busgrid.functions.codes import is_valid_service_code

    df = spark.createDataFrame([(code,)], "c string")
    assert df.select(is_valid_service_code(F.col("c")).alias("v")).first()["v"] is ok


def test_licence_counts_and_share(register, extract):
    lines = sl.service_lines(extract, "2024-07-01")
    counts = {r["licence"]: r["published_services"] for r in rc.licence_publication_counts(register, lines).collect()}
    assert counts == {"PB0000001": 2, "PB0000002": 0, "PB0000003": 1}
    c = rc.licence_publication_counts(register, lines)
    assert rc.published_licences(c).count() + rc.unpublished_licences(c).count() == c.count()
    assert rc.published_licence_share(c).first()["share"] == 66.67


def test_unmatched_services(register, extract):
    lines = sl.service_lines(extract, "2024-07-01")
    assert [r["service_code"] for r in rc.registered_not_published(register, lines).collect()] == ["PB0000002:1"]
    assert sorted(r["service_code"] for r in rc.published_not_registered(lines, register).collect()) == [
        "BAD1",
        "UZ000DART:X1",
    ]


def test_area_coverage(register, extract, lookup):
    cov = rc.area_coverage(register, extract, lookup)
    got = sorted(
        (r["service_code"], r["atco_code"] or "", r["in_register"], r["in_published"], r["line_name_published"])
        for r in cov.collect()
    )
    assert got == [
        ("BAD1", "010", 0, 1, "9"),
        ("PB0000001:7", "010", 1, 1, "7,7A"),
        ("PB0000001:7", "017", 0, 1, "7,7A"),
        ("PB0000002:1", "290", 1, 0, None),
        ("PB0000002:1", "291", 1, 0, None),
        ("PB0000003:5", "", 1, 1, "5"),
        ("UZ000DART:X1", "017", 0, 1, "X1"),
    ]
    summary = sorted(
        (r["atco_code"], r["count_services"], r["in_register"], r["in_published"])
        for r in rc.area_coverage_summary(cov).collect()
    )
    assert summary == [("010", 2, 0.5, 1.0), ("017", 2, 0.0, 1.0), ("290", 1, 1.0, 0.0), ("291", 1, 1.0, 0.0)]
    registered = sorted(
        (r["atco_code"], r["count_services"], r["in_register"], r["in_published"])
        for r in rc.registered_area_summary(cov).collect()
    )
    assert registered == [("010", 1, 1.0, 1.0), ("290", 1, 1.0, 0.0), ("291", 1, 1.0, 0.0)]


def test_rollup_levels(extract):
    got = {(r["la_code"], r["noc"], r["level"]): r["service_codes"] for r in rp.area_service_rollup(extract).collect()}
    assert got[(None, None, 2)] == 4
    assert got[("010", None, 1)] == 2
    assert got[("010", "ACME", 0)] == 2


def test_cross_area_services(extract):
    got = {r["service_code"]: r["la_codes"] for r in rp.cross_area_services(extract).collect()}
    assert got == {"PB0000001:7": ["010", "017"]}


def test_scorecard(register, extract):
    lines = sl.service_lines(extract, "2024-07-01")
    got = {r["licence"]: tuple(r)[1:] for r in rc.operator_publishing_scorecard(register, lines).collect()}
    assert got["PB0000001"] == (1, 1, 1, 2)
    assert got["PB0000002"] == (1, 0, 0, 0)
    assert got["BAD1"] == (0, 1, 0, 1)
