"""Shared Spark session and input builders for the tests."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from busgrid.schemas import LANDED_FILE


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="busgrid-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("busgrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def landed(spark, files):
    """A landed-files table from (path, dataset_id, content bytes, landed day) tuples."""
    rows = []
    for i, (path, dataset_id, content, *rest) in enumerate(files):
        when = rest[0] if rest else datetime(2024, 1, 1 + (i % 27), 12, tzinfo=timezone.utc)
        rows.append((path, dataset_id, when, len(content), bytearray(content)))
    return spark.createDataFrame(rows, LANDED_FILE)


def zipped(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def catalogue_pages(spark, entries, fetched_at=None, status=200, url="https://catalogue.test/api/?limit=25&offset=0"):
    """One fetched catalogue page holding ``entries`` (dicts), as the landing table stores it."""
    import json

    when = fetched_at or datetime(2024, 6, 1, tzinfo=timezone.utc)
    body = json.dumps({"count": len(entries), "next": None, "previous": None, "results": entries})
    return spark.createDataFrame(
        [(url, when, status, body)], "page_url string, fetched_at timestamp, http_status int, body string"
    )


def dataset(id, operator="Acme", status="published", compliant=True, score="100%", rag="green", **extra):
    """A catalogue entry; every value is made up for the tests."""
    entry = {
        "id": id,
        "url": f"https://catalogue.test/dataset/{id}/",
        "name": f"{operator}_{id}",
        "operator_name": operator,
        "nocs": ["ACME"],
        "description": "Bus timetables",
        "comment": "",
        "status": status,
        "extension": "xml",
        "admin_areas": [{"atco_code": "010", "name": "Alpha"}],
        "localities": [{"name": "Town"}],
        "dq_score": score,
        "dq_rag": rag,
        "standard_compliance": compliant,
    }
    entry.update(extra)
    return entry
