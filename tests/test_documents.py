"""Damaged and unusual documents, chosen datasets, and tables of any layout. All inputs are made up for the tests."""

from __future__ import annotations

from busgrid import jobs
from busgrid.operators.timetables import build_timetables
from busgrid.plans.corpus import Corpus
from busgrid.plans.ordered import earlier_max
from tests.conftest import catalogue_pages, dataset, landed, zipped
from tests.samples import GOLDEN


def named(name, text=GOLDEN):
    return text.replace("Acme Buses", name)


def test_one_bad_file_leaves_the_others_alone(spark):
    cut = b"\xff\xfe" + named("Cut \U0001f68c").encode("utf-16-le")
    cut = cut[: cut.index("\U0001f68c".encode("utf-16-le")) + 2]
    western = named("Café", GOLDEN.replace('encoding="UTF-8"', 'encoding="windows-1252"')).encode("cp1252")
    long_declaration = GOLDEN.replace("<?xml ", "<?xml " + " " * 300).replace('encoding="UTF-8"', 'encoding="windows-1252"')
    files = [
        ("a/good.xml", 1, GOLDEN.encode()),
        ("a/cut.xml", 1, cut),
        ("a/western.xml", 1, western),
        ("a/long.xml", 1, named("Café", long_declaration).encode("cp1252")),
        ("a/trailing.xml", 1, GOLDEN.encode() + b" more text"),
        ("a/second.xml", 1, GOLDEN.encode() + b"<Other/>"),
        ("a/comment.xml", 1, GOLDEN.encode() + b"\n<!-- end --> <?note?>\n"),
        ("a/some.zip", 1, zipped({"w.xml": western, "c.xml": cut})),
    ]
    c = Corpus(spark, tables={"txc_files": landed(spark, files), "catalogue_pages": catalogue_pages(spark, [dataset(1)])})
    good = {r["doc_id"] for r in c.documents.collect()}
    assert good == {"a/good.xml", "a/western.xml", "a/long.xml", "a/comment.xml", "a/some.zip!w.xml"}
    bad = {(r["path"], r["member"]) for r in c.ingest_errors().where("stage = 'malformed'").collect()}
    assert bad == {("a/cut.xml", None), ("a/trailing.xml", None), ("a/second.xml", None), ("a/some.zip", "c.xml")}
    from busgrid.operators.service_lines import document_fields

    names = {r["doc_id"]: r["trading_names"] for r in document_fields(c.documents).collect()}
    assert names["a/western.xml"] == names["a/long.xml"] == names["a/some.zip!w.xml"] == ["Café"]


def test_operator_fields_at_any_depth_in_document_order(spark):
    start, end = GOLDEN.index("<Operators>"), GOLDEN.index("</Operators>")
    operators = (
        "<Operators><LicensedOperator><TradingName>First &amp; Co</TradingName></LicensedOperator>"
        "<Operator><TradingName/><OperatorCode>B</OperatorCode></Operator>"
        "<Group><LicensedOperator><TradingName> Third </TradingName></LicensedOperator></Group>"
    )
    files = landed(spark, [("a/x.xml", 1, (GOLDEN[:start] + operators + GOLDEN[end:]).encode())])
    c = Corpus(spark, tables={"txc_files": files})
    from busgrid.operators.service_lines import document_fields
    from busgrid.sources.documents import document_summary

    row = document_fields(c.documents).first()
    assert row["trading_names"] == ["First & Co", None, "Third"]
    assert row["operator_codes"] == ["B"]
    assert document_summary(c.documents).first()["operator_count"] == 3


def test_current_documents_are_picked_without_moving_them(spark, data_dir):
    c = Corpus(spark, f"{data_dir}/sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = c.current_documents._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan
        assert plan.count("Exchange") == 1  # the ids
        assert c.current_documents.count() == c.current.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_visit_without_a_stop_ref_keeps_its_time(spark):
    stop_times = spark.createDataFrame(
        [("d", "outbound", 1, 1, 1, "A", "08:00"), ("d", "outbound", 1, 2, 2, None, "08:05")],
        "doc_id string, direction string, journey_pos int, stop_pos int, sequence_number int, stop_ref string, clock_time string",
    )
    headers = spark.createDataFrame([], "doc_id string, direction string, journey_pos int, row_order int, header string, cell string")
    stops = spark.createDataFrame([], "doc_id string, stop_ref string, latitude double, longitude double, common_name string")
    cells = {r["stop_ref"]: r["cell"] for r in build_timetables(stop_times, headers, stops).collect()}
    assert cells == {"A": "08:00", None: "08:05"}


def test_extraction_opens_only_chosen_datasets(spark, tmp_path):
    entries = [dataset(1, nocs=["AAA"]), dataset(2, nocs=["BBB"]), dataset(3, nocs=["AAA"], admin_areas=[{"atco_code": "999", "name": "Z"}])]
    catalogue_pages(spark, entries).write.parquet(str(tmp_path / "catalogue_pages.parquet"))
    files = [(f"a/{i}.xml", i, GOLDEN.encode()) for i in (1, 2, 3)] + [("a/broken.zip", 2, b"not an archive")]
    landed(spark, files).write.parquet(str(tmp_path / "txc_files.parquet"))

    def extracted(**selection):
        return {r["dataset_id"] for r in jobs.extract_service_line_areas(spark, str(tmp_path), **selection).collect()}

    assert extracted() == {1, 2, 3}
    assert extracted(nocs=["AAA"]) == {1, 3}
    assert extracted(nocs=["AAA"], atco_codes=["999"]) == {3}
    assert extracted(limit=1, offset=1) == {2}
    from busgrid.plans.corpus import corpus

    assert corpus(spark, str(tmp_path), nocs=["AAA"]).ingest_errors().count() == 0
    # Files that land later are seen by the next job of the same session.
    landed(spark, [("a/new.xml", 1, GOLDEN.encode())]).write.mode("append").parquet(str(tmp_path / "txc_files.parquet"))
    assert "a/new.xml" in {r["doc_id"] for r in jobs.parse_documents(spark, str(tmp_path)).collect()}


def test_running_maximum_of_one_very_frequent_key(spark):
    rows = spark.range(200_000).selectExpr("'k' AS k", "id AS t", "cast(id AS int) AS v", "repeat('x', 10) AS more")
    late = earlier_max(rows, ["k"], "t", "v", "m", partitions=16).where("v < m OR (m IS NULL AND t > 0)")
    assert late.count() == 0
