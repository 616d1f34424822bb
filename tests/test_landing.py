"""Landed files: classification, archives, decoding, malformed input, current versions.

The file names, archive contents and corrupted bytes are made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timezone

from busgrid.plans.corpus import Corpus
from busgrid.sources import documents as docs
from busgrid.sources import landing
from tests.conftest import catalogue_pages, dataset, landed, zipped
from tests.samples import GOLDEN, variant


def day(d: int) -> datetime:
    return datetime(2024, 3, d, 9, tzinfo=timezone.utc)


def corpus_of(spark, files):
    return Corpus(
        spark,
        tables={"txc_files": landed(spark, files), "catalogue_pages": catalogue_pages(spark, [dataset(1)])},
    )


def test_classification_ignores_case_and_collapses_redeliveries(spark):
    files = landed(
        spark,
        [
            ("landing/dataset_id=1/20240301/a.XML", 1, b"<a/>"),
            ("landing/dataset_id=1/20240301/a.XML", 1, b"<a/>"),
            ("landing/dataset_id=1/20240301/b.Zip", 1, b"zz"),
            ("landing/dataset_id=1/20240301/notice.pdf", 1, b"%PDF"),
        ],
    )
    got = sorted((r["path"].rsplit("/", 1)[1], r["kind"]) for r in landing.classify_payloads(files).collect())
    assert got == [("a.XML", "xml"), ("b.Zip", "zip"), ("notice.pdf", "unsupported")]


def test_archive_members_errors_and_encodings(spark):
    truncated = GOLDEN[: len(GOLDEN) // 2].encode("utf-8")
    archive = zipped(
        {
            "export/one.xml": GOLDEN.encode("utf-8"),
            "export/readme.txt": b"not a timetable",
            "export/TWO.XML": truncated,
        }
    )
    utf16 = b"\xff\xfe" + GOLDEN.replace('encoding="UTF-8"', 'encoding="UTF-16"').encode("utf-16-le")
    bom8 = b"\xef\xbb\xbf" + GOLDEN.encode("utf-8")
    c = corpus_of(
        spark,
        [
            ("landing/dataset_id=1/20240301/pack.zip", 1, archive, day(1)),
            ("landing/dataset_id=1/20240301/wide.xml", 1, utf16, day(1)),
            ("landing/dataset_id=1/20240301/bom.xml", 1, bom8, day(1)),
            ("landing/dataset_id=1/20240301/broken.zip", 1, b"PK\x03\x04 this is not an archive", day(1)),
            ("landing/dataset_id=1/20240301/notes.csv", 1, b"a,b", day(1)),
        ],
    )
    parsed = {r["doc_id"]: r for r in c.parsed.collect()}
    assert set(parsed) == {
        "landing/dataset_id=1/20240301/pack.zip!export/one.xml",
        "landing/dataset_id=1/20240301/pack.zip!export/TWO.XML",
        "landing/dataset_id=1/20240301/wide.xml",
        "landing/dataset_id=1/20240301/bom.xml",
    }
    assert parsed["landing/dataset_id=1/20240301/bom.xml"]["byte_size"] == len(bom8)
    assert parsed["landing/dataset_id=1/20240301/pack.zip!export/TWO.XML"]["txc"] is None
    for name in ("wide.xml", "bom.xml"):
        assert parsed[f"landing/dataset_id=1/20240301/{name}"]["txc"]["_FileName"] == "exports\\acme:7.xml"
    stages = sorted((r["path"].rsplit("/", 1)[1], r["stage"]) for r in c.ingest_errors().collect())
    assert ("broken.zip", "archive") in stages
    assert ("notes.csv", "unsupported") in stages
    assert ("pack.zip", "malformed") in stages


def test_current_version_prefers_revision_then_landing(spark):
    older = variant(('RevisionNumber="3"', 'RevisionNumber="2"'))
    c = corpus_of(
        spark,
        [
            ("landing/dataset_id=1/20240305/route.xml", 1, older.encode(), day(5)),
            ("landing/dataset_id=1/20240302/route.xml", 1, GOLDEN.encode(), day(2)),
            ("landing/dataset_id=1/20240303/other.xml", 1, GOLDEN.encode(), day(3)),
            ("landing/dataset_id=1/20240304/OTHER.xml", 1, GOLDEN.encode(), day(4)),
        ],
    )
    cur = {r["file_key"]: (r["doc_id"].split("/")[2], r["revision"]) for r in c.current.collect()}
    assert cur == {"route.xml": ("20240302", 3), "other.xml": ("20240304", 3)}


def test_merge_in_any_batch_order_equals_one_pass(spark):
    versions = spark.createDataFrame(
        [
            (1, "a.xml", "d1", 1, day(1)),
            (1, "a.xml", "d2", 3, day(2)),
            (1, "a.xml", "d3", 2, day(9)),
            (1, "b.xml", "d4", -1, day(1)),
            (1, "b.xml", "d5", -1, day(4)),
        ],
        "dataset_id bigint, file_key string, doc_id string, revision int, landed_at timestamp",
    )
    rows = versions.collect()
    one_pass = sorted(tuple(r) for r in docs.merge_current(versions.limit(0), versions).collect())
    state = versions.limit(0)
    for r in reversed(rows):
        state = docs.merge_current(state, spark.createDataFrame([r], versions.schema))
    assert sorted(tuple(r) for r in state.collect()) == one_pass
    assert {r[1]: r[2] for r in one_pass} == {"a.xml": "d2", "b.xml": "d5"}


def _brute_revision_history(rows):
    groups = {}
    for r in rows:
        groups.setdefault((r["dataset_id"], r["file_key"]), []).append(r)
    out = {}
    for key, g in groups.items():
        late = any(b["revision"] < a["revision"] and b["landed_at"] > a["landed_at"] for a in g for b in g)
        revs = [r["revision"] for r in g]
        out[key] = (len({r["doc_id"] for r in g}), min(revs), max(revs), late)
    return out


def test_revision_history_matches_pairwise_check_with_a_hot_file(spark):
    from datetime import timedelta

    base = datetime(2024, 3, 1, tzinfo=timezone.utc)
    files = []
    # One file delivered many times, revisions rising except one late older copy.
    for i in range(40):
        rev = 2 if i == 31 else i + 3
        text = variant(('RevisionNumber="3"', f'RevisionNumber="{rev}"'))
        files.append((f"landing/dataset_id=1/h{i:03d}/hot.xml", 1, text.encode(), base + timedelta(hours=i)))
    # A file always in order, one with a repeated revision, one without a number.
    files += [
        ("landing/dataset_id=1/a1/calm.xml", 1, GOLDEN.encode(), base),
        ("landing/dataset_id=1/a2/calm.xml", 1, variant(('RevisionNumber="3"', 'RevisionNumber="4"')).encode(), base + timedelta(days=1)),
        ("landing/dataset_id=1/b1/same.xml", 1, GOLDEN.encode(), base),
        ("landing/dataset_id=1/b2/SAME.xml", 1, GOLDEN.encode(), base + timedelta(days=2)),
        ("landing/dataset_id=1/c1/bare.xml", 1, variant(('RevisionNumber="3"', 'RevisionNumber="x"')).encode(), base),
    ]
    c = corpus_of(spark, files)
    expected = _brute_revision_history(docs.versioned(c.documents).collect())
    got = {
        (r["dataset_id"], r["file_key"]): (r["versions"], r["min_revision"], r["max_revision"], r["out_of_order"])
        for r in docs.revision_history(c.documents).collect()
    }
    assert got == expected
    assert got[(1, "hot.xml")] == (40, 2, 42, True)
    assert got[(1, "calm.xml")][3] is False
    assert got[(1, "bare.xml")] == (1, -1, -1, False)
