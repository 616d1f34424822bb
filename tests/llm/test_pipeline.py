"""The corpus pipeline on small tables: what leaves at each stage, and an exact round trip."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import awkward, documents, prose


def table(spark, rows):
    """Documents with more columns, named like ones that the stages add."""
    names = ("row", "row_id", "place", "text_sha256", "digest", "keep_id", "kept", "kept_row", "ROW_ID_")
    return documents(spark, rows).select("*", *[F.lit(i).alias(name) for i, name in enumerate(names)])


def test_stages_drop_junk_and_copies_only(spark, tmp_path):
    clean = [(100 + i, prose(300 + i, 60), f"site{i % 3}") for i in range(30)]
    near = (200, clean[0][1] + " more", "site1")
    copy = (201, clean[1][1].upper(), "site2")
    rows = [r for r in awkward(2000) if r[0] != 9] + clean + [near, copy, copy]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = Counter(r["doc_id"] for r in out)
    assert set(ids.values()) == {1}
    # 1, 2 and a document without an id are the same text; documents without words or with few words are gone.
    assert set(ids) == {None, 2, 6, *range(100, 130), 201} - {101}
    text = {r[0]: r[1] for r in rows}
    assert all(r["decoded_sha256"] == hashlib.sha256(text[r["doc_id"]].encode()).hexdigest() for r in out)


def test_each_row_follows_its_own_verdict(spark, tmp_path):
    texts = [prose(i, 60) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1] + " more"), (7, texts[2]), (7, "too short"), (7, texts[3]), (8, texts[4])]
    table(spark, [*rows, (None, texts[4]), (9, texts[4] + " more")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(r["doc_id"] for r in out) == {None: 2, 7: 2, 8: 1}
    assert hashlib.sha256(b"too short").hexdigest() not in {r["decoded_sha256"] for r in out}


def test_tokens_keep_the_order_of_the_mixture(spark, tmp_path):
    docs = documents(spark, [(i, prose(i, 30 + i % 50), f"site{i % 3}") for i in range(300)]).select("doc_id", "text", "source")
    corpus_pipeline.order_mixture(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    by_text = docs.withColumn("doc_id", F.sha2("text", 256))
    slot = {r["doc_id"]: r["slot"] for r in corpus_pipeline.mix_sources(by_text).collect()}
    # The reader packs the largest splits first, so its order is not that of the files.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        tokens = corpus_pipeline.tokenize(spark, spark.read.parquet(str(tmp_path / "mixed")), "").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(tokens) == 300
    assert [r["place"] for r in tokens] == sorted({r["place"] for r in tokens})
    assert [slot[r["decoded_sha256"]] for r in tokens] == sorted(slot.values())


def test_empty_table(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
