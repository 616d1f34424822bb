"""Exact deduplication by radix partitioning.

Documents are split into groups by the successive stretches of their text, most
significant first: a group whose texts agree on the first stretch is split by
the next one, until it holds a single document or its texts have ended. Texts
are compared themselves, so equality never rests on a digest. Stretches grow
with the depth, so the number of rounds follows the logarithm of the longest
repeated text, and from the second round on only texts that still share their
beginning with another one take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busgrid.llm.common import ascii_lower, table
from busgrid.storage import TableStore

FIRST_STRETCH = 64
STRETCH_GROWTH = 16


def exact_duplicates(documents: DataFrame, first: int = FIRST_STRETCH, growth: int = STRETCH_GROWTH) -> DataFrame:
    """Group documents whose texts are equal apart from the case of A-Z.

    Takes ``doc_id`` and ``text``; further columns are ignored. Returns one row
    per input row: ``doc_id``, ``keep_id`` (the largest doc_id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text. A null
    text equals an empty one. Rows that repeat a whole document share its id, so
    each of them counts in ``group_size`` and has the same ``kept``. A null
    doc_id never stays while the group has another; a group of null ids only has
    a null ``keep_id`` and stays. An empty table gives an empty result.

    A very frequent text is one key of each round: it is counted before the
    shuffle, and adaptive execution splits its rows in the join back. A branch is
    named by its largest doc_id and the least mark of its texts: doc_ids may
    repeat or be null, so the id alone does not tell two branches apart.
    """
    store = TableStore(documents.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rest = documents.select(
        "doc_id",
        F.sha2(ascii_lower(text), 256).alias("text_sha256"),
        F.lit(None).cast("long").alias("branch"),
        F.lit(None).cast("long").alias("mark"),
        text.alias("rest"),
    )
    settled, width, depth = [], first, 0
    while True:
        split = rest.select(
            "*",
            ascii_lower(F.substring("rest", 1, width)).alias("stretch"),
            (F.char_length("rest") <= width).alias("ended"),
        )
        branches = split.groupBy("branch", "mark", "stretch", "ended").agg(
            F.max("doc_id").alias("top_id"),
            F.min(F.xxhash64("text_sha256")).alias("next_mark"),
            F.count(F.lit(1)).alias("size"),
        )
        a, b = split.alias("a"), branches.alias("b")
        same = (
            (F.col("a.stretch") == F.col("b.stretch"))
            & (F.col("a.ended") == F.col("b.ended"))
            & F.col("a.branch").eqNullSafe(F.col("b.branch"))
            & F.col("a.mark").eqNullSafe(F.col("b.mark"))
        )
        done = F.col("a.ended") | (F.col("b.size") == 1)
        level = store.write(
            a.join(b, same).select(
                "a.doc_id",
                "a.text_sha256",
                F.col("b.top_id").alias("branch"),
                F.col("b.next_mark").alias("mark"),
                "b.size",
                done.alias("done"),
                F.when(~done, F.expr(f"substring(a.rest, {width + 1})")).alias("rest"),
            ),
            f"radix-{depth}",
        )
        settled.append(level.where("done"))
        rest = level.where("not done").select("doc_id", "text_sha256", "branch", "mark", "rest")
        if rest.isEmpty():
            break
        width, depth = width * growth, depth + 1
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select(
        "doc_id",
        F.col("branch").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("branch")).alias("kept"),
        "text_sha256",
    )


def deduplicate_exactly(spark, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_duplicates(table(spark, folder, "documents"))
