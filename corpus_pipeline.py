"""From raw documents to token ids for training, in five stages.

Every stage reads all documents that the one before kept. Between stages the
documents lie in Parquet, so a lost executor never costs more than one stage.
Every row follows its own verdict, also where a doc_id is null or repeats: rows are
told apart by their texts, of which only one of each is left after exact dedup.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busgrid.llm.bpe import RANKS_FILE, decode_ids, encode_texts, read_ranks
from busgrid.llm.common import ascii_lower
from busgrid.llm.exact_dedup import exact_duplicates
from busgrid.llm.mixing import mix_sources
from busgrid.llm.near_dedup import near_duplicates
from busgrid.llm.quality import quality_rules
from busgrid.storage import TableStore


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of the table has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a rejected host."""
    row = F.struct(docs["doc_id"], docs["source"], F.sha2(docs["text"], 256))
    named = docs.select(row.alias("doc_id"), "source", "text")
    kept = quality_rules(named).where("kept").select(F.col("doc_id").alias("row")).distinct()
    return docs.join(kept, row == kept["row"], "left_semi")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest doc_id of each text, and of rows that repeat it only one.

    One more column, the last one, numbers the rows that stay.
    """
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("keep_id"), "text_sha256").distinct()
    digest, number = free_name(docs, "text_sha256"), free_name(docs, "row_id")
    texts = docs.withColumn(digest, F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256))
    same = (texts[digest] == kept["text_sha256"]) & texts["doc_id"].eqNullSafe(kept["keep_id"])
    once = texts.join(kept, same, "left_semi").dropDuplicates([digest])
    return once.select(*docs.columns, F.monotonically_increasing_id().alias(number))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group whose five-word shingles are 80 % alike.

    The last column numbers the rows; it is not passed on.
    """
    number = docs.columns[-1]
    rows = docs.select(F.col(number).alias("row_id"), "doc_id")
    groups = near_duplicates(docs.select(F.col(number).alias("doc_id"), "text")).select(F.col("doc_id").alias("row_id"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))["row_id"]
    kept = rows.join(groups, "row_id").groupBy("component_id").agg(first.alias("kept_row")).select("kept_row")
    return docs.join(kept, docs[number] == kept["kept_row"], "left_semi").drop(number)


def order_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay all documents in the order of the mixture, which one more column, the last one, numbers with gaps."""
    named = docs.select(F.sha2("text", 256).alias("doc_id"), "source", "text")
    slots = mix_sources(named).select(F.col("doc_id").alias("digest"), "slot")
    place = free_name(docs, "place")
    mixed = docs.select(F.struct("*").alias("row"), F.sha2("text", 256).alias("digest")).join(slots, "digest")
    mixed = mixed.repartitionByRange("slot", "digest").sortWithinPartitions("slot", "digest")
    return mixed.select("row.*", F.monotonically_increasing_id().alias(place))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers, with the digest of their decoding.

    Rows are laid by ``place``, the order of the mixture, which is the last column.
    A reader that splits files may take them in another order, so it stays in the table.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    keys = ("doc_id", "place")
    laid = docs.select("doc_id", "text", F.col(docs.columns[-1]).alias("place")).repartitionByRange("place").sortWithinPartitions("place")
    return decode_ids(encode_texts(laid, ranks, keys=keys), ranks, keys).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "place",
    )


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", order_mixture),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; each result is written and read again."""
    store, docs = TableStore(spark), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
