"""What each quality filter adds to the others, in every order they could run in.

Five filters judge each document on their own: too few words, too few distinct
words, too many capitals, markup symbols, and a text that an earlier document
already has. Only the combination of failures matters for what a filter removes
at its place in an order, so documents are counted by combination once, and all
120 orders are read off these counts.
"""

from __future__ import annotations

import math
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busgrid.llm.common import SPACE_PATTERN, table
from busgrid.storage import TableStore

#: A: short, B: repetitive, C: capitals, D: symbols, E: a text that occurred before. Each has the bit of its place.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = r"[#$%&*|]"
#: A text held by more than one in this many documents is spread over several tasks.
HOT_SHARE = 4096


def own_failures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, a hash of the text, and the failures A to D as bits."""
    words = F.filter(F.split("text", SPACE_PATTERN), lambda w: w != "")
    counted = F.struct(
        words.alias("words"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("capitals"),
        F.char_length("text").alias("chars"),
        F.col("text").rlike(SYMBOLS).alias("symbols"),
    )
    # An exploded one-element array keeps the word list from being computed at each use.
    m = documents.select("doc_id", "part", F.xxhash64("text").alias("hash"), F.explode(F.array(counted)).alias("m"))
    m = m.select("*", F.size("m.words").alias("n"), F.size(F.array_distinct("m.words")).alias("distinct"))
    fails = [
        F.col("n") < MIN_WORDS,
        100 * F.col("distinct") < MIN_DISTINCT_PERCENT * F.col("n"),
        100 * F.col("m.capitals") > MAX_CAPITAL_PERCENT * F.col("m.chars"),
        F.col("m.symbols"),
    ]
    bits = sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))
    return m.select("doc_id", "part", "hash", bits.alias("bits"))


def earlier_copies(documents: DataFrame, hashes: DataFrame) -> DataFrame:
    """The documents whose exact text a smaller doc_id has: ``doc_id``, ``part``, ``hash``.

    ``hashes`` holds the text hash of every document. The other side of the
    self-join has one row per text, its smallest doc_id. Rows of a very frequent
    text are dealt over several tasks, each with a copy of that row. At most
    ``HOT_SHARE`` texts can be that frequent, so their list is small enough to
    broadcast. All other texts are joined where they were grouped, without moving again.
    """
    counts = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    total = hashes.count()
    hot = counts.where(F.col("n") * HOT_SHARE > total).where("n > 1").select(
        "hash", F.ceil(F.col("n") * HOT_SHARE / total).cast("int").alias("spread")
    )
    texts = documents.select("doc_id", "part", "text", F.xxhash64("text").alias("hash")).join(F.broadcast(hot), "hash", "left")

    def later(copies: DataFrame, firsts: DataFrame, *keys: str) -> DataFrame:
        same = [copies[key] == firsts[key] for key in ("hash", "text", *keys)]
        return copies.join(firsts, [*same, firsts["first_id"] < copies["doc_id"]], "left_semi").select("doc_id", "part", "hash")

    rare, frequent = texts.where("spread is null"), texts.where("spread is not null")
    first, first_frequent = (
        df.where("doc_id is not null").groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"), F.max("spread").alias("spread"))
        for df in (rare, frequent)
    )
    dealt = frequent.withColumn("deal", F.pmod(F.xxhash64("doc_id"), "spread").cast("int"))
    to_all = first_frequent.withColumn("deal", F.explode(F.sequence(F.lit(0), F.col("spread") - 1)))
    return later(rare, first).unionByName(later(dealt, to_all, "deal"))


def failure_combinations(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Count documents by the set of filters they fail: ``part``, ``bits``, ``n``, ``good`` and ``toxic``.

    Takes ``doc_id``, ``text`` and the column named by ``part``, and the columns
    ``doc_id``, ``quality`` and ``toxic`` of ``labels``. A null text is empty and a
    null part is the empty string. Bit i of ``bits`` stands for the i-th filter.
    ``good`` and ``toxic`` count documents with quality 1 and toxic 1; of several
    labels of a document the highest counts. Repeated rows count as often as they
    occur. Equal doc_ids do not make each other's texts copies, and a null doc_id
    is neither smaller nor larger than another.
    """
    store = TableStore(documents.sparkSession)
    texts = documents.select(
        "doc_id", F.coalesce(part, F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    )
    own = store.write(own_failures(texts), "own-failures")
    copies = earlier_copies(texts, own.select("hash")).distinct()
    marks = copies.select("doc_id", "part", "hash", F.lit(1 << FILTERS.index("E")).alias("bits"), F.lit(0).alias("n"))
    # Rows with equal id, part and text fail the same filters, so they may be counted as one group.
    documents_with_bits = (
        own.select("*", F.lit(1).alias("n")).unionByName(marks).groupBy("doc_id", "part", "hash").agg(F.bit_or("bits").alias("bits"), F.sum("n").alias("n"))
    )
    best = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return (
        documents_with_bits.join(best, "doc_id", "left")
        .groupBy("part", "bits")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("quality") == 1, F.col("n")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        )
    )


def filter_orders(combinations: DataFrame) -> DataFrame:
    """Read off what each filter does at each step of each order of the filters.

    Takes the counts of ``failure_combinations``. Returns one row per ``part``,
    ``filter_order`` and ``step`` (from 1) with the documents ``kept`` after it,
    ``removed`` by it, ``redundant`` (failing it, but gone before), ``unique_fails``
    (failing it alone), ``good_lost`` and ``toxic_lost`` among the removed, and
    ``shapley``, what its filter removes summed over all orders. An empty table
    gives an empty result.
    """
    every = range(len(FILTERS))
    # What a filter removes depends on which filters ran before it, not on their order.
    states = [(before, 1 << i) for i in every for before in range(1 << len(FILTERS)) if not before >> i & 1]
    state = F.explode(F.array(*[F.struct(F.lit(b).alias("before"), F.lit(f).alias("filter")) for b, f in states]))
    by_state = combinations.select("*", state.alias("s")).select("part", "bits", "n", "good", "toxic", "s.before", "s.filter")
    fails, gone = F.col("bits").bitwiseAND(F.col("filter")) != 0, F.col("bits").bitwiseAND(F.col("before")) != 0

    def count(condition, column="n"):
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    by_state = by_state.groupBy("part", "before", "filter").agg(
        count(~fails & ~gone).alias("kept"),
        count(fails & ~gone).alias("removed"),
        count(fails & gone).alias("redundant"),
        count(F.col("bits") == F.col("filter")).alias("unique_fails"),
        count(fails & ~gone, "good").alias("good_lost"),
        count(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    steps = []
    for order in permutations(every):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append((before, 1 << i, "".join(FILTERS[k] for k in order), step))
            before |= 1 << i
    orders = F.broadcast(combinations.sparkSession.createDataFrame(steps, "before int, filter int, filter_order string, step int"))
    ran = F.bit_count("before")
    ways = F.element_at(F.array(*[F.lit(math.factorial(k) * math.factorial(len(FILTERS) - 1 - k)) for k in every]), ran + 1)
    shapley = by_state.groupBy("part", "filter").agg(F.sum(F.col("removed") * ways).alias("shapley"))
    return by_state.join(shapley, ["part", "filter"]).join(orders, ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit_filters(spark, folder: str) -> DataFrame:
    """Effects of five quality filters in all orders, per language."""
    store = TableStore(spark)
    counted = failure_combinations(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return filter_orders(store.write(counted, "failure-combinations"))
