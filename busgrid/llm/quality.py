"""Quality rules that judge a document together with the host it came from.

Each document is measured on its own. A host's failure rate then says how far
its other documents can be trusted: rates of hosts with few documents are shrunk
towards the corpus by a beta prior that is fitted to all hosts, so that one bad
page does not condemn a small host and a few good ones do not clear a bad one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busgrid.llm.common import SPACE_PATTERN, table
from busgrid.storage import TableStore

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_SYMBOLS_PER_100_WORDS = 10
#: Mean characters of a word in running text.
WORD_LENGTHS = (3, 10)
#: Scripts that put no space between words, so that the mean says nothing.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
WINDOW = 8
#: A host is rejected when its shrunk share of failing documents exceeds this.
MAX_HOST_FAILURE_RATE = 0.5
#: The verdict on a host with more than one in this many documents is broadcast.
HOT_SHARE = 4096


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated a single time, even where ``use`` needs it in a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more.

    Windows are compared by 64-bit hash. Positions are only sorted in documents
    that repeat a window, and each word counts once however many windows cover it.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(rows: Column) -> Column:
            return F.filter(
                rows,
                lambda row, k: F.coalesce(F.get(rows, k - 1)["h"] == row["h"], F.lit(False))
                | F.coalesce(F.get(rows, k + 1)["h"] == row["h"], F.lit(False)),
            )

        starts = F.sort_array(F.transform(_once(placed, twice), lambda row: row["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda seen, start: F.struct(
                (start + window).alias("end"),
                (seen["n"] + start + window - F.greatest(seen["end"], start)).alias("n"),
            ),
            lambda seen: seen["n"],
        )

    def of(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(w) - window + 1), lambda i: F.xxhash64(F.slice(w, i, window)))
        counted = _once(
            hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0))
        )
        return F.when(F.size(w) > window, counted).otherwise(F.lit(0))

    return _once(words, of)


def text_measures(text: Column) -> Column:
    """A struct of the per-document measures of a whole text; a null text has no words."""
    body = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(body, SPACE_PATTERN), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _once(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _once(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup"))).alias("lines"),
            F.when(F.char_length(F.array_join(w, "")) > WORD_LENGTHS[1] * F.size(w), F.regexp_count(body, F.lit(UNSPACED)))
            .otherwise(F.lit(0))
            .alias("n_unspaced"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def junk(m: Column) -> Column:
    """Whether the measures ``m`` of a text are not those of running text.

    That is over 10 symbols per 100 words, over a third of the lines repeated, or
    words of under 3 or over 10 characters on average; long ones are no sign in
    scripts without spaces.
    """
    shortest, longest = WORD_LENGTHS
    return (
        (100 * m["n_symbols"] > MAX_SYMBOLS_PER_100_WORDS * m["n_words"])
        | (3 * m["lines"]["n_dup"] > m["lines"]["n"])
        | (m["word_chars"] < shortest * m["n_words"])
        | ((m["word_chars"] > longest * m["n_words"]) & (2 * m["n_unspaced"] < m["word_chars"]))
    )


def host_verdicts(measured: DataFrame, host: str = "source", max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Judge every non-null host: ``host``, ``n_docs``, ``n_failed``, ``failure_rate`` (shrunk) and ``rejected``.

    The prior Beta(a, b) is fitted by moments: its mean is the corpus failure
    rate, and its strength a + b follows from how much more the hosts' rates vary
    than chance explains. Hosts that vary no more than that get a strong prior.
    """
    hosts = (
        measured.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    )
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(
        F.sum("n_docs").alias("n"),
        F.sum("n_failed").alias("failed"),
        F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("n_failed") * rate).alias("squares"),
        F.sum(F.col("n_docs") * F.col("n_docs")).alias("sizes"),
    ).first()
    n = total["n"] or 0
    mean = (total["failed"] or 0) / n if n else 0.0
    strength = prior_strength(mean, n, total["hosts"], float(total["squares"] or 0), float(total["sizes"] or 0))
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn("rejected", F.col("failure_rate") > max_rate)


def prior_strength(mean: float, n: int, hosts: int, squares: float, sizes: float) -> float:
    """a + b of the beta prior, between 1 and 1000, from the hosts' document-weighted spread of rates."""
    spread = squares - n * mean * mean
    free = n - sizes / n if n else 0.0
    if hosts < 2 or not 0 < mean < 1 or free <= 0:
        return 1.0
    between = (spread - (hosts - 1) * mean * (1 - mean)) / free
    return min(1000.0, max(1.0, mean * (1 - mean) / between - 1)) if between > 0 else 1000.0


def quality_rules(documents: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Measure every document and judge it by its own text and its host.

    Takes ``doc_id``, ``text`` and the host in ``source``. Returns one row per
    input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 20 words, or over
    30 % of the words in repeated windows) and ``kept``. A document fails by these
    two rules or as ``junk``. It is kept if it passed and its host, whose failures
    count both, is not rejected. A null host is no host: such documents
    are judged by their text only. Null and empty texts fail. Repeated rows count
    as often as they occur.
    """
    measured = documents.select("doc_id", "source", F.explode(F.array(text_measures(F.col("text")))).alias("m"))
    words, repeated = F.col("m.n_words"), F.col("m.n_repeat_words")
    base_failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
    store = TableStore(documents.sparkSession)
    measured = store.write(
        measured.select(
            "doc_id",
            "source",
            "m.n_words",
            "m.word_chars",
            "m.n_symbols",
            F.col("m.lines.n_dup").cast("long").alias("n_dup_lines"),
            "m.n_repeat_words",
            base_failed.alias("base_failed"),
            (base_failed | junk(F.col("m"))).alias("failed"),
        ),
        "quality-measures",
    )
    hosts = store.write(host_verdicts(measured, max_rate=max_rate), "hosts")
    total = hosts.agg(F.sum("n_docs")).first()[0] or 0
    # At most HOT_SHARE hosts are that large. Their documents stay where they are; only those of small hosts are shuffled.
    large = F.col("n_docs") * HOT_SHARE > total
    known = measured.join(F.broadcast(hosts.where(large).select("host", "rejected")), F.col("source") == F.col("host"), "left")
    small = hosts.where(~large & F.col("rejected")).select("host", "rejected")
    settled = known.where(F.col("host").isNotNull() | F.col("source").isNull())
    others = known.where(F.col("host").isNull() & F.col("source").isNotNull()).drop("host", "rejected")
    others = others.join(small, F.col("source") == F.col("host"), "left")
    return settled.unionByName(others).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("failed") & ~F.coalesce("rejected", F.lit(False))).alias("kept"),
    )


def judge_documents(spark, folder: str) -> DataFrame:
    """Quality measures and the verdict on every document."""
    return quality_rules(table(spark, folder, "documents"))
