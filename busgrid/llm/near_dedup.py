"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are sets of word shingles. Their MinHash signatures are cut into bands,
and documents that agree on a band are candidates. A candidate pair is compared
a batch of signature values at a time: as soon as the posterior probability that
its similarity reaches the threshold falls below the chosen miss probability, it
is dropped. Pairs that survive are verified on their full shingle sets.

Work stays near linear in large groups. Documents with equal sets count as one
from the start. Where many documents share a band value, all are compared with one
of them, the centre, and from then on stand for their differences from it. Those
close to the centre are one group with it. Another pair can only be alike if one of
the two is not close to the centre, and then they share a known part of their
differences, so only documents with a rare difference in common are looked at again.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from busgrid.llm.common import map_rows, table
from busgrid.storage import TableStore

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Probability to miss a pair that lies exactly at the threshold.
MISS = 1e-5
BAND_ROWS = 5
#: Groups with more members than this outside their largest component are compared through a centre, others pair by pair.
CROWD = 12
BATCH = 16
#: Texts are compared in batches of this size, and this many shingles are kept for the next comparisons.
BATCH_BYTES = 4 << 20
KEPT_SHINGLES = 200_000
#: Hashes of so many words are kept.
KEPT_WORDS = 200_000
#: A centre's text is sent to one more task for each so many members.
MEMBERS_PER_TASK = 2000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def band_count(similarity: float, miss: float, rows: int = BAND_ROWS) -> int:
    """Bands needed so that a pair at the threshold agrees on none with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log1p(-(similarity**rows)))


def least_matches(similarity: float, miss: float, values: int, batch: int = BATCH) -> list[tuple[int, int]]:
    """After how many signature values how many must agree: (compared, least matches) by batch.

    With a uniform prior, the chance that the similarity is at least s after m
    matches in n values is that of at most m successes in n + 1 trials at s.
    """
    out = []
    for n in range(batch, values + 1, batch):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append((n, m))
    return out


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xCA9B0AE5F1D3B8C7)
    return x ^ (x >> np.uint64(32))


def word_list(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return (text or "").encode().lower().split()


class ShingleHasher:
    """The distinct shingles of a text as sorted 64-bit hashes."""

    def __init__(self, size: int):
        self.size = size
        self.words: dict[bytes, int] = {}

    def word(self, word: bytes) -> int:
        if len(self.words) >= KEPT_WORDS:
            self.words.clear()
        value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        self.words[word] = value
        return value

    def __call__(self, text: str | None) -> np.ndarray:
        words = word_list(text)
        known = self.words
        values = [known.get(w) or self.word(w) for w in words]
        hashes = np.array(values, dtype=np.uint64)
        if not words:
            return hashes
        span = min(self.size, len(words))
        out = np.zeros(len(words) - span + 1, dtype=np.uint64)
        for i in range(span):
            out = _mixed(out * _MIX + hashes[i : i + len(out)])
        return np.unique(out)


def sketches(documents: DataFrame, shingle: int, bands: int, rows: int = BAND_ROWS) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the shingle set, the signature and one value per band."""

    def make():
        hasher = ShingleHasher(shingle)
        seeds = _mixed(np.arange(1, bands * rows + 1, dtype=np.uint64) * _MIX)
        factors = _mixed(seeds) | np.uint64(1)
        labels = _mixed(np.arange(1, bands + 1, dtype=np.uint64))

        def sketch(batch):
            out: dict[str, list] = {"doc_id": batch["doc_id"], "n_shingles": [], "set_key": [], "signature": [], "bands": []}
            for text in batch["text"]:
                shingles = hasher(text)
                out["n_shingles"].append(len(shingles))
                if not len(shingles):
                    for name in ("set_key", "signature", "bands"):
                        out[name].append(None)
                    continue
                least = np.full(len(seeds), np.iinfo(np.uint64).max)
                for start in range(0, len(shingles), 1024):
                    part = shingles[start : start + 1024]
                    np.minimum(least, ((part ^ seeds[:, None]) * factors[:, None]).min(axis=1), out=least)
                signature = (least >> np.uint64(32)).astype("<u4")
                band = labels
                for row in signature.reshape(bands, rows).T:
                    band = _mixed(band * _MIX + row)
                out["set_key"].append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                out["signature"].append(signature.tobytes())
                out["bands"].append(band.view(np.int64).tolist())
            return out

        return sketch

    schema = "doc_id long, n_shingles long, set_key binary, signature binary, bands array<long>"
    return map_rows(documents.select("doc_id", "text"), schema, make)


class ShingleSets:
    """The exact shingle sets of texts; the latest are kept, as many as fit the budget."""

    def __init__(self, size: int):
        self.size, self.total = size, 0
        self.known: dict[str, frozenset[bytes]] = {}

    def __call__(self, text: str) -> frozenset[bytes]:
        found = self.known.get(text)
        if found is None:
            words = word_list(text)
            span = min(self.size, len(words))
            found = frozenset(b" ".join(words[i : i + span]) for i in range(len(words) - span + 1))
            if self.total + len(found) > KEPT_SHINGLES:
                self.known, self.total = {}, 0
            self.known[text] = found
            self.total += len(found)
        return found


def verified(
    pairs: DataFrame, sketched: DataFrame, texts: DataFrame, shingle: int, similarity: float, miss: float
) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets are at least ``similarity`` alike."""
    values = sketched.select("doc_id", "signature")
    signed = pairs.join(values.toDF("a", "signature_a"), "a").join(values.toDF("b", "signature_b"), "b")

    def make_filter():
        steps = None

        def survive(rows):
            nonlocal steps
            if not rows["a"]:
                return {"a": [], "b": []}
            left, right = (np.frombuffer(b"".join(rows[c]), dtype="<u4").reshape(len(rows["a"]), -1) for c in ("signature_a", "signature_b"))
            steps = steps or least_matches(similarity, miss, left.shape[1])
            alive, matches, done = np.arange(len(left)), np.zeros(len(left), dtype=np.int64), 0
            for n, least in steps:
                matches[alive] += (left[alive, done:n] == right[alive, done:n]).sum(axis=1)
                alive, done = alive[matches[alive] >= least], n
            return {"a": [rows["a"][i] for i in alive], "b": [rows["b"][i] for i in alive]}

        return survive

    survivors = map_rows(signed.select("a", "b", "signature_a", "signature_b"), "a long, b long", make_filter)
    full = survivors.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    percent = round(100 * similarity)

    def make_check():
        shingles = ShingleSets(shingle)

        def check(rows):
            alike = []
            for i, (one, two) in enumerate(zip(rows["text_a"], rows["text_b"], strict=True)):
                x, y = shingles(one), shingles(two)
                both = len(x & y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    alike.append(i)
            return {"a": [rows["a"][i] for i in alike], "b": [rows["b"][i] for i in alike]}

        return check

    return map_rows(full.select("a", "b", "text_a", "text_b"), "a long, b long", make_check, BATCH_BYTES)


def components(links: DataFrame, store: TableStore, name: str) -> DataFrame:
    """The smallest document reachable over ``links`` (a, b): ``doc_id``, ``component``.

    Each round takes the smallest label among neighbours and then the label's own
    label, so chains shorten to half. Every round is written.
    """
    both = links.select(F.col("a").alias("doc_id"), F.col("b").alias("near"))
    both = store.write(both.unionByName(both.select(F.col("near").alias("doc_id"), F.col("doc_id").alias("near"))), f"{name}-links")
    labels = both.groupBy("doc_id").agg(F.least("doc_id", F.min("near")).alias("component"))
    labels, step = store.write(labels, f"{name}-0"), 0
    while True:
        step += 1
        around = both.join(labels.toDF("near", "label"), "near").groupBy("doc_id").agg(F.min("label").alias("label"))
        closer = labels.join(around, "doc_id").select("doc_id", "component", F.least("component", "label").alias("next"))
        jump = labels.toDF("next", "jump")
        moved = closer.join(jump, "next").select(
            "doc_id", F.least("next", "jump").alias("component"), (F.col("component") != F.least("next", "jump")).alias("changed")
        )
        moved = store.write(moved, f"{name}-{step}")
        labels = moved.select("doc_id", "component")
        if moved.where("changed").isEmpty():
            return labels


def join_components(groups: DataFrame, links: DataFrame, store: TableStore, name: str) -> DataFrame:
    """``groups`` after ``links`` (a, b) between their documents have joined some of them.

    Only components that the links touch are searched, each as one node.
    """
    labels = groups.select("doc_id", "component")
    ends = (
        links.join(labels.toDF("a", "group_a"), "a", "left")
        .join(labels.toDF("b", "group_b"), "b", "left")
        .select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b"))
        .where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    joined = components(ends, store, name)
    moved = labels.join(joined.toDF("component", "wider"), "component", "left").select(
        "doc_id", F.coalesce("wider", "component").alias("component")
    )
    return store.write(moved.unionByName(joined.join(labels, "doc_id", "left_anti")), f"{name}-all")


def differences(stars: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Compare members with their centres: ``centre``, ``doc_id``, both ``size``s, ``linked`` and ``differs``.

    ``differs`` holds hashes of the shingles that only one of the two has.
    """
    spread = stars.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_PER_TASK).cast("int").alias("spread"))
    centres = spread.join(texts.toDF("centre", "centre_text"), "centre")
    centres = centres.withColumn("deal", F.explode(F.sequence(F.lit(0), F.col("spread") - 1)))
    members = stars.join(texts, "doc_id").join(spread, "centre").withColumn("deal", F.pmod(F.xxhash64("doc_id"), "spread").cast("int"))
    both = members.drop("spread").join(centres.drop("spread"), ["centre", "deal"])
    percent = round(100 * similarity)

    def make():
        shingles = ShingleSets(shingle)

        def compare(rows):
            out: dict[str, list] = {"centre": rows["centre"], "doc_id": rows["doc_id"]}
            out |= {name: [] for name in ("centre_size", "size", "linked", "differs")}
            for one, two in zip(rows["centre_text"], rows["text"], strict=True):
                x, y = shingles(one), shingles(two)
                apart = x ^ y
                both = (len(x) + len(y) - len(apart)) // 2
                out["centre_size"].append(len(x))
                out["size"].append(len(y))
                out["linked"].append(100 * both >= percent * (both + len(apart)))
                out["differs"].append([xxhash.xxh3_64_intdigest(s) - (1 << 63) for s in apart])
            return out

        return compare

    schema = "centre long, doc_id long, centre_size long, size long, linked boolean, differs array<long>"
    return map_rows(both.select("centre", "doc_id", "centre_text", "text"), schema, make, BATCH_BYTES)


def sharing_differences(members: DataFrame, similarity: float, store: TableStore, name: str) -> DataFrame:
    """Regroup members (``block``, and the columns of ``differences``) by rare differences.

    Returns ``block``, ``doc_id``, ``size``, ``before`` (the member's differences that come before the block's) and
    ``after`` (how many it has, ``n``, and how many come later, ``left``).

    Let b = (1 - s) / (1 + s). Two sets are s alike if they differ in at most b
    times the sum of their sizes. If x and y are, and x is not s alike to the
    centre but differs from it in e shingles too many, then x and y have at least
    e / (1 + b) differences in common, and at least (1 - b) / 2 of those of y. With all
    differences in one order, they share one that is early enough in both lists.
    The order goes from rare to frequent ones, and what only one member has joins nobody.
    """
    b = (1 - similarity) / (1 + similarity)
    n = F.size("differs")
    common = F.when(F.col("linked"), (1 - b) / 2 * n).otherwise((n - b * (F.col("size") + F.col("centre_size"))) / (1 + b))
    first = n - F.greatest(F.lit(1), F.ceil(common - 1e-6)) + 1
    rows = members.select("block", "doc_id", "size", n.alias("n"), first.alias("first"), F.explode("differs").alias("difference"))
    holders = rows.groupBy("block", "difference").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    rows = rows.join(store.write(holders, f"{name}-holders"), ["block", "difference"])
    own = Window.partitionBy("block", "doc_id")
    ordered = own.orderBy("holders", "difference")
    place = F.row_number().over(ordered) + F.col("n") - F.count(F.lit(1)).over(own)
    before = F.collect_list("difference").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("place", place).withColumn("before", before).where(F.col("place") <= F.col("first"))
    after = F.struct("n", (F.col("n") - F.col("place")).alias("left"))
    return rows.select(F.xxhash64("block", "difference").alias("block"), "doc_id", "size", "before", after.alias("after"))


def near_duplicates(
    documents: DataFrame, shingle: int = SHINGLE_WORDS, similarity: float = SIMILARITY, miss: float = MISS
) -> DataFrame:
    """Group documents linked by shingle sets that are at least ``similarity`` alike.

    Takes ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links,
    its own included) and ``kept``. Words lie between ASCII white space, A-Z
    counts as a-z, and a text with fewer words than a shingle is one shingle. Texts without words,
    null ones too, are linked with nothing. Rows with a null doc_id are linked
    with nothing and stay. Rows that repeat a document share its result.
    """
    store = TableStore(documents.sparkSession)
    bands = band_count(similarity, miss)
    sketched = store.write(sketches(documents, shingle, bands), "sketches")
    usable = sketched.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
    classes = store.write(usable.groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = usable.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    firsts = store.write(firsts.dropDuplicates(["doc_id"]), "firsts")

    in_bands = firsts.select("doc_id", F.col("n_shingles").alias("size"), F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = store.write(in_bands.join(shared, "band"), "shared-bands")
    candidates = shared.select("doc_id").distinct()
    texts = store.write(documents.select("doc_id", "text").join(candidates, "doc_id", "left_semi"), "candidate-texts")

    few = shared.where(F.col("members") <= CROWD).select("band", "doc_id", "size")
    a, b = few.toDF("band", "a", "size_a"), few.toDF("band", "b", "size_b")
    alike_size = 100 * F.least("size_a", "size_b") >= round(100 * similarity) * F.greatest("size_a", "size_b")
    pairs = a.join(b, "band").where((F.col("a") < F.col("b")) & alike_size).select("a", "b").distinct()
    links = store.write(verified(pairs, firsts, texts, shingle, similarity, miss), "links-0")
    groups = components(links, store, "groups-0")

    crowd = shared.where(F.col("members") > CROWD).select("band", "doc_id", "size")
    if not crowd.isEmpty():
        groups = link_crowds(crowd, groups, firsts, texts, shingle, similarity, miss, store)

    grouped = classes.join(groups, classes["first_id"] == groups["doc_id"], "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketched.join(grouped, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def link_crowds(crowd, groups, firsts, texts, shingle, similarity, miss, store):
    """Components after the members of crowded bands are linked.

    A block is a band value, later a band value and differences in common. It is
    finished when its members are in one component. When few are outside the
    largest component, these are compared with all others. Else all are compared
    with a centre, the one that shares most bands, which then leaves, and the
    others meet again in smaller blocks. What is known of their differences then rules
    out nearly all pairs that are not alike, so more of them count as few in each round.
    """
    central = store.write(crowd.groupBy("doc_id").agg(F.count(F.lit(1)).alias("bands")), "central")
    blocks, step = crowd.select(F.col("band").alias("block"), "doc_id", "size", F.array().cast("array<long>").alias("before")), 0
    blocks = blocks.withColumn("after", F.struct(F.lit(0).alias("n"), F.lit(0).alias("left")))
    alike_size = 100 * F.least("size_a", "size_b") >= round(100 * similarity) * F.greatest("size_a", "size_b")
    while True:
        step += 1
        member = blocks.join(groups, "doc_id", "left").select(
            "block", "doc_id", "size", "before", "after", F.coalesce("component", "doc_id").alias("component")
        )
        member = store.write(member, f"labelled-{step}")
        sum_of_ids = F.sum(F.xxhash64("doc_id").cast("decimal(20)"))
        state = member.groupBy("block", "component").agg(F.count(F.lit(1)).alias("n"), sum_of_ids.alias("ids")).groupBy("block").agg(
            F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("components"), F.sum("ids").alias("ids")
        )
        limit = CROWD * 16 ** (step - 1)
        others = (F.col("n") - F.col("main.n")).alias("others")
        state = state.where("components > 1").select("block", "main.component", "n", "ids", others)
        # Of larger blocks with the same members one is enough.
        same = [F.when(F.col("others") > limit, F.col(c)) for c in ("n", "ids")] + [F.when(F.col("others") <= limit, F.col("block"))]
        state = state.groupBy(*same).agg(F.min(F.struct("block", "component", "others")).alias("s")).select("s.*")
        member = store.write(member.join(state.withColumnRenamed("component", "main"), "block"), f"open-{step}")
        if member.isEmpty():
            return groups
        few, many = member.where(F.col("others") <= limit), member.where(F.col("others") > limit)
        a = few.where("component != main").select("block", F.col("doc_id").alias("a"), F.col("size").alias("size_a"), F.col("component").alias("of_a"), F.col("before").alias("before_a"), F.col("after").alias("after_a"))
        b = few.select("block", F.col("doc_id").alias("b"), F.col("size").alias("size_b"), F.col("component").alias("of_b"), F.col("before").alias("before_b"), F.col("after").alias("after_b"))
        # Two documents meet in a block for each difference they share; the first one counts.
        new = (F.col("of_a") != F.col("of_b")) & ~F.arrays_overlap("before_a", "before_b")
        # From there on they must have enough differences left to share.
        shared = 2 * (1 + F.least("after_a.left", "after_b.left"))
        apart = (1 - similarity) / (1 + similarity) * (F.col("size_a") + F.col("size_b"))
        enough = shared >= F.col("after_a.n") + F.col("after_b.n") - apart - 1e-6
        pairs = a.join(b, "block").where(new & alike_size & enough)
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = store.write(pairs, f"pairs-{step}")
        found = verified(pairs, firsts, texts, shingle, similarity, miss)

        centre = many.join(central, "doc_id").groupBy("block").agg(F.max(F.struct("bands", "doc_id"))["doc_id"].alias("centre"))
        many = many.join(centre, "block").where("doc_id != centre")
        # Blocks with the same centre are one from now on.
        many = many.select(F.col("centre").alias("block"), "centre", "doc_id").distinct()
        many = store.write(many, f"stars-{step}")
        apart = store.write(differences(many.select("centre", "doc_id").distinct(), texts, shingle, similarity), f"differences-{step}")
        found = found.unionByName(apart.where("linked").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")))
        groups = join_components(groups, store.write(found, f"links-{step}"), store, f"groups-{step}")
        blocks = sharing_differences(many.join(apart, ["centre", "doc_id"]), similarity, store, f"crowd-{step}")


def group_near_duplicates(spark, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % alike."""
    return near_duplicates(table(spark, folder, "documents"), shingle=3, similarity=0.85)
