"""Toxicity scores from a subsequence string kernel.

Two words are similar when they share many letter triples in order, gaps
allowed, so ``id.iot`` or ``idioot`` stays close to ``idiot``. The words that set
labelled toxic texts apart become Nystroem landmarks: a text is described by how
much its sentences hold that is similar to each landmark, whitened by the
landmarks' own similarities, and a linear support vector machine separates the
classes in that space. Landmarks and weights come from labelled texts only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busgrid.llm.common import map_rows, table
from busgrid.storage import TableStore

LANDMARKS = 128
#: Labelled texts used for training; further ones are left out evenly by hash of the id.
MAX_TRAINING_ROWS = 20_000
#: Letter triples by their second and third offset, and what a wider gap makes them count.
TRIPLES = {(1, 2): 1.0, (1, 3): 0.6, (2, 3): 0.6, (1, 4): 0.36, (2, 4): 0.36, (3, 4): 0.36}
HASH_BITS = 20
#: Kernel values up to this are what unrelated words reach by chance.
CHANCE = 0.45
LONGEST_WORD = 32
KNOWN_WORDS = 1_000_000
#: Texts of about this length together are looked up at a time.
GROUP_CHARS = 500_000
OUTER = ".,;:!?\"'`()[]{}<>|*#$%&/\\-_=+~"
_SPELLED = re.compile(r"(?<!\S)\w(?:[ .\-*]\w){3,}(?!\S)")


def tokens(text: str | None) -> list[str]:
    """Lower-cased words; words spelled with a gap after every letter are put together."""
    text = (text or "").lower()
    return _SPELLED.sub(lambda m: re.sub(r"\W", "", m[0]), text).split()


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter triples of all words: word number, triple, weight. Word ends count as letters."""
    padded = [f"^{w}$" for w in words]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in padded])
    found = []
    for (second, third), weight in TRIPLES.items():
        n = len(codes) - third
        if n <= 0:
            continue
        same = owner[:n] == owner[third:]
        key = (codes[:n] * np.uint64(0x9E3779B97F4A7C15) + codes[second : second + n]) * np.uint64(0xC2B2AE3D27D4EB4F)
        key = ((key + codes[third:]) * np.uint64(0x165667B19E3779F9)) >> np.uint64(64 - HASH_BITS)
        found.append((owner[:n][same], key[same].astype(np.int64), np.full(int(same.sum()), weight)))
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


class StringKernel:
    """Normalised subsequence kernel between words and a fixed list of landmarks."""

    def __init__(self, landmarks: list[str]):
        self.size = len(landmarks)
        owner, key, weight = self.summed(landmarks)
        norm = np.sqrt(np.bincount(owner, weight**2, self.size))
        order = np.argsort(key, kind="stable")
        # Entries by triple: which landmarks hold it, and with what weight.
        self.landmark, self.weight = owner[order], (weight / norm[owner])[order]
        self.count = np.bincount(key, minlength=1 << HASH_BITS)
        self.start = np.cumsum(self.count) - self.count

    @staticmethod
    def summed(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Triples with the weights of repeated ones added up."""
        owner, key, weight = triples(words)
        both, place = np.unique((owner << HASH_BITS) | key, return_inverse=True)
        return both >> HASH_BITS, both & ((1 << HASH_BITS) - 1), np.bincount(place, weight, len(both))

    def __call__(self, words: list[str]) -> np.ndarray:
        """Kernel values, one row per word."""
        owner, key, weight = self.summed(words)
        norm = np.sqrt(np.bincount(owner, weight**2, len(words)))
        n = self.count[key]
        entry = np.repeat(self.start[key] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        place = np.repeat(owner, n) * self.size + self.landmark[entry]
        out = np.bincount(place, np.repeat(weight, n) * self.weight[entry], len(words) * self.size)
        return (out.reshape(len(words), self.size) / np.maximum(norm, 1e-9)[:, None]).astype(np.float32)


class TextSimilarity:
    """How much of a text is similar to each landmark. Remembers which words are."""

    def __init__(self, landmarks: list[str]):
        self.kernel = StringKernel(landmarks)
        self.alike: dict[str, np.ndarray] = {}
        self.other: set[str] = set()

    def learn(self, words: list[str]) -> None:
        pieces, owner = [], []
        for i, word in enumerate(words):
            word = word.strip(OUTER)
            for start in range(0, max(1, len(word) - LONGEST_WORD // 2), LONGEST_WORD // 2):
                pieces.append(word[start : start + LONGEST_WORD])
                owner.append(i)
        values = np.maximum(0, (self.kernel(pieces) - CHANCE) / (1 - CHANCE))
        near = {}
        for i in np.flatnonzero(values.any(axis=1)):
            near[owner[i]] = near.get(owner[i], 0) + values[i]
        self.alike.update((words[i], v) for i, v in near.items())
        self.other.update(w for i, w in enumerate(words) if i not in near)

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), self.kernel.size), dtype=np.float32)
        group, size = [], 0
        for i, text in enumerate(texts):
            group.append((i, tokens(text)))
            size += len(text or "")
            if size >= GROUP_CHARS or i == len(texts) - 1:
                self.add_up(group, out)
                group, size = [], 0
        return out

    def add_up(self, group: list[tuple[int, list[str]]], out: np.ndarray) -> None:
        """Set the rows of ``out`` for some texts, learning all their new words together."""
        if len(self.other) + 50 * len(self.alike) > KNOWN_WORDS:
            self.other, self.alike = set(), {}
        other, alike = self.other, self.alike
        new = [w for w in {w for _, words in group for w in words} if w not in other and w not in alike]
        for start in range(0, len(new), 2000):
            self.learn(new[start : start + 2000])
        for i, words in group:
            near = [alike[w] for w in words if w in alike]
            if near:
                out[i] = np.log1p(np.sum(near, axis=0))


@dataclass
class ToxicityModel:
    """Landmark words, the weight of a text's similarity to each, and a calibrated offset and slope."""

    landmarks: list[str]
    weights: np.ndarray
    offset: float

    def score(self, similarity: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(similarity @ self.weights + self.offset, -50, 50)))


def support_vector_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights, the offset last, of a linear machine with squared hinge loss; both classes weigh the same.

    Newton steps on the rows inside the margin, until that set stays as it is.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    cost = np.where(y > 0, len(y) / (2 * (y > 0).sum()), len(y) / (2 * (y < 0).sum()))
    w, inside = np.zeros(x.shape[1]), None
    for _ in range(50):
        now = y * (x @ w) < 1
        if inside is not None and (now == inside).all():
            break
        inside, part = now, x[now]
        w = np.linalg.solve(penalty * np.eye(x.shape[1]) + part.T @ (part * cost[now, None]), part.T @ (cost[now] * y[now]))
    return w


def fit_toxicity(labelled: DataFrame, landmarks: int = LANDMARKS, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Train on ``doc_id``, ``text`` and ``toxic`` (0 or 1; rows with null are left out).

    About ``max_rows`` rows are used. What reaches the driver is bounded: the
    landmark words and one row of similarities per training text. With a single
    class, every text scores alike: 0 without toxic examples, else 1.
    """
    known = labelled.where(F.col("toxic").isNotNull())
    counts = known.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not counts[1] or counts[1] == counts[0]:
        return ToxicityModel(["?"], np.zeros(1), 50.0 if counts[1] else -50.0)
    share = min(1.0, max_rows / counts[0])
    known = known.where(F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1_000_000)) < round(1_000_000 * share))
    known = TableStore(labelled.sparkSession).write(known.select("doc_id", "text", "toxic"), "toxicity-training")

    def make_words():
        def distinct(rows):
            out = {"word": [], "toxic": []}
            for text, toxic in zip(rows["text"], rows["toxic"], strict=True):
                found = {w.strip(OUTER)[:LONGEST_WORD] for w in tokens(text)} - {""}
                out["word"] += found
                out["toxic"] += [toxic] * len(found)
            return out

        return distinct

    total, toxic = known.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    rate = (toxic or 0) / max(1, total)
    words = map_rows(known.select("text", F.col("toxic").cast("int").alias("toxic")), "word string, toxic int", make_words)
    excess = (F.col("toxic") - rate * F.col("n")) / F.sqrt(F.col("n") * rate * (1 - rate) + 1)
    chosen = (
        words.groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
        .where("toxic > 0")
        .orderBy(excess.desc(), "word")
        .limit(landmarks)
    )
    marks = [r["word"] for r in chosen.collect()] or ["?"]

    def make_features():
        similar = TextSimilarity(marks)
        return lambda rows: {"x": [v.tobytes() for v in similar(rows["text"])], "toxic": rows["toxic"]}

    rows = map_rows(known.select("text", F.col("toxic").cast("int").alias("toxic")), "x binary, toxic int", make_features).collect()
    x = np.array([np.frombuffer(r["x"], dtype=np.float32) for r in rows], dtype=np.float64)
    y = np.array([2 * r["toxic"] - 1 for r in rows])
    if abs(y.sum()) == len(y):
        return ToxicityModel(["?"], np.zeros(1), 50.0 if y[0] > 0 else -50.0)
    values, vectors = np.linalg.eigh(StringKernel(marks)(marks).astype(np.float64) + 0.01 * np.eye(len(marks)))
    whiten = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.01))) @ vectors.T
    w = support_vector_machine(x @ whiten, y)
    slope = 4.0
    return ToxicityModel(marks, slope * (whiten @ w[:-1]), float(slope * w[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 of every whole ``text``; null texts score like empty ones."""

    def make():
        similar = TextSimilarity(model.landmarks)
        return lambda rows: {"doc_id": rows["doc_id"], "score": model.score(similar(rows["text"])).tolist()}

    return map_rows(documents.select("doc_id", "text"), "doc_id long, score double", make)


def held_out(doc_id: Column) -> Column:
    """One document in five never serves for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def rate_toxicity(spark, folder: str) -> DataFrame:
    """Train on four fifths of the labelled documents and score all documents."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    share = min(1.0, MAX_TRAINING_ROWS / max(1, labels.count()))
    sampled = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(1_000_000 * share))
    # The sample's size is bounded, so it can be broadcast and the texts stay where they are.
    labelled = documents.select("doc_id", "text").join(F.broadcast(sampled.select("doc_id", "toxic")), "doc_id")
    scored = score_toxicity(documents, fit_toxicity(labelled))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
