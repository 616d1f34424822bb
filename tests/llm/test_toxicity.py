"""Toxicity: accuracy on held-out sentences, and insults with gaps and added letters."""

import random

from pyspark.sql import functions as F

from busgrid.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.rows import awkward, documents

# Mild insults and neutral words, made up into sentences for the tests.
INSULTS = ["moronic", "idiot", "stupid", "pathetic", "worthless"]
PLAIN = "the bus stops near our old school while people wait for a train to arrive on time today".split()


def sentence(rnd, toxic):
    words = rnd.choices(PLAIN, k=25)
    if toxic:
        for place in rnd.sample(range(25), 3):
            words[place] = rnd.choice(INSULTS)
    return " ".join(words)


def test_held_out_sentences_and_disguised_insults(spark):
    rnd = random.Random(8)
    rows = [(i, sentence(rnd, i % 5 == 0)) for i in range(1000)]
    table = documents(spark, rows).withColumn("toxic", (F.col("doc_id") % 5 == 0).cast("int"))
    model = fit_toxicity(table.where("doc_id < 600"))
    disguised = ["i.diot", "idioot", "stu-pid", "mo.ronic", "w o r t h l e s s", "pathetiic"]
    rows += [(2000 + i, f"you are all {w} and so {w} today") for i, w in enumerate(disguised)]
    rows += [(3000, "rain is expected over the northern hills before evening and the farmers welcome it")]
    score = {r["doc_id"]: r["score"] for r in score_toxicity(documents(spark, rows), model).where("doc_id >= 600").collect()}
    right = sum((score[i] >= 0.5) == (i % 5 == 0) for i in range(600, 1000))
    assert right >= 396
    assert all(score[2000 + i] >= 0.5 for i in range(len(disguised)))
    assert score[3000] < 0.5
    odd = score_toxicity(documents(spark, awkward()), model).collect()
    assert len(odd) == len(awkward())
    assert all(0 <= r["score"] <= 1 for r in odd)


def test_labels_of_one_class_or_none(spark):
    table = documents(spark, awkward())
    for toxic, expected in ((0, 0.0), (1, 1.0), (None, 0.0)):
        model = fit_toxicity(table.withColumn("toxic", F.lit(toxic).cast("int")))
        scores = [r["score"] for r in score_toxicity(table, model).collect()]
        assert all(abs(s - expected) < 1e-6 for s in scores)
    assert score_toxicity(documents(spark, []), model).collect() == []
