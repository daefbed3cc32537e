"""Toxicity scores on held-out rows of made-up texts; 'zurk...' words stand in for insults."""

import random

import numpy as np
from pyspark.sql import functions as F

from brisa.llm.toxicity import fit_toxicity, posterior_labels


def made_rows(n=600, seed=9):
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(2000)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 300))]
        toxic = int(i % 8 == 0)
        for _ in range(toxic * rng.randrange(1, 4)):
            text.insert(rng.randrange(len(text)), rng.choice(["zurk", "vobbel", "plimf"]) + rng.choice(["", "a", "os", "en"]))
        rows.append((i, " ".join(text), toxic))
    copied = rows[0][1]
    return rows + [(n + k, copied, 1) for k in range(20)]


def test_held_out_rows_are_told_apart(spark):
    rows = made_rows()
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels.where("doc_id % 3 <> 0"))
    scores = {r.doc_id: r.score for r in model.score(docs).collect()}
    held = [(scores[i], toxic) for i, _, toxic in rows if i % 3 == 0]
    right = np.mean([(score >= 0.3) == bool(toxic) for score, toxic in held])
    assert right > 0.98


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "zurk " * 30_000, 5)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(1, None), (2, 0), (77, 1)], "doc_id long, toxic int")
    scores = [r.score for r in fit_toxicity(docs, labels).score(docs).collect()]
    assert len(scores) == 3 and all(0 <= s < 0.3 for s in scores)
    none = docs.where(F.lit(False))
    assert fit_toxicity(none, labels).score(none).count() == 0


def test_repeated_voters_count_once():
    rng = np.random.default_rng(0)
    label = rng.random(4000) < 0.3
    good = [np.where(rng.random(4000) < 0.9, label, ~label) for _ in range(3)]
    noisy = np.where(rng.random(4000) < 0.6, label, ~label)
    found = posterior_labels(np.column_stack([*good, *[noisy] * 10]).astype(float), label)
    assert np.mean((found > 0.5) == label) > 0.97
