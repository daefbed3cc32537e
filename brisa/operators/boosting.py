"""Multiclass AdaBoost over Gaussian naive Bayes (SAMME.R and SAMME).

Each round fits a weighted naive Bayes model (one aggregation whose result,
labels x dimensions moments, reaches the driver), then rewrites the row
weights with one JVM expression and checkpoints the rows, so every round reads
a short lineage and a lost executor recomputes one round at most. The test
rows are scored once at the end, in Arrow batches, from the list of fitted
models.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.operators.bayes import GaussianNB, fit_gaussian_nb, variance_floor

EPS = 2.220446049250313e-16  # machine epsilon of a double, the probability floor


def _log_proba(model: GaussianNB, x: np.ndarray) -> np.ndarray:
    means, var = np.array(model.means), np.array(model.variances)
    jll = (np.array(model.log_priors)[None, :] - 0.5 * np.log(2 * np.pi * var).sum(1)[None, :]
           - 0.5 * (((x[:, None, :] - means[None]) ** 2) / var[None]).sum(2))
    top = jll.max(1, keepdims=True)
    return jll - (top + np.log(np.exp(jll - top).sum(1, keepdims=True)))


def adaboost_nb(train: DataFrame, test: DataFrame, rounds: int = 30, variant: str = "SAMME.R",
                label: str = "label", features: str = "features") -> DataFrame:
    """Boosted predictions (``prediction``) for every test row."""
    rows = train.select(label, features).checkpoint(eager=True)
    labels = sorted(r[0] for r in rows.select(label).distinct().collect())
    k = len(labels)
    n = rows.count()
    floor = variance_floor(rows, features)
    label_array = np.asarray(labels)
    position = {v: i for i, v in enumerate(labels)}
    rows = rows.withColumn("_w", F.lit(1.0 / n))
    schema = f"`{label}` int, `{features}` array<double>, _w double"
    ensemble: list[tuple[float, GaussianNB]] = []
    for _ in range(rounds):
        model = fit_gaussian_nb(rows, label, features, weight="_w", priors=None, floor=floor)
        if model.labels != labels:
            break
        if variant == "SAMME.R":
            alpha = 1.0
        else:
            wrong = (model.predict(features) != F.col(label)).cast("double")
            err = rows.select(F.sum(F.col("_w") * wrong) / F.sum("_w")).first()[0]
            if err <= 0:
                ensemble.append((1.0, model))
                break
            if err >= 1.0 - 1.0 / k:
                break
            alpha = math.log((1.0 - err) / err) + math.log(k - 1.0)
        ensemble.append((alpha, model))

        def reweight(batches, model=model, alpha=alpha):
            for pdf in batches:
                if pdf.empty:
                    continue
                x = np.vstack(pdf[features].to_numpy())
                y = pdf[label].map(position).to_numpy()
                lp = _log_proba(model, x)
                w = pdf["_w"].to_numpy()
                if variant == "SAMME.R":
                    lp = np.log(np.clip(np.exp(lp), EPS, None))
                    true_lp = lp[np.arange(len(y)), y]
                    coded = true_lp - (lp.sum(1) - true_lp) / (k - 1)
                    w = w * np.exp(-((k - 1.0) / k) * coded)
                else:
                    w = w * np.exp(alpha * (lp.argmax(1) != y))
                pdf["_w"] = w
                yield pdf

        updated = rows.mapInPandas(reweight, schema).checkpoint(eager=True)
        total = updated.select(F.sum("_w")).first()[0]
        rows = updated.withColumn("_w", F.col("_w") / total)

    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in test.schema.fields) + ", prediction int"

    def score(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf[features].to_numpy())
            votes = np.zeros((len(x), k))
            for alpha, model in ensemble:
                lp = _log_proba(model, x)
                if variant == "SAMME.R":
                    lp = np.log(np.clip(np.exp(lp), EPS, None))
                    votes += (k - 1) * (lp - lp.mean(1, keepdims=True))
                else:
                    votes[np.arange(len(x)), lp.argmax(1)] += alpha
            pdf["prediction"] = label_array[votes.argmax(1)].astype("int32")
            yield pdf

    return test.mapInPandas(score, out_schema)
