"""Gaussian naive Bayes with explicit priors and sample weights.

Fitting is one aggregation over (label, dimension) of weighted moments; the
fitted model (labels x dimensions means and variances) is a few numbers that
reach the driver. Scoring is a JVM expression over the feature array, so no
Python runs per row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VAR_SMOOTHING = 1e-9


@dataclass
class GaussianNB:
    labels: list[int]
    means: list[list[float]]
    variances: list[list[float]]
    log_priors: list[float]

    def joint_log_likelihood(self, features: str = "features") -> Column:
        """Array of log prior + sum of log normal densities, one entry per label (in ``labels`` order)."""
        x = F.col(features)
        scores = []
        for c, lp in enumerate(self.log_priors):
            mean = F.array(*[F.lit(float(m)) for m in self.means[c]])
            var = self.variances[c]
            const = lp - 0.5 * sum(math.log(2.0 * math.pi * v) for v in var)
            inv = F.array(*[F.lit(0.5 / v) for v in var])
            sq = F.zip_with(F.zip_with(x, mean, lambda a, b: a - b), inv, lambda dlt, w: dlt * dlt * w)
            scores.append(F.lit(const) - F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))
        return F.array(*scores)

    def predict(self, features: str = "features") -> Column:
        """Label with the largest joint log-likelihood; ties to the smallest label."""
        jll = self.joint_log_likelihood(features)
        pairs = F.array(*[F.struct(jll[i].alias("s"), F.lit(-label).alias("neg")) for i, label in enumerate(self.labels)])
        return (-F.array_max(pairs)["neg"]).cast("int")

    def log_proba(self, features: str = "features") -> Column:
        """Array of log class probabilities (log-softmax of the joint log-likelihood)."""
        jll = self.joint_log_likelihood(features)
        top = F.array_max(jll)
        lse = top + F.log(F.aggregate(F.transform(jll, lambda s: F.exp(s - top)), F.lit(0.0), lambda a, b: a + b))
        return F.transform(jll, lambda s: s - lse)


def fit_gaussian_nb(train: DataFrame, label: str = "label", features: str = "features",
                    weight: str | None = None, priors: str | dict | None = "uniform",
                    var_smoothing: float = VAR_SMOOTHING, floor: float | None = None) -> GaussianNB:
    """Per label and dimension: (weighted) mean and population variance, plus
    ``var_smoothing`` x the largest variance of any dimension over all rows.

    ``priors``: 'uniform' (equal for the labels seen), None (weighted class
    shares) or {label: prior} (0.9 on one label, the rest shared equally, for
    instance).
    """
    w = F.col(weight) if weight else F.lit(1.0)
    cells = train.select(F.col(label).alias("c"), w.alias("w"), F.posexplode(features).alias("d", "v"))
    moments = cells.groupBy("c", "d").agg(
        F.sum("w").alias("sw"), F.sum(F.col("w") * F.col("v")).alias("swx"),
        F.sum(F.col("w") * F.col("v") * F.col("v")).alias("swxx")).collect()
    eps = floor if floor is not None else variance_floor(train, features, var_smoothing)
    labels = sorted({r["c"] for r in moments})
    dims = 1 + max(r["d"] for r in moments)
    by = {(r["c"], r["d"]): r for r in moments}
    means, variances, mass = [], [], []
    for c in labels:
        mu, var = [], []
        for d in range(dims):
            r = by[(c, d)]
            m = r["swx"] / r["sw"]
            mu.append(m)
            var.append(max(r["swxx"] / r["sw"] - m * m, 0.0) + eps)
        means.append(mu)
        variances.append(var)
        mass.append(by[(c, 0)]["sw"])
    if priors == "uniform":
        pri = [1.0 / len(labels)] * len(labels)
    elif priors is None:
        pri = [m / sum(mass) for m in mass]
    else:
        pri = [float(priors.get(c, 0.0)) for c in labels]
    return GaussianNB(labels, means, variances, [math.log(p) if p > 0 else -1e300 for p in pri])


def variance_floor(train: DataFrame, features: str = "features", var_smoothing: float = VAR_SMOOTHING) -> float:
    """``var_smoothing`` x the largest population variance of any dimension over all rows."""
    cells = train.select(F.posexplode(features).alias("d", "v"))
    overall = cells.groupBy("d").agg(F.var_pop("v").alias("var")).collect()
    return var_smoothing * max((r["var"] or 0.0) for r in overall)


def skewed_priors(labels: list[int], favoured: int, share: float = 0.9) -> dict:
    """``share`` on one label and the rest split equally over the others."""
    rest = (1.0 - share) / max(len(labels) - 1, 1)
    return {c: (share if c == favoured else rest) for c in labels}
