"""Kernel machines on Nystroem features, trained by distributed normal equations.

A kernel (RBF, polynomial or sigmoid) is approximated by its Nystroem feature
map over m landmark rows (chosen by hash; m x d numbers reach the driver). The
features are computed inside tasks with NumPy on Arrow batches. Training needs
only Phi^T Phi and Phi^T Y, summed over partitions by Spark, so the driver
solves an r x r system whatever the row count:

* classification: least-squares SVM, one label against the rest;
* regression: squared epsilon-insensitive SVR, solved by finite Newton steps
  on the rows outside the epsilon tube (one pass over the data per step).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.functions.hashing import unit_hash


def scale_gamma(train: DataFrame, features: str = "features") -> float:
    """1 / (d x variance of all feature values), the 'scale' choice."""
    values = train.select(F.explode(features).alias("v"))
    row = train.select(F.max(F.size(features)).alias("d")).first()
    var = values.select(F.var_pop("v")).first()[0] or 0.0
    return 1.0 / (row["d"] * var) if var > 0 else 1.0


def resolve_gamma(gamma, train: DataFrame, features: str) -> float:
    if gamma == "scale":
        return scale_gamma(train, features)
    if gamma == "auto":
        d = train.select(F.max(F.size(features))).first()[0]
        return 1.0 / d
    return float(gamma)


def kernel_matrix(a: np.ndarray, b: np.ndarray, kernel: str, gamma: float, degree: int, coef0: float) -> np.ndarray:
    if kernel == "rbf":
        sq = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * a @ b.T
        return np.exp(-gamma * np.maximum(sq, 0.0))
    if kernel == "poly":
        return (gamma * a @ b.T + coef0) ** degree
    if kernel == "sigmoid":
        return np.tanh(gamma * a @ b.T + coef0)
    raise ValueError(f"unknown kernel {kernel!r}")


@dataclass
class Nystroem:
    landmarks: np.ndarray
    projection: np.ndarray
    kernel: str
    gamma: float
    degree: int = 3
    coef0: float = 0.0

    def features(self, x: np.ndarray) -> np.ndarray:
        """Feature rows (with a trailing constant 1 for the bias)."""
        k = kernel_matrix(x, self.landmarks, self.kernel, self.gamma, self.degree, self.coef0)
        phi = k @ self.projection
        return np.hstack([phi, np.ones((phi.shape[0], 1))])

    @property
    def width(self) -> int:
        return self.projection.shape[1] + 1


def fit_nystroem(train: DataFrame, features: str, kernel: str = "rbf", gamma=1.0, degree: int = 3,
                 coef0: float = 0.0, landmarks: int = 300, seed: int = 0, id_col: str = "point_id") -> Nystroem:
    """Landmarks: the ``landmarks`` rows with the smallest hash of (seed, id)."""
    chosen = (train.select(unit_hash(seed, id_col).alias("_h"), id_col, features)
              .orderBy("_h", id_col).limit(landmarks).collect())
    lm = np.array([r[features] for r in chosen], dtype=float)
    g = resolve_gamma(gamma, train, features)
    kmm = kernel_matrix(lm, lm, kernel, g, degree, coef0)
    vals, vecs = np.linalg.eigh((kmm + kmm.T) / 2.0)
    keep = vals > 1e-8 * max(vals.max(), 1e-300)  # negative parts (sigmoid) are dropped
    proj = vecs[:, keep] / np.sqrt(vals[keep])
    return Nystroem(lm, proj, kernel, g, degree, coef0)


def _gram(df: DataFrame, fmap: Nystroem, features: str, targets, weight_fn=None) -> tuple[np.ndarray, np.ndarray]:
    """Sum over all rows of phi phi^T and phi y^T (y = targets(pdf) as an n x t array)."""
    width = fmap.width

    def partial(batches):
        gram = None
        cross = None
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf[features].to_numpy())
            phi = fmap.features(x)
            y = targets(pdf, phi)
            w = weight_fn(pdf, phi) if weight_fn else np.ones(len(pdf))
            pw = phi * w[:, None]
            g = pw.T @ phi
            c = pw.T @ y
            gram = g if gram is None else gram + g
            cross = c if cross is None else cross + c
        if gram is None:
            return
        flat = np.concatenate([gram.ravel(), cross.ravel()])
        yield pd.DataFrame({"k": np.arange(flat.size, dtype=np.int64), "v": flat})

    sums = (df.select(features, *[c for c in df.columns if c != features])
            .mapInPandas(partial, "k long, v double").groupBy("k").agg(F.sum("v").alias("v")).collect())
    flat = np.zeros(max(r["k"] for r in sums) + 1)
    for r in sums:
        flat[r["k"]] = r["v"]
    gram = flat[: width * width].reshape(width, width)
    cross = flat[width * width:].reshape(width, -1)
    return gram, cross


def _solve(gram: np.ndarray, cross: np.ndarray, c: float) -> np.ndarray:
    reg = np.eye(gram.shape[0]) / c
    reg[-1, -1] = 1e-8
    return np.linalg.solve(gram + reg, cross)


@dataclass
class LinearHead:
    fmap: Nystroem
    weights: np.ndarray
    labels: list | None = None

    def predict(self, df: DataFrame, features: str, out: str = "prediction") -> DataFrame:
        """Add ``out``: argmax label (classification) or the linear value (regression)."""
        fmap, weights, labels = self.fmap, self.weights, self.labels
        kind = "int" if labels is not None else "double"
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields) + f", `{out}` {kind}"

        def score(batches):
            for pdf in batches:
                if pdf.empty:
                    continue
                phi = fmap.features(np.vstack(pdf[features].to_numpy()))
                s = phi @ weights
                if labels is not None:
                    pdf[out] = np.asarray(labels)[np.argmax(s, axis=1)].astype("int32")
                else:
                    pdf[out] = s[:, 0]
                yield pdf

        return df.mapInPandas(score, schema)


def fit_ls_svc(train: DataFrame, fmap: Nystroem, features: str = "features", label: str = "label",
               c: float = 1.0) -> LinearHead:
    """One-against-rest least-squares SVM on the feature map."""
    labels = sorted(r[0] for r in train.select(label).distinct().collect())
    index = {v: i for i, v in enumerate(labels)}

    def targets(pdf, phi):
        y = -np.ones((len(pdf), len(labels)))
        y[np.arange(len(pdf)), pdf[label].map(index).to_numpy()] = 1.0
        return y

    gram, cross = _gram(train.select(features, label), fmap, features, targets)
    return LinearHead(fmap, _solve(gram, cross, c), labels)


def fit_svr(train: DataFrame, fmap: Nystroem, features: str = "features", target: str = "target",
            c: float = 1.0, epsilon: float = 0.8, max_steps: int = 10) -> LinearHead:
    """Squared epsilon-insensitive SVR: Newton steps on the rows outside the tube until it is stable."""
    rows = train.select(features, target)
    gram, cross = _gram(rows, fmap, features, lambda pdf, phi: pdf[[target]].to_numpy())
    w = _solve(gram, cross, c)
    previous = None
    for _ in range(max_steps):
        current = w

        def outside(pdf, phi, current=current):
            r = pdf[target].to_numpy() - (phi @ current)[:, 0]
            return (np.abs(r) > epsilon).astype(float)

        def shifted(pdf, phi, current=current):
            r = pdf[target].to_numpy() - (phi @ current)[:, 0]
            return (pdf[target].to_numpy() - epsilon * np.sign(r))[:, None]

        gram, cross = _gram(rows, fmap, features, shifted, outside)
        w = _solve(gram, cross, c)
        if previous is not None and np.allclose(w, previous, rtol=1e-7, atol=1e-9):
            break
        previous = w
    return LinearHead(fmap, w)
