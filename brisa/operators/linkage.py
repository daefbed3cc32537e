"""Hierarchical clustering of small sets of items, one set for each group of rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIE = 1e-9          # distances this close to the smallest one count as equal


def _merges(names: list[str], vectors: np.ndarray):
    """(members, distance) of every merge; ties go to the clusters whose first members come first.

    ``total`` holds the summed distances between the members of two clusters; merging adds rows and columns.
    """
    order = sorted(range(len(names)), key=names.__getitem__)
    clusters = [[names[i]] for i in order]
    points = vectors[order]
    total = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    while len(clusters) > 1:
        sizes = np.array([len(c) for c in clusters])
        mean = total / np.outer(sizes, sizes)
        mean[np.tril_indices(len(clusters))] = np.inf
        # Clusters stay in the order of their first members, so the first near-smallest entry wins.
        a, b = divmod(int(np.argmax(mean <= mean.min() + TIE)), len(clusters))
        clusters[a] = sorted(clusters[a] + clusters.pop(b))
        yield clusters[a], float(mean[a, b])
        total[a] += total[b]
        total[:, a] += total[:, b]
        total = np.delete(np.delete(total, b, axis=0), b, axis=1)


def average_linkage(cells: DataFrame, group: str, item: str, feature: str, value: str) -> DataFrame:
    """Agglomerative clustering of each group's items by the mean Euclidean distance between members.

    ``cells`` has one value for each item and feature of a group; missing cells
    count as 0. Returns group, step (from 1), members (ascending) and distance, one
    row for each merge. A group's items must fit one task, as categories do.
    """
    def cluster(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot(index=item, columns=feature, values=value).fillna(0.0)
        merges = list(_merges(list(table.index), table.to_numpy(float)))
        return pd.DataFrame({group: key[0], "step": np.arange(1, len(merges) + 1, dtype=np.int32),
                             "members": pd.Series([m for m, _ in merges], dtype=object),
                             "distance": np.array([d for _, d in merges], float)})

    return cells.select(group, item, feature, F.col(value).cast("double").alias(value)).groupBy(group).applyInPandas(
        cluster, f"{group} string, step int, members array<string>, distance double")
