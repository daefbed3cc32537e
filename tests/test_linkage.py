import itertools
import math

from brisa.operators.linkage import average_linkage


def _by_hand(points):
    """All merges, from the mean over every pair of members at every step."""
    clusters, merges = [[name] for name in sorted(points)], []
    while len(clusters) > 1:
        means = {(a[0], b[0]): sum(math.dist(points[x], points[y]) for x in a for y in b) / len(a) / len(b)
                 for a, b in itertools.combinations(sorted(clusters), 2)}
        low = min(means.values())
        first, second = min(pair for pair, mean in means.items() if mean <= low + 1e-9)
        merged = sorted(x for c in clusters if c[0] in (first, second) for x in c)
        clusters = [c for c in clusters if c[0] not in (first, second)] + [merged]
        merges.append((merged, round(means[first, second], 9)))
    return merges


def test_average_linkage_with_ties(spark):
    groups = {"grid": {f"p{x}{y}": (float(x), float(y)) for x in range(3) for y in range(3)},
              "same": {name: (1.0, 2.0) for name in "dbca"},
              "line": {"z": (0.0, 0.0), "Z": (1.0, 0.0), "é": (3.0, 0.0), "a": (7.0, 0.5)},
              "one": {"alone": (0.0, 0.0)}}
    rows = [(g, i, f"f{k}", v) for g, points in groups.items() for i, p in points.items() for k, v in enumerate(p)]
    cells = spark.createDataFrame(rows, "g string, item string, feature string, value double")
    found = average_linkage(cells, "g", "item", "feature", "value").orderBy("g", "step").collect()
    for name, points in groups.items():
        assert [(r.members, round(r.distance, 9)) for r in found if r.g == name] == _by_hand(points)
