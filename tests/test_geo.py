import json
import os

from pyspark.sql import Row

from brisa.operators.geo import point_in_polygon_join
from brisa.plans import geo


def _on_segment(px, py, a, b):
    cross = (b[0] - a[0]) * (py - a[1]) - (b[1] - a[1]) * (px - a[0])
    return (abs(cross) <= 1e-12 and min(a[0], b[0]) <= px <= max(a[0], b[0])
            and min(a[1], b[1]) <= py <= max(a[1], b[1]))


def _ring_state(px, py, ring):
    """Brute force: 'edge', 'in' or 'out' for a ring, by the even-odd rule."""
    if ring[0] != ring[-1]:
        ring = ring + [ring[0]]
    inside = False
    for a, b in zip(ring, ring[1:]):
        if _on_segment(px, py, a, b):
            return "edge"
        if (a[1] > py) != (b[1] > py):
            xint = a[0] + (py - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
            if px < xint:
                inside = not inside
    return "in" if inside else "out"


def _contains(geometry, px, py):
    g = json.loads(geometry)
    polys = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
    for rings in polys:
        if _ring_state(px, py, rings[0]) == "out":
            continue
        if any(_ring_state(px, py, h) == "in" for h in rings[1:]):
            continue
        return True
    return False


def brute_force(incidents, zones):
    out = []
    for r in incidents:
        for z in zones:
            if _contains(z.geometry, r.x, r.y):
                out.append((r.pd_id, z.zone_id, z.name))
    return sorted(out)


def test_join_equals_brute_force(spark, sf001):
    got = sorted(tuple(r) for r in geo.incident_neighbourhood_join(spark, sf001).collect())
    inc = spark.read.parquet(os.path.join(sf001, "incidents.parquet")).select("pd_id", "x", "y").collect()
    zones = spark.read.parquet(os.path.join(sf001, "neighbourhoods.parquet")).collect()
    assert got == brute_force(inc, zones)


def test_counts_list_every_zone(spark, sf001):
    counts = geo.neighbourhood_incident_counts(spark, sf001)
    zones = spark.read.parquet(os.path.join(sf001, "neighbourhoods.parquet"))
    assert counts.count() == zones.count()
    joined = geo.incident_neighbourhood_join(spark, sf001)
    assert counts.agg({"incidents": "sum"}).first()[0] == joined.count()


def test_drug_families_grid(spark, sf001):
    df = geo.neighbourhood_drug_families(spark, sf001)
    zones = spark.read.parquet(os.path.join(sf001, "neighbourhoods.parquet")).count()
    assert df.count() == zones * 10


def test_edges_corners_holes(spark):
    square = {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]],
                                                 [[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]]}
    inner = {"type": "Polygon", "coordinates": [[[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]]}
    tri = {"type": "MultiPolygon", "coordinates": [[[[10, 0], [12, 0], [10, 2], [10, 0]]],
                                                   [[[20, 0], [21, 0], [21, 1], [20, 0]]]]}
    zones = spark.createDataFrame([Row(zone_id=1, name="ring", geometry=json.dumps(square)),
                                   Row(zone_id=2, name="hole", geometry=json.dumps(inner)),
                                   Row(zone_id=3, name="multi", geometry=json.dumps(tri))])
    pts = [(1, 0.5, 0.5), (2, 2.0, 2.0), (3, 1.0, 2.0), (4, 0.0, 0.0), (5, 4.0, 2.0), (6, 5.0, 5.0),
           (7, 11.0, 1.0), (8, 10.5, 0.5), (9, 20.5, 0.25), (10, 11.5, 1.0), (11, 2.0, 2.0)]
    points = spark.createDataFrame(pts, "pid int, x double, y double")
    got = sorted((r.pid, r.zone_id) for r in point_in_polygon_join(points, zones).collect())
    assert got == [(1, 1), (2, 2), (3, 1), (3, 2), (4, 1), (5, 1), (7, 3), (8, 3), (9, 3), (11, 2)]
