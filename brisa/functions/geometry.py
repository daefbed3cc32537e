"""Planar GeoJSON geometry as Column expressions: parsing, bounding boxes and
the point-in-ring tests, evaluated with Spark's higher-order array functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGON_SCHEMA = "struct<coordinates: array<array<array<double>>>>"
MULTIPOLYGON_SCHEMA = "struct<coordinates: array<array<array<array<double>>>>>"

# Cross products below this size count as zero: a point this close to an edge is on it.
EDGE_TOLERANCE = 1e-12


def multipolygon(geometry) -> Column:
    """GeoJSON Polygon or MultiPolygon text as a MultiPolygon coordinate array.

    A Polygon is lifted to a MultiPolygon of one part; each part is a list of
    rings (outer boundary first, then holes) of [longitude, latitude] pairs.
    """
    col = F.col(geometry) if isinstance(geometry, str) else geometry
    kind = F.get_json_object(col, "$.type")
    poly = F.from_json(col, POLYGON_SCHEMA)["coordinates"]
    multi = F.from_json(col, MULTIPOLYGON_SCHEMA)["coordinates"]
    return (F.when(kind == "Polygon", F.array(poly))
            .when(kind == "MultiPolygon", multi))


def closed(ring: Column) -> Column:
    """The ring with its first vertex repeated at the end when it is missing."""
    return F.when(ring[0] == F.element_at(ring, -1), ring).otherwise(F.concat(ring, F.array(ring[0])))


def _edges(ring: Column) -> Column:
    ring = closed(ring)
    n = F.size(ring)
    return F.arrays_zip(F.slice(ring, 1, n - 1).alias("a"), F.slice(ring, 2, n - 1).alias("b"))


def on_boundary(ring: Column, x: Column, y: Column) -> Column:
    """True when (x, y) lies on an edge or vertex of the ring."""
    def on_edge(e):
        ax, ay, bx, by = e["a"][0], e["a"][1], e["b"][0], e["b"][1]
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        return ((F.abs(cross) <= F.lit(EDGE_TOLERANCE))
                & (x >= F.least(ax, bx)) & (x <= F.greatest(ax, bx))
                & (y >= F.least(ay, by)) & (y <= F.greatest(ay, by)))
    return F.exists(_edges(ring), on_edge)


def inside_ring(ring: Column, x: Column, y: Column) -> Column:
    """Even-odd ray test: true when (x, y) is strictly inside the ring (edges undecided).

    The crossing test is written without a division: the sign of the edge's
    rise decides the direction of the comparison.
    """
    def crosses(e):
        ax, ay, bx, by = e["a"][0], e["a"][1], e["b"][0], e["b"][1]
        straddles = (ay > y) != (by > y)
        side = ((x - ax) * (by - ay) - (y - ay) * (bx - ax)) * F.signum(by - ay)
        return straddles & (side < 0)
    return F.size(F.filter(_edges(ring), crosses)) % 2 == 1


def in_polygon(rings: Column, x: Column, y: Column) -> Column:
    """Inside or on the outer ring, and not strictly inside any hole (hole edges count as inside)."""
    outer = rings[0]
    holes = F.slice(rings, 2, F.size(rings))
    in_outer = on_boundary(outer, x, y) | inside_ring(outer, x, y)
    in_hole = F.exists(holes, lambda h: inside_ring(h, x, y) & ~on_boundary(h, x, y))
    return in_outer & ~in_hole


def bbox(rings: Column) -> Column:
    """Bounding box struct (min_x, min_y, max_x, max_y) of a polygon's outer ring."""
    outer = rings[0]
    xs = F.transform(outer, lambda p: p[0])
    ys = F.transform(outer, lambda p: p[1])
    return F.struct(F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
                    F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"))
