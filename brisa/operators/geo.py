"""Point-in-polygon join: a grid-cell equi-join followed by the exact planar test.

Each zone is assigned to the grid cells its parts' bounding boxes cover; each
point computes its own cell. The equi-join on the cell keeps candidate pairs
local, and the exact test (borders inside, holes honoured) runs only on them.
The zone side is broadcast only when its shapes, repeated for each cell, are under a limit;
otherwise both sides shuffle on the cell and adaptive execution splits a hot
cell (one address may hold a tenth of all points).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.functions.geometry import bbox, in_polygon, multipolygon
from brisa.operators.relational import spread

# Largest size of the (zone, cell) rows shipped to every task; each carries the shape of its zone.
MAX_BROADCAST_BYTES = 128 << 20
# Aim for about this many cells over all zone parts when choosing the cell size.
TARGET_CELLS = 20_000


def with_shapes(zones: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Zones with their geometry read into a MultiPolygon (``shape``); Polygons are lifted."""
    return zones.withColumn("shape", multipolygon(geometry))


def choose_cell_size(shaped: DataFrame, target_cells: int = TARGET_CELLS) -> float:
    """Cell edge so that all part boxes together cover about ``target_cells`` cells."""
    boxes = shaped.select(F.explode(F.transform("shape", bbox)).alias("b"))
    area = boxes.select(F.sum((F.col("b.max_x") - F.col("b.min_x")) *
                              (F.col("b.max_y") - F.col("b.min_y")))).first()[0] or 0.0
    return max((area / target_cells) ** 0.5, 1e-9) if area > 0 else 1.0


def zone_cells(shaped: DataFrame, cell: float) -> DataFrame:
    """One row per (zone, grid cell) the zone's part boxes touch."""
    boxes = shaped.select("*", F.explode(F.transform("shape", bbox)).alias("b"))
    cx = F.sequence(F.floor(F.col("b.min_x") / cell), F.floor(F.col("b.max_x") / cell))
    cy = F.sequence(F.floor(F.col("b.min_y") / cell), F.floor(F.col("b.max_y") / cell))
    cells = boxes.withColumn("cx", F.explode(cx)).withColumn("cy", F.explode(cy)).drop("b")
    return cells.dropDuplicates([c for c in cells.columns if c not in ("shape",)])


def point_in_polygon_join(points: DataFrame, zones: DataFrame, x: str = "x", y: str = "y",
                          zone_cols: Sequence[str] = ("zone_id", "name"),
                          cell: float | None = None) -> DataFrame:
    """Every (point row, zone) pair where the zone contains the point.

    ``points`` keeps all its columns and gains ``zone_cols``. A point on a
    shared edge matches both zones; repeated point rows give repeated matches;
    a point matches a MultiPolygon zone once, whichever part holds it.
    """
    zone_cols = list(zone_cols)
    # GeoJSON text takes about as many bytes as the coordinates read from it.
    shaped = (with_shapes(zones.select(*zone_cols, "geometry"))
              .withColumn("_bytes", F.coalesce(F.octet_length("geometry"), F.lit(0)) + 100).drop("geometry"))
    cell = cell or choose_cell_size(shaped)
    cells = zone_cells(shaped, cell)
    small = (cells.agg(F.sum("_bytes")).first()[0] or 0) <= MAX_BROADCAST_BYTES
    cells = F.broadcast(cells.drop("_bytes")) if small else cells.drop("_bytes")
    px, py = F.col(x), F.col(y)
    located = spread(points).withColumn("cx", F.floor(px / cell)).withColumn("cy", F.floor(py / cell))
    candidates = located.join(cells, ["cx", "cy"])
    hits = candidates.where(F.exists("shape", lambda rings: in_polygon(rings, px, py)))
    return hits.drop("cx", "cy", "shape")
