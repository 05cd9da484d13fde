"""Distributed point-in-polygon ("covers") join on planar coordinates.

A point is covered by an area when a horizontal ray from it crosses an odd
number of the area's edges over all rings (even-odd rule: holes and islands
count), or when it lies on an edge or a vertex.

Spark has no spatial index, and a theta join would plan a nested loop, so the
join is two equi-joins over grid keys:

1. each area's bounding box is cut into square cells; a point meets the areas
   whose boxes share its cell (candidate pairs);
2. each edge is copied into the horizontal bands its y-range touches; a
   candidate pair meets only its area's edges in the point's band, which are
   all the edges a horizontal ray from the point can cross.

Both grid tables grow with the boundary table, not with the points, and are
broadcast after a size check. Results do not depend on the cell or band size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.session import broadcast_if_small, cut_lineage

DEFAULT_CELL = 50_000.0  # metres, side of the bounding-box cells
DEFAULT_BAND = 10_000.0  # metres, height of the edge bands


def ring_edges(areas: DataFrame, id_col: str = "cduid", geom_col: str = "geom") -> DataFrame:
    """One row per ring edge: (id, x1, y1, x2, y2). Rings are closed by
    wrapping the last vertex to the first (a closed ring adds a zero-length edge)."""
    rings = (areas.select(F.col(id_col).alias("area_id"), F.explode(geom_col).alias("ring"))
             .where(F.size("ring") > 0))
    n = F.size("ring")
    edge = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            F.col("ring")[i]["x"].alias("x1"), F.col("ring")[i]["y"].alias("y1"),
            F.col("ring")[(i + 1) % n]["x"].alias("x2"), F.col("ring")[(i + 1) % n]["y"].alias("y2"),
        ),
    )
    return rings.select("area_id", F.explode(edge).alias("e")).select("area_id", "e.*")


def _band(y: Column, height: float) -> Column:
    return F.floor(y / F.lit(height)).cast("long")


def crosses(px: Column, py: Column) -> Column:
    """Edge (x1,y1)-(x2,y2) crosses the horizontal ray to +x from (px, py)."""
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    straddles = (y1 > py) != (y2 > py)
    x_at = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
    return straddles & (px < x_at)


def on_edge(px: Column, py: Column) -> Column:
    """(px, py) lies on the closed edge (x1,y1)-(x2,y2)."""
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    collinear = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0
    inside_box = (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2)) \
        & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
    return collinear & inside_box


def covers_pairs(points: DataFrame, areas: DataFrame, keys: list[str], x: str = "x", y: str = "y",
                 id_col: str = "cduid", geom_col: str = "geom",
                 cell_size: float = DEFAULT_CELL, band_height: float = DEFAULT_BAND) -> DataFrame:
    """Pairs (keys..., area_id) of each distinct point and each area covering it.

    ``keys`` identify a point (for example its raw longitude and latitude) and
    are carried through, so callers join the pairs back onto their rows by
    those keys. Points without a covering area are absent.
    """
    edges = cut_lineage(ring_edges(areas, id_col, geom_col))
    boxes = edges.groupBy("area_id").agg(
        F.least(F.min("x1"), F.min("x2")).alias("bx0"), F.greatest(F.max("x1"), F.max("x2")).alias("bx1"),
        F.least(F.min("y1"), F.min("y2")).alias("by0"), F.greatest(F.max("y1"), F.max("y2")).alias("by1"),
    )
    c = F.lit(cell_size)
    cells = boxes.select(
        "area_id", "bx0", "bx1", "by0", "by1",
        F.explode(F.sequence(F.floor(F.col("bx0") / c), F.floor(F.col("bx1") / c))).alias("cx"),
    ).select(
        "*", F.explode(F.sequence(F.floor(F.col("by0") / c), F.floor(F.col("by1") / c))).alias("cy"),
    )
    banded = edges.select(
        "area_id", "x1", "y1", "x2", "y2",
        F.explode(F.sequence(_band(F.least("y1", "y2"), band_height),
                             _band(F.greatest("y1", "y2"), band_height))).alias("band"),
    )
    pts = (points.select(*keys, F.col(x).alias("px"), F.col(y).alias("py"))
           .where(F.col("px").isNotNull() & F.col("py").isNotNull())
           .dropDuplicates(keys)
           .withColumn("cx", F.floor(F.col("px") / c))
           .withColumn("cy", F.floor(F.col("py") / c)))
    candidates = (pts.join(broadcast_if_small(cells), ["cx", "cy"])
                  .where((F.col("px") >= F.col("bx0")) & (F.col("px") <= F.col("bx1"))
                         & (F.col("py") >= F.col("by0")) & (F.col("py") <= F.col("by1")))
                  .select(*keys, "px", "py", "area_id", _band(F.col("py"), band_height).alias("band")))
    px, py = F.col("px"), F.col("py")
    tested = (candidates.join(broadcast_if_small(banded), ["area_id", "band"])
              .select(*keys, "area_id",
                      crosses(px, py).cast("int").alias("crossing"),
                      on_edge(px, py).alias("touch")))
    covered = (tested.groupBy(*keys, "area_id")
               .agg(F.sum("crossing").alias("crossings"), F.max("touch").alias("touch"))
               .where((F.col("crossings") % 2 == 1) | F.col("touch")))
    return covered.select(*keys, "area_id")
