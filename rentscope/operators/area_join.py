"""Point-in-polygon lookup without comparing every point with every polygon.

The map is cut into square cells. Each polygon is stored in the cells that its bounding box touches, and in each of
them only with the edges that can matter there: a ray from a point eastwards meets edges of the point's own latitudes
that do not lie wholly to its west. The polygons of a cell form one row, so each point joins at most one row by
equality and keeps its own row.

A polygon is what its first ring encloses, less what later rings enclose. Points on a line belong to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_DEGREES = 0.02


def _cell(degrees: Column, size: float) -> Column:
    return F.floor(degrees / F.lit(size))


def _edges(ring: Column) -> Column:
    """A ring's lines as (x1, y1, x2, y2), the last point joined to the first, each from its southern end to its
    northern one, so that the same line gives the same sums whatever the ring's direction."""
    following = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))

    def line(p: Column, q: Column) -> Column:
        south = F.when((p[1] < q[1]) | ((p[1] == q[1]) & (p[0] <= q[0])), p).otherwise(q)
        north = F.when((p[1] < q[1]) | ((p[1] == q[1]) & (p[0] <= q[0])), q).otherwise(p)
        return F.struct(south[0].alias("x1"), south[1].alias("y1"), north[0].alias("x2"), north[1].alias("y2"))

    return F.zip_with(ring, following, line)


def cells_of_areas(areas: DataFrame, by: str, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """``areas`` (``by``, ``name``, ``rings`` of [lon, lat] points) as one row per ``by`` and touched cell, with the
    names and nearby edges of the polygons there."""
    outer = F.col("rings")[0]
    lons, lats = F.transform(outer, lambda p: p[0]), F.transform(outer, lambda p: p[1])

    def span(values: Column) -> Column:
        return F.explode(F.sequence(_cell(F.array_min(values), cell_degrees), _cell(F.array_max(values), cell_degrees)))

    def matters(e: Column) -> Column:
        return (_cell(e["y1"], cell_degrees) <= F.col("_row")) & (_cell(e["y2"], cell_degrees) >= F.col("_row")) \
            & (_cell(F.greatest(e["x1"], e["x2"]), cell_degrees) >= F.col("_column"))

    placed = areas.withColumn("_row", span(lats)).withColumn("_column", span(lons))
    nearby = F.transform("rings", lambda ring: F.filter(_edges(ring), matters))
    return placed.groupBy(by, "_row", "_column").agg(F.collect_list(F.struct("name", nearby.alias("rings"))).alias("_areas"))


def areas_holding(points: DataFrame, areas: DataFrame, by: str, lon: str = "longitude", lat: str = "latitude",
                  cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """``points`` with ``areas``: the sorted distinct names of the polygons of the same ``by`` that hold the point.

    The array is empty where there is none, also for points without coordinates.
    """
    x, y = F.col(lon), F.col(lat)

    def side(e: Column) -> Column:
        """Positive where the point lies west of the line, zero on it."""
        return (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])

    def on_line(ring: Column) -> Column:
        return F.exists(ring, lambda e: (side(e) == 0) & y.between(e["y1"], e["y2"])
                        & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"])))

    def encloses(ring: Column) -> Column:
        return F.size(F.filter(ring, lambda e: (e["y1"] <= y) & (y < e["y2"]) & (side(e) > 0))) % 2 == 1

    def holds(area: Column) -> Column:
        outer, holes = area["rings"][0], F.slice(area["rings"], 2, F.size(area["rings"]))
        return (on_line(outer) | encloses(outer)) & ~F.exists(holes, lambda hole: encloses(hole) & ~on_line(hole))

    cells = cells_of_areas(areas, by, cell_degrees)
    joined = points.withColumns({"_row": _cell(y, cell_degrees), "_column": _cell(x, cell_degrees)}) \
        .join(cells, [by, "_row", "_column"], "left")
    names = F.transform(F.filter("_areas", holds), lambda area: area["name"])
    return joined.withColumn("areas", F.coalesce(F.array_sort(F.array_distinct(names)), F.array().cast("array<string>"))) \
        .drop("_row", "_column", "_areas")
