"""Nearest-neighbour join of places on the globe, exact and however far apart they are.

Places become points on the unit sphere, where the straight distance grows with the
distance over ground, without seams at the poles or the date line. Targets are counted in nested
cubes, each divided into 8 x 8 x 8, with the box that its points really fill.
All query places go down the cubes together. On every level each query keeps the boxes that can still hold one of its
``k`` nearest targets: those no farther than the distance within which the boxes seen so far surely
hold ``k``. In the end each meets only the targets of a few small cubes, be it in a dense
centre or a continent away, so nothing like all pairs is compared.

Queries at one place are looked up once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.geo import EARTH_RADIUS_MILES, haversine_miles

# Cubes have 2**-LEVELS x 3 of the sphere's width on the last level: a quarter of a mile.
LEVELS = 5
_SIDE = 8 ** LEVELS
# Targets within this many miles count as equally near when boxes are left out.
_ROUNDING = 1e-5


def _on_sphere(lat: Column, lon: Column) -> dict[str, Column]:
    phi, theta = F.radians(lat), F.radians(lon)
    return {"x": F.cos(phi) * F.cos(theta), "y": F.cos(phi) * F.sin(theta), "z": F.sin(phi)}


def _cube(level: int) -> Column:
    """Number of the cube of a level that holds the last-level cube (_x, _y, _z); 0 for level 0, the whole sphere."""
    part = F.lit(0).cast("long")
    for axis in "xyz":
        part = part * 8 ** level + F.shiftright(F.col(f"_{axis}"), 3 * (LEVELS - level))
    return part


def _smallest_cubes(targets: DataFrame) -> DataFrame:
    """Number of target ids and filled box of each last-level cube. An id with several places counts at its first one."""
    first = F.row_number().over(Window.partitionBy("target_id").orderBy("t_lat", "t_lon")) == 1
    return targets.withColumn("first", first.cast("int")).groupBy("_x", "_y", "_z").agg(
        F.sum("first").alias("ids"), *[F.min(a).alias(f"lo_{a}") for a in "xyz"], *[F.max(a).alias(f"hi_{a}") for a in "xyz"])


def nearest_join(queries: DataFrame, targets: DataFrame, k: int, digits: int = 6) -> DataFrame:
    """(query_id, rank, target_id, miles) with the ``k`` nearest targets of each query, fewer if there are fewer.

    ``queries`` has query_id, q_lat and q_lon, ``targets`` has target_id, t_lat and t_lon. A target with several
    places counts once, with its nearest. Miles are rounded to ``digits`` decimals; ties go to the smaller id.
    Rows without coordinates take no part.
    """
    places = queries.select("q_lat", "q_lon").dropna().distinct().withColumns(_on_sphere(F.col("q_lat"), F.col("q_lon")))
    held = targets.select("target_id", "t_lat", "t_lon").dropna().distinct().withColumns(_on_sphere(F.col("t_lat"), F.col("t_lon")))
    held = held.withColumns({f"_{a}": F.least(F.floor((F.col(a) + 1) / 2 * _SIDE), F.lit(_SIDE - 1)) for a in "xyz"})
    smallest = _smallest_cubes(held)

    at_place = Window.partitionBy("q_lat", "q_lon")
    outward = at_place.orderBy("farthest").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    margin = 2 * math.sin(_ROUNDING / EARTH_RADIUS_MILES / 2)
    # all begin in cube 0; written as a literal, it would leave the first join without a key
    near = places.withColumn("cube", F.pmod(F.xxhash64("q_lat"), F.lit(1)))
    for level in range(1, LEVELS + 1):
        boxes = smallest.groupBy(_cube(level - 1).alias("cube"), _cube(level).alias("inner")).agg(
            F.sum("ids").alias("ids"), *[F.min(f"lo_{a}").alias(f"lo_{a}") for a in "xyz"],
            *[F.max(f"hi_{a}").alias(f"hi_{a}") for a in "xyz"])
        if level == 1:
            boxes = F.broadcast(boxes)  # at most 512 rows
        least = sum(F.pow(F.greatest(F.col(f"lo_{a}") - F.col(a), F.col(a) - F.col(f"hi_{a}"), F.lit(0.0)), 2) for a in "xyz")
        most = sum(F.pow(F.greatest(F.abs(F.col(a) - F.col(f"lo_{a}")), F.abs(F.col(a) - F.col(f"hi_{a}"))), 2) for a in "xyz")
        near = near.join(boxes, "cube").withColumns({"nearest": F.sqrt(least), "farthest": F.sqrt(most)}) \
            .withColumn("within", F.sum("ids").over(outward)) \
            .withColumn("reach", F.min(F.when(F.col("within") >= k, F.col("farthest"))).over(at_place)) \
            .where(F.col("reach").isNull() | (F.col("nearest") <= F.col("reach") + margin)) \
            .select("q_lat", "q_lon", *"xyz", F.col("inner").alias("cube"))

    pairs = near.drop(*"xyz").join(held.select("target_id", "t_lat", "t_lon", _cube(LEVELS).alias("cube")), "cube")
    miles = F.round(haversine_miles(F.col("q_lat"), F.col("q_lon"), F.col("t_lat"), F.col("t_lon")), digits)
    best = pairs.groupBy("q_lat", "q_lon", "target_id").agg(F.min(miles).alias("miles")) \
        .withColumn("rank", F.row_number().over(at_place.orderBy("miles", "target_id"))).where(F.col("rank") <= k)
    return queries.select("query_id", "q_lat", "q_lon").join(best, ["q_lat", "q_lon"]).select("query_id", "rank", "target_id", "miles")
