"""Neighbourhood polygons: GeoJSON FeatureCollections to one row per area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.sources.tables import AREA_FEATURE, NEIGHBOURHOOD_AREAS, read_table

# A GeoJSON file as written by the publisher: one FeatureCollection object.
FEATURE_COLLECTION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(AREA_FEATURE)),
])


def read_geojson(spark: SparkSession, path: str, city: str) -> DataFrame:
    """Read one multi-line GeoJSON FeatureCollection file with a declared nested schema."""
    raw = spark.read.schema(FEATURE_COLLECTION).option("multiLine", "true").json(path)
    return raw.select(F.lit(city).alias("city"), "type", "features").select(
        *[F.col(f.name).cast(f.dataType) for f in NEIGHBOURHOOD_AREAS.fields]
    )


def _area_name() -> Column:
    return F.coalesce(F.col("f.properties.neighbourhood"), F.col("f.properties.AREA_NAME"))


def area_rings(collections: DataFrame) -> DataFrame:
    """Name and rings of every feature that has both."""
    feats = collections.select("city", F.explode("features").alias("f"))
    return feats.select("city", _area_name().alias("name"), F.col("f.geometry.coordinates").alias("rings")) \
        .where(F.col("name").isNotNull() & (F.size(F.get("rings", F.lit(0))) > 0))


def flatten_areas(collections: DataFrame) -> DataFrame:
    """One row per feature: the area name from whichever property field the city
    uses (``neighbourhood``, else ``AREA_NAME``), its group, and the point count
    and bounding box of the first ring (rings are [lon, lat] pairs)."""
    feats = collections.select("city", F.explode("features").alias("f"))
    ring = F.col("f.geometry.coordinates")[0]
    lons = F.transform(ring, lambda p: p[0])
    lats = F.transform(ring, lambda p: p[1])
    return feats.select(
        "city",
        _area_name().alias("area_name"),
        F.col("f.properties.neighbourhood_group").alias("area_group"),
        F.size(ring).cast("int").alias("n_points"),
        F.array_min(lons).alias("min_lon"), F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"), F.array_max(lats).alias("max_lat"),
    )


def run_load_neighbourhood_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_areas(read_table(spark, data_dir, "neighbourhood_areas"))
