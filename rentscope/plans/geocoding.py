"""Neighbourhoods of listings by their coordinates, to check the ones that hosts state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators.area_join import areas_holding
from rentscope.sources.geojson import area_rings
from rentscope.sources.tables import read_table


def geocode_listings(snapshots: DataFrame, collections: DataFrame) -> DataFrame:
    """Per listing the polygons of its city that hold its newest place, and whether the stated neighbourhood is one.

    ``agrees`` is null for places outside every polygon.
    """
    place = F.struct("city", "neighbourhood_cleansed", "latitude", "longitude")
    newest = snapshots.groupBy("id").agg(F.max_by(place, "scrape_id").alias("p")).select("id", "p.*")
    return areas_holding(newest, area_rings(collections), "city").select(
        "id", "city", "neighbourhood_cleansed", "areas",
        F.when(F.size("areas") > 0, F.array_contains("areas", F.col("neighbourhood_cleansed"))).alias("agrees"))


def run_geocode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode_listings(read_table(spark, data_dir, "listing_snapshots"),
                            read_table(spark, data_dir, "neighbourhood_areas"))
