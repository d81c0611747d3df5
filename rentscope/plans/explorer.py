"""Queries behind the listing explorer: facet filters, map layer, defaults,
pick lists, click resolution and per-listing price trends.

They read the exported scoring table (one row per listing, month and model).
All are filters, aggregations or small top-k selections; the only join is
the map layer's join of per-neighbourhood aggregates to the area polygons,
both of which are small (one row per neighbourhood).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.functions.text import dollars
from rentscope.operators.quantiles import exact_percentiles
from rentscope.sources.geojson import flatten_areas
from rentscope.sources.tables import read_table

ADDITIVE = "additive_axes"


@dataclass(frozen=True)
class Facets:
    """Explorer filter state. Ranges are inclusive; ``None`` for
    ``neighbourhoods`` means every name in the table, an empty list means none."""

    price: tuple[float, float] = (60.0, 400.0)
    accommodates: tuple[int, int] = (1, 6)
    bedrooms: tuple[int, int] = (0, 3)
    room_types: tuple[str, ...] = ("Entire home/apt", "Private room")
    neighbourhoods: tuple[str, ...] | None = None
    month: int = 7
    model_name: str = ADDITIVE

    def predicate(self) -> Column:
        cond = (
            (F.col("model_name") == self.model_name)
            & (F.col("month") == self.month)
            & F.col("predicted_price").between(*self.price)
            & F.col("accommodates").between(*self.accommodates)
            & F.col("bedrooms").between(*self.bedrooms)
            & F.col("room_type").isin(list(self.room_types))
        )
        if self.neighbourhoods is None:
            return cond & F.col("neighbourhood_cleansed").isNotNull()
        return cond & F.col("neighbourhood_cleansed").isin(list(self.neighbourhoods))


def explore_listings(scores: DataFrame, facets: Facets = Facets()) -> DataFrame:
    """Listings matching the explorer facets for one month and model."""
    if not facets.room_types or facets.neighbourhoods == ():
        return scores.limit(0).select(*_EXPLORE_COLUMNS)
    return scores.where(facets.predicate()).select(*_EXPLORE_COLUMNS)


_EXPLORE_COLUMNS = ["listing_id", "neighbourhood_cleansed", "latitude", "longitude", "room_type",
                    "accommodates", "bedrooms", "predicted_price"]


def neighbourhood_map_summary(scores: DataFrame, areas: DataFrame, facets: Facets = Facets()) -> DataFrame:
    """Each area polygon with the count, mean predicted price and centroid of the
    matching listings; 'N/A' and null where none match."""
    matched = explore_listings(scores, facets)
    per_name = matched.groupBy("neighbourhood_cleansed").agg(
        F.count("*").alias("n_listings"), F.avg("predicted_price").alias("avg_price"),
        F.avg("latitude").alias("centroid_lat"), F.avg("longitude").alias("centroid_lon"),
    )
    shapes = flatten_areas(areas).select("city", "area_name")
    joined = shapes.join(per_name, shapes.area_name == per_name.neighbourhood_cleansed, "left")
    return joined.select(
        "city", "area_name",
        F.coalesce(F.col("n_listings"), F.lit(0)).cast("bigint").alias("n_listings"),
        F.coalesce(dollars(F.col("avg_price"), thousands=True), F.lit("N/A")).alias("avg_price_text"),
        "centroid_lat", "centroid_lon",
    )


def explorer_filter_defaults(scores: DataFrame, model_name: str = ADDITIVE) -> DataFrame:
    """Slider defaults: price quartiles, ranges of price, guests and bedrooms, and
    the most common neighbourhood (smallest name on ties)."""
    rows = scores.where(F.col("model_name") == model_name)
    quartiles = exact_percentiles(rows, "predicted_price", [0.25, 0.5]).select("q").scalar()
    stats = rows.agg(
        F.min("predicted_price").alias("min_price"), F.max("predicted_price").alias("max_price"),
        F.min("accommodates").alias("min_accommodates"), F.max("accommodates").alias("max_accommodates"),
        F.min("bedrooms").alias("min_bedrooms"), F.max("bedrooms").alias("max_bedrooms"),
        F.mode("neighbourhood_cleansed", True).alias("top_neighbourhood"),
    )
    # mode(..., deterministic=True) returns the smallest of the most frequent values.
    stats = stats.withColumn("q", quartiles)
    return stats.select(
        F.col("q")[0].cast("int").alias("price_q25"), F.col("q")[1].cast("int").alias("price_q50"),
        "min_price", "max_price", "min_accommodates", "max_accommodates", "min_bedrooms", "max_bedrooms",
        "top_neighbourhood",
    )


def clamp_range(requested: tuple[float, float], bounds: DataFrame, lo: str, hi: str) -> DataFrame:
    """Clamp a requested slider range into the data's [lo, hi] (``bounds`` is the
    one-row result of ``explorer_filter_defaults``)."""
    a, b = (F.lit(float(x)) for x in requested)
    return bounds.select(F.least(F.greatest(a, F.col(lo)), F.col(hi)).alias("from"),
                         F.least(F.greatest(b, F.col(lo)), F.col(hi)).alias("to"))


def neighbourhood_baselines(scores: DataFrame, model_name: str = ADDITIVE) -> DataFrame:
    """Distinct (neighbourhood, log baseline) pairs shown on the map."""
    return scores.where(F.col("model_name") == model_name).select("neighbourhood_cleansed", "p_base_log").distinct()


FACET_COLUMNS = ["neighbourhood_cleansed", "room_type", "property_type"]


def facet_values(scores: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Sorted distinct values of each pick-list column with their 1-based position."""
    columns = columns or FACET_COLUMNS
    long = scores.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in columns
    ])))
    distinct = long.where(F.col("value").isNotNull()).distinct()
    return distinct.withColumn("position", F.row_number().over(Window.partitionBy("facet").orderBy("value")))


# Map clicks used by the explorer's click-resolution query: (point_id, lat, lon).
DEFAULT_POINTS = [(1, 41.305, -72.452), (2, 44.118, -78.207), (3, 0.0, 0.0)]


def locate_listing_at_point(scores: DataFrame, points: list[tuple[int, float, float]] | None = None,
                            tolerance: float = 0.001) -> DataFrame:
    """Resolve each clicked point to a listing.

    A listing within ``tolerance`` degrees in both coordinates wins (smallest
    id); otherwise the nearest listing by Euclidean distance in degrees (smaller
    id on ties). The points are a handful of parameters, inlined as literals:
    each listing row is compared with each point during one scan and the
    choice is a partial min-aggregation, so no join is planned.
    """
    points = points or DEFAULT_POINTS
    listings = scores.select("listing_id", "latitude", "longitude").distinct()
    pts = F.array(*[F.struct(F.lit(p).cast("int").alias("point_id"), F.lit(float(a)).alias("plat"),
                             F.lit(float(o)).alias("plon")) for p, a, o in points])
    pairs = listings.select("listing_id", "latitude", "longitude", F.inline(pts))
    dlat = F.col("latitude") - F.col("plat")
    dlon = F.col("longitude") - F.col("plon")
    dist = F.sqrt(dlat * dlat + dlon * dlon)
    near = (F.abs(dlat) < tolerance) & (F.abs(dlon) < tolerance)
    choice = F.struct(
        (~near).alias("far"), F.when(near, F.lit(0.0)).otherwise(dist).alias("order_dist"),
        F.col("listing_id"), dist.alias("distance_deg"),
    )
    best = pairs.groupBy("point_id").agg(F.min(choice).alias("c"))
    return best.select("point_id", F.col("c.listing_id").alias("listing_id"),
                       (~F.col("c.far")).alias("matched"), F.col("c.distance_deg").alias("distance_deg"))


def listing_month_series(scores: DataFrame, model_name: str = ADDITIVE) -> DataFrame:
    """Observed and predicted price per listing and month, months without a price left out,
    ordered by listing then month."""
    rows = scores.where((F.col("model_name") == model_name) & F.col("price").isNotNull())
    return rows.select("listing_id", "month", "price", "predicted_price").orderBy("listing_id", "month")


def listing_price_summary(scores: DataFrame, model_name: str = ADDITIVE) -> DataFrame:
    """Mean, extremes and sample std of each listing's observed monthly prices."""
    rows = scores.where((F.col("model_name") == model_name) & F.col("price").isNotNull())
    return rows.groupBy("listing_id").agg(
        F.count("price").alias("n_months"), F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.stddev_samp("price").alias("std_price"),
    )


def price_vs_neighbourhood(scores: DataFrame, model_name: str = ADDITIVE) -> DataFrame:
    """Predicted price against the neighbourhood's typical price expm1(p_base_log)."""
    rows = scores.where(F.col("model_name") == model_name)
    base = F.expm1("p_base_log")
    delta = F.col("predicted_price") - F.col("neighbourhood_price")
    return rows.select("listing_id", "month", base.alias("neighbourhood_price"), "predicted_price").select(
        "listing_id", "month", "neighbourhood_price", delta.alias("delta"),
        F.when(F.col("neighbourhood_price") != 0, delta / F.col("neighbourhood_price") * 100).alias("delta_pct"),
    )


# ---- loaders ---------------------------------------------------------------

def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_scores")


def run_explore_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore_listings(_scores(spark, data_dir))


def run_neighbourhood_map_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbourhood_map_summary(_scores(spark, data_dir), read_table(spark, data_dir, "neighbourhood_areas"))


def run_explorer_filter_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return explorer_filter_defaults(_scores(spark, data_dir))


def run_facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return facet_values(_scores(spark, data_dir))


def run_locate_listing_at_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return locate_listing_at_point(_scores(spark, data_dir))


def run_listing_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_month_series(_scores(spark, data_dir))


def run_listing_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_price_summary(_scores(spark, data_dir))


def run_price_vs_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_vs_neighbourhood(_scores(spark, data_dir))
