"""Amenities that would raise a listing's model price most, among those common in its city.

Only the amenities axis changes when an amenity is added. Its vector is the listing's term weights at unit length, so
the new contribution follows from three sums that the listing and the amenity have already: no listing is scored
again, and no row is made for amenities that are not among the best.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.plans.models import AdditiveModel
from rentscope.plans.scoring import latest_scrape_rows, saved_model
from rentscope.sources.tables import read_table

NO_GAIN = 1e-9  # dollars: smaller differences are rounding


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def common_amenities(listings: DataFrame, share: float) -> DataFrame:
    """City and amenity for every amenity that at least ``share`` of the city's ``listings`` offer."""
    total = listings.groupBy("city").agg(F.count("*").alias("listings"))
    offers = listings.select("city", F.explode("offered").alias("amenity")).groupBy("city", "amenity").agg(F.count("*").alias("n"))
    return offers.join(total, "city").where(F.col("n") / F.col("listings") >= share).select("city", "amenity")


def suggest_amenity_additions(model: AdditiveModel, snapshots: DataFrame, reviews: DataFrame, share: float = 0.05,
                              k: int = 5) -> DataFrame:
    """Per listing of each city's newest scrape the ``k`` missing common amenities with the highest gain in model price.

    Ties go to the amenity that sorts first. Listings with invalid or no amenities offer none; those that would gain
    nothing have no row.
    """
    listings = latest_scrape_rows(snapshots, reviews)
    weights = F.array(*[F.lit(w) for w in model.weights("amenities")]).cast("array<double>")

    # a city has at most (mean number of amenities of a listing) / share common ones, so they fit in one row
    texts = common_amenities(listings, share).withColumns({"amenities_text": F.col("amenity"), "description_text": F.lit("")})
    terms = F.transform(vector_to_array("_am_idf"), lambda x, i: F.struct(i.alias("at"), x.alias("weight")))
    added = model.axes.texts.transform(texts).select("city", F.struct(
        "amenity", F.filter(terms, lambda t: t["weight"] != 0).alias("terms")).alias("a"))
    choices = added.groupBy("city").agg(F.collect_list("a").alias("choices"))

    own = F.col("own")
    scored = model.contributions(model.axes.transform_each(listings)).select(
        "city", F.col("listing_id").alias("id"), "offered", "predicted_price", (F.col("baseline") + F.col("prediction")).alias("log_price"),
        vector_to_array("_am_idf").alias("own")).withColumns({
            "dot": _sum(F.zip_with(own, weights, lambda x, w: x * w)), "square": _sum(F.transform(own, lambda x: x * x))})

    def contribution(dot: Column, square: Column) -> Column:
        return F.when(square > 0, dot / F.sqrt(square)).otherwise(0.0)

    def with_price(choice: Column) -> Column:
        dot = F.col("dot") + _sum(F.transform(choice["terms"], lambda t: F.get(weights, t["at"]) * t["weight"]))
        square = F.col("square") + _sum(F.transform(
            choice["terms"], lambda t: t["weight"] * (2 * F.get(own, t["at"]) + t["weight"])))
        price = F.expm1(F.col("log_price") + contribution(dot, square) - contribution(F.col("dot"), F.col("square")))
        return F.struct((F.col("predicted_price") - price).alias("loss"), choice["amenity"].alias("amenity"), price.alias("new_price"))

    missing = F.filter("choices", lambda c: ~F.array_contains("offered", c["amenity"]))
    gaining = F.filter(F.transform(missing, with_price), lambda c: c["loss"] < -NO_GAIN)
    best = scored.join(choices, "city").select("city", "id", "predicted_price", F.posexplode(F.slice(F.array_sort(gaining), 1, k)))
    return best.select("city", "id", (F.col("pos") + 1).alias("rank"), "col.amenity", "predicted_price", "col.new_price",
                       (-F.col("col.loss")).alias("gain"))


def run_suggest_amenity_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggest_amenity_additions(saved_model(spark, data_dir), read_table(spark, data_dir, "listing_snapshots"),
                                     read_table(spark, data_dir, "guest_reviews"))
