"""Rebuild everything behind the price explorer of a city from its raw snapshots and reviews.

One folder holds the panel, the listing splits, the models, their errors and the app
table, each by city. Cities share nothing, so one can be rebuilt while the others stay
as they are. Every step writes its table and the next one reads it back, which keeps
plans short and spares finished steps when executors are lost.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.plans.models import ADDITIVE, fit_additive, fit_axes, split_metrics
from rentscope.plans.panel import build_listing_panel
from rentscope.plans.splits import split_listings_stratified
from rentscope.session import checkpoint_dir
from rentscope.sources.tables import AXES, read_table

APP_SCHEMA = ("city string, id long, month int, split string, price double, predicted_price double, p_base_log double, "
              + ", ".join(f"p_{a} double" for a in AXES))


def replace_city(table: DataFrame, path: str) -> None:
    """Write rows of one city; the other cities in ``path`` are not touched."""
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("city").parquet(path)


def twelve_months(panel: DataFrame) -> DataFrame:
    """Model rows of every panel row, and one without price for each month that a listing was not seen in.

    Those take the attributes of the listing's last month, whose texts stand for all its months.
    """
    rows = panel.select(
        F.col("id").alias("listing_id"), "month", "neighbourhood_cleansed", "latitude", "longitude", "property_type",
        "room_type", *[F.col(c).cast("double").alias(c) for c in ("accommodates", "bedrooms", "beds", "bathrooms")],
        "review_scores_rating", F.log1p("total_reviews").alias("total_reviews_log"),
        F.col("host_is_superhost").cast("double").alias("host_is_superhost"), "price",
        F.col("amenities").alias("amenities_text"), F.col("description").alias("description_text"))
    last = Window.partitionBy("listing_id").orderBy(F.desc("month"), F.desc("price"), F.xxhash64(*rows.columns))
    latest = rows.withColumn("_place", F.row_number().over(last)).where(F.col("_place") == 1).drop("_place")
    unseen = latest.withColumns({"month": F.explode(F.sequence(F.lit(1), F.lit(12))),
                                 "price": F.lit(None).cast("double")}) \
        .join(rows.select("listing_id", "month"), ["listing_id", "month"], "left_anti")
    texts = ["amenities_text", "description_text"]
    return rows.unionByName(unseen).drop(*texts).join(latest.select("listing_id", *texts), "listing_id")


def refresh_city(snapshots: DataFrame, reviews: DataFrame, city: str, folder: str) -> bool:
    """Rebuild one city's panel, split, model, errors and app table in ``folder``.

    A city whose panel is empty has nothing to learn from: nothing but the panel is written, and the answer is False.
    """
    spark = snapshots.sparkSession
    of_city = F.col("city") == city
    built = build_listing_panel(snapshots.where(of_city), reviews)
    replace_city(built, f"{folder}/panel")
    panel = spark.read.schema(built.schema).parquet(f"{folder}/panel").where(of_city)
    if panel.isEmpty():
        return False

    observed = panel.withColumnRenamed("id", "listing_id").withColumn("model_name", F.lit(ADDITIVE))
    replace_city(split_listings_stratified(observed).select(F.lit(city).alias("city"), "listing_id", "split"),
                 f"{folder}/splits")
    split = spark.read.parquet(f"{folder}/splits").where(of_city).drop("city")

    rows = twelve_months(panel).join(split, "listing_id")
    priced = F.col("price").isNotNull()
    axes = fit_axes(rows.where(priced))
    feats = axes.transform(rows).persist()
    model, _ = fit_additive(axes, feats.where(priced))
    model.save(f"{folder}/models/{quote(city, safe='')}")
    scored = model.contributions(feats).withColumn("city", F.lit(city))
    replace_city(split_metrics(scored.where(priced)).withColumn("city", F.lit(city)), f"{folder}/errors")
    replace_city(scored.select("city", F.col("listing_id").alias("id"), "month", "split", "price", "predicted_price",
                               F.col("baseline").alias("p_base_log"), *[f"p_{a}" for a in AXES]), f"{folder}/app")
    feats.unpersist()
    axes.baseline.unpersist()
    return True


def refresh_market_app(snapshots: DataFrame, reviews: DataFrame, folder: str) -> DataFrame:
    """Rebuild every city of ``snapshots`` in turn and return the app table."""
    spark = snapshots.sparkSession
    cities = [r.city for r in snapshots.select("city").distinct().orderBy("city").collect()]  # one row per market
    built = [refresh_city(snapshots, reviews, city, folder) for city in cities]
    if not any(built):
        return spark.createDataFrame([], APP_SCHEMA)
    app = spark.read.schema(APP_SCHEMA).parquet(f"{folder}/app")
    return app.select("city", *[c for c in app.columns if c != "city"])


def run_refresh_market_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_market_app(read_table(spark, data_dir, "listing_snapshots"), read_table(spark, data_dir, "guest_reviews"),
                              f"{checkpoint_dir(spark)}/market-{uuid.uuid4().hex}")
