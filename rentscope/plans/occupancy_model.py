"""Additive model of the nightly price in dollars, weighted by estimated occupancy.

A price at which a listing is often booked says more about the market than one at
which it stands empty, so each listing-month counts by its occupancy. The same model
without weights is fitted beside it, and both are judged by the weighted error.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.text import format_amenities
from rentscope.operators.quantiles import exact_percentiles
from rentscope.plans.models import pre_features, row_pipeline, text_pipeline
from rentscope.plans.panel import build_weighted_panel
from rentscope.session import checkpoint_dir
from rentscope.sources.tables import read_table

WEIGHTED_AXES = ["location", "size_capacity", "quality", "amenities", "seasonality"]


def weighted_model_rows(panel: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Model rows of the occupancy-weighted panel, prices outside the given percentiles left out."""
    bounds = exact_percentiles(panel, "target_price", [lower, upper]).select("q").scalar()
    return panel.where(F.col("target_price").between(bounds[0], bounds[1])).select(
        "split", "target_price", F.col("estimated_occupancy_rate").alias("occupancy"), "month", "latitude", "longitude",
        "property_type", "room_type", F.col("accommodates").cast("double").alias("accommodates"), "bedrooms", "beds",
        F.col("bathrooms_numeric").alias("bathrooms"), "review_scores_rating",
        F.log1p("number_of_reviews_ltm").alias("total_reviews_log"),
        F.col("host_is_superhost").cast("double").alias("host_is_superhost"),
        format_amenities("amenities").alias("amenities_text"), F.lit("").alias("description_text"))


def fit_price_model(train: DataFrame, weight: str | None) -> PipelineModel:
    """Feature stages and linear model in one pipeline, fitted on training rows."""
    regression = LinearRegression(featuresCol="features", labelCol="target_price", regParam=1e-4, standardization=False)
    if weight:
        regression = regression.setWeightCol(weight)
    joined = VectorAssembler(inputCols=[f"f_{a}" for a in WEIGHTED_AXES], outputCol="features")
    return Pipeline(stages=[row_pipeline(), text_pipeline(), joined, regression]).fit(train)


def train_occupancy_weighted_model(snapshots: DataFrame, reviews: DataFrame, model_path: str | None = None) -> DataFrame:
    """Weighted error of the weighted and the unweighted fit on both splits; with ``model_path``
    the weighted model is saved there with its feature stages."""
    panel, _ = build_weighted_panel(snapshots, reviews)
    checkpoint_dir(snapshots.sparkSession)
    rows = pre_features(weighted_model_rows(panel)).checkpoint()  # read by every fitting stage
    train = rows.where(F.col("split") == "train")
    reports = []
    for weighting, weight in (("occupancy", "occupancy"), ("none", None)):
        model = fit_price_model(train, weight)
        if model_path and weight:
            model.write().overwrite().save(os.path.join(model_path, "weighted"))
        error = F.col("occupancy") * F.pow(F.col("prediction") - F.col("target_price"), 2)
        reports.append(model.transform(rows).groupBy(F.lit(weighting).alias("weighting"), "split").agg(
            F.count("*").alias("n"), F.sqrt(F.avg(error)).alias("weighted_rmse")))
    return reports[0].unionByName(reports[1])


def run_train_occupancy_weighted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_occupancy_weighted_model(read_table(spark, data_dir, "listing_snapshots"),
                                          read_table(spark, data_dir, "guest_reviews"))
