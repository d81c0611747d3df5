"""A price range around each predicted price, from how far off the model was on its training rows.

The log errors ln(1 + price) - ln(1 + predicted) of the training rows give a lower and an upper percentile per room
type, and those are laid around every prediction. Room types with few training rows take the percentiles of all rows.
Validation prices play no part, so they can show how often the range holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators.quantiles import exact_percentiles
from rentscope.operators.reshape import distinct_by_key
from rentscope.plans.models import ADDITIVE
from rentscope.sources.tables import read_table

MIN_ROWS = 100
CENT = 0.01


def recommend_price_ranges(scores: DataFrame, confidence: float = 0.8, min_rows: int = MIN_ROWS) -> DataFrame:
    """Predicted price of every listing and month with the range that should hold its price with ``confidence``.

    A range never starts below 0 and is at least a cent wide. Without any priced training row the ranges are null.
    """
    rows = distinct_by_key(scores.where(F.col("model_name") == ADDITIVE), ["listing_id", "month"])
    errors = rows.where((F.col("split") == "train") & (F.col("price") > 0)).select(
        "room_type", (F.log1p("price") - F.log1p("predicted_price")).alias("error")).where(F.col("error").isNotNull())
    tails = [(1 - confidence) / 2, (1 + confidence) / 2]
    overall = exact_percentiles(errors, "error", tails).select("q").scalar()
    enough = errors.groupBy("room_type").agg(F.count("*").alias("n")).where(F.col("n") >= min_rows)
    by_type = exact_percentiles(errors.join(enough, "room_type", "left_semi"), "error", tails, ["room_type"])

    bounds = F.coalesce("q", overall)
    low, high = (F.expm1(F.log1p("predicted_price") + bounds[i]) for i in (0, 1))
    low = F.when(low < 0, 0.0).otherwise(low)
    return rows.join(by_type, "room_type", "left").select("listing_id", "month", "predicted_price", low.alias("low"), high.alias("high")) \
        .withColumn("high", F.when(F.col("low").isNotNull(), F.greatest(F.col("high"), F.col("low") + CENT)))


def run_recommend_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_price_ranges(read_table(spark, data_dir, "listing_scores"))
