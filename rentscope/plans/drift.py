"""How far each scrape has moved from all earlier ones of its city, to decide when the price model needs training again.

Every row is reduced to counts per city, feature, scrape and value, which are written once; nothing after that reads
the snapshots. A scrape ("now") is compared with the rows of all lower scrape ids ("before"):

* text features by half the summed differences of the values' shares, which is one less the shares in common, so only
  values of both sides are looked at;
* numbers by the largest gap between the cumulative distributions. The values of a feature are cut into slices of
  about equal size. Each slice finds the extremes of the gap from its own start, and a sum over the slices before it
  shifts them to their place, so no task sees a whole feature.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.functions.text import parse_iso_date, parse_price
from rentscope.operators.reshape import distinct_by_key
from rentscope.plans.models import ADDITIVE
from rentscope.session import checkpoint_dir
from rentscope.sources.tables import read_table

NUMBERS = ["price", "accommodates", "bedrooms", "beds", "minimum_nights", "review_scores_rating", "price_error"]
TEXTS = ["room_type", "property_type", "neighbourhood_cleansed", "host_is_superhost"]
SLICE_ROWS = 500_000  # counts that a task compares at a time
_FEATURE = ["city", "feature"]


def watched_values(snapshots: DataFrame, scores: DataFrame) -> DataFrame:
    """Rows per city, scrape, feature and value: ``number`` or ``text``, both null for missing values."""
    price = parse_price("price")
    rows = distinct_by_key(snapshots, ["id", "scrape_id"]).withColumns({
        "price": F.when((price > 0) & (price < float("inf")), price), "month": F.month(parse_iso_date("last_scraped"))})
    predicted = distinct_by_key(scores.where(F.col("model_name") == ADDITIVE), ["listing_id", "month"]).select(
        F.col("listing_id").alias("id"), "month", "predicted_price")
    rows = rows.join(predicted, ["id", "month"], "left") \
        .withColumn("price_error", F.log1p("price") - F.log1p("predicted_price"))
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("text"))
              for c in NUMBERS]
    values += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text"))
               for c in TEXTS]
    return rows.select("city", "scrape_id", F.inline(F.array(*values))) \
        .groupBy(*_FEATURE, "scrape_id", "number", "text").agg(F.count("*").alias("n"))


def _sides(counts: DataFrame) -> DataFrame:
    """Rows, filled values and their sum for each scrape that has earlier ones, and for those together."""
    filled = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = counts.groupBy(*_FEATURE, "scrape_id").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled"),
        F.sum(F.col("number") * F.col("n")).alias("total"))
    earlier = Window.partitionBy(*_FEATURE).orderBy("scrape_id").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("*", *[F.sum(c).over(earlier).alias(f"{c}_before") for c in ("rows", "filled", "total")]) \
        .where(F.col("rows_before") > 0)


def _text_drift(counts: DataFrame, sides: DataFrame) -> DataFrame:
    earlier = Window.partitionBy(*_FEATURE, "text").orderBy("scrape_id").rowsBetween(Window.unboundedPreceding, -1)
    shared = counts.where(F.col("text").isNotNull()).withColumn("n_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    common = F.least(F.col("n") / F.col("filled"), F.try_divide("n_before", "filled_before"))
    return shared.join(sides, [*_FEATURE, "scrape_id"]).groupBy(*_FEATURE, "scrape_id").agg((1 - F.sum(common)).alias("drift"))


def _gaps(values: pd.DataFrame, scrapes: pd.DataFrame) -> pd.DataFrame:
    """Lowest, highest and last gap (now less before) within a slice, counted from the slice's start."""
    values = values.sort_values("number")
    number, scrape, n = (values[c].to_numpy() for c in ("number", "scrape_id", "n"))
    last = np.append(number[1:] != number[:-1], True) if len(number) else np.zeros(0, bool)
    out = []
    for row in scrapes.itertuples(index=False):
        now, before = np.cumsum(n * (scrape == row.scrape_id))[last], np.cumsum(n * (scrape < row.scrape_id))[last]
        gap = np.append(0.0, now / row.filled - before / row.filled_before)
        out.append((row.city, row.feature, row.scrape_id, row.slice, gap.min(), gap.max(), gap[-1]))
    return pd.DataFrame(out, columns=["city", "feature", "scrape_id", "slice", "low", "high", "last"])


def _number_drift(counts: DataFrame, sides: DataFrame, slice_rows: int) -> DataFrame:
    numbers = counts.where(F.col("number").isNotNull())
    largest = numbers.groupBy(*_FEATURE).count().agg(F.max("count")).first()[0] or 0
    slices = largest // slice_rows + 2
    edges = numbers.groupBy(*_FEATURE).agg(
        F.percentile_approx("number", F.array(*[F.lit(i / slices) for i in range(1, slices)])).alias("edges"))
    # one row per city and feature, with a value for every slice_rows counts: small beside the counts, whose rows stay put
    values = numbers.join(F.broadcast(edges), _FEATURE).select(
        *_FEATURE, F.size(F.filter("edges", lambda e: e < F.col("number"))).alias("slice"), "scrape_id", "number", "n")
    scrapes = sides.where((F.col("filled") > 0) & (F.col("filled_before") > 0)).join(
        values.select(*_FEATURE, "slice").distinct(), _FEATURE).select(*_FEATURE, "slice", "scrape_id", "filled", "filled_before")
    scrapes = scrapes.toDF(*scrapes.columns)  # columns of its own, as both sides come from the same counts
    group = [*_FEATURE, "slice"]
    gaps = values.groupBy(*group).cogroup(scrapes.groupBy(*group)).applyInPandas(
        _gaps, "city string, feature string, scrape_id long, slice int, low double, high double, last double")
    lower = Window.partitionBy(*_FEATURE, "scrape_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("last").over(lower), F.lit(0.0))
    return gaps.withColumn("start", start).groupBy(*_FEATURE, "scrape_id").agg(
        F.max(F.greatest(F.abs(F.col("start") + F.col("low")), F.abs(F.col("start") + F.col("high")))).alias("drift"))


def monitor_market_drift(snapshots: DataFrame, scores: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One row per city, scrape with earlier ones, and feature: drift from 0 (alike) to 1 (nothing in common), and the
    shares of nulls and the means on both sides. Drift is null where a side has no value."""
    checkpoint_dir(snapshots.sparkSession)
    counts = watched_values(snapshots, scores).checkpoint()
    sides = _sides(counts)
    drift = _text_drift(counts, sides).unionByName(_number_drift(counts, sides, slice_rows))
    moved = F.when((F.col("filled") > 0) & (F.col("filled_before") > 0), F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("drift"))))
    return sides.join(drift, [*_FEATURE, "scrape_id"], "left").select(
        "city", "scrape_id", "feature", moved.alias("drift"),
        (1 - F.col("filled") / F.col("rows")).alias("nulls_now"),
        (1 - F.col("filled_before") / F.col("rows_before")).alias("nulls_before"),
        F.try_divide("total", "filled").alias("mean_now"), F.try_divide("total_before", "filled_before").alias("mean_before"))


def run_monitor_market_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor_market_drift(read_table(spark, data_dir, "listing_snapshots"),
                                read_table(spark, data_dir, "listing_scores"))
