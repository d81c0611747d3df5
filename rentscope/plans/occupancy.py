"""Occupancy from the published calendars, alone and together with review activity.

Every scrape publishes the next year of each listing's calendar, so a night appears
in many scrapes. The latest scrape decides.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.text import parse_iso_date, parse_price, year_month
from rentscope.plans.panel import occupancy_rate, prepared_listings, rolling_reviews
from rentscope.sources.tables import read_table

REVIEW_SHARE = 0.6
CALENDAR_SHARE = 0.3
# Published nights that one task brings together.
_TASK_NIGHTS = 1_000_000


def latest_nights(calendar: DataFrame) -> DataFrame:
    """One row per listing and night as its latest scrape published it: ``reserved`` (1 booked or blocked,
    0 vacant) and ``rate``.

    Rows are dealt once, by listing and month (``date``). That also brings the scrapes of a night together, so
    the latest one is picked without a second shuffle. The number of partitions follows the number of rows: calendars
    compress so well that partitions sized by their bytes would hold far more nights than fit in a task's memory.
    """
    rate = parse_price("price")
    published = calendar.select(
        "listing_id", "scrape_id", parse_iso_date("date").alias("night"),
        F.when(F.col("available") == "t", 0).when(F.col("available") == "f", 1).alias("reserved"),
        F.when((rate > 0) & (rate < float("inf")), rate).alias("rate"),
    ).where(F.col("night").isNotNull()).withColumn("date", F.trunc("night", "month").cast("date"))
    partitions = max(calendar.sparkSession.sparkContext.defaultParallelism, math.ceil(calendar.count() / _TASK_NIGHTS))
    return published.repartition(partitions, "listing_id", "date").groupBy("listing_id", "date", "night").agg(
        F.max_by("reserved", "scrape_id").alias("reserved"), F.max_by("rate", "scrape_id").alias("rate"))


def listing_calendar_rates(calendar: DataFrame) -> DataFrame:
    """Per listing and month: vacant and reserved nights, occupancy and mean nightly rates."""
    return latest_nights(calendar).groupBy("listing_id", "date").agg(
        F.count_if(F.col("reserved") == 0).alias("vacant_days"),
        F.count_if(F.col("reserved") == 1).alias("reserved_days"),
        F.avg(F.col("reserved").cast("double")).alias("occupancy"),
        F.avg("rate").alias("rate_avg"),
        F.avg(F.when(F.col("reserved") == 1, F.col("rate"))).alias("booked_rate_avg"),
    )


def listing_revenue_report(calendar: DataFrame, as_of: str = "2025-05-01") -> DataFrame:
    """Revenue, mean rate, occupancy and revenue per night of each listing over the twelve months (``ttm_``) and the
    90 days (``l90d_``) before ``as_of``.

    Reserved nights may be blocked instead of booked, so revenue is an upper bound. It is null where no reserved
    night has a rate. Listings without a night in the twelve months are left out.
    """
    end = F.lit(as_of).cast("date")
    starts = {"ttm": F.add_months(end, -12), "l90d": F.date_sub(end, 90)}
    nights = latest_nights(calendar).where((F.col("night") >= starts["ttm"]) & (F.col("night") < end))

    sums = []
    for period, start in starts.items():
        inside = F.col("night") >= start
        reserved = inside & (F.col("reserved") == 1)
        sums += [F.sum(F.when(reserved, F.col("rate"))).alias(f"{period}_earned"),
                 F.avg(F.when(inside, F.col("rate"))).alias(f"{period}_avg_rate"),
                 F.count_if(reserved).alias(f"{period}_reserved_days"),
                 F.count_if(inside & (F.col("reserved") == 0)).alias(f"{period}_available_days")]
    totals = nights.groupBy("listing_id").agg(*sums)

    columns = []
    for period in starts:
        days = F.col(f"{period}_reserved_days")
        total = days + F.col(f"{period}_available_days")
        revenue = F.when(days == 0, 0.0).otherwise(F.col(f"{period}_earned"))
        columns += [revenue.alias(f"{period}_revenue"), F.col(f"{period}_avg_rate"),
                    F.try_divide(days, total).alias(f"{period}_occupancy"),
                    F.try_divide(revenue, total).alias(f"{period}_revpar"),
                    days, F.col(f"{period}_available_days"), total.alias(f"{period}_total_days")]
    return totals.select("listing_id", *columns)


def blended_occupancy_weights(snapshots: DataFrame, reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per listing and month with a priced snapshot: occupancy by reviews, by the calendar, and their weighted mean.

    Where no calendar was published, the reviews alone count. Months without reviews keep their 0.
    """
    months = prepared_listings(snapshots).select("listing_id", "year_month") \
        .where(F.col("year_month").isNotNull()).distinct()
    by_reviews = rolling_reviews(months, reviews).join(months, ["listing_id", "year_month"], "left_semi").select(
        "listing_id", "year_month", occupancy_rate(F.col("reviews_in_last_90_days")).alias("review_occupancy"))
    by_calendar = listing_calendar_rates(calendar).select(
        "listing_id", year_month("date").alias("year_month"), F.col("occupancy").alias("calendar_occupancy"))
    blend = (REVIEW_SHARE * F.col("review_occupancy") + CALENDAR_SHARE * F.col("calendar_occupancy")) \
        / (REVIEW_SHARE + CALENDAR_SHARE)
    return by_reviews.join(by_calendar, ["listing_id", "year_month"], "left").select(
        "listing_id", "year_month", "review_occupancy", "calendar_occupancy",
        F.coalesce(blend, "review_occupancy").alias("occupancy"))


def run_listing_calendar_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_calendar_rates(read_table(spark, data_dir, "listing_calendar"))


def run_listing_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_revenue_report(read_table(spark, data_dir, "listing_calendar"))


def run_blended_occupancy_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return blended_occupancy_weights(read_table(spark, data_dir, "listing_snapshots"),
                                     read_table(spark, data_dir, "guest_reviews"),
                                     read_table(spark, data_dir, "listing_calendar"))
