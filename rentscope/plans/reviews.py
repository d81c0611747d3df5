"""Review-history jobs: counts per listing and month, rolling windows, date parts
and the overlap of listing ids between snapshots and reviews.

One listing can hold a large share of all reviews, so every count first drops
repeated review rows by review id (a shuffle on the id, which spreads evenly)
and then counts with partial aggregation, which collapses a hot listing to
one row per task before its shuffle. Windows run over the per-listing
calendar of months (a few hundred rows per listing at most), never over the
raw reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.functions.text import parse_iso_date, parse_price, year_month
from rentscope.operators.reshape import distinct_by_key
from rentscope.sources.tables import read_table


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review (rows sharing an id are copies, of the same listing). With the listing in the key, tables
    stored by listing need no shuffle here, and others are still dealt evenly."""
    return distinct_by_key(reviews, ["listing_id", "id"])


def dated_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct reviews whose date parses as yyyy-MM-dd, with the parsed date and its month."""
    rows = distinct_reviews(reviews.select("listing_id", "id", "date"))
    rows = rows.withColumn("review_date", parse_iso_date("date")).where(F.col("review_date").isNotNull())
    return rows.withColumn("year_month", year_month("review_date"))


def monthly_review_counts(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per listing and calendar month; malformed dates dropped."""
    return dated_reviews(reviews).groupBy("listing_id", "year_month").agg(
        F.count("*").alias("reviews_in_month")
    )


def review_counts_per_listing(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per listing, whatever their date."""
    return distinct_reviews(reviews.select("listing_id", "id")).groupBy("listing_id").agg(
        F.count("*").alias("total_reviews")
    )


def date_part_features(reviews: DataFrame) -> DataFrame:
    """Calendar parts of each review date (Monday = 0) and seconds since the epoch."""
    rows = dated_reviews(reviews)
    d = F.col("review_date")
    m = F.month(d)
    month_end = d == F.last_day(d)
    return rows.select(
        "id",
        F.year(d).alias("year"), m.alias("month"), F.dayofmonth(d).alias("day"),
        ((F.dayofweek(d) + 5) % 7).alias("day_of_week"), F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week"),
        (F.dayofmonth(d) == 1).alias("is_month_start"), month_end.alias("is_month_end"),
        ((F.dayofmonth(d) == 1) & m.isin(1, 4, 7, 10)).alias("is_quarter_start"),
        (month_end & m.isin(3, 6, 9, 12)).alias("is_quarter_end"),
        ((F.dayofmonth(d) == 1) & (m == 1)).alias("is_year_start"),
        ((F.dayofmonth(d) == 31) & (m == 12)).alias("is_year_end"),
        (F.unix_date(d).cast("bigint") * F.lit(86400)).alias("elapsed"),
    )


def review_calendar(snapshots: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each listing's calendar: months seen in snapshots or reviews, with the
    month's distinct review count (0 when none)."""
    snap_months = snapshots.select(
        F.col("id").alias("listing_id"), year_month(parse_iso_date("last_scraped")).alias("year_month")
    ).where(F.col("year_month").isNotNull())
    counts = monthly_review_counts(reviews)
    months = snap_months.unionByName(counts.select("listing_id", "year_month")).distinct()
    return months.join(counts, ["listing_id", "year_month"], "left").select(
        "listing_id", "year_month", F.coalesce("reviews_in_month", F.lit(0)).cast("bigint").alias("reviews_in_month")
    )


def month_index(ym):
    """'yyyy-MM' to a running month number, so calendar gaps have a size."""
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int")


def rolling_review_windows(snapshots: DataFrame, reviews: DataFrame) -> DataFrame:
    """Three-month review sums per calendar entry: over the entry and the listing's
    two preceding entries (gaps ignored), and over the entry's month and the two
    calendar months before it (missing months add 0)."""
    cal = review_calendar(snapshots, reviews).withColumn("_m", month_index(F.col("year_month")))
    by_listing = Window.partitionBy("listing_id")
    rows_w = by_listing.orderBy("year_month").rowsBetween(-2, 0)
    cal_w = by_listing.orderBy("_m").rangeBetween(-2, 0)
    return cal.select(
        "listing_id", "year_month", "reviews_in_month",
        F.sum("reviews_in_month").over(rows_w).alias("rows_window_sum"),
        F.sum("reviews_in_month").over(cal_w).alias("calendar_window_sum"),
    )


def listing_id_reconciliation(snapshots: DataFrame, reviews: DataFrame) -> DataFrame:
    """Overlap of priced snapshot ids and review listing ids, in one pass.

    Both id lists are tagged and unioned, then reduced per id with partial
    aggregation (a listing with very many reviews collapses map-side).
    """
    listing_ids = snapshots.where(parse_price("price").isNotNull()).select(
        F.col("id").alias("lid"), F.lit(1).alias("in_l"), F.lit(0).alias("in_r"))
    review_ids = reviews.select(F.col("listing_id").alias("lid"), F.lit(0).alias("in_l"), F.lit(1).alias("in_r"))
    per_id = listing_ids.unionByName(review_ids).where(F.col("lid").isNotNull()).groupBy("lid").agg(
        F.max("in_l").alias("l"), F.max("in_r").alias("r"))
    return per_id.agg(
        F.count_if(F.col("l") == 1).cast("bigint").alias("listing_ids"),
        F.count_if(F.col("r") == 1).cast("bigint").alias("review_ids"),
        F.count_if((F.col("l") == 1) & (F.col("r") == 1)).cast("bigint").alias("common"),
        F.count_if((F.col("l") == 1) & (F.col("r") == 0)).cast("bigint").alias("only_listings"),
        F.count_if((F.col("l") == 0) & (F.col("r") == 1)).cast("bigint").alias("only_reviews"),
    )


def run_monthly_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_review_counts(read_table(spark, data_dir, "guest_reviews"))


def run_review_counts_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_counts_per_listing(read_table(spark, data_dir, "guest_reviews"))


def run_date_part_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_part_features(read_table(spark, data_dir, "guest_reviews"))


def run_rolling_review_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_review_windows(read_table(spark, data_dir, "listing_snapshots"),
                                  read_table(spark, data_dir, "guest_reviews"))


def run_listing_id_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_id_reconciliation(read_table(spark, data_dir, "listing_snapshots"),
                                     read_table(spark, data_dir, "guest_reviews"))
