"""Typed views, statistics, samples and splits of the raw listing snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.text import (
    amenity_set, bathrooms_numeric, bathrooms_type, flag_to_int, format_amenities, parse_iso_date,
    parse_price, parse_rate, sanitize_text, year_month,
)
from rentscope.operators.reshape import distinct_by_key
from rentscope.operators.sampling import seeded_hash
from rentscope.sources.tables import read_table

SNAPSHOT_KEY = ["id", "scrape_id"]
MEDIAN_COLUMNS = ["bedrooms", "beds", "bathrooms_numeric"]
MEAN_COLUMNS = [
    "review_scores_rating", "review_scores_cleanliness", "review_scores_checkin",
    "review_scores_communication", "review_scores_location", "review_scores_value",
    "host_response_rate", "host_acceptance_rate",
]


def parse_listing_snapshots(snapshots: DataFrame) -> DataFrame:
    """Typed fields of every snapshot row (repeats kept)."""
    d = parse_iso_date("last_scraped")
    return snapshots.select(
        "id", "scrape_id",
        parse_price("price").alias("price"),
        parse_rate("host_response_rate").alias("host_response_rate"),
        parse_rate("host_acceptance_rate").alias("host_acceptance_rate"),
        flag_to_int("host_is_superhost").alias("host_is_superhost"),
        flag_to_int("instant_bookable").alias("instant_bookable"),
        bathrooms_numeric("bathrooms_text").alias("bathrooms_numeric"),
        bathrooms_type("bathrooms_text").alias("bathrooms_type"),
        d.alias("snapshot_date"), F.month(d).alias("month"),
        format_amenities("amenities").alias("amenities"),
        sanitize_text("description").alias("description"),
    )


def imputation_statistics(snapshots: DataFrame) -> DataFrame:
    """Fill-in values from distinct priced rows: exact medians of the size columns and
    means of review scores and host rates, all in one aggregation."""
    rows = distinct_by_key(snapshots, SNAPSHOT_KEY).where(parse_price("price") > 0).select(
        "bedrooms", "beds", bathrooms_numeric("bathrooms_text").alias("bathrooms_numeric"),
        *MEAN_COLUMNS[:6],
        parse_rate("host_response_rate").alias("host_response_rate"),
        parse_rate("host_acceptance_rate").alias("host_acceptance_rate"),
    )
    one = rows.agg(*[F.median(c).alias(c) for c in MEDIAN_COLUMNS], *[F.avg(c).alias(c) for c in MEAN_COLUMNS])
    items = [F.struct(F.lit(c).alias("column"), F.lit("median").alias("statistic"), F.col(c).alias("value"))
             for c in MEDIAN_COLUMNS]
    items += [F.struct(F.lit(c).alias("column"), F.lit("mean").alias("statistic"), F.col(c).alias("value"))
              for c in MEAN_COLUMNS]
    return one.select(F.inline(F.array(*items))).where(F.col("value").isNotNull())


def latest_per_listing(snapshots: DataFrame, columns: list[str]) -> DataFrame:
    """Each listing's values from its latest row by (last_scraped text, scrape_id).

    ``max_by`` is a partial aggregation, so a listing with many rows costs one
    row per task in the shuffle."""
    order = F.struct("last_scraped", "scrape_id")
    return snapshots.groupBy("id").agg(*[F.max_by(c, order).alias(c) for c in columns])


def amenity_frequency(snapshots: DataFrame) -> DataFrame:
    """Listings offering each amenity in their latest snapshot, and their share of all listings."""
    latest = latest_per_listing(snapshots, ["amenities"])
    offered = latest.select("id", F.explode(amenity_set("amenities")).alias("amenity")).where(F.col("amenity").isNotNull())
    counts = offered.groupBy("amenity").agg(F.count("*").alias("n_listings"))
    total = latest.agg(F.count("*")).scalar()  # all listings, computed once
    return counts.select("amenity", "n_listings", (F.col("n_listings") / total).alias("share"))


def temporal_split(snapshots: DataFrame, cutoff: str = "2025-06") -> DataFrame:
    """Rows scraped before ``cutoff`` (yyyy-MM) are train, the rest validation."""
    ym = year_month(parse_iso_date("last_scraped"))
    rows = snapshots.select("id", "scrape_id", ym.alias("year_month")).where(F.col("year_month").isNotNull())
    return rows.withColumn("split", F.when(F.col("year_month") < cutoff, "train").otherwise("val"))


def sample_listing_histories(snapshots: DataFrame, n_ids: int = 20, seed: int = 42) -> DataFrame:
    """Every row of ``n_ids`` listing ids chosen at random (reproducible by ``seed``).

    The ids are the ``n_ids`` smallest seeded hashes: a top-k, no full sort;
    the chosen ids (at most ``n_ids`` rows) are broadcast to filter the table."""
    ids = snapshots.select("id").distinct().orderBy(seeded_hash(seed, F.col("id")), "id").limit(n_ids)
    return snapshots.join(F.broadcast(ids), "id", "left_semi").select("id", "scrape_id", "last_scraped", "price")


def approximate_price_trim(snapshots: DataFrame, lower: float = 0.05, upper: float = 0.95,
                           accuracy: int = 10000) -> DataFrame:
    """Per city, keep rows whose price per person lies within approximate percentile bounds.

    ``percentile_approx`` keeps a fixed-size sketch per city (rank error about
    1/accuracy), so very large inputs need no exact value map."""
    rows = distinct_by_key(snapshots.select("id", "scrape_id", "city", "price", "accommodates"), SNAPSHOT_KEY)
    rows = rows.where(F.col("accommodates") > 0).select(
        "id", "scrape_id", "city", (parse_price("price") / F.col("accommodates")).alias("price_per_person"))
    rows = rows.where(F.col("price_per_person").isNotNull())
    bounds = rows.groupBy("city").agg(
        F.percentile_approx("price_per_person", F.array(F.lit(lower), F.lit(upper)), accuracy).alias("b"))
    kept = rows.join(bounds, "city").where(
        F.col("price_per_person").between(F.col("b")[0], F.col("b")[1]))
    return kept.select("id", "scrape_id", "city", "price_per_person")


def run_parse_listing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_listing_snapshots(read_table(spark, data_dir, "listing_snapshots"))


def run_imputation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputation_statistics(read_table(spark, data_dir, "listing_snapshots"))


def run_amenity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return amenity_frequency(read_table(spark, data_dir, "listing_snapshots"))


def run_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal_split(read_table(spark, data_dir, "listing_snapshots"))


def run_sample_listing_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_listing_histories(read_table(spark, data_dir, "listing_snapshots"))


def run_approximate_price_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate_price_trim(read_table(spark, data_dir, "listing_snapshots"))
