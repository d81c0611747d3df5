"""Train/validation splits and reproducible samples of the scored table.

The listing-level split keeps every listing wholly on one side, so the model
is never validated on a listing it has seen (a row-level split leaks: a
listing's other months are near copies). Both splits pick an exact share of
each stratum with ``operators.sampling.stratified_pick``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators.quantiles import exact_percentiles
from rentscope.operators.sampling import seeded_hash, stratified_pick
from rentscope.plans.baselines import DECILES, neighbourhood_log_means, observed_rows, quantile_bin
from rentscope.session import new_folder
from rentscope.sources.tables import read_table


def _with_deciles(rows: DataFrame, value: str, out: str) -> DataFrame:
    """Attach the decile bin of ``value`` (edges from exact, sketch-narrowed percentiles)."""
    edges = exact_percentiles(rows, value, DECILES).select(F.array_distinct("q")).scalar()
    # the edges become a column first: a subquery cannot sit inside a higher-order function
    binned = rows.withColumn("_edges", edges)
    return binned.withColumn(out, quantile_bin(F.col(value), F.col("_edges"))).drop("_edges")


def split_listings_stratified(scores: DataFrame, val_share: float = 0.05, seed: int = 42) -> DataFrame:
    """One row per listing: its mean log deviation from the neighbourhood baseline, the
    decile of that mean, and 'val' for ``val_share`` of each decile, else 'train'."""
    rows = observed_rows(scores).select("listing_id", "neighbourhood_cleansed", "price")
    base = neighbourhood_log_means(rows).select("neighbourhood_cleansed", "log_mean")
    dev = rows.join(base, "neighbourhood_cleansed").select(
        "listing_id", (F.log1p("price") - F.col("log_mean")).alias("deviation"))
    per_listing = dev.groupBy("listing_id").agg(F.avg("deviation").alias("mean_deviation"))
    binned = _with_deciles(per_listing, "mean_deviation", "strata_bin")
    picked = stratified_pick(binned, ["strata_bin"], ["listing_id"], val_share, seed, few_strata=True)
    return picked.select("listing_id", "mean_deviation", "strata_bin",
                         F.when(F.col("picked"), "val").otherwise("train").alias("split"))


def write_split_ids(split: DataFrame, path: str) -> None:
    """Write the train and validation listing id sets as Parquet, one folder per split."""
    split.select("listing_id", "split").write.mode("overwrite").partitionBy("split").parquet(path)


def read_split_ids(spark: SparkSession, path: str, which: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, f"split={which}"))


def row_level_stratified_split(scores: DataFrame, val_share: float = 0.2, seed: int = 42) -> DataFrame:
    """The older row-level split: strata of neighbourhood, month and price decile, strata
    with fewer than two rows dropped, ``val_share`` of each stratum validation."""
    rows = observed_rows(scores).select("listing_id", "month", "neighbourhood_cleansed", "price")
    rows = _with_deciles(rows, "price", "price_bin")
    rows = rows.withColumn("stratum", F.concat_ws("_", "neighbourhood_cleansed", F.col("month").cast("string"),
                                                  F.col("price_bin").cast("string")))
    sizes = rows.groupBy("stratum").agg(F.count("*").alias("_size")).where(F.col("_size") >= 2)
    kept = rows.join(sizes, "stratum", "left_semi")
    picked = stratified_pick(kept, ["stratum"], ["listing_id", "month"], val_share, seed)
    return picked.select("listing_id", "month", "stratum",
                         F.when(F.col("picked"), "val").otherwise("train").alias("split"))


def sample_listings(scores: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """``n`` observed rows of the additive model chosen at random (reproducible).

    A top-``n`` by seeded hash: each task keeps its own ``n`` best, no global sort."""
    rows = scores.where((F.col("model_name") == "additive_axes") & F.col("price").isNotNull())
    rows = rows.select("listing_id", "month", "price", "predicted_price")
    return rows.orderBy(seeded_hash(seed, F.col("listing_id"), F.col("month")), "listing_id", "month").limit(n)


def run_split_listings_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_folder(spark, "split")  # below the checkpoint folder, which is set from here on
    split = split_listings_stratified(read_table(spark, data_dir, "listing_scores")).checkpoint()
    write_split_ids(split, path)
    return split


def run_row_level_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_level_stratified_split(read_table(spark, data_dir, "listing_scores"))


def run_sample_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_listings(read_table(spark, data_dir, "listing_scores"))
