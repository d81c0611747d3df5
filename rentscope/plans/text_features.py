"""Text-axis features from listing descriptions: TF-IDF weights per listing.

Each listing's document is the description of its latest snapshot that has
one. Terms are maximal runs of Unicode letters or digits, lower-cased. The
job is three aggregations (term counts per document, document frequency per
term, norm per document) joined back on their keys; a very common term is a
hot key in the document-frequency join, which AQE splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.sources.tables import read_table

TERM_PATTERN = r"[\p{L}\p{N}]+"


def latest_descriptions(snapshots: DataFrame) -> DataFrame:
    """Per listing, the description of its latest row (by scrape date text, scrape id) among rows with one."""
    rows = snapshots.where(F.col("description").isNotNull())
    return rows.groupBy("id").agg(F.max_by("description", F.struct("last_scraped", "scrape_id")).alias("doc")) \
        .select(F.col("id").alias("listing_id"), "doc")


def description_tfidf_vectors(snapshots: DataFrame) -> DataFrame:
    """(listing, term, weight): tf * ln((n + 1) / (df + 1)), scaled to unit length per listing."""
    docs = latest_descriptions(snapshots)
    n_docs = docs.agg(F.count("*").alias("n")).scalar()  # one value, computed once
    terms = docs.select("listing_id", F.explode(F.regexp_extract_all("doc", F.lit(TERM_PATTERN), F.lit(0)))
                        .alias("raw")).select("listing_id", F.lower("raw").alias("token"))
    tf = terms.groupBy("listing_id", "token").agg(F.count("*").alias("tf"))
    df = tf.groupBy("token").agg(F.count("*").alias("df"))
    w = tf.join(df, "token").select(
        "listing_id", "token", (F.col("tf") * F.log((n_docs + 1) / (F.col("df") + 1))).alias("raw_weight"))
    w = w.where(F.col("raw_weight") > 0)
    norms = w.groupBy("listing_id").agg(F.sqrt(F.sum(F.col("raw_weight") * F.col("raw_weight"))).alias("norm"))
    return w.join(norms, "listing_id").select("listing_id", "token",
                                              (F.col("raw_weight") / F.col("norm")).alias("weight"))


def run_description_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return description_tfidf_vectors(read_table(spark, data_dir, "listing_snapshots"))
