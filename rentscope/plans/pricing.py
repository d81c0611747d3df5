"""Market-activity weighting and price-bucket recommendation.

* ``weighted_error``: prediction error weighted by how busy each listing is.
  The weight of a listing-month is the estimated occupancy from reviews: the
  distinct reviews of that month of the year and the two before it, taken
  from the last twelve months of the review history, turned into a rate with
  the same rule as the weighted panel (min(1, reviews / 0.5 * 3 / 90)).
* ``expert_mixture_peak``: per listing-month, per-axis "experts" give an
  empirical distribution over $10 price buckets among training rows sharing
  the row's context on that axis (neighbourhood; room type and guests; rating
  band; month). The row's own axis importances gate the experts, the mixture
  is floored at 1e-9, and the result reports each expert's peak price and the
  revenue-maximising bucket of the mixture.

Expert distributions are small tables (one row per context, with its share of
every occupied bucket). They are joined to the rows, and each row's mixture is
computed in place, so rows are neither multiplied by their buckets nor shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.plans.panel import occupancy_rate
from rentscope.plans.reviews import dated_reviews, month_index
from rentscope.sources.tables import read_table

ADDITIVE = "additive_axes"


def review_occupancy(reviews: DataFrame, months: int = 12) -> DataFrame:
    """(listing_id, month, weight): occupancy estimate per listing and month of the year
    from the last ``months`` months of reviews."""
    rev = dated_reviews(reviews).select("listing_id", "year_month", F.month("review_date").alias("moy"))
    counts = rev.groupBy("listing_id", "year_month", "moy").agg(F.count("*").alias("n"))
    counts = counts.withColumn("_m", month_index(F.col("year_month")))
    last = counts.agg(F.max("_m")).scalar()  # the latest month, computed once
    recent = counts.where(F.col("_m") > last - months)
    spread = recent.select("listing_id", "n", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("off"), "moy")
    spread = spread.withColumn("month", ((F.col("moy") - 1 + F.col("off")) % 12 + 1).cast("int"))
    r90 = spread.groupBy("listing_id", "month").agg(F.sum("n").alias("reviews_90"))
    return r90.select("listing_id", "month", occupancy_rate(F.col("reviews_90")).alias("weight"))


def weighted_error(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per model and split: occupancy-weighted squared log error and weighted MAE."""
    rows = scores.where(F.col("price").isNotNull()).select("listing_id", "month", "model_name", "split", "price",
                                                           "predicted_price")
    rows = rows.join(review_occupancy(reviews), ["listing_id", "month"], "left").fillna({"weight": 0.0})
    rows = rows.where(F.col("weight") > 0)
    sq = F.pow(F.log1p("predicted_price") - F.log1p("price"), 2)
    ab = F.abs(F.col("predicted_price") - F.col("price"))
    agg = rows.groupBy("model_name", "split").agg(
        F.count("*").alias("n"), F.sum("weight").alias("weight_sum"),
        F.sum(F.col("weight") * sq).alias("_sq"), F.sum(F.col("weight") * ab).alias("_ab"))
    return agg.select("model_name", "split", "n", "weight_sum",
                      (F.col("_sq") / F.col("weight_sum")).alias("weighted_sq_log_error"),
                      (F.col("_ab") / F.col("weight_sum")).alias("weighted_mae"))


# ---- mixture of price-bucket experts ----------------------------------------

BUCKET = 10
# Each expert's context: the columns a training row must share with the row.
EXPERTS = {
    "location": ["neighbourhood_cleansed"],
    "size_capacity": ["room_type", "accommodates"],
    "quality": ["rating_band"],
    "seasonality": ["month"],
}


def _context(expert: str) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in EXPERTS[expert]])


def _gates() -> list[tuple[str, Column]]:
    total = None
    for e in EXPERTS:
        t = F.abs(F.col(f"p_{e}"))
        total = t if total is None else total + t
    uniform = F.lit(1.0 / len(EXPERTS))
    return [(e, F.when(total == 0, uniform).otherwise(F.abs(F.col(f"p_{e}")) / total)) for e in EXPERTS]


def _middle(bucket: Column) -> Column:
    return bucket * BUCKET + BUCKET / 2


def _expert_prices(train: DataFrame, expert: str, buckets: Column) -> DataFrame:
    """Per context of an expert: its peak price, and the share of training rows in each of ``buckets`` (null for none)."""
    context = f"c_{expert}"
    found = train.groupBy(context, "bucket").agg(F.count("*").alias("c")).groupBy(context).agg(
        F.sum("c").alias("n"), F.map_from_entries(F.collect_list(F.struct("bucket", "c"))).alias("counts"),
        F.max(F.struct("c", (-F.col("bucket")).alias("nb"))).alias("peak"))
    return found.withColumn("buckets", buckets).select(
        context, _middle(-F.col("peak.nb")).alias(f"peak_price_{expert}"),
        F.transform("buckets", lambda b: F.try_element_at("counts", b) / F.col("n")).alias(f"at_{expert}"))


def expert_mixture_peak(scores: DataFrame, floor: float = 1e-9) -> DataFrame:
    """Per observed additive-model row: gating weights, each expert's peak price, and the
    mixture's peak and revenue-maximising price."""
    rows = scores.where((F.col("model_name") == ADDITIVE) & (F.col("price") > 0))
    rows = rows.select("listing_id", "month", "split", "price", "neighbourhood_cleansed", "room_type",
                       "accommodates", (F.floor(F.col("review_scores_rating") * 2) / 2).alias("rating_band"),
                       *[f"p_{e}" for e in EXPERTS])
    keyed = rows.select("listing_id", "month", "split",
                        F.floor(F.col("price") / BUCKET).cast("int").alias("bucket"),
                        *[_context(e).alias(f"c_{e}") for e in EXPERTS],
                        *[g.alias(f"v_{e}") for e, g in _gates()])
    train = keyed.where(F.col("split") == "train")
    buckets = train.agg(F.sort_array(F.collect_set("bucket"))).scalar()
    rows = keyed.withColumn("buckets", buckets)
    for e in EXPERTS:
        # one row per value of the context, however many listings there are
        rows = rows.join(F.broadcast(_expert_prices(train, e, buckets)), f"c_{e}", "left")

    def weight(bucket: Column, at: Column) -> Column:
        shares = [F.get(f"at_{e}", at) for e in EXPERTS]
        q = sum((F.coalesce(F.col(f"v_{e}") * p, F.lit(0.0)) for e, p in zip(EXPERTS, shares)), F.lit(0.0))
        return F.when(F.coalesce(*shares).isNotNull(),
                      F.struct(F.greatest(q, F.lit(floor)).alias("q"), (-bucket).alias("nb")))

    def revenue(x: Column) -> Column:
        return F.struct((x["q"] * _middle(-x["nb"])).alias("rev"), x["nb"].alias("nb"))

    gates, peaks = [f"v_{e}" for e in EXPERTS], [f"peak_price_{e}" for e in EXPERTS]
    mixed = rows.select("listing_id", "month", "split", *gates, *peaks, F.transform("buckets", weight).alias("mixture"))
    return mixed.select(
        "listing_id", "month", "split", *gates, *peaks,
        _middle(-F.array_max("mixture")["nb"]).alias("mixture_peak_price"),
        _middle(-F.array_max(F.transform("mixture", revenue))["nb"]).alias("recommended_price"))


def run_weighted_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_error(read_table(spark, data_dir, "listing_scores"), read_table(spark, data_dir, "guest_reviews"))


def run_expert_mixture_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return expert_mixture_peak(read_table(spark, data_dir, "listing_scores"))
