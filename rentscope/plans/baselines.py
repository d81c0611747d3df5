"""Fitted state of the price model: neighbourhood baselines, vocabularies and
scalers, plus price bins, coordinate encodings and column typing.

Everything is fitted on training rows with one aggregation and returned as a
small DataFrame (one row per neighbourhood, value or column), which a caller
joins back; nothing is collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions.geo import geo_encoding
from rentscope.operators.quantiles import exact_percentiles
from rentscope.sources.tables import read_table

ADDITIVE = "additive_axes"
SCALED_COLUMNS = ["accommodates", "bedrooms", "beds", "bathrooms", "review_scores_rating", "total_reviews_log"]
TEXT_VOCAB_COLUMNS = ["neighbourhood_cleansed", "property_type", "room_type"]
NUMBER_VOCAB_COLUMNS = ["bedrooms", "beds", "bathrooms"]


def training_rows(scores: DataFrame, model_name: str = ADDITIVE) -> DataFrame:
    return scores.where((F.col("model_name") == model_name) & (F.col("split") == "train"))


def observed_rows(scores: DataFrame, model_name: str = ADDITIVE) -> DataFrame:
    return scores.where((F.col("model_name") == model_name) & (F.col("price") > 0))


def neighbourhood_log_means(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """ln(1 + mean price) and the row count per key (log of the mean, not mean of logs)."""
    keys = keys or ["neighbourhood_cleansed"]
    return rows.groupBy(*keys).agg(F.log1p(F.avg("price")).alias("log_mean"), F.count("*").alias("n_rows"))


def neighbourhood_log_baseline(scores: DataFrame) -> DataFrame:
    """Baseline per training neighbourhood plus a fallback row (null name): the
    unweighted mean of the neighbourhood baselines, over all training rows."""
    per = neighbourhood_log_means(training_rows(scores).where(F.col("price") > 0))
    fallback = per.agg(F.avg("log_mean").alias("log_mean"), F.sum("n_rows").alias("n_rows")).select(
        F.lit(None).cast("string").alias("neighbourhood_cleansed"), "log_mean", "n_rows")
    return per.unionByName(fallback)


def attach_baseline(rows: DataFrame, baseline: DataFrame, out: str = "baseline") -> DataFrame:
    """Look up each row's neighbourhood baseline; unseen neighbourhoods get the fallback.

    The fallback is a scalar subquery."""
    named = baseline.where(F.col("neighbourhood_cleansed").isNotNull()).select(
        "neighbourhood_cleansed", F.col("log_mean").alias("_nb"))
    fallback = baseline.where(F.col("neighbourhood_cleansed").isNull()).agg(F.max("log_mean")).scalar()
    joined = rows.join(named, "neighbourhood_cleansed", "left")
    return joined.withColumn(out, F.coalesce(F.col("_nb"), fallback)).drop("_nb")


def seasonal_baseline_lookup(scores: DataFrame) -> DataFrame:
    """Baseline per (neighbourhood, month) from training rows, else per month, else the
    mean log price of the rows it is applied to; and the log deviation from it."""
    train = training_rows(scores).where(F.col("price") > 0)
    nm = neighbourhood_log_means(train, ["neighbourhood_cleansed", "month"]).select(
        "neighbourhood_cleansed", "month", F.col("log_mean").alias("_nm"))
    mm = neighbourhood_log_means(train, ["month"]).select("month", F.col("log_mean").alias("_mm"))
    applied = observed_rows(scores).select("listing_id", "month", "split", "neighbourhood_cleansed", "price")
    glob = applied.agg(F.avg(F.log1p("price"))).scalar()  # one value, computed once
    j = applied.join(nm, ["neighbourhood_cleansed", "month"], "left")
    j = j.join(F.broadcast(mm), "month", "left")  # at most 12 rows
    level = F.when(F.col("_nm").isNotNull(), "neighbourhood_month").when(F.col("_mm").isNotNull(), "month") \
        .otherwise("global")
    base = F.coalesce(F.col("_nm"), F.col("_mm"), glob)
    return j.select("listing_id", "month", "split", base.alias("baseline"), level.alias("baseline_level"),
                    (F.log1p("price") - base).alias("target_log_deviation"))


def fit_scalers(scores: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of the numeric features on training rows."""
    rows = training_rows(scores).withColumn("total_reviews_log", F.log1p("total_reviews"))
    one = rows.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in SCALED_COLUMNS],
                   *[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}") for c in SCALED_COLUMNS])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("std"))
        for c in SCALED_COLUMNS])))


def fit_vocabularies(scores: DataFrame) -> DataFrame:
    """Sorted distinct training values per categorical column, numbered from 1 (0 is kept
    for unknown and null). Numbers sort as numbers and are written as Spark casts them."""
    rows = training_rows(scores)
    items = [F.struct(F.lit(c).alias("column"), F.lit(None).cast("double").alias("num"),
                      F.col(c).alias("value")) for c in TEXT_VOCAB_COLUMNS]
    items += [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("num"),
                       F.col(c).cast("string").alias("value")) for c in NUMBER_VOCAB_COLUMNS]
    long = rows.select(F.inline(F.array(*items))).where(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("column").orderBy("num", "value")
    return long.select("column", "value", F.row_number().over(order).alias("idx"))


def apply_vocabulary(rows: DataFrame, vocab: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Index ``column`` with a fitted vocabulary; unseen values and nulls get 0."""
    out = out or f"{column}_idx"
    v = vocab.where(F.col("column") == column).select(F.col("value").alias("_v"), F.col("idx").alias(out))
    joined = rows.join(v, rows[column].cast("string") == F.col("_v"), "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(0))).drop("_v")


def encode_geo_position(scores: DataFrame) -> DataFrame:
    """The 32-value sinusoidal encoding of each listing's coordinates."""
    pts = scores.select("listing_id", "latitude", "longitude").distinct()
    return pts.withColumn("geo", geo_encoding(F.col("latitude"), F.col("longitude")))


def column_type_detection(scores: DataFrame, max_categories: int = 20,
                          exclude: tuple[str, ...] = ("listing_id", "price")) -> DataFrame:
    """Continuous or categorical per column: floating point, or integers with more than
    ``max_categories`` distinct values, are continuous; text and small integer sets are not."""
    fields = [f for f in scores.schema.fields if f.name not in exclude]
    one = scores.agg(*[F.count_distinct(F.col(f.name)).alias(f.name) for f in fields])
    items = []
    for f in fields:
        n = F.col(f.name).cast("bigint")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            kind = F.lit("continuous")
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            kind = F.when(n > max_categories, "continuous").otherwise("categorical")
        else:
            kind = F.lit("categorical")
        items.append(F.struct(F.lit(f.name).alias("column"), n.alias("n_distinct"), kind.alias("kind")))
    return one.select(F.inline(F.array(*items)))


def quantile_bin(x: Column, edges: Column) -> Column:
    """Bin of ``x`` for distinct sorted edges: the count of inner edges strictly below x
    (right-closed bins, the lowest value in bin 0)."""
    inner = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    return F.size(F.filter(inner, lambda e: e < x)).cast("int")


DECILES = [i / 10 for i in range(11)]


def listing_price_deciles(scores: DataFrame) -> DataFrame:
    """Quantile bin and 10 equal-width bin of each observed price."""
    rows = observed_rows(scores).select("listing_id", "month", "price")
    edges = exact_percentiles(rows, "price", DECILES).select(F.array_distinct("q")).scalar()
    bounds = rows.agg(F.struct(F.min("price").alias("lo"), F.max("price").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / 10
    wbin = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.lit(9), F.greatest(F.lit(0), F.ceil((F.col("price") - lo) / width).cast("int") - 1)))
    # the edges become a column first: a subquery cannot sit inside a higher-order function
    return rows.withColumn("_edges", edges).select(
        "listing_id", "month", "price", quantile_bin(F.col("price"), F.col("_edges")).alias("quantile_bin"),
        wbin.cast("int").alias("width_bin"))


def revenue_maximising_price_bucket(scores: DataFrame, width: int = 10) -> DataFrame:
    """Per (neighbourhood, room type, month): the $``width`` price bucket with the highest
    expected revenue prob(bucket) * midpoint under the observed price distribution."""
    seg = ["neighbourhood_cleansed", "room_type", "month"]
    rows = observed_rows(scores).withColumn("bucket", F.floor(F.col("price") / width).cast("int"))
    counts = rows.groupBy(*seg, "bucket").agg(F.count("*").alias("c"))
    # One row per occupied bucket of a segment: bounded by the price range, not the row count.
    per_seg = Window.partitionBy(*seg)
    c = counts.withColumn("n", F.sum("c").over(per_seg)).withColumn("prob", F.col("c") / F.col("n"))
    c = c.withColumn("midpoint", F.col("bucket") * width + width // 2).withColumn(
        "expected", F.col("prob") * F.col("midpoint"))
    best = c.withColumn("_r", F.row_number().over(per_seg.orderBy(F.col("expected").desc(), "bucket")))
    return best.where(F.col("_r") == 1).select(*seg, F.col("n").cast("bigint").alias("n"), "bucket",
                                               F.col("midpoint").cast("int").alias("midpoint"), "prob", "expected")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_scores")


def run_neighbourhood_log_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbourhood_log_baseline(_scores(spark, data_dir))


def run_seasonal_baseline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_baseline_lookup(_scores(spark, data_dir))


def run_fit_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_scalers(_scores(spark, data_dir))


def run_fit_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_vocabularies(_scores(spark, data_dir))


def run_encode_geo_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_geo_position(_scores(spark, data_dir))


def run_column_type_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_type_detection(_scores(spark, data_dir))


def run_listing_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_price_deciles(_scores(spark, data_dir))


def run_revenue_maximising_price_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_maximising_price_bucket(_scores(spark, data_dir))
