"""Profiles and distributions of the raw listing snapshots.

Each report is one aggregation pass (partial aggregation on the map side, a
small shuffle of partial states), so its cost is one scan of the table
whatever its size. Reports over several columns are computed in the same pass
and unpivoted afterwards instead of running one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions.text import parse_price
from rentscope.operators.reshape import distinct_by_key, long_format
from rentscope.sources.tables import read_table

NUMERIC_ATTRIBUTES = [
    "price", "accommodates", "bedrooms", "beds", "bathrooms",
    "minimum_nights", "number_of_reviews_ltm", "review_scores_rating",
]
CATEGORICAL_COLUMNS = [
    "room_type", "property_type", "neighbourhood_cleansed", "host_is_superhost", "bathrooms_text",
]
TEXT_AUDIT_COLUMNS = ["name", "description"]
DESCRIBE_PERCENTILES = [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def with_price(snapshots: DataFrame) -> DataFrame:
    """Replace the price text by its parsed value (null when unparseable)."""
    return snapshots.withColumn("price", parse_price("price"))


def most_expensive_listings(snapshots: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` highest parsed prices among distinct snapshot rows.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: each task keeps
    its own top ``n`` and only those reach the final merge, no global sort.
    """
    rows = distinct_by_key(
        snapshots.select("id", "scrape_id", "city", "neighbourhood_cleansed", "room_type",
                         parse_price("price").alias("price")),
        ["id", "scrape_id"],
    ).where(F.col("price").isNotNull())
    top = rows.orderBy(F.col("price").desc(), "id", "scrape_id").limit(n)
    order = Window.orderBy(F.col("price").desc(), "id", "scrape_id")
    return top.select(
        F.row_number().over(order).alias("rank"),
        "id", "scrape_id", "city", "neighbourhood_cleansed", "room_type", "price",
    )


def describe_prices(snapshots: DataFrame) -> DataFrame:
    """Count, mean, sample std, extremes and exact percentiles of price per city."""
    priced = with_price(snapshots.select("city", "price")).where(F.col("price").isNotNull())
    q = F.percentile("price", F.array(*[F.lit(p) for p in DESCRIBE_PERCENTILES]))
    stats = priced.groupBy("city").agg(
        F.count("*").alias("n"), F.avg("price").alias("mean"), F.stddev_samp("price").alias("std"),
        F.min("price").alias("min"), q.alias("q"), F.max("price").alias("max"),
    )
    names = ["p25", "p50", "p75", "p90", "p95", "p99"]
    return stats.select(
        "city", "n", "mean", "std", "min", *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)], "max",
    )


def price_histogram(snapshots: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width price bins per city (empty bins kept) with count and percent."""
    priced = with_price(snapshots.select("city", "price")).where(F.col("price").isNotNull())
    bounds = priced.groupBy("city").agg(
        F.min("price").alias("lo"), F.max("price").alias("hi"), F.count("*").alias("city_rows")
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    raw_bin = F.floor((F.col("price") - F.col("lo")) / F.col("width")).cast("int")
    binned = priced.join(bounds, "city").select(
        "city",
        F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))).alias("bin"),
    )
    counts = binned.groupBy("city", "bin").agg(F.count("*").alias("n"))
    grid = bounds.select("city", "lo", "width", "city_rows",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["city", "bin"], "left").select(
        "city", "bin",
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        (F.coalesce(F.col("n"), F.lit(0)) / F.col("city_rows") * F.lit(100.0)).alias("percent"),
    )


def price_distribution_by_group(snapshots: DataFrame, bin_width: int = 50, below: float = 1000.0) -> DataFrame:
    """Price-bin counts by month, bedrooms, beds and guests (grouped histograms)."""
    from rentscope.functions.text import parse_iso_date

    rows = snapshots.select(
        parse_price("price").alias("price"),
        F.month(parse_iso_date("last_scraped")).alias("month"),
        "bedrooms", "beds", "accommodates",
    ).where(F.col("price") < below)
    rows = rows.withColumn("price_bin", (F.floor(F.col("price") / bin_width) * bin_width).cast("int"))
    groups = [(g, F.col(g).cast("string")) for g in ["month", "bedrooms", "beds", "accommodates"]]
    long = long_format(rows, ["price_bin"], groups, "group_by", "group_value")
    return (
        long.where(F.col("group_value").isNotNull())
        .groupBy("group_by", "group_value", "price_bin")
        .agg(F.count("*").alias("n"))
    )


def box_summary_by_category(snapshots: DataFrame, category: str = "room_type") -> DataFrame:
    """Five-number summary of parsed price per category."""
    priced = with_price(snapshots.select(category, "price")).where(F.col("price").isNotNull())
    q = F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return priced.groupBy(category).agg(
        F.count("*").alias("n"), F.min("price").alias("min"), q.alias("q"), F.max("price").alias("max"),
    ).select(category, "n", "min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
             F.col("q")[2].alias("q3"), "max")


def _pairwise_corr(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair, a = b included.

    One aggregation computes each unordered pair once; the ordered rows mirror
    it. Zero variance gives null (Spark returns NaN there).
    """
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    one = rows.agg(*[F.corr(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs])

    def value(i: int, j: int):
        c = F.col(f"c{min(i, j)}_{max(i, j)}")
        return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)

    items = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), value(i, j).alias("corr"))
             for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return one.select(F.inline(F.array(*items)))


def correlation_matrix(snapshots: DataFrame) -> DataFrame:
    """Pearson correlations of numeric attributes and price, pairwise-complete rows."""
    rows = with_price(snapshots.select(*NUMERIC_ATTRIBUTES))
    rows = rows.select(*[F.col(c).cast("double").alias(c) for c in NUMERIC_ATTRIBUTES])
    return _pairwise_corr(rows, NUMERIC_ATTRIBUTES)


def average_ranks(rows: DataFrame, column: str) -> DataFrame:
    """(value, rank) with ties sharing their average rank.

    rank(v) = rows below v + (rows equal to v + 1) / 2. The running count runs
    over the distinct values only (one row per value after a partial count),
    never over the rows themselves.
    """
    counts = rows.groupBy(column).agg(F.count("*").alias("_n"))
    below = F.sum("_n").over(Window.orderBy(column).rowsBetween(Window.unboundedPreceding, -1))
    return counts.select(
        column,
        (F.coalesce(below, F.lit(0)) + (F.col("_n") + F.lit(1)) / F.lit(2.0)).alias(f"_rank_{column}"),
    )


def rank_correlation_matrix(snapshots: DataFrame) -> DataFrame:
    """Spearman correlations: Pearson correlation of average ranks over complete rows."""
    rows = with_price(snapshots.select(*NUMERIC_ATTRIBUTES))
    rows = rows.select(*[F.col(c).cast("double").alias(c) for c in NUMERIC_ATTRIBUTES]).dropna("any")
    ranked = rows
    for c in NUMERIC_ATTRIBUTES:
        ranked = ranked.join(average_ranks(rows, c), c)
    ranked = ranked.select(*[F.col(f"_rank_{c}").alias(c) for c in NUMERIC_ATTRIBUTES])
    return _pairwise_corr(ranked, NUMERIC_ATTRIBUTES)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def empty_string_counts(snapshots: DataFrame) -> DataFrame:
    """Rows whose value is exactly '' per text column (nulls and blanks not counted)."""
    cols = string_columns(snapshots)
    one = snapshots.agg(*[F.count_if(F.col(c) == "").alias(c) for c in cols])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("empty")) for c in cols
    ])))


def distinct_counts(snapshots: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column, all columns in one aggregation."""
    cols = snapshots.columns
    one = snapshots.agg(*[F.count_distinct(F.col(c)).alias(c) for c in cols])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("n_distinct")) for c in cols
    ])))


def value_counts(snapshots: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Frequency table per categorical column, positioned by count then value."""
    columns = columns or CATEGORICAL_COLUMNS
    long = long_format(snapshots, [], [(c, F.col(c).cast("string")) for c in columns], "column", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count("*").alias("n"))
    order = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value"))
    return counts.withColumn("position", F.row_number().over(order))


def profile_columns(snapshots: DataFrame) -> DataFrame:
    """Per column: its type, non-null count and the total row count."""
    cols = snapshots.schema.fields
    one = snapshots.agg(F.count("*").alias("__rows"), *[F.count(F.col(f.name)).alias(f.name) for f in cols])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f.name).cast("bigint").alias("non_null"), F.col("__rows").cast("bigint").alias("rows"))
        for f in cols
    ])))


def sanitisation_audit(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per text column: rows with a tag, a non-ASCII character, a line break, or ''."""
    columns = columns or TEXT_AUDIT_COLUMNS
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs += [
            F.count_if(x.rlike(r"<[^\n]*>")).alias(f"{c}__tag"),
            F.count_if(x.rlike(r"[^\x00-\x7F]")).alias(f"{c}__non_ascii"),
            F.count_if(x.rlike(r"[\n\r]")).alias(f"{c}__newline"),
            F.count_if(x == "").alias(f"{c}__empty"),
        ]
    one = df.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.col(f"{c}__tag").cast("bigint").alias("with_tag"),
                 F.col(f"{c}__non_ascii").cast("bigint").alias("with_non_ascii"),
                 F.col(f"{c}__newline").cast("bigint").alias("with_newline"),
                 F.col(f"{c}__empty").cast("bigint").alias("empty"))
        for c in columns
    ])))


def approximate_distinct_counts(snapshots: DataFrame, reviews: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct estimates of the high-cardinality id columns.

    One pass per table; each task keeps a fixed-size sketch, so memory does not
    grow with the data. ``rsd`` is the target relative standard deviation.
    """
    s = snapshots.agg(
        F.approx_count_distinct("id", rsd).alias("listing_snapshots.id"),
        F.approx_count_distinct("host_id", rsd).alias("listing_snapshots.host_id"),
    )
    r = reviews.agg(
        F.approx_count_distinct("listing_id", rsd).alias("guest_reviews.listing_id"),
        F.approx_count_distinct("reviewer_id", rsd).alias("guest_reviews.reviewer_id"),
        F.approx_count_distinct("id", rsd).alias("guest_reviews.id"),
    )
    def long(one: DataFrame) -> DataFrame:
        return one.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("bigint").alias("estimate"))
            for c in one.columns
        ])))

    return long(s).unionByName(long(r))


# ---- loaders: read the tables from a folder and run the report -------------

def _snap(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_snapshots")


def run_most_expensive_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_expensive_listings(_snap(spark, data_dir))


def run_describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_prices(_snap(spark, data_dir))


def run_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_histogram(_snap(spark, data_dir))


def run_price_distribution_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_distribution_by_group(_snap(spark, data_dir))


def run_box_summary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_summary_by_category(_snap(spark, data_dir))


def run_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_matrix(_snap(spark, data_dir))


def run_rank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_correlation_matrix(_snap(spark, data_dir))


def run_empty_string_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return empty_string_counts(_snap(spark, data_dir))


def run_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_counts(_snap(spark, data_dir))


def run_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(_snap(spark, data_dir))


def run_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_columns(_snap(spark, data_dir))


def run_sanitisation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return sanitisation_audit(_snap(spark, data_dir))


def run_approximate_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate_distinct_counts(_snap(spark, data_dir), read_table(spark, data_dir, "guest_reviews"))
