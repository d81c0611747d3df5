"""Reproducible, exact-size random selection without ranking a whole group in one task.

Rows are ordered by a seeded 64-bit hash. To know a row's rank inside its
stratum without a window over the whole stratum, the hash range is cut into
``buckets`` equal slices: a partial count per (stratum, slice) gives each
slice's offset (a table of strata x buckets rows, broadcast), and the exact
rank comes from a window over one (stratum, slice), which holds about
1/``buckets`` of the stratum because a hash of distinct keys is uniform.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols: Column) -> Column:
    """A reproducible pseudo-random order key: xxhash64 of the seed and the columns."""
    return F.xxhash64(F.lit(seed), *cols)


def stratified_pick(
    df: DataFrame,
    strata: Sequence[str],
    key: Sequence[str],
    fraction: float,
    seed: int = 42,
    buckets: int = 1024,
    out: str = "picked",
    few_strata: bool = False,
) -> DataFrame:
    """Mark round(``fraction`` * n) rows of every stratum as picked.

    The rows picked are the ones with the smallest seeded hash of ``key``
    (then ``key`` itself), so the choice is random, reproducible and exact in
    size. ``key`` must be unique within ``df``. Set ``few_strata`` when the
    strata are a fixed small set (such as ten bins): the offsets table then has
    at most strata x ``buckets`` rows and is broadcast.
    """
    strata, key = list(strata), list(key)
    h = seeded_hash(seed, *[F.col(k) for k in key])
    rows = df.withColumn("_h", h).withColumn(
        "_slice", F.floor((F.col("_h").cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64 / buckets)).cast("int")
    )
    per_slice = rows.groupBy(*strata, "_slice").agg(F.count("*").alias("_c"))
    w_strata = Window.partitionBy(*strata)
    offsets = per_slice.select(
        *strata, "_slice",
        (F.sum("_c").over(w_strata.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.sum("_c").over(w_strata).alias("_n"),
    ).fillna({"_before": 0})
    if few_strata:
        offsets = F.broadcast(offsets)
    rows = rows.join(offsets, [*strata, "_slice"], "left")
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy(*strata, "_slice").orderBy("_h", *key))
    target = F.round(F.col("_n") * F.lit(fraction))
    return rows.withColumn(out, rank <= target).drop("_h", "_slice", "_before", "_n")

