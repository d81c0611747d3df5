"""Exact percentiles (linear interpolation) without holding every distinct value.

Spark's exact ``percentile`` keeps a value -> count map per group, so on a
continuous column the final merge of a group holds all of its distinct
values in one task. Here a quantile sketch does the heavy lifting:

1. ``percentile_approx`` (rank error at most n / accuracy) gives, for every
   wanted percentile, a band [lo, hi] around p;
2. one aggregation counts, per group, the rows below each band and finds the
   nearest value on either side of it;
3. only rows inside a band are ranked: they are first counted per distinct
   value (so a value repeated on a third of all rows is one row), and a
   running sum over the band's distinct values (about 4 n / accuracy of them)
   gives each value its rank range.

The result equals ``percentile`` (and DuckDB's ``quantile_cont``): the value
at position (n - 1) p, interpolated between its two neighbouring ranks. The
band reaches within one rank of both; the nearest values outside it supply a
rank that it misses. Groups of every size take this one way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], group: Sequence[str] = (),
                      accuracy: int = 10_000) -> DataFrame:
    """One row per group (one row overall without ``group``) with ``q`` = the array of
    exact percentiles of ``value`` at ``probs``. Nulls are ignored; a group without any value is left out."""
    k = len(probs)
    margin = 2.0 / accuracy
    # structs compare null fields as equal, so a null group joins like any other
    key = F.struct(*group) if group else F.lit(0)
    rows = df.select(key.alias("_key"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())

    edges = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    sketch = rows.groupBy("_key").agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_v", F.array(*[F.lit(float(x)) for x in edges]), accuracy).alias("_edges"))
    if group:
        tagged = rows.join(sketch, "_key")
    else:
        one = sketch.select(F.struct("_n", "_edges")).scalar()
        tagged = rows.withColumns({"_n": one["_n"], "_edges": one["_edges"]})

    def band(i: int):
        return F.col("_edges")[i], F.col("_edges")[k + i]

    around = tagged.groupBy("_key", "_n").agg(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"),
                 F.count_if(F.col("_v") < band(i)[0]).alias("below"),
                 F.max(F.when(F.col("_v") < band(i)[0], F.col("_v"))).alias("previous"),
                 F.min(F.when(F.col("_v") > band(i)[1], F.col("_v"))).alias("next"))
        for i, p in enumerate(probs)]).alias("_bands")).select("_key", "_n", F.inline("_bands"))

    bands = F.array(*[F.when(F.col("_v").between(*band(i)), F.lit(i)) for i in range(k)])
    values = tagged.select("_key", "_v", F.explode(F.array_compact(bands)).alias("i")) \
        .groupBy("_key", "i", "_v").agg(F.count("*").alias("_c"))
    ranks = Window.partitionBy("_key", "i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    values = values.withColumn("_to", F.sum("_c").over(ranks)).join(around, ["_key", "i"])

    position = (F.col("_n") - 1) * F.col("p")

    def ranked(rank):
        """The value at a rank, from the band or next to it."""
        inside = (F.col("below") + F.col("_to") - F.col("_c") <= rank) & (rank < F.col("below") + F.col("_to"))
        outside = F.when(rank < F.col("below"), F.col("previous")).otherwise(F.col("next"))
        return F.coalesce(F.max(F.when(inside, F.col("_v"))), F.max(outside))

    lower, upper = ranked(F.floor(position)), ranked(F.ceil(position))
    share = F.max(position - F.floor(position))
    found = values.groupBy("_key", "i").agg((lower + share * (upper - lower)).alias("q"))
    out = found.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("i", "q"))).alias("_q"))  # one entry per prob
    return out.select(*[F.col("_key")[name].alias(name) for name in group], F.col("_q.q").alias("q"))
