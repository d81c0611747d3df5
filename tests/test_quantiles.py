"""Exact percentiles through a sketch equal Spark's exact percentile."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from rentscope.operators.quantiles import exact_percentiles

PROBS = [0.0, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 1.0]


def _rows():
    rnd = random.Random(5)
    rows = []
    for g, n in (("many", 5000), ("ties", 3000), ("one", 1), ("two", 2)):
        for i in range(n):
            if g == "ties":
                v = 100.0 if i % 3 else rnd.choice([50.0, 150.0, 100.0, 75.5])
            else:
                v = round(rnd.lognormvariate(4.5, 0.6), 2)
            rows.append((g, v))
    rows += [("many", None), ("nulls", None)]
    return rows


@pytest.mark.parametrize("accuracy", [10_000, 50, 20])
def test_equals_exact_percentile(spark, accuracy):
    df = spark.createDataFrame(_rows(), "g string, v double")
    got = {r.g: r.q for r in exact_percentiles(df, "v", PROBS, ["g"], accuracy=accuracy).collect()}
    want = {r.g: r.q for r in df.groupBy("g").agg(
        F.percentile("v", F.array(*[F.lit(p) for p in PROBS])).alias("q")).collect()}
    assert set(got) == set(want) - {"nulls"}
    for g in got:
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got[g], want[g])), (g, got[g], want[g])


def test_without_groups(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 1002)], "v double")
    got = exact_percentiles(df, "v", [0.1, 0.5], accuracy=100).first().q
    assert got == [101.0, 501.0]
