"""Price ranges: how often they hold on listings that they were not learnt from, and how wide they are."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.plans.price_ranges import recommend_price_ranges
from rentscope.sources.tables import read_table


def test_ranges_hold_on_validation_rows(spark):
    scores = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "listing_scores") \
        .where("model_name = 'additive_axes'")
    ranges = recommend_price_ranges(scores).drop("predicted_price")
    rows = scores.join(ranges, ["listing_id", "month"]).where("price > 0").select(
        "split", "room_type", "price", "predicted_price", "low", "high").toPandas()
    assert ((rows["low"] >= 0) & (rows["low"] < rows["high"])).all()
    val, train = rows[rows["split"] == "val"], rows[rows["split"] == "train"]
    held = (val["price"] >= val["low"]) & (val["price"] <= val["high"])
    assert len(val) >= 100 and 0.7 <= held.mean() <= 0.9
    for _, some in held.groupby(val["room_type"]):
        assert len(some) < 100 or 0.7 <= some.mean() <= 0.9
    errors = np.log1p(train["price"]) - np.log1p(train["predicted_price"])
    assert (np.log1p(val["high"]) - np.log1p(val["low"])).mean() <= 1.1 * (errors.quantile(0.9) - errors.quantile(0.1))


def test_validation_prices_have_no_influence(spark, odd):
    scores = read_table(spark, odd, "listing_scores")
    changed = scores.withColumn("price", F.when(F.col("split") == "val", F.lit(1e6)).otherwise(F.col("price")))
    want, got = (sorted(map(tuple, recommend_price_ranges(s).collect())) for s in (scores, changed))
    assert len(want) == scores.where("model_name = 'additive_axes'").select("listing_id", "month").distinct().count()
    assert [w[:2] for w in want] == [g[:2] for g in got]
    assert np.allclose([w[2:] for w in want], [g[2:] for g in got], rtol=1e-12)


@pytest.mark.parametrize("price, bounds", [(99.0, (99.0, 99.01)), (None, (None, None))])
def test_one_training_row(spark, odd, price, bounds):
    # A made-up score: the model's price is 99, asked for exactly or not at all.
    one = read_table(spark, odd, "listing_scores").where("model_name = 'additive_axes'").limit(1).withColumns(
        {"split": F.lit("train"), "price": F.lit(price).cast("double"), "predicted_price": F.lit(99.0)})
    row = recommend_price_ranges(one).first()
    assert (row.low, row.high) == (pytest.approx(bounds[0]), pytest.approx(bounds[1]))
