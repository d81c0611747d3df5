"""Fitted state, bins, splits, samples and catalogue extraction."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rentscope.plans import baselines, splits
from rentscope.sources.tables import read_table


def test_listing_split_laws(spark, sf001, tmp_path):
    got = splits.run_split_listings_stratified(spark, sf001)
    pdf = got.toPandas()
    assert pdf.listing_id.is_unique
    for _, grp in pdf.groupby("strata_bin"):
        n_val = int((grp.split == "val").sum())
        assert abs(n_val - 0.05 * len(grp)) <= 1
    again = splits.run_split_listings_stratified(spark, sf001).toPandas()
    assert dict(zip(pdf.listing_id, pdf.split)) == dict(zip(again.listing_id, again.split))
    splits.write_split_ids(got, str(tmp_path / "ids"))
    train = splits.read_split_ids(spark, str(tmp_path / "ids"), "train")
    val = splits.read_split_ids(spark, str(tmp_path / "ids"), "val")
    assert train.join(val, "listing_id").count() == 0
    assert train.count() + val.count() == len(pdf)


def test_row_level_split_laws(spark, sf001):
    pdf = splits.run_row_level_stratified_split(spark, sf001).toPandas()
    assert not pdf.duplicated(["listing_id", "month"]).any()
    sizes = pdf.groupby("stratum").size()
    assert (sizes >= 2).all()
    for _, grp in pdf.groupby("stratum"):
        assert abs(int((grp.split == "val").sum()) - 0.2 * len(grp)) <= 1


def test_sample_listings_is_reproducible_and_exact(spark, sf001):
    a = splits.run_sample_listings(spark, sf001).toPandas()
    b = splits.run_sample_listings(spark, sf001).toPandas()
    scores = read_table(spark, sf001, "listing_scores")
    n_rows = scores.where((F.col("model_name") == "additive_axes") & F.col("price").isNotNull()).count()
    assert len(a) == min(2000, n_rows)
    assert not a.duplicated(["listing_id", "month"]).any()
    assert sorted(zip(a.listing_id, a.month)) == sorted(zip(b.listing_id, b.month))


def test_vocabulary_maps_unseen_and_null_to_zero(spark, sf001):
    vocab = baselines.run_fit_vocabularies(spark, sf001)
    rows = spark.createDataFrame([("Private room",), ("Castle",), (None,)], "room_type string")
    got = {r.room_type: r.room_type_idx for r in baselines.apply_vocabulary(rows, vocab, "room_type").collect()}
    assert got["Castle"] == 0 and got[None] == 0 and got["Private room"] > 0


def test_unseen_neighbourhood_gets_fallback(spark, sf001):
    base = baselines.run_neighbourhood_log_baseline(spark, sf001)
    fallback = base.where(F.col("neighbourhood_cleansed").isNull()).collect()[0].log_mean
    rows = spark.createDataFrame([("Nowhere Special",)], "neighbourhood_cleansed string")
    got = baselines.attach_baseline(rows, base).collect()[0].baseline
    assert math.isclose(got, fallback)
