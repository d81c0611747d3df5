"""Learnt mixture weights: probabilities recomputed plainly, likelihood against a search of other weights."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from rentscope.plans import price_mixture
from rentscope.session import checkpoint_dir
from rentscope.sources.tables import read_table

NAMES = [f"p_{e}" for e in price_mixture.EXPERTS]


@pytest.fixture(scope="module")
def rows(spark, sf001):
    checkpoint_dir(spark)
    return price_mixture.expert_probabilities(read_table(spark, sf001, "listing_scores")).toPandas()


def test_probabilities_leave_the_own_listing_out(rows, sf001):
    context = "neighbourhood_cleansed"
    found = duckdb.sql(f"""
        WITH r AS (SELECT listing_id, split, {context} AS c, floor(price / 10) AS b FROM '{sf001}/listing_scores.parquet'
                   WHERE model_name = 'additive_axes' AND price > 0)
        SELECT coalesce((SELECT avg(CASE WHEN t.b = r.b THEN 1.0 ELSE 0 END) FROM r t
                         WHERE t.split = 'train' AND t.c = r.c AND t.listing_id <> r.listing_id), 0) AS p FROM r""").df()
    assert np.allclose(np.sort(found["p"]), np.sort(rows["p_location"]))


def test_no_other_weights_are_more_likely(spark, rows):
    table = spark.createDataFrame(rows[rows.split == "train"])
    weights = price_mixture.learn_weights(table)
    assert weights.min() >= 0 and math.isclose(weights.sum(), 1)
    given = rows.loc[rows.split == "train", NAMES].to_numpy()
    likelihood = lambda w: np.log(np.maximum(given @ w, price_mixture.FLOOR)).mean()
    tried = np.vstack([np.random.default_rng(1).dirichlet(np.full(4, 0.5), 3000), np.eye(4)])
    near = np.maximum(weights + np.random.default_rng(2).normal(0, 0.01, (500, 4)), 0)
    tried = np.vstack([tried, near / near.sum(1, keepdims=True)])
    assert likelihood(weights) >= max(map(likelihood, tried)) - 1e-9


def test_learnt_weights_beat_the_contributions(spark, sf001):
    found = {(r.gate, r.split): r for r in price_mixture.run_train_price_mixture(spark, sf001).collect()}
    assert set(found) == {(g, s) for g in ("learnt", "contributions") for s in ("train", "val")}
    for split in ("train", "val"):
        assert found["learnt", split].log_likelihood > found["contributions", split].log_likelihood
        assert found["learnt", split].n == found["contributions", split].n
    assert all(math.isclose(sum(r[f"w_{e}"] for e in price_mixture.EXPERTS), 1) for r in found.values())
