"""Occupancy-weighted error against DuckDB; the expert mixture against a direct computation."""

from __future__ import annotations

import math

import pytest
from sqlcheck import assert_matches_sql

from rentscope.plans import pricing, duckdb_statement


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_weighted_error_matches_duckdb_statement(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_matches_sql(pricing.run_weighted_error(spark, data_dir), duckdb_statement("weighted_error"), data_dir) > 0


def test_mixture_on_a_small_market(spark):
    # Made-up scored rows for the test: two neighbourhoods, one month, the quality axis silent.
    rows = []
    prices = {1: 55.0, 2: 57.0, 3: 120.0, 4: 125.0, 5: 58.0}
    for lid, price in prices.items():
        nb = "A" if lid in (1, 2, 5) else "B"
        split = "val" if lid == 5 else "train"
        rows.append((lid, 7, "additive_axes", split, price, nb, "Private room", 2, 4.5, 0.3, 0.1, 0.0, 0.0))
    df = spark.createDataFrame(rows, "listing_id bigint, month int, model_name string, split string, price double, "
                                     "neighbourhood_cleansed string, room_type string, accommodates int, "
                                     "review_scores_rating double, p_location double, p_size_capacity double, "
                                     "p_quality double, p_seasonality double")
    got = {r.listing_id: r for r in pricing.expert_mixture_peak(df).collect()}
    r = got[5]
    assert math.isclose(r.v_location + r.v_size_capacity + r.v_quality + r.v_seasonality, 1.0)
    assert math.isclose(r.v_location, 0.75) and math.isclose(r.v_size_capacity, 0.25)
    assert r.peak_price_location == 55.0  # neighbourhood A: buckets 5, 5 (two rows of 4 training rows share it)
    # mixture: 0.75 * P_A + 0.25 * P_all; bucket 5 gets 0.75 * 1 + 0.25 * 0.5
    assert r.mixture_peak_price == 55.0
    # revenue: bucket 5 -> 0.875 * 55 = 48.1; bucket 12 -> 0.25 * 0.25 * 125 = 7.8
    assert r.recommended_price == 55.0


def test_mixture_moves_no_rows(spark, sf001):
    # every row has a share in each price bucket, so shuffling them multiplies the table
    plan = pricing.run_expert_mixture_peak(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(c_location" in plan and "hashpartitioning(listing_id" not in plan
