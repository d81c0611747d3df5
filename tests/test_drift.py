"""Drift of scrapes: against a DuckDB statement, and independent of how values are sliced."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from sqlcheck import assert_matches_sql

from rentscope.plans import drift, duckdb_statement
from rentscope.sources.tables import read_table


@pytest.mark.parametrize("which, slice_rows", [("sf001", drift.SLICE_ROWS), ("odd", 100)])
def test_matches_duckdb_statement(spark, request, which, slice_rows):
    data_dir = request.getfixturevalue(which)
    got = drift.monitor_market_drift(read_table(spark, data_dir, "listing_snapshots"),
                                     read_table(spark, data_dir, "listing_scores"), slice_rows)
    assert assert_matches_sql(got, duckdb_statement("monitor_market_drift"), data_dir) > 0


def test_known_shifts_with_slices_of_any_size(spark, odd):
    snaps, scores = read_table(spark, odd, "listing_snapshots"), read_table(spark, odd, "listing_scores")
    # Made-up scrapes: guests 1 to 4, then 3 to 6, then one listing without a price; all else stays the same.
    one = snaps.limit(1).drop("id", "scrape_id", "accommodates", "price", "room_type", "city")
    made = spark.createDataFrame(
        [("x", i, 1, i, "$10.00", "a") for i in range(1, 5)] + [("x", i, 2, i + 2, "$10.00", "b" if i > 1 else "a") for i in range(1, 5)]
        + [("x", 1, 3, 9, None, None)], "city string, id long, scrape_id long, accommodates int, price string, room_type string")
    rows = made.crossJoin(F.broadcast(one)).select(snaps.columns)
    for slice_rows in (1, 4, 1000):
        got = {(r.scrape_id, r.feature): r for r in drift.monitor_market_drift(rows, scores, slice_rows).collect()}
        assert len(got) == 22
        assert math.isclose(got[2, "accommodates"].drift, 0.5) and got[3, "accommodates"].drift == 1
        assert math.isclose(got[2, "room_type"].drift, 0.75) and got[2, "price"].drift == 0
        assert got[3, "price"].drift is None and got[3, "price"].nulls_now == 1 and got[3, "price"].mean_before == 10
        assert got[3, "room_type"].drift is None and got[2, "accommodates"].mean_now == 4.5
