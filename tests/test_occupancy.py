"""Calendar rates and blended occupancy: against their DuckDB statements and on hand-made nights."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from sqlcheck import assert_matches_sql

from rentscope.plans import duckdb_statement, occupancy

JOBS = {
    "listing_calendar_rates": occupancy.run_listing_calendar_rates,
    "listing_revenue_report": occupancy.run_listing_revenue_report,
    "blended_occupancy_weights": occupancy.run_blended_occupancy_weights,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert assert_matches_sql(JOBS[name](spark, data_dir), duckdb_statement(name), data_dir) > 0


def test_latest_scrape_decides_even_with_nulls(spark):
    # Made-up calendar rows for the test.
    rows = [(1, 10, "2025-01-01", "f", "$1,100.00"), (1, 20, "2025-01-01", None, None),
            (1, 10, "2025-01-02", "f", "$80.00"), (1, 10, "2025-01-02", "f", "$80.00"),
            (1, 10, "2025-01-03", "t", "NaN"), (1, 10, "2025-02-30", "t", "$5.00"), (1, 10, "2025-02-01", "x", "0")]
    calendar = spark.createDataFrame(rows, "listing_id long, scrape_id long, date string, available string, price string")
    got = {r.date: tuple(r)[2:] for r in occupancy.listing_calendar_rates(calendar).collect()}
    assert got == {datetime.date(2025, 1, 1): (1, 1, 0.5, 80.0, 80.0),
                   datetime.date(2025, 2, 1): (0, 0, None, None, None)}


def test_revenue_by_hand(spark):
    # Made-up calendar rows for the test: the first listing earns in both periods, the second has no rates.
    rows = [(1, 10, "2024-04-30", "f", "$900.00"), (1, 10, "2024-05-01", "f", "$100.00"), (1, 10, "2025-01-30", "t", "$50.00"),
            (1, 10, "2025-01-31", "f", "$60.00"), (1, 10, "2025-02-01", "f", None), (1, 10, "2025-05-01", "f", "$900.00"),
            (2, 10, "2025-04-30", "f", ""), (3, 10, "2024-06-01", None, "$70.00"), (4, 10, "2025-05-01", "t", "$70.00")]
    calendar = spark.createDataFrame(rows, "listing_id long, scrape_id long, date string, available string, price string")
    got = {r.listing_id: tuple(r)[1:] for r in occupancy.listing_revenue_report(calendar).collect()}
    assert got == {1: (160.0, 70.0, 0.75, 40.0, 3, 1, 4, 60.0, 60.0, 1.0, 30.0, 2, 0, 2),
                   2: (None, None, 1.0, None, 1, 0, 1, None, None, 1.0, None, 1, 0, 1),
                   3: (0.0, 70.0, None, None, 0, 0, 0, 0.0, None, None, None, 0, 0, 0)}


def test_tasks_hold_a_bounded_number_of_nights(spark, monkeypatch):
    # Made-up calendar rows for the test. Repeated rates compress to almost nothing, so bytes say little about nights.
    monkeypatch.setattr(occupancy, "_TASK_NIGHTS", 100)
    calendar = spark.range(3000).selectExpr(
        "id % 100 listing_id", "1L scrape_id", "string(date_add(date'2025-01-01', int(id / 100) * 31)) date", "'f' available", "'$50.00' price")
    sizes = occupancy.latest_nights(calendar).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 3000 and max(r["count"] for r in sizes) < 250
