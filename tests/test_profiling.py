"""Snapshot profiles against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from sqlcheck import assert_matches_sql

from rentscope.plans import profiling, duckdb_statement

JOBS = {
    "most_expensive_listings": profiling.run_most_expensive_listings,
    "describe_prices": profiling.run_describe_prices,
    "price_histogram": profiling.run_price_histogram,
    "price_distribution_by_group": profiling.run_price_distribution_by_group,
    "box_summary_by_category": profiling.run_box_summary_by_category,
    "correlation_matrix": profiling.run_correlation_matrix,
    "rank_correlation_matrix": profiling.run_rank_correlation_matrix,
    "empty_string_counts": profiling.run_empty_string_counts,
    "distinct_counts": profiling.run_distinct_counts,
    "value_counts": profiling.run_value_counts,
    "profile_columns": profiling.run_profile_columns,
    "sanitisation_audit": profiling.run_sanitisation_audit,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    n = assert_matches_sql(JOBS[name](spark, data_dir), duckdb_statement(name), data_dir)
    assert n > 0


def test_approximate_distinct_counts_within_five_percent(spark, sf001):
    import duckdb

    got = {r["column"]: r["estimate"] for r in profiling.run_approximate_distinct_counts(spark, sf001).collect()}
    con = duckdb.connect()
    exact = {
        "listing_snapshots.id": f"SELECT count(DISTINCT id) FROM '{sf001}/listing_snapshots.parquet'",
        "listing_snapshots.host_id": f"SELECT count(DISTINCT host_id) FROM '{sf001}/listing_snapshots.parquet'",
        "guest_reviews.listing_id": f"SELECT count(DISTINCT listing_id) FROM '{sf001}/guest_reviews.parquet'",
        "guest_reviews.reviewer_id": f"SELECT count(DISTINCT reviewer_id) FROM '{sf001}/guest_reviews.parquet'",
        "guest_reviews.id": f"SELECT count(DISTINCT id) FROM '{sf001}/guest_reviews.parquet'",
    }
    assert set(got) == set(exact)
    for col, sql in exact.items():
        truth = con.execute(sql).fetchone()[0]
        assert abs(got[col] - truth) <= 0.05 * truth, (col, got[col], truth)
