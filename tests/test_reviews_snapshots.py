"""Review and snapshot jobs against their DuckDB statements, plus sampling and trim laws."""

from __future__ import annotations

import duckdb
import pytest
from sqlcheck import assert_matches_sql

from rentscope.plans import duckdb_statement, reviews, snapshots

JOBS = {
    "monthly_review_counts": reviews.run_monthly_review_counts,
    "review_counts_per_listing": reviews.run_review_counts_per_listing,
    "date_part_features": reviews.run_date_part_features,
    "rolling_review_windows": reviews.run_rolling_review_windows,
    "listing_id_reconciliation": reviews.run_listing_id_reconciliation,
    "imputation_statistics": snapshots.run_imputation_statistics,
    "temporal_split": snapshots.run_temporal_split,
    "parse_listing_snapshots": snapshots.run_parse_listing_snapshots,
    "amenity_frequency": snapshots.run_amenity_frequency,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert assert_matches_sql(JOBS[name](spark, data_dir), duckdb_statement(name), data_dir) > 0


def test_rolling_windows_rows_versus_calendar(spark):
    # Made-up snapshot and review rows for the test.
    snaps = spark.createDataFrame([(1, 1, "2025-01-15"), (1, 2, "2025-06-15")],
                                  "id bigint, scrape_id bigint, last_scraped string")
    revs = spark.createDataFrame(
        [(1, 10, "2025-01-02"), (1, 11, "2025-01-03"), (1, 12, "2025-02-01"),
         (1, 13, "2025-06-01"), (1, 14, "2025-06-02"), (1, 15, "2025-06-03"), (1, 15, "2025-06-03")],
        "listing_id bigint, id bigint, date string")
    got = {r.year_month: r for r in reviews.rolling_review_windows(snaps, revs).collect()}
    assert got["2025-06"].rows_window_sum == 6
    assert got["2025-06"].calendar_window_sum == 3
    assert got["2025-02"].rows_window_sum == 3


def test_sample_listing_histories_laws(spark, sf001):
    got = snapshots.run_sample_listing_histories(spark, sf001)
    ids = {r.id for r in got.select("id").distinct().collect()}
    assert len(ids) == 20
    again = {r.id for r in snapshots.run_sample_listing_histories(spark, sf001).select("id").distinct().collect()}
    assert ids == again
    con = duckdb.connect()
    id_list = ",".join(str(i) for i in ids)
    n_rows = con.execute(f"SELECT count(*) FROM '{sf001}/listing_snapshots.parquet' WHERE id IN ({id_list})").fetchone()[0]
    assert got.count() == n_rows


def test_approximate_price_trim_bounds_close_to_exact(spark, sf001):
    got = snapshots.run_approximate_price_trim(spark, sf001).toPandas()
    con = duckdb.connect()
    exact = con.execute(f"""
      WITH r AS (SELECT DISTINCT id, scrape_id, city,
                   TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) / accommodates AS ppp
                 FROM '{sf001}/listing_snapshots.parquet' WHERE accommodates > 0)
      SELECT city, count(*) AS n FROM r, (SELECT city AS c, quantile_cont(ppp, 0.05) lo, quantile_cont(ppp, 0.95) hi
                                          FROM r WHERE ppp IS NOT NULL GROUP BY city) b
      WHERE r.city = b.c AND ppp BETWEEN lo AND hi GROUP BY city""").df()
    total = con.execute(f"""SELECT city, count(*) AS n FROM (SELECT DISTINCT id, scrape_id, city, price, accommodates
                           FROM '{sf001}/listing_snapshots.parquet') WHERE accommodates > 0
                           AND TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) IS NOT NULL GROUP BY city""").df()
    for _, row in exact.iterrows():
        n_city = int(total[total.city == row.city].n.iloc[0])
        kept = int((got.city == row.city).sum())
        assert abs(kept - row.n) <= 0.02 * n_city + 2
