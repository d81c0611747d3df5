"""Incremental scrape merges and the streaming review counts against full rebuilds."""

from __future__ import annotations

import os
import random

from rentscope.plans import reviews
from rentscope.sources.tables import read_table
from rentscope.streaming import monthly_snapshots, review_counts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_scrapes_rewrite_and_remove_later_rows(spark, tmp_path):
    # Made-up listing and reviews: the March and February scrapes arrive after May's.
    snaps = spark.createDataFrame(
        [(1, 202501, "2025-01-10", "$100.00"), (1, 202505, "2025-05-10", "$120.00"),
         (1, 202503, "2025-03-10", "$110.00"), (1, 202502, "2025-02-10", "$105.00")],
        "id bigint, scrape_id bigint, last_scraped string, price string")
    revs = spark.createDataFrame([(1, 1, "2025-01-05"), (1, 2, "2025-01-06")], "listing_id bigint, id bigint, date string")
    table = str(tmp_path / "late")

    def merged(order):
        monthly_snapshots.process_arrivals(spark, snaps, revs, order, table)
        return {r.scrape_id: r.reviews_in_last_90_days for r in monthly_snapshots.read_panel(spark, table).collect()}

    assert merged([202501, 202505]) == {202501: 2, 202505: 2}
    assert merged([202501, 202505, 202503]) == {202501: 2, 202503: 2, 202505: 2}
    # with February in, May's window is Feb, Mar, May: no review, so its row goes
    assert merged([202501, 202505, 202503, 202502]) == {202501: 2, 202502: 2, 202503: 2}


def test_stream_counts_equal_batch_counts_and_survive_restart(spark, sf0001, tmp_path):
    revs = read_table(spark, sf0001, "guest_reviews")
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    revs.repartition(3).write.parquet(os.path.join(src, "part1"))
    q = review_counts.start_review_counts(spark, os.path.join(src, "*"), table, ckpt, files_per_batch=1)
    q.awaitTermination(120)
    first = _rows(review_counts.read_review_counts(spark, table))
    assert first == _rows(reviews.monthly_review_counts(revs))
    # late and repeated rows land after a stop; the restarted query continues from its checkpoint
    late = spark.createDataFrame([(777, 999999991, "2013-02-01", 1, "x", "late"),
                                  (777, 999999991, "2013-02-01", 1, "x", "late")],
                                 "listing_id bigint, id bigint, date string, reviewer_id bigint, "
                                 "reviewer_name string, comments string")
    more = revs.limit(50).unionByName(late)
    more.write.parquet(os.path.join(src, "part2"))
    q = review_counts.start_review_counts(spark, os.path.join(src, "*"), table, ckpt, files_per_batch=1)
    q.awaitTermination(120)
    final = _rows(review_counts.read_review_counts(spark, table))
    assert final == _rows(reviews.monthly_review_counts(revs.unionByName(more)))


def test_version_log_is_found_by_any_form_of_its_path(spark, tmp_path):
    from rentscope.streaming import upsert_log

    path = f"file:{tmp_path}/log"
    assert upsert_log.current(spark, path, ["k"]) is None
    upsert_log.write_version(spark.createDataFrame([(1, "a")], "k int, v string"), path, 0)
    assert [tuple(r) for r in upsert_log.current(spark, path, ["k"]).collect()] == [(1, "a")]
