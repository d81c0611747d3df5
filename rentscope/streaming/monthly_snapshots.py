"""Merge monthly scrapes into the occupancy-weighted panel as they arrive.

Scrapes arrive one at a time, in any order, possibly twice. After every
arrival the panel table equals a full rebuild over the scrapes seen so far:
one row per priced snapshot row with its three-entry rolling review count
and occupancy weight (rows with no review in the window are left out).

Each arrival is one version of two upsert logs (``streaming.upsert_log``):

* ``seen``: the priced rows of every scrape seen (listing, scrape, month, price);
* ``panel``: the weighted rows, written as changes against the previous version.

Only listings present in the arriving scrape can change: the arrival adds a
month to their calendars, which can shift the rolling window of their later
rows (a late scrape) or add new rows. Their values are recomputed from the
seen rows and their reviews, compared with the table, and only new, changed
or vanished rows are written. A commit record per version is written last,
so a stop at any point resumes at the first uncommitted arrival, and a re-run
of a version rewrites the same partition with the same rows.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.text import parse_iso_date, parse_price, year_month
from rentscope.operators.reshape import distinct_by_key
from rentscope.plans.panel import occupancy_rate, rolling_reviews
from rentscope.session import checkpoint_dir
from rentscope.streaming import upsert_log

KEY = ["listing_id", "scrape_id"]
VALUES = ["year_month", "target_price", "reviews_in_last_90_days", "estimated_occupancy_rate"]
COLUMNS = ["listing_id", "year_month", "scrape_id", "target_price", "reviews_in_last_90_days",
           "estimated_occupancy_rate"]


def _paths(table_path: str) -> tuple[str, str, str]:
    return (os.path.join(table_path, "panel"), os.path.join(table_path, "seen"),
            os.path.join(table_path, "commits"))


def priced_rows(scrape: DataFrame) -> DataFrame:
    """Distinct rows of a scrape with a positive price: listing, scrape, month, price."""
    rows = distinct_by_key(scrape, ["id", "scrape_id"])
    return rows.select(
        F.col("id").alias("listing_id"), "scrape_id", year_month(parse_iso_date("last_scraped")).alias("year_month"),
        parse_price("price").alias("target_price"),
    ).where(F.col("target_price") > 0)


def weighted_values(seen: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rolling review count and occupancy weight for priced rows."""
    months = seen.select("listing_id", "year_month").where(F.col("year_month").isNotNull())
    rows = seen.join(rolling_reviews(months, reviews), ["listing_id", "year_month"])
    rows = rows.withColumn("estimated_occupancy_rate", occupancy_rate(F.col("reviews_in_last_90_days")))
    return rows.where(F.col("estimated_occupancy_rate") > 0).select(*COLUMNS)


def _changes(fresh: DataFrame, old: DataFrame | None) -> DataFrame:
    """Rows of ``fresh`` that are new or differ from ``old``, plus deletions of the
    ``old`` keys that ``fresh`` no longer has."""
    if old is None:
        return fresh.withColumn("_gone", F.lit(False))
    f = fresh.select(*KEY, *[F.col(c).alias(f"n_{c}") for c in VALUES], F.lit(True).alias("_in_new"))
    o = old.select(*KEY, *[F.col(c).alias(f"o_{c}") for c in VALUES], F.lit(True).alias("_in_old"))
    j = f.join(o, KEY, "full_outer")
    same = None
    for c in VALUES:
        eq = F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}"))
        same = eq if same is None else same & eq
    upsert = F.col("_in_new") & (F.col("_in_old").isNull() | ~same)
    gone = F.col("_in_new").isNull()
    out = j.where(upsert | gone)
    return out.select(*KEY, *[F.coalesce(F.col(f"n_{c}"), F.col(f"o_{c}")).alias(c) for c in VALUES],
                      gone.alias("_gone")).select(*COLUMNS, "_gone")


def append_scrape(spark: SparkSession, scrape: DataFrame, reviews: DataFrame, table_path: str, version: int) -> None:
    """Merge one arriving scrape as ``version`` of the panel table at ``table_path``."""
    panel_path, seen_path, commits_path = _paths(table_path)
    new_rows = priced_rows(scrape)
    upsert_log.write_version(new_rows, seen_path, version)

    affected = new_rows.select("listing_id").distinct()
    seen = upsert_log.current(spark, seen_path, KEY, before=version + 1)
    seen = seen.join(affected, "listing_id", "left_semi")
    their_reviews = reviews.join(affected, "listing_id", "left_semi")
    fresh = weighted_values(seen, their_reviews)
    old = upsert_log.current(spark, panel_path, KEY, before=version)
    if old is not None:
        old = old.join(affected, "listing_id", "left_semi").select(*COLUMNS)

    checkpoint_dir(spark)
    # Materialise the changes in the shared checkpoint folder: this cuts the
    # lineage, so the write below never reads the table it is writing into.
    changes = _changes(fresh, old).checkpoint(eager=True)
    upsert_log.write_version(changes, panel_path, version, deleted="_gone")
    commit = scrape.select("scrape_id").distinct().select(F.lit(int(version)).alias("version"), "scrape_id")
    upsert_log.write_version(commit, commits_path, version)


def committed_count(spark: SparkSession, table_path: str) -> int:
    """Number of arrivals already committed (the next arrival's version)."""
    _, _, commits_path = _paths(table_path)
    versions = upsert_log.committed_versions(spark, commits_path)
    top = versions.agg(F.max(upsert_log.VERSION)).first()[0]
    return 0 if top is None else int(top) + 1


def process_arrivals(spark: SparkSession, snapshots: DataFrame, reviews: DataFrame, arrivals: Sequence[int],
                     table_path: str) -> None:
    """Merge scrapes in the given arrival order, resuming after the last committed one.

    ``arrivals`` lists scrape ids in the order they land (repeats allowed);
    arrival ``i`` becomes version ``i``.
    """
    start = committed_count(spark, table_path)
    for version, scrape_id in enumerate(arrivals):
        if version < start:
            continue
        append_scrape(spark, snapshots.where(F.col("scrape_id") == scrape_id), reviews, table_path, version)


def read_panel(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged panel as it stands."""
    panel_path, _, _ = _paths(table_path)
    table = upsert_log.current(spark, panel_path, KEY)
    if table is None:
        return spark.createDataFrame(
            [], "listing_id bigint, year_month string, scrape_id bigint, target_price double, "
                "reviews_in_last_90_days int, estimated_occupancy_rate double")
    return table.select(*COLUMNS)
