"""The rebuilt app table of each city: its rows, splits and errors, and the rebuild of one city alone."""

from __future__ import annotations

import pytest

from rentscope.plans import market_app
from rentscope.sources.tables import read_table


@pytest.fixture(scope="module")
def sources(spark, sf001):
    return read_table(spark, sf001, "listing_snapshots"), read_table(spark, sf001, "guest_reviews")


def test_a_city_without_panel_gives_no_rows(spark, sources, tmp_path):
    snaps, reviews = sources
    assert market_app.refresh_market_app(snaps, reviews.limit(0), str(tmp_path)).isEmpty()
