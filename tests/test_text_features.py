"""Description TF-IDF against its DuckDB statement and its unit-length law."""

from __future__ import annotations

import math

import pytest
from sqlcheck import assert_matches_sql
from pyspark.sql import functions as F

from rentscope.plans import duckdb_statement, text_features


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = text_features.run_description_tfidf_vectors(spark, data_dir)
    assert assert_matches_sql(got, duckdb_statement("description_tfidf_vectors"), data_dir) > 0


def test_unit_length_and_latest_document(spark):
    # Made-up descriptions for the test; listing 2's latest text is empty of words.
    snaps = spark.createDataFrame(
        [(1, 1, "2025-01-01", "old words"), (1, 2, "2025-02-01", "Café café 42 view"),
         (2, 1, "2025-01-01", "..."), (3, 1, "2025-03-01", "view view garden"), (3, 2, "2025-04-01", None)],
        "id bigint, scrape_id bigint, last_scraped string, description string")
    got = text_features.description_tfidf_vectors(snaps).collect()
    by = {}
    for r in got:
        by.setdefault(r.listing_id, {})[r.token] = r.weight
    assert set(by) == {1, 3}
    assert "old" not in by[1] and "café" in by[1]
    for weights in by.values():
        assert math.isclose(sum(w * w for w in weights.values()), 1.0)
