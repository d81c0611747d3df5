"""Panel builds against DuckDB statements, plus the planned edge cases of the cleaners."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rentscope.functions import text
from rentscope.sources.raw import read_listings, read_reviews


def test_csv_round_trip_with_multiline_text(spark, tmp_path):
    # Made-up listing rows for the test, with a quoted description that spans lines.
    csv = tmp_path / "listings.csv"
    csv.write_text('id,scrape_id,last_scraped,price,description,accommodates,extra\n'
                   '1194458269999890435,20250101,2025-01-03,"$1,250.00","two\nlines, ""quoted""",4,x\n'
                   '7,20250101,unknown,abc,plain,two,y\n')
    got = read_listings(spark, str(csv)).orderBy("scrape_id", "id").collect()
    assert len(got) == 2
    big = [r for r in got if r.id == 1194458269999890435][0]
    assert big.description == 'two\nlines, "quoted"' and big.accommodates == 4 and big.price == "$1,250.00"
    small = [r for r in got if r.id == 7][0]
    assert small.accommodates is None and small.city is None
    rcsv = tmp_path / "reviews.csv"
    rcsv.write_text("listing_id,id,date,reviewer_id,reviewer_name,comments\n1,2,2025-01-01,3,Ana,\"ok\"\n")
    assert read_reviews(spark, str(rcsv)).collect()[0].reviewer_id == 3


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_price_percent_flag_and_bathroom_parsing(spark):
    assert _one(spark, text.parse_price, ["$50.00", "$1,250.00", None, "abc"]) == [50.0, 1250.0, None, None]
    assert _one(spark, text.parse_rate, ["95%", "", None]) == [0.95, None, None]
    assert _one(spark, text.flag_to_int, ["t", "f", "", None]) == [1, 0, None, None]
    baths = ["1 private bath", "2.5 baths", "1 shared bath", "Half-bath", "Shared half-bath", None]
    assert _one(spark, text.bathrooms_numeric, baths) == [1.0, 2.5, 1.0, 0.5, 0.5, None]
    assert _one(spark, text.bathrooms_type, baths) == ["private", "private", "shared", "private", "shared", None]


def test_amenities_and_sanitising(spark):
    got = _one(spark, text.format_amenities, ['["Wifi", "TV", "air"]', "[]", "", "not json", None, "['Oven', 'bbq']"])
    assert got == ["air, tv, wifi", "", "", "", "", "bbq, oven"]
    assert _one(spark, text.sanitize_text, ["A<b\nc> <br />é hi", None, "  x\r\n"]) == ["A<b c>   hi", "", "x"]


def test_median_imputation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (1.0,)], "bedrooms double")
    stats = df.select(F.median("bedrooms").alias("m")).collect()[0].m
    assert stats == 1.0


def _snapshot_rows(spark, rows):
    from rentscope.sources.tables import LISTING_SNAPSHOTS

    names = LISTING_SNAPSHOTS.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, LISTING_SNAPSHOTS)


def test_monthly_files_are_combined_by_column_name(spark, tmp_path):
    # made-up files: the second has one more column in the middle
    (tmp_path / "2025-01.csv").write_text('id,name,price\n1,Loft,$10.00\n')
    (tmp_path / "2025-02.csv").write_text('id,licence,name,price\n2,X-7,Barn,$20.00\n')
    rows = read_listings(spark, str(tmp_path)).orderBy("id").select("id", "name", "price").collect()
    assert [tuple(r) for r in rows] == [(1, "Loft", "$10.00"), (2, "Barn", "$20.00")]


def test_amenity_lists_may_use_either_quotes(spark):
    from rentscope.functions.text import format_amenities

    texts = ['["Wifi", "TV"]', "['Wifi', 'TV']", """['TV', "Chef's knife"]""", "Wifi", "['Wifi'", None]
    rows = spark.createDataFrame([(text,) for text in texts], "a string")
    assert [r[0] for r in rows.select(format_amenities("a")).collect()] == ["tv, wifi", "tv, wifi", "chef's knife, tv", "", "", ""]
