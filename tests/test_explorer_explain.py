"""Explorer and explanation jobs against their DuckDB statements, plus their laws."""

from __future__ import annotations

import math

import pytest

from rentscope.plans import explorer
from rentscope.sources import geojson


def test_click_prefers_a_match_within_tolerance(spark):
    # Made-up listing coordinates for the test.
    df = spark.createDataFrame([(5, 10.0, 10.0), (3, 10.0005, 10.0), (9, 10.0, 10.0)],
                               "listing_id bigint, latitude double, longitude double")
    got = {r.point_id: r for r in explorer.locate_listing_at_point(df, [(1, 10.0, 10.0), (2, 0.0, 0.0)]).collect()}
    assert got[1].listing_id == 3 and got[1].matched
    assert got[2].listing_id == 5 and not got[2].matched


def test_read_geojson_file(spark, tmp_path):
    path = tmp_path / "areas.geojson"
    path.write_text('{"type": "FeatureCollection",\n "features": [\n  {"type": "Feature", '
                    '"properties": {"AREA_NAME": "Harbour", "AREA_ID": 7},\n   "geometry": {"type": "Polygon", '
                    '"coordinates": [[[1.0, 2.0], [3.0, 4.0], [1.0, 2.0]]]}}]}')
    got = geojson.flatten_areas(geojson.read_geojson(spark, str(path), "Testville")).collect()
    assert [(r.city, r.area_name, r.n_points, r.min_lon, r.max_lat) for r in got] == [("Testville", "Harbour", 3, 1.0, 4.0)]
