"""Polygons that hold a point: against a DuckDB statement, a direct test of every polygon, and known places."""

from __future__ import annotations

import random

import pytest
from sqlcheck import assert_matches_sql

from rentscope.operators.area_join import areas_holding
from rentscope.plans import duckdb_statement, geocoding

AREAS = "city string, name string, rings array<array<array<double>>>"
POINTS = "id int, city string, longitude double, latitude double"
SQUARE = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0]]
HOLE = [[1.0, 1.0], [1.0, 2.0], [2.0, 2.0], [2.0, 1.0], [1.0, 1.0]]


def found(spark, points, areas, size):
    rows = areas_holding(spark.createDataFrame(points, POINTS), spark.createDataFrame(areas, AREAS), "city",
                         cell_degrees=size).collect()
    assert len(rows) == len(points)
    return {r.id: r.areas for r in rows}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = geocoding.run_geocode_listings(spark, data_dir)
    assert assert_matches_sql(got, duckdb_statement("geocode_listings"), data_dir) > 0
    assert got.where("agrees").count() > 0


@pytest.mark.parametrize("size", [0.3, 1.0, 50.0])
def test_holes_lines_and_cities(spark, size):
    areas = [("a", "ring", [SQUARE, HOLE]), ("a", "again", [SQUARE[::-1]]), ("a", "again", [SQUARE[2:] + SQUARE[:2]]),
             ("b", "far", [SQUARE])]
    points = [(1, "a", 3.0, 3.0), (2, "a", 1.5, 1.5), (3, "a", 1.0, 1.5), (4, "a", 4.0, 4.0), (5, "a", 2.0, 0.0),
              (6, "a", 4.1, 2.0), (7, "b", 1.5, 1.5), (8, "c", 1.0, 1.0), (9, "a", None, 1.0), (10, None, 1.0, 1.0),
              (11, "a", -0.1, 4.0), (12, "a", 0.5, 1.0)]
    both = ["again", "ring"]
    assert found(spark, points, areas, size) == {
        1: both, 2: ["again"], 3: both, 4: both, 5: both, 6: [], 7: ["far"], 8: [], 9: [], 10: [], 11: [], 12: both}


def test_equals_a_direct_test_of_every_polygon(spark):
    rng = random.Random(5)
    areas = [("a", str(n), [[[rng.uniform(-3, 3), rng.uniform(-3, 3)] for _ in range(rng.randint(3, 9))]]) for n in range(25)]
    points = [(n, "a", rng.uniform(-3, 3), rng.uniform(-3, 3)) for n in range(400)]

    def inside(x, y, ring):
        crossings = 0
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            crossings += (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        return crossings % 2 == 1

    want = {n: sorted(name for _, name, rings in areas if inside(x, y, rings[0])) for n, _, x, y in points}
    assert found(spark, points, areas, 0.25) == want
