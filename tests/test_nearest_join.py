"""The nearest-neighbour join against a direct search, with far places, ties, several places per id and dense spots."""

from __future__ import annotations

import math
import random

import pytest

from rentscope.operators.nearest_join import nearest_join


def _miles(a, b):
    (p, l), (q, m) = [tuple(map(math.radians, x)) for x in (a, b)]
    s = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 3959 * math.asin(min(1, math.sqrt(s)))


def test_equals_a_direct_search(spark):
    pick = random.Random(3)
    targets = [(i, 40 + pick.gauss(0, .02), -73 + pick.gauss(0, .02)) for i in range(400)]
    targets += [(400 + i, 40.0, -73.0) for i in range(60)]  # one building
    targets += [(500 + i, pick.uniform(-90, 90), pick.uniform(-180, 180)) for i in range(60)]
    targets += [(i, -33.0, 151.0) for i in range(5)]  # a second place of the same ids
    queries = [(i, 40 + pick.gauss(0, .03), -73 + pick.gauss(0, .03)) for i in range(60)]
    queries += [(100, 40.0, -73.0), (101, 40.0, -73.0), (102, 90.0, 0.0), (103, 0.0, 180.0), (104, 0.0, -180.0), (105, -33.0, 151.01)]
    table = spark.createDataFrame(queries + [(999, None, 1.0)], "query_id long, q_lat double, q_lon double")
    found = {}
    for r in nearest_join(table, spark.createDataFrame(targets, "target_id long, t_lat double, t_lon double"), 7).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.target_id, r.miles))
    assert set(found) == {q for q, *_ in queries}
    for query, *place in queries:
        best = {}
        for target, *other in targets:
            best[target] = min(best.get(target, math.inf), _miles(place, other))
        expected = sorted((round(d, 6), target) for target, d in best.items())[:7]
        got = sorted(found[query])
        assert [r for r, *_ in got] == list(range(1, 8))
        assert all(math.isclose(g[2], e[0], abs_tol=2e-6) for g, e in zip(got, expected))
        assert [g[1] for g in got] == [t for _, t in expected]


def test_fewer_targets_than_asked_for_are_all_returned(spark):
    queries = spark.createDataFrame([(1, 10.0, 10.0)], "query_id long, q_lat double, q_lon double")
    targets = spark.createDataFrame([(5, -10.0, -170.0), (4, 80.0, 3.0)], "target_id long, t_lat double, t_lon double")
    assert [r.target_id for r in nearest_join(queries, targets, 5).orderBy("rank").collect()] == [4, 5]
