"""Comparable sales against a comparison of every pair of houses."""

import math
import random

import pytest

from kronika.operators import valuation
from kronika.operators.valuation import comparable_sales

HOUSE = "no long, transaction_date double, latitude double, longitude double, price_per_unit_area double"


def metres(a, b):
    (p, q), (r, s) = [[math.radians(v) for v in x[2:4]] for x in (a, b)]
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(1, half))))


def by_hand(rows):
    for a in rows:
        earlier = sorted((metres(a, b), -b[1], b[0], b[4]) for b in rows if b[1] < a[1])[:5]
        prices = [e[3] for e in earlier]
        yield a[0], (len(earlier), sum(prices) / len(prices) if prices else None, max((e[0] for e in earlier), default=None))


def test_estates_poles_and_the_date_line(spark):
    """A third of the houses stand at one place; others are spread over the globe."""
    rng = random.Random(8)
    rows = []
    for no in range(360):
        near = [(24.98, 121.54), (24.98 + rng.gauss(0, 0.01), 121.54 + rng.gauss(0, 0.01)), (rng.uniform(-90, 90), rng.uniform(-180, 180))]
        edge = [(10.0, 179.9999), (10.0, -179.9999), (89.9999, 10.0), (89.9999, -170.0)]
        lat, lon = rng.choice(edge) if no % 12 == 2 else near[no % 3]
        rows.append((no, 2012 + rng.randrange(12) / 12, lat, lon, float(rng.randrange(10, 90))))
    got = {r.no: (r.comparables, r.estimate, r.farthest) for r in comparable_sales(spark.createDataFrame(rows, HOUSE)).collect()}
    expected = dict(by_hand(rows))
    assert got.keys() == expected.keys()
    for no, (count, estimate, farthest) in expected.items():
        assert got[no] == (count, pytest.approx(estimate) if count else None, farthest), no


def test_few_or_no_earlier_sales(spark):
    rows = [(1, 2012.0, 1.0, 1.0, 10.0), (2, 2012.0, 1.0, 1.0, 20.0), (3, 2013.0, 1.0, 1.0, 60.0)]
    got = comparable_sales(spark.createDataFrame(rows, HOUSE)).orderBy("no").collect()
    assert [tuple(r) for r in got] == [(1, 0, None, None, 10.0), (2, 0, None, None, 20.0), (3, 2, 15.0, 0.0, 60.0)]
    assert comparable_sales(spark.createDataFrame([], HOUSE)).collect() == []


def test_crowded_houses_are_searched_in_narrow_cubes(spark, monkeypatch):
    """No table that grows with the houses is sent whole to each task."""
    rng = random.Random(9)
    rows = [(no, 2012 + rng.randrange(6) / 12, 24.98 + rng.random() / 200, 121.54 + rng.random() / 200, float(no)) for no in range(300)]
    widths = []
    cube = valuation._cube
    monkeypatch.setattr(valuation, "_cube", lambda point, side: widths.append(side) or cube(point, side))
    valued = comparable_sales(spark.createDataFrame(rows, HOUSE), side=3200)
    got = {r.no: (r.comparables, r.estimate, r.farthest) for r in valued.collect()}
    assert min(widths) < 3200
    assert got == {no: (count, pytest.approx(estimate) if count else None, farthest) for no, (count, estimate, farthest) in by_hand(rows)}
    assert "BroadcastHashJoin" not in valued._jdf.queryExecution().executedPlan().toString()


def test_scattered_houses_need_few_passes(spark, monkeypatch):
    """Kilometres lie between these houses. One has no place, so nothing is near it."""
    rng = random.Random(10)
    rows = [(no, 2012 + rng.randrange(6) / 12, 24 + 2 * rng.random(), 121 + 2 * rng.random(), float(no)) for no in range(300)]
    passes = []
    value = valuation._value
    monkeypatch.setattr(valuation, "_value", lambda *given: passes.append(given) or value(*given))
    valued = comparable_sales(spark.createDataFrame([*rows, (300, 2013.0, None, 121.5, 1.0)], HOUSE))
    got = {r.no: (r.comparables, r.estimate, r.farthest) for r in valued.collect()}
    assert got.pop(300) == (0, None, None)
    assert got == {no: (count, pytest.approx(estimate) if count else None, farthest) for no, (count, estimate, farthest) in by_hand(rows)}
    # The pass of the house without a place goes round the globe.
    assert len(passes) <= 9


def test_no_cube_with_a_house_is_left_out(spark):
    rng = random.Random(11)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(2000)] + [(90.0, 0.0), (-90.0, 0.0), (0.0, 0.0), (0.0, 180.0), (0.0, -90.0)]
    houses = spark.createDataFrame([((lat, lon),) for lat, lon in places], "sale struct<latitude double, longitude double>")
    axes = ["c0", "c1", "c2"]
    for side in (2, 50, 12_800, 5_000_000, 20_000_000):
        cubes = houses.select(*(c.alias(axis) for axis, c in zip(axes, valuation._cube("sale", side))))
        assert cubes.where(valuation._at_surface(axes, side)).count() == len(places)
    assert spark.sql("select 0L c0, 0L c1, 0L c2").where(valuation._at_surface(axes, 50)).isEmpty()


def test_rounded_distances_reach_no_farther_than_the_cubes(spark):
    """Houses so close together that the cubes are 3.125 m wide, where 3.4 m counts as 3."""
    rng = random.Random(12)
    degree = math.radians(1) * 6_371_000
    rows = [(no, 2000 + no // 4 / 12, rng.random() * 40 / degree, rng.random() * 40 / degree, float(no)) for no in range(1600)]
    got = {r.no: (r.comparables, r.estimate, r.farthest) for r in comparable_sales(spark.createDataFrame(rows, HOUSE)).collect()}
    assert got == {no: (count, pytest.approx(estimate) if count else None, farthest) for no, (count, estimate, farthest) in by_hand(rows)}
