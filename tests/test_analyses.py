"""Analyses against their reference SQL, or against brute-force versions where SQL cannot state them. Rows built here are made up."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from itertools import combinations
from statistics import mean, median

import numpy as np
import pytest

from compare import diff
from conftest import duck_for, folder
from smogcell.operators import model as M, sensors, validation
from smogcell.plans import layers


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    path = folder(request.param)
    return path, duck_for(path)


def _best_division(values, penalty):
    """The cheapest division of a short series, by trying all."""
    def cost(cuts):
        edges = [0, *cuts, len(values)]
        return sum(sum((v - mean(values[a:b])) ** 2 for v in values[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)) + penalty * len(cuts)
    return min((round(cost(cuts), 6), k, cuts) for k in range(len(values)) for cuts in combinations(range(1, len(values)), k))


def test_cuts_are_the_cheapest_division():
    rng = np.random.default_rng(3)
    for n in range(1, 11):
        for penalty in (0.5, 3.0):
            values = np.round(np.repeat(rng.normal(0, 3, -(-n // 3)), 3)[:n] + rng.normal(0, 0.3, n), 2)
            cost, _, cuts = _best_division(values.tolist(), penalty)
            found = sensors.best_cuts(values, penalty)
            edges = [0, *found, n]
            again = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges[:-1], edges[1:], strict=True)) + penalty * len(found)
            assert round(again, 6) == cost and len(found) == len(cuts)
    assert sensors.best_cuts(np.zeros(5)) == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_offset_shifts_follow_the_daily_offsets(spark, name):
    silver = layers.silver_air(spark, folder(name))
    hours, offsets, expected = defaultdict(list), defaultdict(lambda: defaultdict(list)), {}
    for r in silver.collect():
        hours[r.city, r.date_key, r.hour].append((r.location_id, r.value))
    for (_, day, _), rows in hours.items():
        for i, (sensor, value) in enumerate(rows):
            if len(rows) > 1:
                offsets[sensor][day].append(value - mean(v for j, (_, v) in enumerate(rows) if j != i))
    for sensor, days in offsets.items():
        series = np.array([median(days[d]) for d in sorted(days)])
        edges = [0, *sensors.best_cuts(series), len(series)]
        for a, b, c in zip(edges[:-2], edges[1:-1], edges[2:], strict=True):
            expected[sensor, sorted(days)[b]] = (series[a:b].mean(), series[b:c].mean(), b - a, c - b)
    found = {(r.location_id, r.shift_date): tuple(r)[2:] for r in sensors.offset_shifts(silver).collect()}
    assert found.keys() == expected.keys() and len(found) > 0
    assert all(np.allclose(found[k], expected[k], atol=1e-5) for k in found)


def _sensor(i, lat, lon, aqi=50.0):
    return (str(i), "2026-03-09", 8, lat, lon, float(aqi))


def test_one_fold_cannot_be_validated():
    with pytest.raises(ValueError, match="two folds"):
        validation.cross_validate([validation.Moments(3, np.zeros(6), np.eye(6))])
