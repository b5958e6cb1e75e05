"""Values of the queries that apply the AQI model, against NumPy on the same gold, and of the approximate statistics."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from conftest import folder
from smogcell.plans import jobs, layers, queries


def _features(speed, congestion, rush, hour):
    angle = 2 * math.pi * np.asarray(hour, float) / 24
    return np.column_stack([np.ones(len(angle)), speed, congestion, np.asarray(rush, float), np.sin(angle), np.cos(angle)]).astype(float)


@pytest.fixture(scope="module")
def fitted(spark):
    """Gold of the 0.01 tables, which rows are held out, and how NumPy's fits predict."""
    gold = layers.gold(spark, folder("sf0.01")).toPandas()
    keys = "42|" + gold.station_id + "|" + gold.date_key.astype(str) + "|" + gold.hour.astype(str)
    held_out = np.array([int(hashlib.md5(k.encode()).hexdigest()[:8], 16) < 0.2 * 2**32 for k in keys])
    x = _features(gold.avg_speed_kmph, gold.avg_congestion_index, gold.is_rush_hour, gold.hour)
    weights, *_ = np.linalg.lstsq(x[~held_out], gold.avg_aqi[~held_out], rcond=None)
    return gold.assign(predicted=x @ weights, key=list(zip(gold.station_id, gold.date_key, gold.hour, strict=True))), held_out, weights


def test_actual_and_predicted_values_of_the_held_out_rows(spark, fitted):
    gold, held_out, _ = fitted
    expected = {r.key: (r.avg_aqi, r.predicted) for r in gold[held_out].itertuples()}
    low, high = np.min(list(expected.values())), np.max(list(expected.values()))
    rows = jobs.actual_vs_predicted(spark, folder("sf0.01")).collect()
    assert len(rows) == len(expected) > 20
    for r in rows:
        assert (r.actual, r.predicted, r.lo, r.hi) == pytest.approx((*expected[r.station_id, r.date_key, r.hour], low, high))


def test_residuals_by_hour(spark, fitted):
    gold, held_out, _ = fitted
    rest = (gold.avg_aqi - gold.predicted)[held_out].groupby(gold.hour[held_out])
    rows = {r.hour: tuple(r)[1:] for r in jobs.model_residuals_by_hour(spark, folder("sf0.01")).collect()}
    assert rows == {hour: pytest.approx((len(x), x.mean(), x.abs().mean())) for hour, x in rest}


def test_predictions_for_gold_and_for_all_traffic(spark, fitted):
    gold, _, weights = fitted
    expected = dict(zip(gold.key, gold.predicted, strict=True))
    rows = jobs.score_gold_batch(spark, folder("sf0.01")).collect()
    assert {(r.station_id, r.date_key, r.hour): r.predicted_aqi for r in rows} == pytest.approx(expected)
    traffic = layers.silver_traffic(spark, folder("sf0.01")).where("date_key is not null").toPandas()
    expected = _features(traffic.currentSpeed, traffic.congestion_index, traffic.is_rush_hour, traffic.hour) @ weights
    expected = dict(zip(zip(traffic.station_id, traffic.date_key, traffic.hour, strict=True), expected, strict=True))
    rows = jobs.score_traffic_samples(spark, folder("sf0.01")).where("date_key is not null").collect()
    assert {(r.station_id, r.date_key, r.hour): r.predicted_aqi for r in rows} == pytest.approx(expected)


def test_approximate_statistics_lie_near_the_exact_ones(spark, fitted):
    gold = fitted[0]
    rows = queries.describe_gold_approx(spark, folder("sf0.01")).collect()
    assert len(rows) == 8
    for r in rows:
        values = np.sort(gold[r.column_name].to_numpy(float))
        assert (r["count"], r.mean, r.min, r.max) == pytest.approx((len(values), values.mean(), values[0], values[-1]))
        assert r.std == pytest.approx(values.std(ddof=1), abs=1e-9)
        for q, share in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            slack = 1 + 0.01 * len(values)
            low, high = (values[int(np.clip(round(share * len(values) + side), 0, len(values) - 1))] for side in (-slack - 1, slack))
            assert low <= q <= high
