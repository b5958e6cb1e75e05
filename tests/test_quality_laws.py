"""Laws of the quarantine views: kept plus rejected rows are exactly the landed rows."""

from __future__ import annotations

from conftest import folder
from smogcell.plans import queries


def test_air_rows_are_kept_or_rejected(spark):
    path = folder("odd")
    raw = queries.layers.air_records(spark, path).count()
    assert queries.silver_air(spark, path).count() + queries.rejected_air_rows(spark, path).count() == raw


def test_traffic_segments_are_kept_or_rejected(spark):
    path = folder("odd")
    raw = queries.unnest_traffic_segments(spark, path).count()
    kept = queries.silver_traffic(spark, path).count()
    assert kept + queries.rejected_traffic_segments(spark, path).count() == raw


def test_sensor_report_adds_up(spark):
    rows = queries.sensor_quality_report(spark, folder("odd")).collect()
    for r in rows:
        parts = r["kept"] + r["missing_value"] + r["bad_time"] + r["missing_location"] + r["out_of_range"]
        assert r["raw"] == parts + r["superseded"]


def test_coverage_law(spark):
    for r in queries.cell_pairing_coverage(spark, folder("sf0.001")).collect():
        assert r["joined_hours"] <= min(r["air_hours"], r["traffic_hours"])


def test_gold_keys_are_unique(spark):
    gold = queries.gold_hourly(spark, folder("odd"))
    assert gold.count() == gold.select("station_id", "date_key", "hour").distinct().count()


def test_repartitioning_does_not_change_silver(spark):
    from collections import Counter

    from smogcell.operators.cleanse import clean_air

    records = queries.layers.air_records(spark, folder("odd"))
    a = Counter(map(tuple, clean_air(records).collect()))
    b = Counter(map(tuple, clean_air(records.repartition(13)).collect()))
    assert a == b
