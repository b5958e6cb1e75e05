"""Corrections of earlier results, feeds without valid rows, strict time texts and landed documents. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from smogcell.functions import parse_air_time, parse_traffic_time
from smogcell.plans import layers
from smogcell.plans.etl import run_etl

from conftest import folder

AIR = ("20260310T000000", "Testville", 7, "s", "pm25", 10.0, "ug/m3", ("2026-03-09T08:10:00Z", None), (34.05, -118.25))


def _air(spark, *rows):
    return spark.createDataFrame(list(rows), layers.air_records(spark, folder("sf0.001")).schema)


def _traffic(spark, speed=30):
    schema = layers.traffic_runs(spark, folder("sf0.001")).schema
    names = [f.name for f in schema["segments"].dataType.elementType]
    segment = dict.fromkeys(names) | {"currentSpeed": speed, "freeFlowSpeed": 50, "sample_lat": 34.05, "sample_lon": -118.25, "hour": 8,
                                      "station_id": "34.05_-118.25", "captured_at": "2026-03-09T08:00:00+00:00"}
    return spark.createDataFrame([("20260309T080000", 8, [tuple(segment[n] for n in names)])], schema)


@pytest.mark.parametrize("air, speed", [([], 30), ([AIR], 0), ([(*AIR[:5], -1.0, *AIR[6:])], 30)])
def test_etl_with_a_feed_without_valid_rows(spark, scratch, air, speed):
    result = run_etl(spark, _air(spark, *air), _traffic(spark, speed), f"{scratch}/empty-{len(air)}-{speed}")
    audit = {(r.feed, r.stage): r.rows for r in spark.read.parquet(result.audit_path).collect()}
    assert spark.read.parquet(result.gold_path).count() == audit["gold", "rows"] == 0
    assert audit["air", "raw"] == len(air)


def test_time_texts_of_another_shape_are_null(spark):
    bad = ["12:30", "2024-1-1 8:5:0", "2024-01-01T08:00:00 Europe/Paris", "2024-01-01T08:00:00Z\n"]
    rows = spark.createDataFrame([(t,) for t in bad], "t string")
    assert all(r == (None, None) for r in rows.select(parse_air_time(F.col("t")), parse_traffic_time(F.col("t"))).collect())
