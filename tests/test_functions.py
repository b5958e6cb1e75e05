"""Boundary vectors of the column rules and the small end-to-end case."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from smogcell.functions import (
    cell_key,
    congestion_index,
    parse_air_time,
    parse_traffic_time,
    pm25_to_aqi,
    rush_hour_flag,
    utc_date_key,
    utc_hour,
)
from smogcell.operators import cleanse
from smogcell.operators.gold import build_gold
from smogcell.schemas import AIR_RECORD, TRAFFIC_RECORD


def one(spark, expr, schema, *rows):
    df = spark.createDataFrame(list(rows), schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


AQI_CASES = [
    (0.0, 0.0), (6.0, 25.0), (12.0, 50.0), (12.1, 50.2), (23.7, 75.0), (35.4, 100.0), (45.4, 125.0),
    (55.4, 150.0), (102.9, 175.0), (150.4, 200.0), (200.4, 250.0), (250.4, 300.0), (250.5, 300.0),
    (1000.0, 300.0),
]


def test_aqi_band_edges(spark):
    got = one(spark, pm25_to_aqi(F.col("v")), "v double", *[(v,) for v, _ in AQI_CASES])
    assert got == [a for _, a in AQI_CASES]


def test_aqi_is_monotone_and_bounded(spark):
    values = [i / 10 for i in range(0, 10001, 7)]
    got = one(spark, pm25_to_aqi(F.col("v")), "v double", *[(v,) for v in values])
    assert all(0.0 <= a <= 300.0 for a in got)
    assert all(b >= a for a, b in zip(got, got[1:]))


def test_aqi_of_null_is_null(spark):
    assert one(spark, pm25_to_aqi(F.col("v")), "v double", (None,)) == [None]


@pytest.mark.parametrize(
    "lat, lon, key",
    [
        (51.5074, -0.1276, "51.51_-0.13"),
        (51.5, -0.1, "51.5_-0.1"),
        (51.125, -0.004, "51.13_0.0"),
        (51.5, None, "51.5"),
        (None, None, ""),
    ],
)
def test_cell_key(spark, lat, lon, key):
    assert one(spark, cell_key(F.col("a"), F.col("b")), "a double, b double", (lat, lon)) == [key]


@pytest.mark.parametrize(
    "speed, free, index",
    [(30, 60, 0.5), (20, 60, 0.6667), (70, 60, 0.0), (30, 0, 0.0), (30, None, 0.0), (30, -60, 1.5)],
)
def test_congestion_index(spark, speed, free, index):
    got = one(spark, congestion_index(F.col("s"), F.col("f")), "s double, f double", (float(speed),
              None if free is None else float(free)))
    assert got == [index]


def test_rush_hour_flag(spark):
    hours = [7, 9, 17, 19, 6, 10, 16, 20, None]
    got = one(spark, rush_hour_flag(F.col("h")), "h int", *[(h,) for h in hours])
    assert got == [True] * 4 + [False] * 5


def test_strict_air_time(spark):
    texts = ["2024-01-01T08:00:00Z", "2024-01-01T08:00:00+00:00", "2024-01-01T08:00:00.5Z", "junk", "", "N/A", None]
    got = one(spark, parse_air_time(F.col("t")), "t string", *[(t,) for t in texts])
    assert got[0] == dt.datetime(2024, 1, 1, 8, 0)
    assert got[1:] == [None] * 6


def test_iso_traffic_time_keeps_offset_and_micros(spark):
    got = one(spark, parse_traffic_time(F.col("t")), "t string", ("2024-01-01T08:00:00.123456+01:00",), ("junk",))
    assert got == [dt.datetime(2024, 1, 1, 7, 0, 0, 123456), None]


def test_utc_keys_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2024-01-01T23:30:00Z",)], "t string").select(parse_air_time(F.col("t")).alias("ts"))
        row = df.select(utc_date_key(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("h")).first()
        assert (row["d"], row["h"]) == (dt.date(2024, 1, 1), 23)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_air_validity_bounds(spark):
    rows = [(v,) for v in (0.0, 1000.0, -0.1, 1000.1, float("nan"), None)]
    df = spark.createDataFrame(rows, "value double").withColumns(
        {"measured_at_utc": F.current_timestamp(), "location_id": F.lit("1")}
    )
    kept = sorted(r["value"] for r in cleanse.filter_valid_air(df).collect())
    assert kept == [0.0, 1000.0]


def test_traffic_validity_bounds(spark):
    rows = [("c", 0.1, 8), ("c", 0.0, 8), ("c", -5.0, 8), ("c", None, 8), (None, 10.0, 8), ("c", 10.0, None)]
    df = spark.createDataFrame(rows, "station_id string, currentSpeed double, hour int")
    kept = [r["currentSpeed"] for r in cleanse.filter_valid_traffic(df).collect()]
    assert kept == [0.1]


def _air(spark, rows):
    # Made-up readings for the test.
    data = [
        (str(loc), None, "London", "pm25", v, "ug/m3", (f"2024-01-01T{t}:00Z", None), (lat, lon))
        for loc, t, v, lat, lon in rows
    ]
    return spark.createDataFrame(data, AIR_RECORD)


def _traffic(spark, rows):
    # Made-up road samples for the test.
    data = [
        (key, lat, lon, 8, f"2024-01-01T{t}:00.000000+00:00", s, f, None, None, None, "false")
        for key, lat, lon, t, s, f in rows
    ]
    return spark.createDataFrame(data, TRAFFIC_RECORD)


def test_small_end_to_end_case(spark):
    air = _air(
        spark,
        [
            (1, "08:10", 6.0, 51.5074, -0.1276),
            (1, "08:40", 12.0, 51.5074, -0.1276),
            (2, "08:15", 35.4, 51.5074, -0.1276),
            (1, "09:10", 45.4, 51.5074, -0.1276),
        ],
    )
    traffic = _traffic(
        spark,
        [("51.51_-0.13", 51.5074, -0.1276, "08:05", 30.0, 60.0), ("51.51_-0.13", 51.50992, -0.1276, "08:05", 45.0, 60.0)],
    )
    silver_air = cleanse.clean_air(air)
    silver_traffic = cleanse.clean_traffic(traffic)
    assert silver_air.count() == 3
    gold = [tuple(r) for r in build_gold(silver_air, silver_traffic).collect()]
    # Sensor 1 keeps its 08:40 reading; the two samples tie on time, so the
    # greater sample latitude (51.50992, 45 of 60 km/h) is the kept one.
    assert gold == [("51.51_-0.13", dt.date(2024, 1, 1), 8, 75.0, 23.7, 100.0, 2, 45.0, 0.25, True, 1)]


def test_dedup_is_idempotent(spark):
    air = _air(spark, [(1, "08:10", 6.0, 51.5, -0.1), (1, "08:40", 12.0, 51.5, -0.1), (1, "08:40", 12.0, 51.5, -0.1)])
    once = cleanse.clean_air(air)
    twice = cleanse.latest_per_sensor_hour(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_sin_cos_features(spark):
    from smogcell.operators.model import feature_columns

    df = spark.createDataFrame([(0,), (6,)], "h int")
    f = feature_columns(F.lit(1.0), F.lit(0.1), F.lit(True), F.col("h"))
    rows = df.select(f["hour_sin"].alias("s"), f["hour_cos"].alias("c")).collect()
    assert math.isclose(rows[0]["s"], 0.0, abs_tol=1e-12) and math.isclose(rows[0]["c"], 1.0)
    assert math.isclose(rows[1]["s"], 1.0) and math.isclose(rows[1]["c"], 0.0, abs_tol=1e-12)


def test_conform_schema_types_and_missing_fields(spark):
    from pyspark.sql import types as T

    from smogcell.operators.cleanse import conform_schema

    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.IntegerType())])
    df = spark.createDataFrame([(1, True, "x"), (None, False, "y")], "a bigint, b boolean, z string")
    rows = [tuple(r) for r in conform_schema(df, schema).collect()]
    assert rows == [(1.0, "true", None), (None, "false", None)]


def test_run_stamp_and_hour_start_are_utc(spark):
    from smogcell.functions import utc_hour_start, utc_run_stamp

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2026-03-02T06:51:31.837429+00:00",)], "t string")
        ts = parse_traffic_time(F.col("t"))
        row = df.select(utc_run_stamp(ts).alias("a"), utc_run_stamp(utc_hour_start(ts)).alias("b")).first()
        assert (row["a"], row["b"]) == ("20260302T065131", "20260302T060000")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sensor_offsets_against_hand_values(spark):
    from smogcell.operators.reports import sensor_offsets

    # Made-up silver rows for the test: three sensors share one cell-hour, one is alone,
    # and one reading has no coordinates (cell '').
    rows = [
        ("a", "51.5_-0.1", dt.date(2024, 1, 1), 8, 10.0),
        ("b", "51.5_-0.1", dt.date(2024, 1, 1), 8, 20.0),
        ("c", "51.5_-0.1", dt.date(2024, 1, 1), 8, 30.0),
        ("a", "51.5_-0.1", dt.date(2024, 1, 1), 9, 50.0),
        ("d", "", dt.date(2024, 1, 1), 8, 99.0),
        ("e", "", dt.date(2024, 1, 1), 8, 1.0),
    ]
    df = spark.createDataFrame(rows, "location_id string, station_id string, date_key date, hour int, value double")
    got = {r["location_id"]: (r["shared_hours"], r["mean_offset"], r["mean_abs_offset"])
           for r in sensor_offsets(df).collect()}
    assert got == {"a": (1, -15.0, 15.0), "b": (1, 0.0, 0.0), "c": (1, 15.0, 15.0)}
