"""Declared schemas of the landed records, the silver layers and gold."""

from __future__ import annotations

from pyspark.sql import types as T

DATE_STRUCT = T.StructType(
    [T.StructField("utc", T.StringType()), T.StructField("local", T.StringType())]
)
COORDINATES_STRUCT = T.StructType(
    [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)

# Air record as declared for the ETL (location_id is text).
AIR_RECORD = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("date", DATE_STRUCT),
        T.StructField("coordinates", COORDINATES_STRUCT),
    ]
)

# Traffic record as declared for the ETL (speeds and times as doubles).
TRAFFIC_RECORD = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("sample_lat", T.DoubleType()),
        T.StructField("sample_lon", T.DoubleType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("captured_at", T.StringType()),
        T.StructField("currentSpeed", T.DoubleType()),
        T.StructField("freeFlowSpeed", T.DoubleType()),
        T.StructField("currentTravelTime", T.DoubleType()),
        T.StructField("freeFlowTravelTime", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("roadClosure", T.StringType()),
    ]
)

# Landing envelopes: one JSON document per run (or per shard of a run).
AIR_ENVELOPE = T.StructType(
    [
        T.StructField("run_ts", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("measurements", T.ArrayType(AIR_RECORD)),
    ]
)
TRAFFIC_ENVELOPE = T.StructType(
    [
        T.StructField("run_ts", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("segments", T.ArrayType(TRAFFIC_RECORD)),
    ]
)

GOLD_KEYS = ("station_id", "date_key", "hour")

SILVER_AIR = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("measured_at_utc", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("aqi", T.DoubleType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("date_key", T.DateType()),
    ]
)
SILVER_TRAFFIC = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("date_key", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("sample_lat", T.DoubleType()),
        T.StructField("sample_lon", T.DoubleType()),
        T.StructField("currentSpeed", T.DoubleType()),
        T.StructField("freeFlowSpeed", T.DoubleType()),
        T.StructField("congestion_index", T.DoubleType()),
        T.StructField("is_rush_hour", T.BooleanType()),
    ]
)

GOLD = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("date_key", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("avg_aqi", T.DoubleType()),
        T.StructField("avg_pm25", T.DoubleType()),
        T.StructField("max_aqi", T.DoubleType()),
        T.StructField("sensor_readings", T.LongType()),
        T.StructField("avg_speed_kmph", T.DoubleType()),
        T.StructField("avg_congestion_index", T.DoubleType()),
        T.StructField("is_rush_hour", T.BooleanType()),
        T.StructField("traffic_samples", T.LongType()),
    ]
)

# DDL of the registered gold table.
GOLD_DDL = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in GOLD.fields)

MODEL_PARAMETERS = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
    ]
)
