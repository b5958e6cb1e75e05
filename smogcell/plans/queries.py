"""Named queries over a folder of landed feed tables.

Each function takes ``(spark, folder)``, reads the feeds it needs from
``folder`` and returns a lazy DataFrame with the query's documented columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcell.functions import (
    cell_key,
    congestion_index as congestion_rule,
    parse_air_time,
    parse_traffic_time,
    pm25_to_aqi as aqi_rule,
    rush_hour_flag as rush_rule,
    utc_date_key,
    utc_hour,
)
from smogcell.operators import cleanse, gold as gold_ops, quality, reports, timing
from smogcell.plans import layers
from smogcell.schemas import GOLD, GOLD_KEYS
from smogcell.session import job_folder
from smogcell.sources.layers import publish
from smogcell.sources.tables import read_feed

# --------------------------------------------------------------- column rules


def cell_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Cell key of every distinct (latitude, longitude) of the air records."""
    coords = layers.air_records(spark, folder).select(
        F.col("coordinates.latitude").alias("latitude"), F.col("coordinates.longitude").alias("longitude")
    ).distinct()
    return coords.withColumn("station_id", cell_key(F.col("latitude"), F.col("longitude")))


def time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """UTC date and hour of every distinct parsed air reading time."""
    times = layers.air_records(spark, folder).select(parse_air_time(F.col("date.utc")).alias("measured_at_utc"))
    times = times.filter(F.col("measured_at_utc").isNotNull()).distinct()
    return times.withColumns(
        {"date_key": utc_date_key(F.col("measured_at_utc")), "hour": utc_hour(F.col("measured_at_utc"))}
    )


def congestion_index(spark: SparkSession, folder: str) -> DataFrame:
    """Congestion index of every distinct moving (current, free-flow) speed pair."""
    seg = cleanse.unnest_records(layers.traffic_runs(spark, folder), "segments")
    pairs = seg.select(
        F.col("currentSpeed").cast("double").alias("currentSpeed"),
        F.col("freeFlowSpeed").cast("double").alias("freeFlowSpeed"),
    ).filter(F.col("currentSpeed") > 0).distinct()
    return pairs.withColumn("congestion_index", congestion_rule(F.col("currentSpeed"), F.col("freeFlowSpeed")))


def rush_hour_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Rush-hour flag of every distinct landed segment hour."""
    seg = cleanse.unnest_records(layers.traffic_runs(spark, folder), "segments")
    hours = seg.select(F.col("hour").cast("int").alias("hour")).distinct()
    return hours.withColumn("is_rush_hour", rush_rule(F.col("hour")))


def pm25_to_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """AQI of every distinct in-range PM2.5 value."""
    values = layers.air_records(spark, folder).select("value")
    values = values.filter(~F.isnan("value") & F.col("value").between(0.0, 1000.0)).distinct()
    return values.withColumn("aqi", aqi_rule(F.col("value")))


def parse_air_times(spark: SparkSession, folder: str) -> DataFrame:
    """Strict UTC parse of every distinct air reading time text."""
    texts = layers.air_records(spark, folder).select(F.col("date.utc").alias("utc_text"))
    texts = texts.filter(F.col("utc_text").isNotNull()).distinct()
    return texts.withColumn("measured_at_utc", parse_air_time(F.col("utc_text")))


def parse_traffic_times(spark: SparkSession, folder: str) -> DataFrame:
    """ISO-8601 parse of every distinct traffic capture time text."""
    seg = cleanse.unnest_records(layers.traffic_runs(spark, folder), "segments")
    texts = seg.select("captured_at").filter(F.col("captured_at").isNotNull()).distinct()
    return texts.withColumn("captured_at_utc", parse_traffic_time(F.col("captured_at")))


# ------------------------------------------------------------- cleansing steps


def flatten_air_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Air records with reading time text and coordinates lifted to columns."""
    flat = cleanse.flatten_readings(layers.air_records(spark, folder))
    return flat.select(
        "run_ts", "location_id", "location_name", "city", "parameter", "value", "unit",
        "measured_at_utc_text", "lat", "lon",
    )


def filter_valid_air(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened, strictly parsed air records that are complete and within 0-1000 ug/m3."""
    flat = cleanse.flatten_readings(layers.air_records(spark, folder)).transform(cleanse.parse_air_times)
    return flat.transform(cleanse.filter_valid_air).select(
        "run_ts", "location_id", "location_name", "city", "parameter", "value", "unit",
        "measured_at_utc", "lat", "lon",
    )


def conform_air_records(spark: SparkSession, folder: str) -> DataFrame:
    """Air records with the declared record types (location_id as text)."""
    return cleanse.conform_air(layers.air_records(spark, folder).drop("run_ts"))


def unnest_traffic_segments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed traffic segment, fields as landed; documents landed twice count twice."""
    return cleanse.unnest_records(layers.traffic_runs(spark, folder), "segments")


def conform_traffic_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic segments with the 11 declared types; road class and polyline dropped."""
    return cleanse.traffic_segments(layers.traffic_runs(spark, folder))


def filter_valid_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Declared-type segments with parsed capture time that are complete and moving."""
    seg = cleanse.traffic_segments(layers.traffic_runs(spark, folder)).transform(cleanse.parse_traffic_times)
    return seg.transform(cleanse.filter_valid_traffic).select(
        "station_id", "sample_lat", "sample_lon", "hour", "captured_at", "currentSpeed", "freeFlowSpeed"
    )


def _published(spark: SparkSession, df: DataFrame, layer: str, table: str, folder: str) -> DataFrame:
    """Write ``df`` as ``table`` in the layer's folder for ``folder``, replacing it; return the written rows."""
    return publish(df, f"{job_folder(spark, layer, folder)}/{table}")


def silver_air(spark: SparkSession, folder: str) -> DataFrame:
    """Silver air: the latest valid reading per sensor and UTC hour, written as Parquet."""
    return _published(spark, layers.silver_air(spark, folder), "silver", "silver_air", folder)


def silver_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Silver traffic: one kept moving sample per landed cell key and UTC hour, written as Parquet."""
    return _published(spark, layers.silver_traffic(spark, folder), "silver", "silver_traffic", folder)


def rekey_traffic_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Landed traffic cell keys against keys recomputed from the sample points."""
    seg = cleanse.unnest_records(layers.traffic_runs(spark, folder), "segments")
    return quality.rekey_stations(seg)


# ------------------------------------------------------------------ aggregates


def air_cell_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly air aggregates per grid cell."""
    return layers.air_cell_hourly(spark, folder)


def traffic_cell_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly traffic aggregates per landed cell key."""
    return layers.traffic_cell_hourly(spark, folder)


def traffic_cell_hourly_all_samples(spark: SparkSession, folder: str) -> DataFrame:
    """True hourly traffic means over every distinct valid sample of a cell-hour."""
    seg = cleanse.traffic_segments(layers.traffic_runs(spark, folder), keep=("run_ts",))
    return gold_ops.traffic_hourly_all_samples(cleanse.valid_traffic(seg))


def cell_neighbour_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic of each cell-hour beside the air of the adjacent cells: how far do congestion effects spread?"""
    return gold_ops.neighbour_pairs(layers.traffic_cell_hourly(spark, folder), layers.air_cell_hourly(spark, folder))


def gold_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: hourly air and traffic aggregates joined per grid cell, written as Parquet."""
    return _published(spark, layers.gold(spark, folder), "gold", "gold", folder)


def sensor_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """The latest silver reading of each sensor."""
    return reports.sensor_latest_reading(layers.silver_air(spark, folder))


def city_daily_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Daily AQI per city from silver sensor-hours."""
    return reports.city_daily_aqi(layers.silver_air(spark, folder))


def aqi_band_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor-hours per AQI range, per city and UTC date."""
    return reports.aqi_band_hours(layers.silver_air(spark, folder))


def closure_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell and UTC date: sampled hours and hours with a closed or stopped road."""
    segments = cleanse.traffic_segments(layers.traffic_runs(spark, folder)).transform(cleanse.parse_traffic_times)
    return reports.closure_hours(segments)


def sensor_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: mean PM2.5 offset from the other sensors of its cell in the same hours."""
    return reports.sensor_offsets(layers.silver_air(spark, folder))


def sensor_hour_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: span of valid hours and the hours without a reading."""
    return reports.sensor_hour_gaps(layers.silver_air(spark, folder))


def cell_pairing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell: hours with air data, traffic data and both."""
    return reports.cell_pairing_coverage(
        layers.air_cell_hourly(spark, folder), layers.traffic_cell_hourly(spark, folder)
    )


# --------------------------------------------------------------- gold reports


def rush_hour_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rush versus non-rush hours: mean AQI (1 decimal) and congestion (3 decimals)."""
    return reports.rush_hour_summary(layers.gold(spark, folder))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean AQI and congestion per UTC hour of day."""
    return reports.hourly_profile(layers.gold(spark, folder))


def rush_hour_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Mean AQI per rush-hour label."""
    return reports.rush_hour_labelled(layers.gold(spark, folder))


def worst_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of day ranked by mean AQI, worst first."""
    return reports.worst_hours(layers.gold(spark, folder))


def gold_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 gold rows in key order."""
    return reports.preview(layers.gold(spark, folder), 20)


def congestion_aqi_points(spark: SparkSession, folder: str) -> DataFrame:
    """Congestion against AQI for every gold row."""
    return reports.congestion_aqi_points(layers.gold(spark, folder))


def describe_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the numeric gold columns, exact quartiles."""
    return reports.describe_numeric(layers.gold(spark, folder), exact=True)


def describe_gold_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the numeric gold columns, sketch-based quartiles."""
    return reports.describe_numeric(layers.gold(spark, folder), exact=False)


def gold_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations among the main gold measures, all ordered pairs."""
    return reports.correlation_matrix(layers.gold(spark, folder))


def gold_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell and UTC date: daily gold measures with the rush and non-rush split."""
    return reports.gold_daily_rollup(layers.gold(spark, folder))


def cell_rush_hour_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell: how much worse the air is in rush hours."""
    return reports.cell_rush_hour_gap(layers.gold(spark, folder))


# --------------------------------------------------------------- data quality


def rejected_air_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed air row silver air does not keep, with the reason; written beside silver air."""
    rejected = quality.rejected_air_rows(layers.air_records(spark, folder, row_identity=True))
    return _published(spark, rejected, "silver", "rejected_air_rows", folder)


def rejected_traffic_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed traffic segment silver traffic does not keep, with the reason; written beside silver traffic."""
    rejected = quality.rejected_traffic_segments(layers.traffic_runs(spark, folder, row_identity=True))
    return _published(spark, rejected, "silver", "rejected_traffic_segments", folder)


def sensor_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed sensor id: rows kept and rejected per reason."""
    return quality.sensor_quality_report(layers.air_records(spark, folder))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings landed more than once and whether their copies agree."""
    return quality.duplicate_landings(layers.air_records(spark, folder))


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Air rows whose reading time precedes their run's seven-day window."""
    return quality.late_landings(layers.air_records(spark, folder))


def row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each ETL stage per feed.

    One pass counts a feed's landed and valid rows. Silver and gold rows are sums over the
    hourly aggregates of both feeds, which are joined once.
    """
    flat = layers.air_records(spark, folder).transform(cleanse.flatten_readings).transform(cleanse.parse_air_times)
    segments = cleanse.traffic_segments(layers.traffic_runs(spark, folder)).transform(cleanse.parse_traffic_times)

    def stages(*counts: tuple[str, str, str]) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(feed).alias("feed"), F.lit(stage).alias("stage"), F.expr(rows).alias("rows"))
                                  for feed, stage, rows in counts]))

    def landed(rows: DataFrame, valid: Column, feed: str) -> DataFrame:
        counted = rows.agg(F.count(F.lit(1)).alias("raw"), F.count_if(F.coalesce(valid, F.lit(False))).alias("valid"))
        return counted.select(stages((feed, "raw", "raw"), (feed, "valid", "valid"), (feed, "removed", "raw")))

    hours = layers.air_cell_hourly(spark, folder).join(layers.traffic_cell_hourly(spark, folder), list(GOLD_KEYS), "full")
    kept = hours.agg(F.coalesce(F.sum("sensor_readings"), F.lit(0)).alias("air"), F.coalesce(F.sum("traffic_samples"), F.lit(0)).alias("traffic"),
                     F.count_if(F.col("sensor_readings").isNotNull() & F.col("traffic_samples").isNotNull()).alias("gold"))
    parts = (landed(flat, cleanse.valid_air_condition(), "air"), landed(segments, cleanse.valid_traffic_condition(), "traffic"),
             kept.select(stages(("air", "silver", "air"), ("air", "removed", "-air"), ("traffic", "silver", "traffic"),
                                ("traffic", "removed", "-traffic"), ("gold", "rows", "gold"), ("gold", "columns", f"{len(GOLD.fields)}L"))))
    return reduce(DataFrame.union, parts).groupBy("feed", "stage").agg(F.sum("rows").alias("rows"))


# -------------------------------------------------------------- air over time


def city_local_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Air and traffic by local hour of day in each monitored city: rush hours follow local time."""
    return timing.city_local_hours(layers.silver_air(spark, folder), layers.silver_traffic(spark, folder), read_feed(spark, folder, "city_boxes"))


def congestion_lag_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How long after congestion the air of a cell gets worse: correlations at delays of 0 to 12 hours."""
    return timing.congestion_lag_effect(layers.air_cell_hourly(spark, folder), layers.traffic_cell_hourly(spark, folder))


def polluted_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every spell of consecutive hours with bad air in a cell, its peak, and the traffic during it."""
    return timing.polluted_spells(layers.air_cell_hourly(spark, folder), layers.traffic_cell_hourly(spark, folder))
