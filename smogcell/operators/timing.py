"""When the air is bad, and how that follows traffic: local rush hours, delayed effects, polluted spells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcell.functions import rush_hour_flag
from smogcell.functions.keys import cell_position
from smogcell.operators.ingest import box_edges
from smogcell.operators.reports import pair_correlation
from smogcell.schemas import GOLD_KEYS

MOST_LAG_HOURS = 12
BAD_AQI = 100


def _offset_seconds(offset: Column) -> Column:
    """Seconds of an offset such as ``+05:30``."""
    part = lambda i: F.regexp_extract(offset, r"\A\s*([+-])([0-9]{2}):?([0-9]{2})\s*\z", i)
    return F.when(part(1) == "-", -1).otherwise(1) * (part(2).try_cast("int") * 3600 + part(3).try_cast("int") * 60)


def city_local_hours(silver_air: DataFrame, silver_traffic: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per city box and local hour of day: mean AQI and congestion of what was measured inside.

    Rows belong to every box around their position, edges included. Boxes are first laid out on
    whole degrees, so that rows meet them by equal keys. Rows without a position or time, and
    boxes without edges or a readable offset, take no part.
    """
    whole = lambda c: F.floor(c).cast("int")
    placed = boxes.select("box_id", "city", _offset_seconds(F.col("utc_offset")).alias("offset"), *box_edges())
    placed = placed.withColumn("lat_degree", F.explode(F.sequence(whole("min_lat"), whole("max_lat")))).withColumn(
        "lon_degree", F.explode(F.sequence(whole("min_lon"), whole("max_lon"))))
    nothing = F.lit(None).cast("double")
    rows = silver_air.select("lat", "lon", F.col("measured_at_utc").alias("at"), "aqi", nothing.alias("congestion_index"), F.lit(True).alias("is_air"))
    rows = rows.unionByName(silver_traffic.select(
        F.col("sample_lat").alias("lat"), F.col("sample_lon").alias("lon"), F.col("captured_at").alias("at"),
        nothing.alias("aqi"), "congestion_index", F.lit(False).alias("is_air")))
    inside = rows.withColumns({"lat_degree": whole("lat"), "lon_degree": whole("lon")}).join(placed, ["lat_degree", "lon_degree"]).where(
        "lat between min_lat and max_lat and lon between min_lon and max_lon")
    local_hour = F.pmod(F.floor((F.unix_seconds("at") + F.col("offset")) / 3600), F.lit(24)).cast("int")
    hours = inside.withColumn("local_hour", local_hour).where("local_hour is not null").groupBy("box_id", "city", "local_hour").agg(
        F.avg("aqi").alias("mean_aqi"), F.count_if("is_air").alias("sensor_hours"),
        F.avg("congestion_index").alias("mean_congestion"), F.count_if(~F.col("is_air")).alias("traffic_samples"))
    return hours.select("box_id", "city", "local_hour", rush_hour_flag(F.col("local_hour")).alias("is_rush_hour"),
                        "mean_aqi", "sensor_hours", "mean_congestion", "traffic_samples")


def _hour_number() -> Column:
    """Hours since 1970 of a row's ``date_key`` and ``hour``."""
    return F.unix_date("date_key").cast("long") * 24 + F.col("hour")


def congestion_lag_effect(air_hours: DataFrame, traffic_hours: DataFrame, most_hours: int = MOST_LAG_HOURS) -> DataFrame:
    """Per delay of 0 to ``most_hours`` hours: how a cell's congestion and its later mean AQI correlate.

    Every delay has a row; ``r`` is null with fewer than two pairs or if either side never changes.
    """
    lags = air_hours.sparkSession.range(most_hours + 1).select(F.col("id").cast("int").alias("lag_hours"))
    earlier = traffic_hours.where("hour between 0 and 23").select(
        "station_id", _hour_number().alias("then"), "avg_congestion_index",
        F.explode(F.sequence(F.lit(0), F.lit(most_hours))).alias("lag_hours"))
    pairs = earlier.withColumn("at", F.col("then") + F.col("lag_hours")).join(
        air_hours.select("station_id", _hour_number().alias("at"), "avg_aqi"), ["station_id", "at"])
    found = pairs.groupBy("lag_hours").agg(F.count("*").alias("pairs"),
                                           pair_correlation(F.col("avg_congestion_index"), F.col("avg_aqi")).alias("r"))
    return lags.join(found, "lag_hours", "left").select("lag_hours", F.coalesce("pairs", F.lit(0)).alias("pairs"), "r")


def bad_hours(air_hours: DataFrame, limit: float = BAD_AQI) -> DataFrame:
    """Hours in which a cell's mean AQI lies above ``limit``; keys that hold no position mix unrelated places and are left out."""
    return air_hours.where(cell_position(F.col("station_id"))[0].isNotNull() & (F.round("avg_aqi", 6) > limit))


def spells_of(bad: DataFrame, *more: Column) -> DataFrame:
    """Unbroken runs of bad hours per cell, with further aggregates if given.

    An hour without air data ends a spell. A cell has one row per hour, so what a task sorts is
    bounded by the calendar.
    """
    in_order = Window.partitionBy("station_id").orderBy("at")
    spells = bad.withColumn("at", _hour_number()).withColumn("spell", F.col("at") - F.row_number().over(in_order))
    start = lambda hour: F.timestamp_seconds(hour * 3600)
    return spells.groupBy("station_id", "spell").agg(
        start(F.min("at")).alias("first_hour"), start(F.max("at")).alias("last_hour"), F.count("*").alias("hours"),
        F.avg("avg_aqi").alias("mean_aqi"), F.max("max_aqi").alias("peak_aqi"), *more).drop("spell")


def polluted_spells(air_hours: DataFrame, traffic_hours: DataFrame, limit: float = BAD_AQI) -> DataFrame:
    """Unbroken runs of hours in which a cell's mean AQI lies above ``limit``, with their traffic."""
    traffic = traffic_hours.select(*GOLD_KEYS, "avg_congestion_index", F.lit(True).alias("driven"))
    return spells_of(bad_hours(air_hours, limit).join(traffic, list(GOLD_KEYS), "left"),
                     F.count("driven").alias("traffic_hours"), F.avg("avg_congestion_index").alias("mean_congestion"))
