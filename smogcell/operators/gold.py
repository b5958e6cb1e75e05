"""Hourly aggregates per grid cell and their one-to-one join: the gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcell.functions.keys import cell_position
from smogcell.schemas import GOLD, GOLD_KEYS


def air_hourly(silver_air: DataFrame) -> DataFrame:
    """Per (station_id, date_key, hour): mean of rounded per-reading AQI, mean PM2.5,
    maximum AQI and the number of sensor-hours.

    Partial aggregation shrinks hot cells (such as ``''``, readings without
    coordinates) before the shuffle.
    """
    return silver_air.groupBy(*GOLD_KEYS).agg(
        F.avg("aqi").alias("avg_aqi"),
        F.avg("value").alias("avg_pm25"),
        F.max("aqi").alias("max_aqi"),
        F.count(F.lit(1)).alias("sensor_readings"),
    )


def traffic_hourly(silver_traffic: DataFrame) -> DataFrame:
    """Per (station_id, date_key, hour): mean speed, mean congestion, the rush-hour flag
    (constant within an hour) and the number of samples."""
    return silver_traffic.groupBy(*GOLD_KEYS).agg(
        F.avg("currentSpeed").alias("avg_speed_kmph"),
        F.avg("congestion_index").alias("avg_congestion_index"),
        F.bool_or("is_rush_hour").alias("is_rush_hour"),
        F.count(F.lit(1)).alias("traffic_samples"),
    )


def traffic_hourly_all_samples(valid_segments: DataFrame) -> DataFrame:
    """True hourly traffic means over every distinct valid sample of a cell-hour.

    Identical segments of a document landed twice (same ``run_ts``) count once.
    """
    sample_cols = [
        "run_ts", "station_id", "sample_lat", "sample_lon", "hour", "captured_at", "currentSpeed",
        "freeFlowSpeed", "currentTravelTime", "freeFlowTravelTime", "confidence", "roadClosure",
    ]
    distinct = valid_segments.select(*sample_cols, "date_key", "congestion_index", "is_rush_hour").distinct()
    return traffic_hourly(distinct)


def join_hourly(air: DataFrame, traffic: DataFrame) -> DataFrame:
    """Inner equi-join on (station_id, date_key, hour); null keys and one-sided hours drop out.

    Both inputs are already hash-partitioned on the join keys by their aggregates,
    so the join adds no shuffle; AQE may still switch to a broadcast at run time.
    """
    joined = air.join(traffic, list(GOLD_KEYS), "inner")
    return joined.select(*[F.col(f.name).cast(f.dataType) for f in GOLD.fields])


def build_gold(silver_air: DataFrame, silver_traffic: DataFrame) -> DataFrame:
    """The 11-column gold table from the two silver layers."""
    return join_hourly(air_hourly(silver_air), traffic_hourly(silver_traffic))


def neighbour_pairs(traffic_hours: DataFrame, air_hours: DataFrame) -> DataFrame:
    """Each cell-hour of traffic with the air of the up to eight cells around it in the same hour.

    ``lat_step`` and ``lon_step`` say where the air cell lies, in hundredths of a degree.
    Every traffic cell-hour asks for its eight neighbours by position, so the join is on
    equal keys; keys without two numbers (the hot ``''`` among them) leave before it.
    """
    steps = [F.struct(F.lit(i).alias("lat_step"), F.lit(j).alias("lon_step"))
             for i in (-1, 0, 1) for j in (-1, 0, 1) if (i, j) != (0, 0)]
    lat, lon = cell_position(F.col("station_id"))
    asked = traffic_hours.withColumns({"_lat": lat, "_lon": lon}).filter("_lat is not null").select("*", F.inline(F.array(*steps)))
    asked = asked.withColumns({"_lat": F.col("_lat") + F.col("lat_step"), "_lon": F.col("_lon") + F.col("lon_step")})
    air = air_hours.withColumns({"_lat": lat, "_lon": lon}).filter("_lat is not null").withColumnRenamed("station_id", "neighbour_id")
    return asked.join(air, ["date_key", "hour", "_lat", "_lon"]).select(
        *GOLD_KEYS, "neighbour_id", "lat_step", "lon_step", "avg_speed_kmph", "avg_congestion_index", "is_rush_hour",
        "avg_aqi", "avg_pm25", "sensor_readings",
    )
