"""Totals and distributions at several levels: subtotals in one pass, and quartiles from stored daily summaries."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcell.functions import rush_hour_flag
from smogcell.schemas import GOLD_KEYS

RANGE_DAYS = (7, 28)
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def subtotals(silver_air: DataFrame, traffic_hours: DataFrame) -> DataFrame:
    """Air and traffic by city, date, hour and rush hour, at each of the 12 levels that these span.

    A column that a level does not split by is null; levels by hour show its rush-hour flag too.
    """
    rows = silver_air.join(traffic_hours.select(*GOLD_KEYS, "avg_congestion_index", F.lit(True).alias("driven")), list(GOLD_KEYS), "left").select(
        "city", "date_key", rush_hour_flag(F.col("hour")).alias("is_rush_hour"), "hour", "location_id", "aqi", "avg_congestion_index", "driven")
    levels = [[F.col(c) for c in (*city, *date, *time)]
              for city, date, time in product((("city",), ()), (("date_key",), ()), (("is_rush_hour", "hour"), ("is_rush_hour",), ()))]
    return rows.groupingSets(levels, "city", "date_key", "is_rush_hour", "hour").agg(
        F.count(F.lit(1)).alias("sensor_hours"), F.count_distinct("location_id").alias("sensors"), F.avg("aqi").alias("mean_aqi"),
        F.max("aqi").alias("max_aqi"), F.count("driven").alias("with_traffic"), F.avg("avg_congestion_index").alias("mean_congestion"))


def daily_distributions(silver_air: DataFrame) -> DataFrame:
    """Per city and date how many readings had each AQI, as ``bins`` in ascending order.

    The index has one decimal and ends at 300, so a day has 3,001 bins at most, however many
    readings it has, and summaries of several days add up without loss.
    """
    return silver_air.groupBy("city", "date_key", F.round("aqi", 1).alias("aqi")).agg(F.count("*").alias("readings")).groupBy("city", "date_key").agg(
        F.sum("readings").alias("readings"), F.sort_array(F.collect_list(F.struct("aqi", "readings"))).alias("bins"))


def trailing_quartiles(distributions: DataFrame, days: tuple[int, ...] = RANGE_DAYS) -> DataFrame:
    """AQI quartiles of the ``days`` dates up to each date of a city, from its daily distributions alone.

    A quartile is the smallest AQI that at least so large a share of the readings does not exceed.
    """
    def answer(length: int) -> DataFrame:
        dates = Window.partitionBy("city").orderBy(F.unix_date("date_key")).rangeBetween(1 - length, 0)
        merged = distributions.select("city", F.col("date_key").alias("last_date"), F.lit(length).alias("days"), F.sum("readings").over(dates).alias("readings"),
                                      F.array_sort(F.flatten(F.collect_list("bins").over(dates))).alias("bins"))
        start = F.struct(F.lit(0).cast("long").alias("seen"), *[F.lit(None).cast("double").alias(q) for q in QUARTILES])
        step = lambda s, b: F.struct((s["seen"] + b["readings"]).alias("seen"), *[
            F.coalesce(s[q], F.when(s["seen"] + b["readings"] >= share * F.col("readings"), b["aqi"])).alias(q) for q, share in QUARTILES.items()])
        return merged.withColumn("found", F.aggregate("bins", start, step)).select("city", "last_date", "days", "readings", *[f"found.{q}" for q in QUARTILES])

    found = [answer(length) for length in days]
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]
