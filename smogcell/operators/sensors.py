"""Sensors that behave oddly: single readings that stand out, and offsets from the city that change for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPIKE_HOURS = 12
#: Readings beyond so many deviations are spikes; the second factor turns a median deviation into a standard one.
SPIKE_LIMIT = 3 * 1.4826
#: What a further cut must save in squared deviations.
CUT_PENALTY = 10.0


def median(values: Column) -> Column:
    """Median of an array: its middle value, or the mean of the two middle ones; null if it is empty."""
    middle = lambda v: (F.get(v, F.floor((F.size(v) - 1) / 2).cast("int")) + F.get(v, F.floor(F.size(v) / 2).cast("int"))) / 2
    return F.get(F.transform(F.array(F.sort_array(values)), middle), F.lit(0))


def spikes(silver_air: DataFrame, hours: int = SPIKE_HOURS) -> DataFrame:
    """Readings far from the median of the sensor's readings up to ``hours`` hours before and after.

    Far means more than `SPIKE_LIMIT` times the median distance from that median. A sensor has one
    row per hour, so a neighbourhood holds ``2 * hours + 1`` rows at most.
    """
    nearby = Window.partitionBy("location_id").orderBy("_at").rangeBetween(-hours, hours)
    rows = silver_air.select("location_id", "date_key", "hour", "value", (F.unix_date("date_key").cast("long") * 24 + F.col("hour")).alias("_at"))
    rows = rows.withColumn("_values", F.collect_list("value").over(nearby)).withColumn("median_value", median(F.col("_values")))
    rows = rows.withColumn("spread", median(F.transform("_values", lambda v: F.abs(v - F.col("median_value")))))
    return rows.where(F.abs(F.col("value") - F.col("median_value")) > SPIKE_LIMIT * F.col("spread")).select(
        "location_id", "date_key", "hour", "value", "median_value", "spread")


def daily_offsets(silver_air: DataFrame) -> DataFrame:
    """Per sensor and date the median offset from the mean of the city's other sensors in the same hour."""
    hour = ("city", "date_key", "hour")
    totals = silver_air.groupBy(*hour).agg(F.sum("value").alias("_sum"), F.count("*").alias("_n")).where("_n > 1")
    same_city = F.col("a.city").eqNullSafe(F.col("t.city"))
    shared = silver_air.alias("a").join(totals.alias("t"), same_city & (F.col("a.date_key") == F.col("t.date_key")) & (F.col("a.hour") == F.col("t.hour")))
    offset = F.col("value") - (F.col("_sum") - F.col("value")) / (F.col("_n") - 1)
    # A day has 24 hours at most, so the lists stay short.
    return shared.groupBy("location_id", "a.date_key").agg(median(F.collect_list(offset)).alias("offset"))


def best_cuts(values: np.ndarray, penalty: float = CUT_PENALTY) -> list[int]:
    """Places at which to cut a series so that squared deviations from the segments' means, plus a penalty per cut, are least.

    Prefix sums give the cost of any segment at once. Of equally good divisions the one with fewer cuts wins.
    """
    n, centred = len(values), values - np.mean(values)
    sums, squares = np.r_[0, np.cumsum(centred)], np.r_[0, np.cumsum(centred * centred)]
    cost, cuts, last = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for end in range(1, n + 1):
        start = np.arange(end)
        within = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + np.maximum(within, 0) + np.where(start > 0, penalty, 0)
        equal = np.flatnonzero(total <= total.min() + 1e-9)
        best = equal[np.argmin(cuts[equal] + (equal > 0))]
        cost[end], cuts[end], last[end] = total[best], cuts[best] + (best > 0), best
    found, at = [], int(last[n]) if n else 0
    while at:
        found.append(at)
        at = int(last[at])
    return found[::-1]


def offset_shifts(silver_air: DataFrame, penalty: float = CUT_PENALTY) -> DataFrame:
    """Dates at which a sensor's offset from its city changed, with the mean offsets before and after.

    A sensor's series has one value per date and is cut in one task; its length is bounded by the calendar.
    """
    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date_key")
        values = days["offset"].to_numpy()
        edges = [0, *best_cuts(values, penalty), len(values)]
        means = [round(float(np.mean(values[a:b])), 6) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        lengths = np.diff(edges)
        return pd.DataFrame({"location_id": days["location_id"].iloc[0], "shift_date": days["date_key"].to_numpy(object)[edges[1:-1]],
                             "offset_before": means[:-1], "offset_after": means[1:], "days_before": lengths[:-1], "days_after": lengths[1:]})

    return daily_offsets(silver_air).groupBy("location_id").applyInPandas(
        shifts, "location_id string, shift_date date, offset_before double, offset_after double, days_before long, days_after long")
