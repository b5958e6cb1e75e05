"""Data-quality views: why landed rows were dropped, repeated and late landings, re-keying."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcell.functions import cell_key, parse_air_time, parse_run_stamp
from smogcell.operators.cleanse import (
    AIR_VALUE_RANGE,
    conform_traffic,
    time_key_air,
    latest_per_sensor_hour,
    one_per_cell_hour,
    parse_traffic_times,
    unnest_with_position,
)

AIR_REASONS = ("missing_value", "bad_time", "missing_location", "out_of_range", "superseded")
TRAFFIC_REASONS = ("missing_station", "missing_speed", "missing_hour", "not_moving", "superseded")
KEPT = "kept"
#: Which landed row this is: its Parquet file and its place there.
IDENTITY = ("_file", "_row")
LOOKBACK_DAYS = 7


def _air_invalid_reason() -> Column:
    low, high = AIR_VALUE_RANGE
    value = F.col("value")
    return (
        F.when(value.isNull() | F.isnan(value), "missing_value")
        .when(F.col("measured_at_utc").isNull(), "bad_time")
        .when(F.col("location_id").isNull(), "missing_location")
        .when(~value.between(low, high), "out_of_range")
    )


def _judged_air(records: DataFrame) -> DataFrame:
    """Landed air rows with ``reason``: why they are invalid, null if they are not."""
    rows = records.select(
        "run_ts",
        F.col("location_id").alias("landed_location_id"),
        F.col("location_id").cast("string").alias("location_id"),
        "location_name", "city", "parameter", "value", "unit",
        F.col("date.utc").alias("utc_text"),
        F.col("coordinates.latitude").cast("double").alias("lat"),
        F.col("coordinates.longitude").cast("double").alias("lon"),
        *[c for c in IDENTITY if c in records.columns],
    ).withColumn("measured_at_utc", parse_air_time(F.col("utc_text")))
    return rows.withColumn("reason", _air_invalid_reason())


def _with_superseded(judged: DataFrame, kept: DataFrame, identity: list[str]) -> DataFrame:
    """The invalid rows, and the valid ones that are not among ``kept``.

    Invalid rows come straight from the filter. Valid rows are matched with the kept
    ones by their identity, so no task ever holds a whole sensor-hour or cell-hour.
    """
    superseded = judged.filter(F.col("reason").isNull()).join(kept.select(*identity), identity, "left_anti")
    return judged.filter(F.col("reason").isNotNull()).unionByName(superseded.withColumn("reason", F.lit("superseded")))


def rejected_air_rows(records: DataFrame) -> DataFrame:
    """Every landed air row that silver air does not keep, with the first reason that applies.

    ``records`` must carry the row identity ``_file``/``_row``. Of rows equal in
    every silver column, the one of the earliest run is the kept one.
    """
    judged = _judged_air(records)
    valid = judged.filter(F.col("reason").isNull()).transform(time_key_air)
    rejected = _with_superseded(judged, latest_per_sensor_hour(valid, provenance=True), list(IDENTITY))
    return rejected.select("run_ts", F.col("landed_location_id").alias("location_id"), "utc_text", "value", "reason")


def sensor_quality_report(records: DataFrame) -> DataFrame:
    """Per landed location_id (null included): rows landed, kept, and rejected per reason.

    Silver keeps one row per sensor-hour, so kept rows are counted as distinct hours and
    all other valid rows are superseded.
    """
    judged = _judged_air(records)
    reasons = [r for r in AIR_REASONS if r != "superseded"]
    landed = judged.groupBy(F.col("landed_location_id").alias("location_id")).agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(F.col("reason").isNull()).alias("valid"),
        *[F.count_if(F.coalesce(F.col("reason") == r, F.lit(False))).alias(r) for r in reasons])
    hours = judged.filter(F.col("reason").isNull()).transform(time_key_air).select("landed_location_id", "date_key", "hour").distinct()
    silver = hours.groupBy(F.col("landed_location_id").alias("location_id")).agg(F.count(F.lit(1)).alias("silver"))
    kept = F.coalesce("silver", F.lit(0))
    return landed.join(silver, "location_id", "left").select(
        "location_id", "raw", kept.alias(KEPT), *reasons, (F.col("valid") - kept).alias("superseded"))


def _traffic_invalid_reason() -> Column:
    return (
        F.when(F.col("station_id").isNull(), "missing_station")
        .when(F.col("currentSpeed").isNull(), "missing_speed")
        .when(F.col("hour").isNull(), "missing_hour")
        .when(F.col("currentSpeed") <= 0, "not_moving")
    )


def rejected_traffic_segments(traffic_runs: DataFrame) -> DataFrame:
    """Every landed segment that silver traffic does not keep, with the first reason that applies.

    ``traffic_runs`` must carry ``_file``/``_row``; the element position completes
    the identity. Of identical segments, the one from the earliest run is kept.
    """
    identity = [*IDENTITY, "_pos"]
    seg = unnest_with_position(traffic_runs, "segments", keep=("run_ts", *IDENTITY))
    landed = seg.select(
        "run_ts", *identity,
        F.col("captured_at").alias("landed_captured_at"),
        F.col("currentSpeed").alias("landed_current_speed"),
        *[c for c in seg.columns if c not in ("run_ts", *identity)],
    )
    judged = conform_traffic(
        landed, keep=("run_ts", *identity, "landed_captured_at", "landed_current_speed")
    ).transform(parse_traffic_times).withColumn("reason", _traffic_invalid_reason())
    kept = one_per_cell_hour(judged.filter(F.col("reason").isNull()), provenance=True)
    return _with_superseded(judged, kept, identity).select(
        "run_ts", "sample_lat", "sample_lon", F.col("landed_captured_at").alias("captured_at"), "station_id",
        F.col("landed_current_speed").alias("currentSpeed"), "reason",
    )


def duplicate_landings(records: DataFrame) -> DataFrame:
    """Readings (location_id, exact time text) landed more than once, and whether copies agree.

    The sets of runs and values of one reading are small, and collecting them shuffles each row
    once; distinct counts would shuffle it three times. Adding 0
    makes -0 and 0 one value, and as text all NaN are one.
    """
    keyed = records.filter(F.col("location_id").isNotNull() & F.col("date.utc").isNotNull())
    groups = keyed.groupBy("location_id", F.col("date.utc").alias("utc_text")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.size(F.collect_set("run_ts")).cast("long").alias("runs"),
        F.size(F.collect_set((F.col("value") + 0.0).cast("string"))).cast("long").alias("distinct_values"),
    )
    return groups.filter(F.col("copies") > 1)


def late_landings(records: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Landed rows whose reading time precedes their run's look-back window."""
    t = parse_air_time(F.col("date.utc"))
    run = parse_run_stamp(F.col("run_ts"))
    micros = F.unix_micros(run) - F.unix_micros(t)
    late = records.select("run_ts", "location_id", F.col("date.utc").alias("utc_text"), micros.alias("_lag"))
    return late.filter(F.col("_lag") > days * 86400 * 1_000_000).select(
        "run_ts", "location_id", "utc_text", (F.col("_lag") / 3_600_000_000).alias("lateness_hours")
    )


def rekey_stations(segments: DataFrame) -> DataFrame:
    """Distinct (sample point, landed key) pairs with the recomputed cell key and a change flag."""
    pairs = segments.select("sample_lat", "sample_lon", "station_id").distinct()
    rekeyed = cell_key(F.col("sample_lat"), F.col("sample_lon"))
    return pairs.withColumn("rekeyed", rekeyed).withColumn(
        "changed", F.col("station_id").isNull() | (F.col("station_id") != F.col("rekeyed"))
    )
