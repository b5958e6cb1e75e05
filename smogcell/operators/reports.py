"""Reports over gold and silver: summaries, profiles, rankings and statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcell.schemas import GOLD_KEYS
from smogcell.session import cut_lineage

GOLD_NUMERIC_COLUMNS = (
    "hour", "avg_aqi", "avg_pm25", "max_aqi", "sensor_readings",
    "avg_speed_kmph", "avg_congestion_index", "traffic_samples",
)
CORRELATION_COLUMNS = ("avg_aqi", "avg_pm25", "avg_speed_kmph", "avg_congestion_index", "hour")
QUARTILES = (0.25, 0.5, 0.75)
RUSH_LABELS = {True: "Rush Hour", False: "Non-Rush Hour"}


def rush_hour_summary(gold: DataFrame) -> DataFrame:
    """Per rush-hour flag: unweighted means of hourly AQI (1 decimal) and congestion (3)."""
    return gold.groupBy("is_rush_hour").agg(
        F.round(F.avg("avg_aqi"), 1).alias("mean_aqi"),
        F.round(F.avg("avg_congestion_index"), 3).alias("mean_congestion"),
    )


def hourly_profile(gold: DataFrame) -> DataFrame:
    """Per UTC hour of day: unrounded mean AQI and mean congestion over all cells and dates."""
    return gold.groupBy("hour").agg(
        F.avg("avg_aqi").alias("avg_aqi"),
        F.avg("avg_congestion_index").alias("avg_congestion_index"),
    )


def rush_hour_labelled(gold: DataFrame) -> DataFrame:
    """Unrounded mean AQI per rush-hour flag, labelled by value."""
    label = F.when(F.col("is_rush_hour"), RUSH_LABELS[True]).when(~F.col("is_rush_hour"), RUSH_LABELS[False])
    return gold.groupBy(label.alias("label")).agg(F.avg("avg_aqi").alias("mean_aqi"))


def worst_hours(gold: DataFrame) -> DataFrame:
    """Hours of the day ranked by mean AQI (1 decimal), worst first, ties by hour.

    The ranking window is global but runs over at most 24 aggregated rows.
    """
    per_hour = gold.groupBy("hour").agg(F.round(F.avg("avg_aqi"), 1).alias("avg_aqi"))
    order = Window.orderBy(F.col("avg_aqi").desc_nulls_last(), F.col("hour").asc_nulls_last())
    return per_hour.withColumn("rank", F.row_number().over(order))


def preview(gold: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` gold rows in key order (a top-k: each task keeps only ``n`` rows)."""
    return gold.orderBy(*[F.col(k).asc_nulls_first() for k in GOLD_KEYS]).limit(n)


def congestion_aqi_points(gold: DataFrame) -> DataFrame:
    """The (congestion, AQI, rush-hour) point of every gold row, with its key."""
    return gold.select(*GOLD_KEYS, "avg_congestion_index", "avg_aqi", "is_rush_hour")


def _long_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Stack numeric columns into (column_name, x) rows, non-null values only."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols])
    return df.select(F.inline(pairs)).filter(F.col("x").isNotNull())


def value_counts(long: DataFrame) -> DataFrame:
    """Distinct values per column and how often each occurs (``n``), range-partitioned.

    Checkpointed, which cuts the lineage and keeps the partitions (``_part``) stable.
    """
    counts = long.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("n"))
    return cut_lineage(counts.repartitionByRange("column_name", "x").withColumn("_part", F.spark_partition_id()))


def counted_moments(ranged: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum per column, from its `value_counts`."""
    n = F.sum("n")
    first = ranged.groupBy("column_name").agg(
        n.alias("count"), F.when(F.min("x") == F.max("x"), F.min("x")).otherwise(F.sum(F.col("x") * F.col("n")) / n).alias("mean"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    squares = ranged.join(F.broadcast(first.select("column_name", "mean")), "column_name").groupBy("column_name").agg(
        F.sum(F.col("n") * F.pow(F.col("x") - F.col("mean"), 2)).alias("_squares"))
    return first.join(squares, "column_name").withColumn(
        "std", F.when(F.col("count") >= 2, F.sqrt(F.col("_squares") / (F.col("count") - 1)))).drop("_squares")


def exact_quantiles(ranged: DataFrame, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Exact quantiles of ``x`` per ``column_name``, interpolated at rank ``(n-1)*q``, from `value_counts`.

    Distributed selection instead of one task holding a column's values: the
    driver gets only one count per partition and column, turns them into rank
    offsets, and each range partition numbers its own values. Returns
    ``(column_name, q, value)``.
    """
    spark = ranged.sparkSession
    sizes = ranged.groupBy("_part", "column_name").agg(F.sum("n").alias("n")).collect()
    offsets, totals = [], {}
    for row in sorted(sizes, key=lambda r: (r["column_name"], r["_part"])):
        name = row["column_name"]
        offsets.append((row["_part"], name, totals.get(name, 0)))
        totals[name] = totals.get(name, 0) + row["n"]
    targets = []
    for name, n in totals.items():
        for q in probs:
            position = (n - 1) * q
            for rank in {math.floor(position), math.ceil(position)}:
                targets.append((name, float(q), int(rank), float(position)))
    offset_df = spark.createDataFrame(offsets, "_part int, column_name string, _offset bigint")
    target_df = spark.createDataFrame(targets, "column_name string, q double, _rank bigint, _position double")
    local = Window.partitionBy("_part", "column_name").orderBy("x").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = ranged.join(F.broadcast(offset_df), ["_part", "column_name"]).withColumn(
        "_end", F.col("_offset") + F.sum("n").over(local)
    )
    hits = numbered.join(
        F.broadcast(target_df),
        (numbered["column_name"] == target_df["column_name"])
        & (target_df["_rank"] >= numbered["_end"] - numbered["n"])
        & (target_df["_rank"] < numbered["_end"]),
    ).select(numbered["column_name"], "q", "_rank", "_position", "x")
    low, high = F.floor("_position"), F.ceil("_position")
    per_q = hits.groupBy("column_name", "q").agg(
        F.max(F.when(F.col("_rank") == low, F.col("x"))).alias("_lo"),
        F.max(F.when(F.col("_rank") == high, F.col("x"))).alias("_hi"),
        F.first("_position").alias("_position"),
    )
    pos = F.col("_position")
    value = F.when((F.floor(pos) == F.ceil(pos)) | (F.col("_lo") == F.col("_hi")), F.col("_lo")).otherwise(
        (F.ceil(pos) - pos) * F.col("_lo") + (pos - F.floor(pos)) * F.col("_hi")
    )
    return per_q.select("column_name", "q", value.alias("value"))


def describe_numeric(df: DataFrame, cols: Sequence[str] = GOLD_NUMERIC_COLUMNS, exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """Per column: count, mean, sample deviation, min, quartiles and max of non-null values.

    Exact quartiles interpolate linearly at rank ``(count-1)*q`` and are found by
    distributed selection (:func:`exact_quantiles`). With ``exact=False`` they
    come from ``percentile_approx``, a bounded sketch merged across partitions,
    whose rank error is about ``count/accuracy``. A column without values still
    gets its row, with count 0.
    """
    long = _long_numeric(df, cols)
    if exact:
        # Moments and quartiles share one table of distinct values, so ``df`` is computed once.
        ranged = value_counts(long)
        stats = counted_moments(ranged)
        quant = exact_quantiles(ranged).groupBy("column_name").agg(
            *[F.max(F.when(F.col("q") == q, F.col("value"))).alias(f"_q{i}") for i, q in enumerate(QUARTILES)]
        )
        stats = stats.join(quant, "column_name", "left")
    else:
        levels = F.array(*[F.lit(q) for q in QUARTILES])
        stats = long.groupBy("column_name").agg(
            F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
            F.min("x").alias("min"), F.max("x").alias("max"), F.percentile_approx("x", levels, accuracy).alias("_q")
        ).select("*", *[F.col("_q")[i].alias(f"_q{i}") for i in range(len(QUARTILES))])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(F.broadcast(stats), "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q0").cast("double").alias("q25"),
        F.col("_q1").cast("double").alias("q50"),
        F.col("_q2").cast("double").alias("q75"),
        "max",
    )


def pair_correlation(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are present; null when undefined."""
    both = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    xs, ys = F.when(both, x), F.when(both, y)
    n, cov, sx, sy = F.count(xs), F.covar_samp(xs, ys), F.stddev_samp(xs), F.stddev_samp(ys)
    return F.when((n >= 2) & (sx > 0) & (sy > 0), cov / (sx * sy)).cast("double")


def correlation_matrix(df: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson correlations of ``cols``: one row per ordered pair.

    ``r`` is null when fewer than two complete pairs exist or a deviation is 0.
    Each unordered pair is computed once, all in one aggregation pass, and mirrored.
    """
    casted = {c: F.col(c).cast("double") for c in cols}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    stats = df.agg(*[pair_correlation(casted[a], casted[b]).alias(f"p{i}") for i, (a, b) in enumerate(pairs)])
    entries = []
    for i, (a, b) in enumerate(pairs):
        entries.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"p{i}").alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), F.col(f"p{i}").alias("r")))
    return stats.select(F.inline(F.array(*entries)))


def named_values(gold: DataFrame) -> DataFrame:
    """All reports over gold in one long table: ``report``, ``item`` (which row of it), ``measure`` and ``value``."""
    hour, flag = F.col("hour"), F.col("is_rush_hour")
    parts = (
        ("rush_hour_summary", rush_hour_summary(gold), flag, ("mean_aqi", "mean_congestion")),
        ("worst_hours", worst_hours(gold), hour, ("avg_aqi", "rank")),
        ("hourly_profile", hourly_profile(gold), hour, ("avg_aqi", "avg_congestion_index")),
        ("rush_hour_labelled", rush_hour_labelled(gold), F.col("label"), ("mean_aqi",)),
        ("gold_correlations", correlation_matrix(gold), F.concat_ws("|", "x", "y"), ("r",)),
        ("describe_gold", describe_numeric(gold), F.col("column_name"),
         ("count", "mean", "std", "min", "q25", "q50", "q75", "max")),
    )
    return reduce(DataFrame.unionByName, [
        report.select(F.lit(name).alias("report"), item.cast("string").alias("item"), F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])))
        for name, report, item, measures in parts
    ])


def cell_rush_hour_gap(gold: DataFrame) -> DataFrame:
    """Per cell: gold hours and mean AQI in and outside rush hours, and their difference."""
    rush, calm = F.col("is_rush_hour"), ~F.col("is_rush_hour")
    per_cell = gold.groupBy("station_id").agg(
        F.count(F.when(rush, 1)).alias("rush_hours"),
        F.count(F.when(calm, 1)).alias("non_rush_hours"),
        F.avg(F.when(rush, F.col("avg_aqi"))).alias("rush_mean_aqi"),
        F.avg(F.when(calm, F.col("avg_aqi"))).alias("non_rush_mean_aqi"),
    )
    return per_cell.withColumn("gap", F.col("rush_mean_aqi") - F.col("non_rush_mean_aqi"))


def city_daily_aqi(silver_air: DataFrame) -> DataFrame:
    """Per (city, UTC date): mean and max AQI, distinct sensors and sensor-hours."""
    return silver_air.groupBy("city", "date_key").agg(
        F.avg("aqi").alias("mean_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.count_distinct("location_id").alias("sensors"),
        F.count(F.lit(1)).alias("sensor_hours"),
    )


def sensor_latest_reading(silver_air: DataFrame) -> DataFrame:
    """The most recent silver reading of every sensor.

    ``max_by`` is a partial aggregate, so a high-frequency sensor is reduced
    map-side before the shuffle.
    """
    latest = silver_air.groupBy("location_id").agg(
        F.max_by(F.struct("measured_at_utc", "value", "aqi", "station_id"), F.col("measured_at_utc")).alias("r")
    )
    return latest.select("location_id", "r.measured_at_utc", "r.value", "r.aqi", "r.station_id")


def sensor_hour_gaps(silver_air: DataFrame) -> DataFrame:
    """Per sensor: first and last valid hour, hours with a reading and whole hours without one."""
    slot = F.unix_date("date_key").cast("bigint") * 24 + F.col("hour").cast("bigint")
    spans = silver_air.groupBy("location_id").agg(
        F.min(slot).alias("_first"), F.max(slot).alias("_last"), F.count(F.lit(1)).alias("hours_present")
    )
    return spans.select(
        "location_id",
        F.timestamp_seconds(F.col("_first") * 3600).alias("first_hour"),
        F.timestamp_seconds(F.col("_last") * 3600).alias("last_hour"),
        "hours_present",
        (F.col("_last") - F.col("_first") + 1 - F.col("hours_present")).alias("hours_missing"),
    )


def cell_pairing_coverage(air_hours: DataFrame, traffic_hours: DataFrame) -> DataFrame:
    """Per cell: hours with air data, with traffic data, and with both (the gold hours).

    Computed from the two hourly aggregates with a union and two aggregations,
    without a join; rows with a null date are not counted.
    """
    keys = list(GOLD_KEYS)
    tagged = air_hours.select(*keys, F.lit(1).alias("a"), F.lit(0).alias("t")).unionByName(
        traffic_hours.select(*keys, F.lit(0).alias("a"), F.lit(1).alias("t"))
    )
    per_hour = (
        tagged.filter(F.col("date_key").isNotNull())
        .groupBy(*keys)
        .agg(F.max("a").alias("a"), F.max("t").alias("t"))
    )
    return per_hour.groupBy("station_id").agg(
        F.sum("a").cast("bigint").alias("air_hours"),
        F.sum("t").cast("bigint").alias("traffic_hours"),
        F.sum(F.col("a") * F.col("t")).cast("bigint").alias("joined_hours"),
    )


# AQI ranges of the index bands (upper bounds inclusive), used to label sensor-hours.
AQI_RANGES = ((50.0, "0-50"), (100.0, "50-100"), (150.0, "100-150"), (200.0, "150-200"), (300.0, "200-300"))


def aqi_band_hours(silver_air: DataFrame) -> DataFrame:
    """Per (city, UTC date, AQI range): sensor-hours whose AQI falls in the range.

    The ranges follow the index's own bands, so each range corresponds to one
    PM2.5 band of the conversion.
    """
    band = None
    for upper, label in AQI_RANGES:
        band = F.when(F.col("aqi") <= upper, label) if band is None else band.when(F.col("aqi") <= upper, label)
    return silver_air.groupBy("city", "date_key", band.alias("aqi_range")).agg(
        F.count(F.lit(1)).alias("sensor_hours"), F.count_distinct("location_id").alias("sensors")
    )


def closure_hours(segments: DataFrame) -> DataFrame:
    """Per (cell, UTC date): landed hours sampled, and hours with a closed or stopped road.

    Works on declared-type segments with parsed capture times, before
    validation, because silver traffic drops exactly these samples. Rows without
    a cell key or a capture date are not counted.
    """
    closed = (F.col("roadClosure") == "true") | (F.col("currentSpeed") == 0)
    keyed = segments.filter(F.col("station_id").isNotNull() & F.col("date_key").isNotNull() & F.col("hour").isNotNull())
    per_hour = keyed.groupBy("station_id", "date_key", "hour").agg(F.max(closed).alias("_closed"))
    return per_hour.groupBy("station_id", "date_key").agg(
        F.count(F.lit(1)).alias("sampled_hours"),
        F.count(F.when(F.col("_closed"), 1)).alias("closed_hours"),
    )


def cell_cities(silver_air: DataFrame) -> DataFrame:
    """The city of each grid cell: the one with the most sensor-hours there, ties to the smaller name."""
    counts = silver_air.filter(F.col("city").isNotNull()).groupBy("station_id", "city").agg(
        F.count(F.lit(1)).alias("_n")
    )
    order = Window.partitionBy("station_id").orderBy(F.col("_n").desc(), F.col("city").asc())
    return counts.withColumn("_r", F.row_number().over(order)).filter("_r = 1").select("station_id", "city")


def sensor_offsets(silver_air: DataFrame) -> DataFrame:
    """Per sensor: how far its PM2.5 sits from the other sensors of its cell in the same hours.

    Each cell-hour is summed once (a partial aggregate), joined back to its
    sensor-hours, and a sensor's offset in an hour is its value minus the mean of
    the other sensors there. Hours where a sensor is alone, and readings that lack
    a coordinate (their key is no ``lat_lon`` pair), do not count. ``shared_hours`` is the number of
    hours compared and ``mean_offset`` / ``mean_abs_offset`` average over them.
    """
    located = silver_air.filter(F.col("station_id").contains("_"))
    cells = located.groupBy(*GOLD_KEYS).agg(F.sum("value").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    shared = located.join(cells.filter(F.col("_n") > 1), list(GOLD_KEYS))
    offset = F.col("value") - (F.col("_sum") - F.col("value")) / (F.col("_n") - 1)
    return shared.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("shared_hours"),
        F.avg(offset).alias("mean_offset"),
        F.avg(F.abs(offset)).alias("mean_abs_offset"),
    )


def gold_daily_rollup(gold: DataFrame) -> DataFrame:
    """Per cell and UTC date: gold hours, daily AQI and traffic measures, and the rush split.

    Means are unweighted over the day's gold hours; ``max_aqi`` is the day's
    largest reading AQI and ``sensor_readings`` the day's sensor-hours.
    """
    rush = F.col("is_rush_hour")
    return gold.groupBy("station_id", "date_key").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("avg_aqi").alias("mean_aqi"),
        F.max("max_aqi").alias("max_aqi"),
        F.sum("sensor_readings").alias("sensor_readings"),
        F.avg("avg_speed_kmph").alias("mean_speed_kmph"),
        F.avg("avg_congestion_index").alias("mean_congestion_index"),
        F.avg(F.when(rush, F.col("avg_aqi"))).alias("rush_mean_aqi"),
        F.avg(F.when(~rush, F.col("avg_aqi"))).alias("non_rush_mean_aqi"),
    )
