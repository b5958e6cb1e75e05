"""Jobs that start from stored tables and landed documents, and tables replaced while they are read."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import Window, functions as F

from compare import normalise_rows, spark_rows
from conftest import folder
from smogcell.operators import gold as gold_ops, reports
from smogcell.operators.cleanse import clean_air, clean_traffic, conform_traffic
from smogcell.plans import jobs, layers, queries
from smogcell.sources.layers import publish, read_published


def _rows(df, columns=None):
    return normalise_rows(spark_rows(df), columns or df.columns)


def test_a_result_survives_the_next_version(spark, scratch):
    first = publish(spark.range(3), f"{scratch}/versions")
    publish(spark.range(5), f"{scratch}/versions")
    assert first.count() == len(first.collect()) == 3
    assert read_published(spark, f"{scratch}/versions").count() == 5


def test_a_replaced_feed_leaves_no_old_records(spark, scratch):
    path, tables = folder("sf0.001"), f"{scratch}/replaced"
    locations = spark.read.parquet(f"{path}/air_locations.parquet")
    locations.write.parquet(f"{tables}/air_locations.parquet")
    assert jobs.land_sensor_manifests(spark, tables).count() == locations.count()
    first = F.min("location_id").over(Window.partitionBy("run_ts", "city"))  # every run keeps a record
    fewer = locations.withColumn("first", first).where("location_id = first or location_id % 3 > 0").drop("first")
    fewer.write.mode("overwrite").parquet(f"{tables}/air_locations.parquet")
    assert jobs.land_sensor_manifests(spark, tables).count() == fewer.count() < locations.count()


def test_flow_responses_of_a_landed_hour_are_landed(spark, scratch):
    path, tables = folder("sf0.001"), f"{scratch}/growing"
    responses = spark.read.parquet(f"{path}/flow_responses.parquet")
    responses.where("pmod(xxhash64(*), 2) = 0").write.parquet(f"{tables}/flow_responses.parquet")
    before = jobs.land_traffic_flow(spark, tables).count()
    responses.where("pmod(xxhash64(*), 2) = 1").write.mode("append").parquet(f"{tables}/flow_responses.parquet")
    after = _rows(jobs.land_traffic_flow(spark, tables))
    assert 0 < before < len(after) and after == _rows(jobs.land_traffic_flow(spark, path))


def test_envelopes_follow_a_table_that_grows(spark, scratch):
    tables, records = f"{scratch}/envelopes", layers.air_records(spark, folder("sf0.001"))
    for n in (1, 2):
        records.limit(50).write.mode("append").parquet(f"{tables}/air_records.parquet")
        assert jobs.read_landing_json(spark, tables).count() == 50 * n


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_gold_of_landed_documents_is_that_of_the_bodies(spark, name):
    path = folder(name)
    got = _rows(jobs.run_api_to_gold(spark, path))
    air = jobs.land_air_measurements(spark, path).select(
        "*", F.struct(F.col("date_utc").alias("utc"), F.col("date_local").alias("local")).alias("date"), F.struct("latitude", "longitude").alias("coordinates"))
    segments = jobs.land_traffic_flow(spark, path).withColumn("captured_at", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"))
    assert got == _rows(gold_ops.build_gold(clean_air(air), clean_traffic(conform_traffic(segments))))
    assert _rows(jobs.run_api_to_gold(spark, path)) == got


def test_reports_of_stored_gold(spark):
    path = folder("sf0.001")
    values = {(r.report, r.item, r.measure): r.value for r in jobs.report_written_gold(spark, path).collect()}
    for r in queries.worst_hours(spark, path).collect():
        assert values["worst_hours", str(r.hour), "rank"] == r["rank"]
    for r in queries.rush_hour_summary(spark, path).collect():
        assert values["rush_hour_summary", str(r.is_rush_hour).lower(), "mean_aqi"] == r.mean_aqi
    empty = reports.named_values(layers.gold(spark, path).limit(0)).groupBy("report").count()
    assert {tuple(r) for r in empty.collect()} == {("gold_correlations", 25), ("describe_gold", 64)}


def test_new_traffic_is_scored_by_older_gold(spark, scratch):
    path = folder("sf0.01")
    scored = jobs.score_new_traffic(spark, path)
    last = layers.gold(spark, path).agg(F.date_sub(F.max("date_key"), 7)).first()[0]
    recent = layers.silver_traffic(spark, path).filter(F.col("date_key") > F.lit(last))
    assert scored.count() == recent.count() > 0
    assert scored.filter("actual_aqi is not null").count() > 0 and scored.filter("predicted_aqi is null").count() == 0


def test_neighbours_of_odd_keys(spark):
    # Made-up cells: a negative zero, two keys without two numbers and one cell two steps away.
    traffic = spark.createDataFrame([(k, 8, 30.0, 0.4, True) for k in ("-0.0_5.0", "", "51.5")], "station_id string, hour int, avg_speed_kmph double, avg_congestion_index double, is_rush_hour boolean")
    air = spark.createDataFrame([(k, 8, 50.0, 12.0, 1) for k in ("0.0_5.0", "0.01_4.99", "0.02_5.0", "", "51.5")], "station_id string, hour int, avg_aqi double, avg_pm25 double, sensor_readings long")
    day = F.lit("2026-03-09").cast("date")
    pairs = gold_ops.neighbour_pairs(traffic.withColumn("date_key", day), air.withColumn("date_key", day))
    assert [(r.station_id, r.neighbour_id, r.lat_step, r.lon_step) for r in pairs.collect()] == [("-0.0_5.0", "0.01_4.99", 1, -1)]
