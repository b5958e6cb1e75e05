"""Round trips through the landing layer, the ETL job's outputs and the SQL catalog."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from compare import _norm
from conftest import folder
from smogcell.plans import jobs, layers
from smogcell.plans.etl import run_etl
from smogcell.sources.catalog import register_table
from smogcell.sources.layers import write_layer


def _multiset(df):
    """Rows as a multiset; NaN compares equal to NaN."""
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def _records(spark):
    return spark.read.parquet(os.path.join(folder("sf0.001"), "air_records.parquet"))


def test_etl_writes_silver_and_gold_and_is_repeatable(spark, scratch):
    path = folder("sf0.001")
    out = tempfile.mkdtemp(dir=scratch)
    result = run_etl(spark, layers.air_records(spark, path), layers.traffic_runs(spark, path), out)
    gold = _multiset(result.gold(spark))
    assert gold == _multiset(layers.gold(spark, path))
    assert _multiset(spark.read.parquet(result.silver_air_path)) == _multiset(layers.silver_air(spark, path))
    audit = {(r["feed"], r["stage"]): r["rows"] for r in result.audit(spark).collect()}
    assert audit[("gold", "rows")] == len(list(gold.elements()))
    assert audit[("air", "raw")] == audit[("air", "silver")] + audit[("air", "removed")]
    assert audit == {(r["feed"], r["stage"]): r["rows"] for r in jobs_row_audit(spark, path)}
    # Re-running, also after landing a run that only repeats earlier records, gives the same gold.
    records = layers.air_records(spark, path)
    repeated = records.unionByName(records.filter(F.col("run_ts") == records.first()["run_ts"]))
    again = run_etl(spark, repeated, layers.traffic_runs(spark, path), out)
    assert _multiset(again.gold(spark)) == gold


def jobs_row_audit(spark, path):
    from smogcell.plans import queries

    return queries.row_audit(spark, path).collect()


def test_register_gold_twice_and_partitioned(spark, scratch):
    path = folder("sf0.001")
    gold = layers.gold(spark, path)
    expected = _multiset(gold)
    flat = os.path.join(tempfile.mkdtemp(dir=scratch), "gold")
    write_layer(gold, flat)
    first = register_table(spark, flat, database="test_db", table="gold_flat")
    assert _multiset(first) == expected
    assert _multiset(register_table(spark, flat, database="test_db", table="gold_flat")) == expected
    parted = os.path.join(tempfile.mkdtemp(dir=scratch), "gold")
    write_layer(gold, parted, partition_by=("date_key",))
    assert _multiset(register_table(spark, parted, database="test_db", table="gold_parted", partitioned=True)) == expected


def test_require_feed_rows_reports_counts(spark):
    rows = {r["feed"]: (r["rows"], r["ok"]) for r in jobs.require_feed_rows(spark, folder("sf0.001")).collect()}
    assert rows["locations"][1] and rows["segments"][1]


def test_require_feed_rows_fails_on_empty_feed(spark, scratch):
    import pytest

    out = tempfile.mkdtemp(dir=scratch)
    spark.read.parquet(os.path.join(folder("sf0.001"), "air_locations.parquet")).limit(0).write.parquet(
        os.path.join(out, "air_locations.parquet"))
    spark.read.parquet(os.path.join(folder("sf0.001"), "traffic_runs.parquet")).write.parquet(
        os.path.join(out, "traffic_runs.parquet"))
    with pytest.raises(jobs.EmptyFeedError, match="locations"):
        jobs.require_feed_rows(spark, out)


def test_register_points_an_existing_name_at_new_gold(spark, scratch):
    gold = layers.gold(spark, folder("sf0.001"))
    first = os.path.join(tempfile.mkdtemp(dir=scratch), "gold")
    write_layer(gold.limit(3), first)
    assert register_table(spark, first, database="test_db", table="gold_moved").count() == 3
    second = os.path.join(tempfile.mkdtemp(dir=scratch), "gold")
    write_layer(gold, second)
    assert _multiset(register_table(spark, second, database="test_db", table="gold_moved")) == _multiset(gold)


def _copy_feeds(spark, scratch, overrides):
    """A folder with the sf0.001 feeds, some replaced by the given DataFrames."""
    out = tempfile.mkdtemp(dir=scratch)
    for name in ("air_records", "air_locations", "traffic_runs", "flow_responses", "measurement_pages",
                 "city_boxes"):
        df = overrides.get(name) or spark.read.parquet(os.path.join(folder("sf0.001"), f"{name}.parquet"))
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_land_air_fails_without_any_manifest(spark, scratch):
    import pytest

    empty = spark.read.parquet(os.path.join(folder("sf0.001"), "air_locations.parquet")).limit(0)
    path = _copy_feeds(spark, scratch, {"air_locations": empty})
    with pytest.raises(jobs.EmptyFeedError, match="locations"):
        jobs.land_air_measurements(spark, path)


def test_land_traffic_fails_when_no_segment_is_kept(spark, scratch):
    import pytest

    responses = spark.read.parquet(os.path.join(folder("sf0.001"), "flow_responses.parquet"))
    path = _copy_feeds(spark, scratch, {"flow_responses": responses.filter(F.col("status") >= 400)})
    with pytest.raises(jobs.EmptyFeedError, match="segments"):
        jobs.land_traffic_flow(spark, path)


def test_etl_partitioned_by_date_registers_every_partition(spark, scratch):
    path = folder("sf0.001")
    out = tempfile.mkdtemp(dir=scratch)
    result = run_etl(spark, layers.air_records(spark, path), layers.traffic_runs(spark, path), out,
                     partition_by_date=True)
    assert any(name.startswith("date_key=") for name in os.listdir(result.gold_path))
    expected = _multiset(layers.gold(spark, path))
    assert _multiset(result.gold(spark)) == expected
    table = register_table(spark, result.gold_path, database="test_db", table="gold_by_date", partitioned=True)
    assert _multiset(table) == expected
