"""Hot keys and restarts: a third of all rows in one group, and a re-run over partial output."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from compare import _norm
from conftest import folder
from smogcell.operators import cleanse
from smogcell.operators.quality import rejected_air_rows
from smogcell.plans import layers
from smogcell.plans.etl import run_etl
from smogcell.schemas import AIR_RECORD


def _hot_records(spark, copies=3000, others=6000):
    # Made-up readings for the test: sensor 1 lands the same hour 3000 times (a third of all
    # rows) from 100 runs; other sensors spread over many hours; one row per sensor lacks coordinates.
    hot = [(f"2024010{1 + i % 9}T000000", "1", "hot", "X", "pm25", float(i % 50), "u",
            ("2024-01-01T08:%02d:00Z" % (i % 60), None), (51.5, -0.1)) for i in range(copies)]
    rest = [(f"20240101T0{i % 10}0000", str(2 + i % 200), "s", "X", "pm25", 10.0 + i % 7, "u",
             ("2024-01-%02dT%02d:00:00Z" % (1 + i % 28, i % 24), None), None if i % 50 == 0 else (51.6, -0.2))
            for i in range(others)]
    schema = "run_ts string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in AIR_RECORD.fields)
    return spark.createDataFrame(hot + rest, schema).repartition(16)


def test_hot_sensor_hour_keeps_one_row(spark):
    records = _hot_records(spark)
    silver = cleanse.clean_air(records)
    hot = silver.filter(F.col("location_id") == "1").collect()
    assert len(hot) == 1
    # Latest minute is :59; the greatest value among those copies wins.
    assert hot[0]["measured_at_utc"].minute == 59
    assert hot[0]["value"] == max(float(i % 50) for i in range(3000) if i % 60 == 59)


def test_hot_group_quarantine_law(spark, scratch):
    out = os.path.join(tempfile.mkdtemp(dir=scratch), "records")
    _hot_records(spark).write.parquet(out)
    records = spark.read.parquet(out).withColumns(
        {"_file": F.xxhash64(F.col("_metadata.file_path")), "_row": F.col("_metadata.row_index")}
    )
    kept = cleanse.clean_air(records).count()
    rejected = rejected_air_rows(records)
    assert kept + rejected.count() == records.count()
    reasons = Counter(r["reason"] for r in rejected.collect())
    assert reasons["superseded"] >= 2999


def test_etl_rerun_over_partial_output(spark, scratch):
    path = folder("sf0.001")
    out = tempfile.mkdtemp(dir=scratch)
    # A stopped earlier run left a stray part file and no success marker.
    os.makedirs(os.path.join(out, "gold.parquet"))
    with open(os.path.join(out, "gold.parquet", "part-00000-stale.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    result = run_etl(spark, layers.air_records(spark, path), layers.traffic_runs(spark, path), out)
    got = Counter(tuple(_norm(v) for v in r) for r in result.gold(spark).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in layers.gold(spark, path).collect())
    assert got == want
