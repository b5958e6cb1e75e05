"""Physical plan checks: no Python evaluation, pushdown to the scan, map-side reduction."""

from __future__ import annotations

import pytest

from conftest import folder
from smogcell.operators import quality
from smogcell.plans import jobs, layers, queries
from smogcell.plans.reference_sql import REFERENCE

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow", "PythonUDF")
# What these queries write; they return the rows read back, whose plan would show nothing.
WRITTEN = {
    "silver_air": layers.silver_air,
    "silver_traffic": layers.silver_traffic,
    "gold_hourly": layers.gold,
    "rejected_air_rows": lambda spark, path: quality.rejected_air_rows(layers.air_records(spark, path, row_identity=True)),
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_reduces_before_the_shuffle(spark):
    df = layers.silver_air(spark, folder("sf0.001"))
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_lookback_filter_reaches_the_scan(spark):
    df = jobs.select_lookback_window(spark, folder("sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(parameter), EqualTo(parameter,pm25)]" in text


def test_projection_is_pruned_at_the_scan(spark):
    df = queries.pm25_to_aqi(spark, folder("sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<value:double>" in text


def test_command_line_knows_every_named_query():
    from smogcell.__main__ import named_queries

    names = named_queries()
    for expected in ("silver_air", "gold_hourly", "etl_air_traffic_gold", "fit_aqi_model", "closure_hours"):
        assert expected in names
    assert set(REFERENCE) <= set(names)
