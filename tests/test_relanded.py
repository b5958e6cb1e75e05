"""Silver and gold follow landed documents, late records and corrections included. All runs but those of the tables are made up."""

from __future__ import annotations

import pytest

from compare import normalise_rows, spark_rows
from conftest import folder
from smogcell.plans import jobs, layers


def _rows(df, columns=None):
    return normalise_rows(spark_rows(df), columns or df.columns)


def test_results_of_a_job_survive_its_next_run(spark):
    path = folder("sf0.001")
    for job in (jobs.etl_air_traffic_gold, jobs.train_aqi_model, jobs.register_gold_table):
        first = job(spark, path)
        assert _rows(job(spark, path)) == _rows(first)
