"""Silver and gold built lazily from a folder of landed feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogcell.operators.cleanse import clean_air, clean_traffic, traffic_segments
from smogcell.operators.gold import air_hourly, build_gold, traffic_hourly
from smogcell.session import ensure_utc
from smogcell.sources.tables import read_feed


def air_records(spark: SparkSession, folder: str, row_identity: bool = False) -> DataFrame:
    ensure_utc(spark)
    return read_feed(spark, folder, "air_records", row_identity=row_identity)


def traffic_runs(spark: SparkSession, folder: str, row_identity: bool = False) -> DataFrame:
    ensure_utc(spark)
    return read_feed(spark, folder, "traffic_runs", row_identity=row_identity)


def silver_air(spark: SparkSession, folder: str) -> DataFrame:
    """Silver air over every landed air record."""
    return clean_air(air_records(spark, folder))


def silver_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Silver traffic over every landed traffic segment."""
    return clean_traffic(traffic_segments(traffic_runs(spark, folder)))


def air_cell_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return air_hourly(silver_air(spark, folder))


def traffic_cell_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return traffic_hourly(silver_traffic(spark, folder))


def gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold, computed from the landed feeds without writing anything."""
    return build_gold(silver_air(spark, folder), silver_traffic(spark, folder))
