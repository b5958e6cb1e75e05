"""Expose written gold to SQL as an external Parquet table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from smogcell.schemas import GOLD, GOLD_DDL

DEFAULT_DATABASE = "air_quality_db"
DEFAULT_TABLE = "aqi_traffic_hourly"
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def register_table(
    spark: SparkSession,
    path: str,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
    partitioned: bool = False,
    database_location: str | None = None,
) -> DataFrame:
    """Create the database and the external gold table over ``path`` if missing.

    Registering twice neither fails nor changes the table. A table that already
    exists over another folder is pointed at ``path``, so the name always answers
    with the gold just written. When gold is stored partitioned by ``date_key``,
    every partition folder is recovered so that SQL sees all rows.
    ``database_location`` places a newly created database's folder (default: the
    session's warehouse). Returns the table as read through SQL.
    """
    db, tbl = _check_name(database), _check_name(table)
    location = path.replace("'", "\\'")
    where = ""
    if database_location:
        where = " LOCATION '" + database_location.replace("'", "\\'") + "'"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")
    partition_clause = "PARTITIONED BY (date_key)" if partitioned else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {db}.{tbl} ({GOLD_DDL}) USING parquet "
        f"{partition_clause} LOCATION '{location}'"
    )
    if _location(spark, f"{db}.{tbl}") != _qualified(spark, path):
        spark.sql(f"ALTER TABLE {db}.{tbl} SET LOCATION '{location}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {db}.{tbl} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {db}.{tbl}")
    return spark.sql(f"SELECT {', '.join(f.name for f in GOLD.fields)} FROM {db}.{tbl}")


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for row in rows:
        if row["col_name"] == "Location":
            return _qualified(spark, row["data_type"])
    return None


def _qualified(spark: SparkSession, path: str) -> str:
    """A path with scheme and authority, as the catalog stores it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")
