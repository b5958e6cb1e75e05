"""Read the landed feed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcell.session import table_path

FEEDS = ("air_records", "air_locations", "traffic_runs", "flow_responses", "measurement_pages", "city_boxes")


def read_feed(spark: SparkSession, folder: str, name: str, row_identity: bool = False) -> DataFrame:
    """One landed feed table, read lazily (pruning and pushdown reach the scan).

    With ``row_identity`` the rows carry ``_file`` and ``_row``, see
    :func:`with_row_identity`.
    """
    df = spark.read.parquet(table_path(folder, name))
    return with_row_identity(df) if row_identity else df


def with_row_identity(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: a stable identity of each landed row.

    Built from the Parquet file and the row's index in it, so it is the same in
    every job and on every re-execution of a task, and unique across rows
    (file paths are told apart by a 64-bit hash).
    """
    return df.withColumns(
        {"_file": F.xxhash64(F.col("_metadata.file_path")), "_row": F.col("_metadata.row_index")}
    )
