"""Parquet silver and gold layers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcell.session import path_exists


def write_layer(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a silver or gold dataset in full.

    The write is one Spark job with the output committer's all-or-nothing commit:
    a stopped run leaves no ``_SUCCESS`` marker and the next run replaces the
    folder again, so there is never a partial or doubled result after a re-run.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Load a written layer lazily (column pruning and filters reach the scan)."""
    return spark.read.parquet(path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new version of the table under ``path`` and return the written rows."""
    with new_version(df.sparkSession, path) as folder:
        write_layer(df, folder)
    return read_layer(df.sparkSession, folder)


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """A folder under ``path`` for the next version of one or more tables, which becomes the current one at the end.

    Two versions take turns, and a small pointer table names the current one. Whoever
    still reads the previous version can finish; the next but one replaces it. If the work
    inside fails, the current version stays.
    """
    version = "b" if _current_version(spark, path) == "a" else "a"
    yield f"{path}/{version}"
    write_layer(spark.range(1).select(F.lit(version).alias("version")), f"{path}/current")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by :func:`publish`."""
    return read_layer(spark, f"{path}/{_current_version(spark, path)}")


def _current_version(spark: SparkSession, path: str) -> str | None:
    pointer = f"{path}/current"
    return spark.read.parquet(pointer).first()["version"] if path_exists(spark, f"{pointer}/_SUCCESS") else None
