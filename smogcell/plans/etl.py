"""The ETL job: landed feeds -> silver air, silver traffic and gold, with a row audit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from smogcell.operators.cleanse import (
    SILVER_AIR_COLUMNS,
    SILVER_TRAFFIC_COLUMNS,
    filter_valid_air,
    filter_valid_traffic,
    flatten_readings,
    index_air,
    index_traffic,
    latest_per_sensor_hour,
    one_per_cell_hour,
    parse_air_times,
    parse_traffic_times,
    time_key_air,
    traffic_segments,
    unnest_records,
    conform_air,
)
from smogcell.operators.gold import build_gold
from smogcell.schemas import AIR_ENVELOPE, GOLD, TRAFFIC_ENVELOPE
from smogcell.session import table_path
from smogcell.sources.landing import read_landing
from smogcell.sources.layers import read_layer, write_layer

GOLD_COLUMN_COUNT = len(GOLD.fields)


@dataclass
class EtlResult:
    silver_air_path: str
    silver_traffic_path: str
    gold_path: str
    audit_path: str
    partitioned: bool = False

    def gold(self, spark: SparkSession) -> DataFrame:
        return read_layer(spark, self.gold_path).select(*[f.name for f in GOLD.fields])

    def audit(self, spark: SparkSession) -> DataFrame:
        return read_layer(spark, self.audit_path)


def landed_feeds(spark: SparkSession, air_path: str, traffic_path: str) -> tuple[DataFrame, DataFrame]:
    """Air records and traffic documents of every run landed as JSON, as :func:`run_etl` takes them."""
    air = unnest_records(read_landing(spark, air_path, AIR_ENVELOPE), "measurements", keep=("run_ts",))
    return air, read_landing(spark, traffic_path, TRAFFIC_ENVELOPE)


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def run_etl(
    spark: SparkSession,
    air_records: DataFrame,
    traffic_runs: DataFrame,
    out_folder: str,
    partition_by_date: bool = False,
) -> EtlResult:
    """Clean both feeds, write silver air and silver traffic, then build and write gold.

    ``air_records`` holds landed air records and ``traffic_runs`` landed traffic
    documents (envelope with a ``segments`` array). Records take the declared
    types. Each silver layer is computed and written once; gold is built from the
    written silver, so the landing layer is scanned once per feed. Rows in
    and valid are counted by observations during the writes, and written
    as the audit table. Outputs are replaced in full. With ``partition_by_date``
    the three layers are stored partitioned by ``date_key``, so readers of a date
    range prune whole folders (register gold with ``partitioned=True`` then).
    """
    paths = EtlResult(
        table_path(out_folder, "silver_air"),
        table_path(out_folder, "silver_traffic"),
        table_path(out_folder, "gold"),
        table_path(out_folder, "row_audit"),
        partition_by_date,
    )
    parts = ("date_key",) if partition_by_date else ()

    air_in, air_raw = _counted(conform_air(air_records), "air_raw")
    air_valid_rows, air_valid = _counted(
        air_in.transform(flatten_readings).transform(parse_air_times).transform(filter_valid_air), "air_valid"
    )
    silver_air = (
        air_valid_rows.transform(time_key_air).transform(latest_per_sensor_hour).transform(index_air)
        .select(*SILVER_AIR_COLUMNS)
    )
    write_layer(silver_air, paths.silver_air_path, parts)

    seg_in, traffic_raw = _counted(traffic_segments(traffic_runs), "traffic_raw")
    seg_valid_rows, traffic_valid = _counted(
        seg_in.transform(parse_traffic_times).transform(filter_valid_traffic), "traffic_valid"
    )
    silver_traffic = seg_valid_rows.transform(one_per_cell_hour).transform(index_traffic).select(
        *SILVER_TRAFFIC_COLUMNS
    )
    write_layer(silver_traffic, paths.silver_traffic_path, parts)

    silver_air_rows, silver_traffic_rows = (read_layer(spark, p) for p in (paths.silver_air_path, paths.silver_traffic_path))
    write_layer(build_gold(silver_air_rows, silver_traffic_rows), paths.gold_path, parts)
    # Written layers are counted from their file footers.
    air_silver, traffic_silver = silver_air_rows.count(), silver_traffic_rows.count()
    gold_rows = read_layer(spark, paths.gold_path).count()

    def n(obs: Observation) -> int:
        try:
            return int(obs.get.get("rows", 0))
        except AssertionError:  # Spark left the counted step out, because nothing can come through it
            return 0

    audit = [
        ("air", "raw", n(air_raw)),
        ("air", "valid", n(air_valid)),
        ("air", "silver", air_silver),
        ("air", "removed", n(air_raw) - air_silver),
        ("traffic", "raw", n(traffic_raw)),
        ("traffic", "valid", n(traffic_valid)),
        ("traffic", "silver", traffic_silver),
        ("traffic", "removed", n(traffic_raw) - traffic_silver),
        ("gold", "rows", gold_rows),
        ("gold", "columns", GOLD_COLUMN_COUNT),
    ]
    write_layer(
        spark.createDataFrame(audit, "feed string, stage string, rows bigint").coalesce(1), paths.audit_path
    )
    return paths
