"""Report spells of bad air from a stream of landed records, each once, when it has ended.

Runs arrive in the order of their stamps and look back seven days, so once the latest stamp lies
seven days behind an hour, no record in time can change that hour any more. A spell has ended
when this holds for the hour after its last one. Records that are late even for their own run
never touch a spell; they go to a table of their own.

What must be remembered between micro-batches is small: the sensor-hours of the last seven days
and those of spells that still last. Each batch writes its spells, late records and memory under
its own number, so a batch that runs again after a stop replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from smogcell.functions import parse_air_time, parse_run_stamp
from smogcell.operators.cleanse import clean_air, latest_per_sensor_hour
from smogcell.operators.gold import air_hourly
from smogcell.operators.ingest import LOOKBACK_DAYS
from smogcell.operators.timing import bad_hours, spells_of
from smogcell.schemas import SILVER_AIR
from smogcell.session import ensure_utc, path_exists
from smogcell.streaming.upkeep import _file_stream, _start

HOUR_SECONDS = 3600
SPELL_SCHEMA = "station_id string, first_hour timestamp, last_hour timestamp, hours long, mean_aqi double, peak_aqi double"


def _memory(root: str, batch_id: int) -> str:
    """Folder of what batch ``batch_id`` leaves to the next; two take turns, so that a batch can run again."""
    return f"{root}/memory/{batch_id % 2}"


def report_batch(spark: SparkSession, records: DataFrame, root: str, batch_id: int) -> None:
    """Take in one batch of landed air records and write the spells that ended by it."""
    known, latest = spark.createDataFrame([], SILVER_AIR), None
    if batch_id and path_exists(spark, f"{_memory(root, batch_id - 1)}/latest/_SUCCESS"):
        known = spark.read.schema(SILVER_AIR).parquet(f"{_memory(root, batch_id - 1)}/hours")
        latest = spark.read.parquet(f"{_memory(root, batch_id - 1)}/latest").first()["latest"]
    lag = F.unix_micros(parse_run_stamp(F.col("run_ts"))) - F.unix_micros(parse_air_time(F.col("date.utc")))
    late = F.coalesce(lag > LOOKBACK_DAYS * 24 * HOUR_SECONDS * 1_000_000, F.lit(False))
    # The latest run is found while the late records are written, since each pass reads the whole batch.
    seen = Observation()
    records.observe(seen, F.max(F.unix_seconds(parse_run_stamp(F.col("run_ts")))).alias("newest")).where(late).write.mode("overwrite").parquet(
        f"{root}/late/batch={batch_id}")
    latest = max((t for t in (latest, seen.get["newest"]) if t is not None), default=None)

    names = SILVER_AIR.fieldNames()
    hours = latest_per_sensor_hour(known.select(*names).unionByName(clean_air(records.where(~late)).select(*names)))
    hours.write.mode("overwrite").parquet(f"{_memory(root, batch_id)}/all")
    hours = spark.read.schema(SILVER_AIR).parquet(f"{_memory(root, batch_id)}/all")

    settled = lambda hour: hour + 2 * HOUR_SECONDS <= (F.lit(latest) - LOOKBACK_DAYS * 24 * HOUR_SECONDS)
    bad = bad_hours(air_hourly(hours))
    spells = spells_of(bad)
    ended = F.coalesce(settled(F.unix_seconds("last_hour")), F.lit(False))
    spells.where(ended).write.mode("overwrite").parquet(f"{root}/spells/batch={batch_id}")

    start = F.unix_date("date_key").cast("long") * 24 * HOUR_SECONDS + F.col("hour") * HOUR_SECONDS
    lasting = spells.where(~ended).select("station_id", F.explode(F.sequence("first_hour", "last_hour", F.expr("interval 1 hour"))).alias("_at")).select(
        "station_id", F.unix_seconds("_at").alias("_at"), F.lit(True).alias("_lasts"))
    needed = hours.withColumn("_at", start).join(lasting, ["station_id", "_at"], "left").where(
        F.col("_lasts").isNotNull() | ~F.coalesce(settled(F.col("_at")), F.lit(False)))
    needed.select(*names).write.mode("overwrite").parquet(f"{_memory(root, batch_id)}/hours")
    spark.createDataFrame([(latest,)], "latest long").coalesce(1).write.mode("overwrite").parquet(f"{_memory(root, batch_id)}/latest")


def start_spells(spark: SparkSession, source: str, air_schema: T.StructType, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream landed air records (Parquet files under ``source``) into ended spells under ``root``; progress is kept there too."""
    ensure_utc(spark)
    stream = _file_stream(spark, air_schema, source, None)
    return _start(stream.writeStream.foreachBatch(lambda batch, n: report_batch(batch.sparkSession, batch, root, n)), f"{root}/checkpoint", trigger)


def reported_spells(spark: SparkSession, root: str) -> DataFrame:
    """All spells reported so far."""
    if not path_exists(spark, f"{root}/spells"):
        return spark.createDataFrame([], SPELL_SCHEMA)
    return spark.read.schema(SPELL_SCHEMA).parquet(f"{root}/spells").select("station_id", "first_hour", "last_hour", "hours", "mean_aqi", "peak_aqi")


def late_records(spark: SparkSession, root: str, air_schema: T.StructType) -> DataFrame:
    """Records that came too late for their own run's window."""
    return spark.read.schema(air_schema).parquet(f"{root}/late").select(*air_schema.fieldNames())
