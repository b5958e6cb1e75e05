"""Keep silver and gold current while landed records arrive as file streams.

Readings can arrive weeks late, and none may be dropped, so there is no
watermark: each micro-batch is merged into the partitioned state tables with
the same idempotent merge as the batch refresh (see
:mod:`smogcell.plans.incremental`). The state is bounded by the tables
themselves, not by streaming state stores. Progress is saved in the query's
checkpoint folder; after a stop, the query resumes at the first unfinished
batch, and replaying that batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from smogcell.operators.cleanse import SILVER_AIR_COLUMNS, SILVER_TRAFFIC_COLUMNS
from smogcell.plans.incremental import GoldState, initialize, merge, path_exists, read_gold
from smogcell.schemas import SILVER_AIR, SILVER_TRAFFIC
from smogcell.session import ensure_utc

SEGMENT_FIELDS = ("station_id", "sample_lat", "sample_lon", "hour", "captured_at", "currentSpeed", "freeFlowSpeed")


def prepare_state(spark: SparkSession, state: GoldState, air_schema: T.StructType,
                  traffic_schema: T.StructType) -> None:
    """Create empty silver and gold tables under ``state`` unless they exist."""
    ensure_utc(spark)
    if not path_exists(spark, state.gold):
        initialize(spark, state, spark.createDataFrame([], air_schema), spark.createDataFrame([], traffic_schema))


def _file_stream(spark: SparkSession, schema: T.StructType, source: str, max_files: int | None) -> DataFrame:
    """A Parquet file stream; ``max_files`` bounds the files taken into one micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _read_for_silver(traffic_schema: T.StructType) -> T.StructType:
    """The part of landed traffic documents that silver is made from; the roads' outlines are most of a document and stay unread."""
    segments = traffic_schema["segments"]
    fields = [f for f in segments.dataType.elementType.fields if f.name in SEGMENT_FIELDS]
    return T.StructType([T.StructField("segments", T.ArrayType(T.StructType(fields)))])


def start_air_silver(
    spark: SparkSession, source: str, air_schema: T.StructType, traffic_schema: T.StructType,
    state: GoldState, checkpoint: str, trigger: dict | None = None, max_files: int | None = None,
) -> StreamingQuery:
    """Stream landed air records (Parquet files under ``source``) into silver air."""
    prepare_state(spark, state, air_schema, traffic_schema)
    stream = _file_stream(spark, air_schema, source, max_files)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge(batch.sparkSession, state, air_rows=batch, by_run=False)

    return _start(stream.writeStream.foreachBatch(upsert), checkpoint, trigger)


def start_traffic_silver(
    spark: SparkSession, source: str, air_schema: T.StructType, traffic_schema: T.StructType,
    state: GoldState, checkpoint: str, trigger: dict | None = None, max_files: int | None = None,
) -> StreamingQuery:
    """Stream landed traffic documents (Parquet files under ``source``) into silver traffic."""
    prepare_state(spark, state, air_schema, traffic_schema)
    stream = _file_stream(spark, _read_for_silver(traffic_schema), source, max_files)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge(batch.sparkSession, state, traffic_docs=batch, by_run=False)

    return _start(stream.writeStream.foreachBatch(upsert), checkpoint, trigger)


def start_gold(
    spark: SparkSession,
    air_source: str,
    air_schema: T.StructType,
    traffic_source: str,
    traffic_schema: T.StructType,
    state: GoldState,
    checkpoint: str,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Stream both feeds into one query that keeps silver and gold current.

    The two file streams are tagged and unioned, so one micro-batch merges both
    feeds at once and gold is never updated by two writers.
    """
    prepare_state(spark, state, air_schema, traffic_schema)
    traffic_schema = _read_for_silver(traffic_schema)
    air = _file_stream(spark, air_schema, air_source, max_files)
    traffic = _file_stream(spark, traffic_schema, traffic_source, max_files)
    both = air.select(
        F.struct(*air.columns).alias("air"), F.lit(None).cast(traffic_schema).alias("traffic")
    ).unionByName(
        traffic.select(F.lit(None).cast(air_schema).alias("air"), F.struct(*traffic.columns).alias("traffic"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        air_rows = batch.filter(F.col("air").isNotNull()).select("air.*")
        traffic_docs = batch.filter(F.col("traffic").isNotNull()).select("traffic.*")
        merge(batch.sparkSession, state, air_rows=air_rows, traffic_docs=traffic_docs, by_run=False)

    return _start(both.writeStream.foreachBatch(upsert), checkpoint, trigger)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def silver_air_view(spark: SparkSession, state: GoldState) -> DataFrame:
    """Current silver air of a streamed state."""
    return spark.read.schema(SILVER_AIR).parquet(state.silver_air).select(*SILVER_AIR_COLUMNS)


def silver_traffic_view(spark: SparkSession, state: GoldState) -> DataFrame:
    """Current silver traffic of a streamed state."""
    return spark.read.schema(SILVER_TRAFFIC).parquet(state.silver_traffic).select(*SILVER_TRAFFIC_COLUMNS)


def gold_view(spark: SparkSession, state: GoldState) -> DataFrame:
    """Current gold of a streamed state."""
    return read_gold(spark, state)
