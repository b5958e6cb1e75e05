"""Cleansing of the two feeds into silver air and silver traffic.

Air:     flatten -> parse time -> validate -> UTC keys -> latest per sensor-hour -> AQI, cell key.
Traffic: unnest -> declared types -> parse time -> validate -> one sample per cell-hour ->
         congestion index, rush-hour flag.

Operators keep columns they do not know about (for example ``run_ts`` or a row
identity), so that quarantine and audit views can follow a record through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogcell.functions import (
    cell_key,
    congestion_index,
    parse_air_time,
    parse_traffic_time,
    pm25_to_aqi,
    rush_hour_flag,
    utc_date_key,
    utc_hour,
)
from smogcell.schemas import AIR_RECORD, TRAFFIC_RECORD

AIR_VALUE_RANGE = (0.0, 1000.0)

SILVER_AIR_COLUMNS = (
    "location_id", "location_name", "city", "parameter", "value", "unit",
    "measured_at_utc", "lat", "lon", "aqi", "station_id", "hour", "date_key",
)
SILVER_TRAFFIC_COLUMNS = (
    "station_id", "date_key", "hour", "captured_at", "sample_lat", "sample_lon",
    "currentSpeed", "freeFlowSpeed", "congestion_index", "is_rush_hour",
)

# Which reading of a sensor-hour is kept: the latest, then the largest value and
# position; remaining ties go to the smallest texts. Nulls always lose.
AIR_KEEP_DESC = ("measured_at_utc", "value", "lat", "lon")
AIR_KEEP_ASC = ("parameter", "unit", "location_name", "city")
# Which sample of a cell-hour is kept: the latest capture, then the largest
# sample point and speeds. Nulls always lose.
TRAFFIC_KEEP_DESC = ("captured_at", "sample_lat", "sample_lon", "currentSpeed", "freeFlowSpeed")


def keep_order(descending: Sequence[str], ascending: Sequence[str] = ()) -> list[Column]:
    """Sort order: columns in ``descending`` greatest first, then ``ascending`` smallest first; nulls last."""
    return [F.col(c).desc_nulls_last() for c in descending] + [F.col(c).asc_nulls_last() for c in ascending]


# Final tie-breakers among otherwise equal rows, when the columns are present:
# the earliest run, then the landed row identity.
PROVENANCE_ORDER = ("run_ts", "_file", "_row", "_pos")


def _provenance_order(df: DataFrame) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in PROVENANCE_ORDER if c in df.columns]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column], provenance: bool = False) -> DataFrame:
    """One row per ``keys``: the first under ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated landings of a reading collapse map-side and a hot key
    reaches its reducer as at most one row per input partition. With
    ``provenance`` the earliest run and then the landed row identity break the
    remaining ties, which decides *which* of several equal rows is the kept one;
    without it those columns are not carried through the shuffle.
    """
    extra = _provenance_order(df) if provenance else []
    window = Window.partitionBy(*keys).orderBy(*order, *extra)
    return df.withColumn("_rank", F.row_number().over(window)).filter("_rank = 1").drop("_rank")


# ----------------------------------------------------------------------------- air


def conform_schema(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Give records the declared ``schema``: fields in declared order and types.

    Conversions never raise (``try_cast``): a value that cannot be converted
    becomes null, and a missing field becomes a typed null. Columns named in
    ``keep`` are carried after the declared ones; all others are dropped.
    """
    cols = [
        F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in df.columns
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols, *keep)


def conform_air(df: DataFrame) -> DataFrame:
    """Landed air records with the declared air record types; other columns (``run_ts``) follow."""
    names = {f.name for f in AIR_RECORD.fields}
    return conform_schema(df, AIR_RECORD, keep=[c for c in df.columns if c not in names])


def flatten_readings(df: DataFrame, id_as_text: bool = True) -> DataFrame:
    """Lift ``date.utc`` and the coordinates to top-level columns; ``date.local`` is dropped.

    ``location_id`` becomes decimal text unless ``id_as_text`` is false (the
    landed integer then stays, which groups and sorts faster). A null struct
    gives null fields.
    """
    lifted = {
        "measured_at_utc_text": F.col("date.utc"),
        "lat": F.col("coordinates.latitude").cast("double"),
        "lon": F.col("coordinates.longitude").cast("double"),
    }
    if id_as_text:
        lifted = {"location_id": F.col("location_id").cast("string"), **lifted}
    return df.withColumns(lifted).drop("date", "coordinates")


def parse_air_times(df: DataFrame) -> DataFrame:
    """Replace ``measured_at_utc_text`` by the strictly parsed UTC instant ``measured_at_utc``."""
    return df.withColumn("measured_at_utc", parse_air_time(F.col("measured_at_utc_text"))).drop(
        "measured_at_utc_text"
    )


def valid_air_condition() -> Column:
    """A reading is valid when complete and physically possible (0-1000 ug/m3)."""
    low, high = AIR_VALUE_RANGE
    value = F.col("value")
    return (
        value.isNotNull()
        & ~F.isnan(value)
        & F.col("measured_at_utc").isNotNull()
        & F.col("location_id").isNotNull()
        & value.between(low, high)
    )


def filter_valid_air(df: DataFrame) -> DataFrame:
    """Keep complete, in-range readings; repeats stay, the pollutant code is not checked."""
    return df.filter(valid_air_condition())


def time_key_air(df: DataFrame) -> DataFrame:
    """Add the UTC ``date_key`` and ``hour`` of the reading time."""
    return df.withColumns(
        {"hour": utc_hour(F.col("measured_at_utc")), "date_key": utc_date_key(F.col("measured_at_utc"))}
    )


def index_air(df: DataFrame) -> DataFrame:
    """Add ``aqi`` and the cell key ``station_id``."""
    return df.withColumns(
        {"aqi": pm25_to_aqi(F.col("value")), "station_id": cell_key(F.col("lat"), F.col("lon"))}
    )


def key_air(df: DataFrame) -> DataFrame:
    """Add ``aqi``, the cell key ``station_id`` and the UTC ``date_key`` and ``hour``."""
    return df.transform(index_air).transform(time_key_air)


def latest_per_sensor_hour(df: DataFrame, provenance: bool = False) -> DataFrame:
    """Keep the latest valid reading of each (location_id, date_key, hour)."""
    return keep_first(df, ("location_id", "date_key", "hour"), keep_order(AIR_KEEP_DESC, AIR_KEEP_ASC), provenance)


def valid_air(records: DataFrame) -> DataFrame:
    """Landed air records, flattened, parsed, validated and keyed (before deduplication)."""
    return (
        records.transform(flatten_readings)
        .transform(parse_air_times)
        .transform(filter_valid_air)
        .transform(key_air)
    )


def clean_air(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver air: one latest valid reading per sensor and UTC hour.

    The index and cell key depend only on the kept row's value and position, so
    they are derived after deduplication: fewer rows pay for them and they do
    not travel through the shuffle. ``keep`` names extra input columns to carry
    into the result.
    """
    valid = (
        flatten_readings(records, id_as_text=False)
        .transform(parse_air_times)
        .transform(filter_valid_air)
        .transform(time_key_air)
    )
    kept = valid.transform(latest_per_sensor_hour).transform(index_air)
    return kept.withColumn("location_id", F.col("location_id").cast("string")).select(*SILVER_AIR_COLUMNS, *keep)


# ------------------------------------------------------------------------- traffic


def unnest_records(df: DataFrame, key: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of array column ``key``, its fields promoted to columns.

    The envelope is dropped except the columns named in ``keep``. A null or empty
    array gives no rows.
    """
    fields = df.schema[key].dataType.elementType.fieldNames()
    return df.select(*keep, F.explode(key).alias("_element")).select(
        *keep, *[F.col("_element")[f].alias(f) for f in fields]
    )


def unnest_with_position(df: DataFrame, key: str, keep: Sequence[str] = ()) -> DataFrame:
    """As :func:`unnest_records`, plus ``_pos``, the element's index in its array."""
    fields = df.schema[key].dataType.elementType.fieldNames()
    return df.select(*keep, F.posexplode(key).alias("_pos", "_element")).select(
        *keep, "_pos", *[F.col("_element")[f].alias(f) for f in fields]
    )


def conform_traffic(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Traffic segments with the 11 declared types; undeclared fields are dropped.

    Integers become doubles, ``roadClosure`` becomes ``'true'``/``'false'`` text and
    ``hour`` an int. ``keep`` names extra columns to carry along.
    """
    return conform_schema(df, TRAFFIC_RECORD, keep)


def parse_traffic_times(df: DataFrame) -> DataFrame:
    """Parse ``captured_at`` as ISO-8601 with offset and add its UTC ``date_key``.

    ``hour`` stays the landed hour; it is never recomputed.
    """
    parsed = df.withColumn("captured_at", parse_traffic_time(F.col("captured_at")))
    return parsed.withColumn("date_key", utc_date_key(F.col("captured_at")))


def valid_traffic_condition() -> Column:
    """A segment is valid when it has a cell key, a speed and an hour, and is moving."""
    return (
        F.col("station_id").isNotNull()
        & F.col("currentSpeed").isNotNull()
        & F.col("hour").isNotNull()
        & (F.col("currentSpeed") > 0)
    )


def filter_valid_traffic(df: DataFrame) -> DataFrame:
    """Keep complete, moving segments; an unparsable capture time does not drop a row."""
    return df.filter(valid_traffic_condition())


def index_traffic(df: DataFrame) -> DataFrame:
    """Add ``congestion_index`` and the UTC ``is_rush_hour`` flag."""
    return df.withColumns(
        {
            "congestion_index": congestion_index(F.col("currentSpeed"), F.col("freeFlowSpeed")),
            "is_rush_hour": rush_hour_flag(F.col("hour")),
        }
    )


def one_per_cell_hour(df: DataFrame, provenance: bool = False) -> DataFrame:
    """Keep one sample per (station_id, date_key, hour); a null date forms its own group."""
    return keep_first(df, ("station_id", "date_key", "hour"), keep_order(TRAFFIC_KEEP_DESC), provenance)


def valid_traffic(segments: DataFrame) -> DataFrame:
    """Conformed segments, parsed, validated and indexed (before deduplication)."""
    return (
        segments.transform(parse_traffic_times)
        .transform(filter_valid_traffic)
        .transform(index_traffic)
    )


def clean_traffic(segments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver traffic from conformed segments: one kept sample per landed cell key and hour.

    The congestion index and rush-hour flag are derived after deduplication,
    from the kept sample's speeds and hour.
    """
    valid = segments.transform(parse_traffic_times).transform(filter_valid_traffic)
    return valid.transform(one_per_cell_hour).transform(index_traffic).select(*SILVER_TRAFFIC_COLUMNS, *keep)


def traffic_segments(traffic_runs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Declared-type segments of landed traffic documents (envelope dropped but ``keep``)."""
    return conform_traffic(unnest_records(traffic_runs, "segments", keep=keep), keep=keep)
