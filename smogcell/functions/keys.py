"""Grid-cell keys, UTC calendar keys and the seeded split hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def cell_key(lat: Column, lon: Column, digits: int = 2) -> Column:
    """Cell key ``"<lat>_<lon>"`` of coordinates rounded half up to ``digits`` decimals.

    Numbers are written as Spark writes a double (``51.5``, ``0.0``; never ``-0.0``).
    A null part is skipped, so only a latitude gives ``"51.5"`` and none gives ``""``.
    About 1 km cells at two decimals.
    """
    return F.concat_ws(
        "_",
        F.round(lat.cast("double"), digits).cast("string"),
        F.round(lon.cast("double"), digits).cast("string"),
    )


def cell_position(station_id: Column) -> tuple[Column, Column]:
    """Latitude and longitude of a cell key in whole hundredths of a degree; null unless it holds two numbers."""
    number = r"-?[0-9]{1,9}(\.[0-9]{1,9})?"
    parts = F.when(station_id.rlike(rf"\A{number}_{number}\z"), F.split(station_id, "_"))
    latitude, longitude = (F.round(parts[i].cast("double") * 100).cast("long") for i in range(2))
    return latitude, longitude


def utc_date_key(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day (0-23) of an instant, independent of the session time zone."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def split_hash(text: Column) -> Column:
    """First 8 hex digits of the MD5 of ``text`` (UTF-8) as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
