"""Parsing and formatting of the feeds' time texts.

All results are instants (``TIMESTAMP``); none depends on the session time zone.
Unparsable text becomes null instead of raising, also under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from smogcell.functions.keys import SECONDS_PER_DAY

# Air reading time: exactly yyyy-MM-ddTHH:mm:ss followed by a literal Z.
AIR_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# Run stamp of a landing run, read as UTC: yyyyMMddTHHmmss.
RUN_STAMP_PATTERN = "yyyyMMdd'T'HHmmss"
_AIR_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
_RUN_STAMP_REGEX = r"^[0-9]{8}T[0-9]{6}\z"
# A full date, alone or with a time of day and an offset; region names and bare times are no instants.
_ISO_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"


def parse_air_time(text: Column) -> Column:
    """Strict UTC parse of ``yyyy-MM-ddTHH:mm:ssZ``; offsets, fractions and junk give null.

    The pattern check admits only the strict shape, whose trailing ``Z`` makes
    the ISO cast read the text as UTC; the cast's hand-written parser is much
    cheaper per row than a pattern formatter, and impossible dates give null.
    """
    return F.when(text.rlike(_AIR_TIME_REGEX), text.try_cast("timestamp"))


def parse_traffic_time(text: Column) -> Column:
    """General ISO-8601 parse with offset applied and microseconds kept; junk gives null."""
    return F.when(text.rlike(_ISO_REGEX), F.try_to_timestamp(text))


def parse_run_stamp(run_ts: Column) -> Column:
    """Run stamp ``yyyyMMddTHHmmss`` read as a UTC instant; malformed stamps give null.

    Written out as ISO text, it takes the cast's fast parser, as in :func:`parse_air_time`.
    """
    part = lambda start, length: F.substring(run_ts, start, length)
    iso = F.concat(part(1, 4), F.lit("-"), part(5, 2), F.lit("-"), part(7, 5), F.lit(":"), part(12, 2), F.lit(":"), part(14, 2), F.lit("Z"))
    return F.when(run_ts.rlike(_RUN_STAMP_REGEX), iso.try_cast("timestamp"))


def utc_iso_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))
    second_of_day = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (second_of_day / 3600).cast("int"),
        F.pmod((second_of_day / 60).cast("int"), F.lit(60)),
        F.pmod(second_of_day, F.lit(60)).cast("int"),
    )
    return F.when(ts.isNotNull(), F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), clock, F.lit("Z")))


def utc_run_stamp(ts: Column) -> Column:
    """An instant as a run stamp ``yyyyMMddTHHmmss`` in UTC, whatever the session time zone."""
    return F.regexp_replace(utc_iso_text(ts), "[-:Z]", "")


def utc_hour_start(ts: Column) -> Column:
    """The UTC hour that contains an instant, as an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
