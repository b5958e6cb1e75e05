"""Column expressions: pure ``Column -> Column`` rules shared by all operators."""

from smogcell.functions.indices import (
    AQI_BANDS,
    RUSH_HOUR_SPANS,
    congestion_index,
    pm25_to_aqi,
    rush_hour_flag,
)
from smogcell.functions.keys import cell_key, split_hash, utc_date_key, utc_hour
from smogcell.functions.times import (
    AIR_TIME_PATTERN,
    RUN_STAMP_PATTERN,
    parse_air_time,
    parse_run_stamp,
    parse_traffic_time,
    utc_hour_start,
    utc_iso_text,
    utc_run_stamp,
)

__all__ = [
    "AIR_TIME_PATTERN",
    "AQI_BANDS",
    "RUN_STAMP_PATTERN",
    "RUSH_HOUR_SPANS",
    "cell_key",
    "congestion_index",
    "parse_air_time",
    "parse_run_stamp",
    "parse_traffic_time",
    "pm25_to_aqi",
    "rush_hour_flag",
    "split_hash",
    "utc_date_key",
    "utc_hour",
    "utc_hour_start",
    "utc_iso_text",
    "utc_run_stamp",
]
