"""Air quality index, congestion index and rush-hour flag as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# PM2.5 (ug/m3) to AQI bands: (inclusive upper bound, AQI at the band start,
# concentration at the band start, AQI points per ug/m3). Above the last bound
# the index is 300. The slopes are 50/12, 50/23.4, 50/20, 50/95 and 1.
AQI_BANDS: tuple[tuple[float, float, float, float], ...] = (
    (12.0, 0.0, 0.0, 50 / 12),
    (35.4, 50.0, 12.0, 50 / 23.4),
    (55.4, 100.0, 35.4, 50 / 20),
    (150.4, 150.0, 55.4, 50 / 95),
    (250.4, 200.0, 150.4, 1.0),
)
AQI_CEILING = 300.0

# Rush hours of the day, UTC, both ends inclusive: 07:00-09:59 and 17:00-19:59.
RUSH_HOUR_SPANS: tuple[tuple[int, int], ...] = ((7, 9), (17, 19))


def pm25_to_aqi(value: Column, bands=AQI_BANDS, ceiling: float = AQI_CEILING) -> Column:
    """Piecewise-linear AQI of a PM2.5 concentration, rounded half up to 1 decimal.

    Each band evaluates ``base + (v - start) * slope`` in doubles; a null input
    gives null. The index is continuous and never decreases as ``v`` grows.
    """
    v = value.cast("double")
    expr = None
    for upper, base, start, slope in bands:
        piece = F.lit(base) + (v - F.lit(start)) * F.lit(slope)
        expr = F.when(v <= upper, piece) if expr is None else expr.when(v <= upper, piece)
    expr = expr.when(v.isNotNull(), F.lit(ceiling))
    return F.round(expr, 1)


def congestion_index(current_speed: Column, free_flow_speed: Column) -> Column:
    """``max(0, round(1 - current / free_flow, 4))``.

    A null or zero free-flow speed reads as free flow (0.0); there is no upper clamp.
    """
    ratio = F.try_divide(current_speed.cast("double"), free_flow_speed.cast("double"))
    return F.greatest(F.lit(0.0), F.round(F.lit(1.0) - ratio, 4))


def rush_hour_flag(hour: Column, spans=RUSH_HOUR_SPANS) -> Column:
    """True when ``hour`` lies in one of the inclusive spans; never null."""
    test = None
    for low, high in spans:
        part = hour.between(low, high)
        test = part if test is None else (test | part)
    return F.coalesce(test, F.lit(False))
