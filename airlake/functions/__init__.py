"""Column expressions shared by the operators: all JVM-side built-ins."""

from airlake.functions.columns import (
    aqi_band,
    decode_value,
    geo_at,
    hour_start,
    mean_half_away,
    mean_half_up,
    measurement,
    parse_utc,
    plus_hours,
    round_half_away,
    round_half_up,
    utc_date,
    utc_hour_of_day,
    utc_iso_text,
    utc_literal,
)

__all__ = ["aqi_band", "decode_value", "geo_at", "hour_start", "mean_half_away", "mean_half_up",
           "measurement", "parse_utc",
           "plus_hours", "round_half_away", "round_half_up", "utc_date", "utc_hour_of_day",
           "utc_iso_text", "utc_literal"]
