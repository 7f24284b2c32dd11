"""Column expressions: lenient casts, clocks and time zones, coded-text flags."""

from aloft.functions.casts import cast_lenient, lenient_double, lenient_int
from aloft.functions.codes import SKY_CODES, WEATHER_CODES, any_flag, code_flag, code_flags
from aloft.functions.timeops import (
    clock_hour,
    clock_minute,
    clock_to_timestamp,
    day_from_text,
    decision_cutoff,
    local_ntz,
    local_to_utc,
    minutes_between,
    next_hour_bucket,
    pair_key,
    shift_seconds,
    to_day,
    valid_zone,
    wall_seconds,
)

__all__ = [
    "SKY_CODES",
    "WEATHER_CODES",
    "any_flag",
    "cast_lenient",
    "clock_hour",
    "clock_minute",
    "clock_to_timestamp",
    "code_flag",
    "code_flags",
    "day_from_text",
    "decision_cutoff",
    "lenient_double",
    "lenient_int",
    "local_ntz",
    "local_to_utc",
    "minutes_between",
    "next_hour_bucket",
    "pair_key",
    "shift_seconds",
    "to_day",
    "valid_zone",
    "wall_seconds",
]
