"""Column expressions shared by the operators."""

from pingstats.functions.time import (
    cut_day,
    cut_seconds,
    is_invalid_time,
    millis_to_timestamp,
    seconds_to_date,
    seconds_to_text,
    up_day,
    up_seconds,
    valid_millis,
)
from pingstats.functions.values import country_code, is_blank, percent_text, round4, trim_space

__all__ = [
    "country_code",
    "cut_day",
    "cut_seconds",
    "is_blank",
    "is_invalid_time",
    "millis_to_timestamp",
    "percent_text",
    "round4",
    "seconds_to_date",
    "seconds_to_text",
    "trim_space",
    "up_day",
    "up_seconds",
    "valid_millis",
]
