"""Column expressions shared by the operators: dates, rounding, keyed draws."""

from salescast.functions.dates import (
    MONTH_ABBREVIATIONS,
    compose_timestamp,
    date_parts,
    feed_day_reason,
    iso_week_start,
    month_key,
    month_labels,
    month_start,
    parse_dd_mon_yy,
    weekday_number,
)
from salescast.functions.keyed import keyed_hash, keyed_normal, keyed_uniform
from salescast.functions.numeric import (
    clamp_non_negative,
    exact_ratio_2dp,
    harmonic,
    round_half_away,
    whole_number,
)

__all__ = [
    "MONTH_ABBREVIATIONS", "compose_timestamp", "date_parts", "iso_week_start", "month_labels", "feed_day_reason", "month_key", "month_start",
    "parse_dd_mon_yy", "weekday_number", "keyed_hash", "keyed_normal", "keyed_uniform",
    "clamp_non_negative", "exact_ratio_2dp", "harmonic", "round_half_away", "whole_number",
]
