"""Column expressions used across the jobs."""

from wattlake.functions.bands import buy_flag, buy_label, net_demand_zone, score_band
from wattlake.functions.numbers import (
    lenient_double,
    nan_to_null,
    round_half_away,
    round_half_even,
    safe_divide,
    whole_number,
)
from wattlake.functions.stats import pearson_r
from wattlake.functions.text import strip_blanks
from wattlake.functions.time import hour_start, month_start, parse_instant, utc_date
from wattlake.functions.units import convert_units

__all__ = [
    "buy_flag",
    "buy_label",
    "convert_units",
    "hour_start",
    "lenient_double",
    "month_start",
    "nan_to_null",
    "net_demand_zone",
    "parse_instant",
    "pearson_r",
    "round_half_away",
    "round_half_even",
    "safe_divide",
    "score_band",
    "strip_blanks",
    "utc_date",
    "whole_number",
]
