"""Column expressions: parsers, text repair and bins (all JVM-side)."""

from casebook.functions.bins import TIME_SLOTS, cut, right_closed_bin, time_slot
from casebook.functions.parse import (
    RIDE_TIME_FORMATS,
    extract_number,
    hours_between,
    minutes_between,
    parse_date,
    parse_first_timestamp,
    parse_month_year,
    parse_percent,
    parse_ride_time,
    parse_timestamp,
)
from casebook.functions.text import (
    NA_ZERO_RULES,
    concat_key,
    fill_blank,
    first_token,
    fold_key,
    normalize_title,
    regex_repair,
    repair_na_zero,
    replace_all,
    split_to_rows,
)

__all__ = [
    "NA_ZERO_RULES",
    "RIDE_TIME_FORMATS",
    "TIME_SLOTS",
    "concat_key",
    "cut",
    "extract_number",
    "fill_blank",
    "first_token",
    "fold_key",
    "hours_between",
    "minutes_between",
    "normalize_title",
    "parse_date",
    "parse_first_timestamp",
    "parse_month_year",
    "parse_percent",
    "parse_ride_time",
    "parse_timestamp",
    "regex_repair",
    "repair_na_zero",
    "replace_all",
    "right_closed_bin",
    "split_to_rows",
    "time_slot",
]
