"""Parsers from raw text to typed values.

All of them are native Spark expressions (no Python per row) and return null
for text they cannot read, instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, fmt: str) -> Column:
    """Wall-clock timestamp (no zone) in one format; null when it does not match."""
    # Read as UTC and counted from a zone-free epoch, so the session's zone plays no part.
    seconds = F.unix_seconds(F.try_to_timestamp(F.concat(_col(c), F.lit(" +0000")), F.lit(f"{fmt} Z")))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def start_of_hour(c: Column | str) -> Column:
    """Start of the clock hour of a zone-free timestamp."""
    return _col(c) - F.make_dt_interval(mins=F.minute(_col(c)), secs=F.second(_col(c)).cast("decimal(18,6)"))


def parse_date(c: Column | str, fmt: str = "dd-MM-yyyy") -> Column:
    """Calendar date in one strict format; impossible dates such as 31-02 give null."""
    return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("date")


def parse_first_timestamp(c: Column | str, formats: list[str], same_separators: tuple[str, str] | None = None) -> Column:
    """First of several formats that matches; ``same_separators`` maps one separator onto another first."""
    text = _col(c)
    if same_separators:
        text = F.replace(text, F.lit(same_separators[0]), F.lit(same_separators[1]))
    return F.coalesce(*[parse_timestamp(text, f) for f in formats])


# Day/month/year request times, tried in this order: 12-hour with seconds,
# 24-hour with seconds, 24-hour without seconds.
RIDE_TIME_FORMATS = ["d/M/yyyy h:mm:ss a", "d/M/yyyy H:mm:ss", "d/M/yyyy H:mm"]


def parse_ride_time(c: Column | str) -> Column:
    """Ride time text with ``-`` and ``/`` treated alike."""
    return parse_first_timestamp(c, RIDE_TIME_FORMATS, same_separators=("-", "/"))


def parse_percent(c: Column | str) -> Column:
    """``'10.65%'`` or ``' 10.65 %'`` to 0.1065; null when unparseable."""
    digits = F.regexp_replace(_col(c), r"[%\s]", "")
    return F.try_divide(digits.try_cast("double"), F.lit(100.0))


def extract_number(c: Column | str, less_than_as_zero: bool = False) -> Column:
    """First integer in the text; ``'< 1 year'`` reads as 0 when asked; null when none."""
    text = _col(c)
    num = F.nullif(F.regexp_extract(text, r"(\d+)", 1), F.lit("")).try_cast("int")
    if less_than_as_zero:
        return F.when(text.contains("<") & text.contains("1"), F.lit(0)).otherwise(num)
    return num


def parse_month_year(c: Column | str, pivot_year: int = 2017) -> Column:
    """``'Dec-11'`` to 2011-12-01; a year after ``pivot_year`` moves back a century."""
    d = F.try_to_timestamp(_col(c), F.lit("MMM-yy")).cast("date")
    return F.when(F.year(d) > pivot_year, F.add_months(d, -1200)).otherwise(d)


def hours_between(start: Column | str, end: Column | str, digits: int = 2) -> Column:
    """Elapsed hours between two wall-clock timestamps, rounded half-even."""
    secs = F.timestamp_diff("SECOND", _col(start), _col(end))
    return F.bround(secs / F.lit(3600.0), digits)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    secs = F.timestamp_diff("SECOND", _col(start), _col(end))
    return secs / F.lit(60.0)
