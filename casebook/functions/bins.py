"""Binning expressions: labelled right-closed cuts and fixed-width bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut(c: Column | str, breaks: list[float], labels: list[str]) -> Column:
    """Right-closed bins ``(b[i-1], b[i]]`` with the lowest edge included; null outside."""
    x = _col(c)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = breaks[i], breaks[i + 1]
        cond = (x >= lo) & (x <= hi) if i == 0 else (x > lo) & (x <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


# Hour-of-day time slots: (first hour, last hour, name).
TIME_SLOTS = [
    (0, 4, "small_hours"),
    (5, 8, "early_morning"),
    (9, 12, "morning"),
    (13, 17, "afternoon"),
    (18, 20, "evening"),
    (21, 23, "late_evening"),
]


def time_slot(hour: Column | str) -> Column:
    h = _col(hour)
    expr = None
    for lo, hi, name in TIME_SLOTS:
        cond = (h >= lo) & (h <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def right_closed_bin(c: Column | str, width: float) -> Column:
    """Index k of the bin ``(width(k-1), width k]``; 0 falls in bin 1."""
    x = _col(c)
    k = F.ceil(x / F.lit(float(width)))
    return F.when(x == 0, F.lit(1)).otherwise(k)
