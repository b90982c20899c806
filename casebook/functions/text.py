"""Text repair and key building as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_key(c: Column | str) -> Column:
    """Case- and outer-space-insensitive key: trimmed of all white space and upper-cased."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def replace_all(c: Column | str, pairs: list[tuple[str, str]]) -> Column:
    """Ordered literal substring replacements."""
    out = _col(c)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def regex_repair(c: Column | str, rules: list[tuple[str, str]]) -> Column:
    """Ordered regular-expression rules; ``$1`` refers to a captured group."""
    out = _col(c)
    for pattern, repl in rules:
        out = F.regexp_replace(out, pattern, repl)
    return out


# Category names where "na" was corrupted into "0": a leading 0 stands for
# "Na", and a 0 right after a letter stands for "na". Zeros elsewhere, as in
# "2.0", are genuine.
NA_ZERO_RULES = [("^0", "Na"), ("([A-Za-z])0", "$1na")]


def repair_na_zero(c: Column | str) -> Column:
    return regex_repair(c, NA_ZERO_RULES)


def first_token(c: Column | str, sep: str = "|") -> Column:
    """Text before the first ``sep`` (the whole text when absent); empty gives null."""
    head = F.substring_index(_col(c), sep, 1)
    return F.nullif(head, F.lit(""))


def split_to_rows(c: Column | str, pattern: str = r"[\s,]+") -> Column:
    """One row per non-empty piece of the text (use inside ``select``)."""
    return F.explode(F.filter(F.split(_col(c), pattern), lambda x: x != ""))


def concat_key(cols: list[Column | str], sep: str = "_") -> Column:
    """Joined key; a null part is written as ``NA`` so the key is never null."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("NA")) for c in cols])


def normalize_title(c: Column | str) -> Column:
    """Lower-cased, trimmed, inner white-space runs collapsed; blank gives null."""
    t = F.trim(F.regexp_replace(F.lower(_col(c)), r"\s+", " "))
    return F.nullif(t, F.lit(""))


def fill_blank(c: Column | str, value: str) -> Column:
    """Null or white-space-only text becomes ``value``."""
    col = _col(c)
    return F.when(col.isNull() | (F.trim(F.regexp_replace(col, r"\s+", " ")) == ""), F.lit(value)).otherwise(col)
