"""URL filters that depend on when a page was fetched.

A block list changes over time. Its dated entries say when a host or a path was
added or removed; they become intervals in which the entry held. Each fetch of a page
is then joined to the intervals that held at that moment, so a page is judged by the
list of its day and not by today's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_and_steps(url: Column) -> tuple[Column, Column]:
    """A URL's host in lower case and the steps of its path as they stand.

    Scheme, user, port, query, fragment, empty steps and a final dot or slash don't count.
    """
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    host = F.lower(F.regexp_replace(F.split_part(rest, F.lit("/"), F.lit(1)), r"^.*@|:[0-9]*$|\.$", ""))
    return host, F.filter(F.slice(F.split(rest, "/"), 2, F.length(rest) + 1), lambda step: step != "")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(pattern, list, valid_from, valid_to)`` from ``entries(pattern, list, changed, active)``.

    An entry is a host, or a host and a path; it may be written as a URL. Case counts
    in paths only. It holds from an addition (``active`` true) up to its next removal,
    which is null if there is none. Repeated additions or removals change nothing; if
    one moment has both, the removal counts. Rows with a null or without a host are ignored.
    """
    host, steps = host_and_steps(F.col("pattern"))
    states = (
        entries.where("pattern IS NOT NULL AND list IS NOT NULL AND changed IS NOT NULL AND active IS NOT NULL")
        .where(host != "")
        .groupBy(F.array_join(F.concat(F.array(host), steps), "/").alias("pattern"), "list", "changed")
        .agg(F.min("active").alias("active"))
    )
    order = Window.partitionBy("pattern", "list").orderBy("changed")
    changes = states.withColumn("before", F.lag("active", 1, False).over(order)).where("active <> before")
    return changes.withColumn("valid_to", F.lead("changed").over(order)).where("active").select(
        "pattern", "list", F.col("changed").alias("valid_from"), "valid_to"
    )


def pattern_sizes(entries: DataFrame) -> tuple[int, int]:
    """The fewest labels in an entry's host and the most steps in its path."""
    host, steps = host_and_steps(F.col("pattern"))
    fewest, most = entries.agg(F.min(F.size(F.split(host, r"\."))), F.max(F.size(steps))).first()
    return fewest or 1, max(0, most or 0)


def url_patterns(url: Column, most: int, fewest: int = 1) -> Column:
    """All patterns that can match a URL: its host, parent domains of ``fewest`` labels or more, and paths of up to ``most`` steps under its host.

    ``https://www.a.example.com/x/y?q`` gives ``www.a.example.com``, ``a.example.com``,
    ``example.com``, ``com``, ``www.a.example.com/x`` and ``www.a.example.com/x/y``.
    """
    host, steps = host_and_steps(url)
    labels, steps = F.split(host, r"\."), F.slice(steps, 1, most)
    starts = F.filter(F.sequence(F.lit(1), F.size(labels)), lambda i: F.size(labels) - i + 1 >= fewest)
    domains = F.transform(starts, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(steps)), lambda i: i > 0),
        lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, 1, i), "/")),
    )
    return F.array_distinct(F.concat(domains, paths))


def filter_fetches(fetches: DataFrame, entries: DataFrame) -> DataFrame:
    """``(page_id, fetched, blocked, lists, patterns)`` for each row of ``fetches(page_id, url, fetched)``.

    ``lists`` and ``patterns`` name, in order, what held against the URL when it was
    fetched. A URL or time that is null is never blocked. Repeated fetches of a page
    at one time count as one; other columns are ignored.
    """
    fetches = fetches.select("page_id", "url", "fetched").distinct()
    # Patterns that no entry can have, such as top-level domains, are not made in the first place.
    fewest, most = pattern_sizes(entries)
    keys = fetches.select("page_id", "url", "fetched", F.explode(url_patterns(F.col("url"), most, fewest)).alias("pattern"))
    held = (F.col("fetched") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched") < F.col("valid_to")))
    matched = keys.join(validity_intervals(entries), "pattern").where(held)
    nothing = F.lit(None).cast("string")
    return (
        matched.select("page_id", "url", "fetched", "list", "pattern")
        .unionByName(fetches.withColumns({"list": nothing, "pattern": nothing}))
        .groupBy("page_id", "url", "fetched")
        .agg(F.array_sort(F.collect_set("list")).alias("lists"), F.array_sort(F.collect_set("pattern")).alias("patterns"))
        .select("page_id", "url", "fetched", (F.size("lists") > 0).alias("blocked"), "lists", "patterns")
    )
