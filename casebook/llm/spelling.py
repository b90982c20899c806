"""Spelling variants: each word's near words, and the common form it goes back to.

Two words are near when one inserted, deleted or replaced character turns one into the
other. Such an edit leaves the first or the second half of a word as it is, so near
words meet in a group that shares this half. Within a group the rests of the words are
sorted, and edit-distance rows are kept once for every beginning that neighbours in
that order share: a row is extended by the next character for a whole range of words,
and a range is left as soon as its shared beginning is more than one edit away.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.session import discard, written

# Words with this many characters or more, and this many occurrences or more, are compared.
LEAST_LENGTH = 5
LEAST_COUNT = 3
# Words of a group that are compared at once; larger groups are dealt into parts of this
# size, and every two parts meet in a task of their own.
PART_WORDS = 20_000
# Words whose rows are extended together; bounds the working arrays.
QUERIES = 4096
# Distinct words that a task counts before it hands them on.
COUNTED = 500_000

# In Latin-1, A-Z as a-z; letters and À-ÿ stay, all else parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def latin_words(text: str | None) -> list[bytes]:
    """Runs of ``A-Za-zÀ-ÿ`` with A-Z in lower case, one byte a character."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split(b" ")


def count_words(texts: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``(word, n)``: how often each word stands in all of ``texts(text)``; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(latin_words(text.as_py()))
            if len(found) > COUNTED:
                yield table(found)
                found.clear()
        yield table(found)

    def table(found: Counter[bytes]) -> pa.RecordBatch:
        kept = [(word.decode("latin-1"), n) for word, n in found.items() if len(word) >= max(1, least_length)]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def halves(word: Column) -> Column:
    """What ``word`` shares with its near words: ``(short, end, half, rest)`` for each way.

    ``short`` is the length of the shorter of two near words, so a word takes part under
    its own length and under one less. ``rest`` is what the half leaves, read away from it.
    """

    def way(less: int, end: bool) -> Column:
        short = F.char_length(word) - less
        kept = F.floor(short / 2).cast("int") if not end else (short - F.floor(short / 2)).cast("int")
        rest = F.char_length(word) - kept
        half = F.substring(word, F.lit(1), kept) if not end else F.substring(word, rest + 1, kept)
        left = F.substring(word, kept + 1, rest) if not end else F.reverse(F.substring(word, F.lit(1), rest))
        return F.struct(short.alias("short"), F.lit(end).alias("end"), half.alias("half"), left.alias("rest"))

    return F.filter(F.array(*[way(less, end) for less in (0, 1) for end in (False, True)]), lambda x: x["short"] > 0)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, n_near, form, form_n)`` from distinct ``words(word, n)``.

    ``form`` is the near word with the largest ``n``, the first in code-point order of
    several; it is null where there is none, as ``form_n``.
    """
    key = ["short", "end", "half"]
    rows = words.select("word", "n", F.inline(halves(F.col("word"))))
    large = rows.groupBy(*key).count().where(F.col("count") > PART_WORDS).select(*key, F.ceil(F.col("count") / PART_WORDS).alias("parts"))
    placed = rows.join(large, key, "left").withColumn("part", F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))))
    others = F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)
    placed = placed.withColumn("other", F.explode(others)).select(
        *key, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "rest", "word", "n"
    )
    group = [*key, "low", "high"]
    dealt = placed.repartition(*group).sortWithinPartitions(*group, "rest")
    found = dealt.mapInArrow(_compare, "word string, n long, n_near long, form string, form_n long")
    # Of equal counts the form that comes first wins, hence the smallest of negated counts.
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form"))))
    merged = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of whole groups, some groups at a time."""
    group, waiting = ["short", "end", "half", "low", "high"], []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= PART_WORDS:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            begins = _group_begins(rows.select(group))
            if begins[-1]:
                yield from _near_in_groups(rows.slice(0, begins[-1]))
            waiting = rows.slice(begins[-1]).to_batches()
    if waiting:
        yield from _near_in_groups(pa.Table.from_batches(waiting).combine_chunks())


def _group_begins(keys: pa.Table) -> np.ndarray:
    """Places where a row differs from the one before it."""
    fresh = np.zeros(len(keys), bool)
    fresh[:1] = True
    for column in keys.columns:
        fresh[1:] |= pc.not_equal(column.slice(1), column.slice(0, max(0, len(column) - 1))).to_numpy()
    return np.flatnonzero(fresh)


def _near_in_groups(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near words of each row among those of its group, as far as this group answers for them."""
    if not len(rows):
        return
    begins = _group_begins(rows.select(["short", "end", "half", "low", "high"]))
    words, n, part = rows.column("word").to_pylist(), rows.column("n").to_numpy(), rows.column("part").to_numpy()
    rests = SortedStrings(rows.column("rest").to_pylist(), begins)
    a, b = rests.one_edit_apart()
    # A pair is counted once: in the group of its shorter word's length, by its first half
    # if that is shared, and where both of its parts meet.
    short, length = rows.column("short").to_numpy(), np.fromiter(map(len, words), np.int64, len(words))
    own = (np.minimum(length[a], length[b]) == short[a]) & ((part[a] != part[b]) | (rows.column("low").to_numpy() == rows.column("high").to_numpy())[a])
    a, b = a[own], b[own]
    at_end = rows.column("end").to_numpy(zero_copy_only=False)[a] & (length[a] != length[b])
    again = np.zeros(len(a), bool)
    again[at_end] = [_starts_alike(words[i], words[j], short[i] // 2) for i, j in zip(a[at_end].tolist(), b[at_end].tolist())]
    a, b = a[~again], b[~again]
    n_near = np.bincount(a, minlength=len(words))
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[b], -n[b], a))
    a, b = a[order], b[order]
    first = np.r_[True, a[1:] != a[:-1]] if len(a) else np.zeros(0, bool)
    form = np.full(len(words), -1)
    form[a[first]] = b[first]
    forms = pa.array([words[j] if j >= 0 else None for j in form.tolist()], pa.string())
    columns = [rows.column("word").combine_chunks(), pa.array(n), pa.array(n_near), forms, pa.array(n[form], mask=form < 0)]
    yield pa.RecordBatch.from_arrays(columns, ["word", "n", "n_near", "form", "form_n"])


def _starts_alike(a: str, b: str, length: int) -> bool:
    return a[:length] == b[:length]


class SortedStrings:
    """Sorted strings in groups, with the lengths of the beginnings that neighbours share."""

    def __init__(self, strings: list[str], group_begins: np.ndarray):
        # Two zeros after each string stand for its end; characters count from 1.
        codes = np.frombuffer("\0\0".join([*strings, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        self.length = np.fromiter(map(len, strings), np.int64, len(strings))
        self.begin = np.r_[0, np.cumsum(self.length + 2)[:-1]]
        self.codes = np.r_[codes + 1, 0, 0]
        for gap in (0, 1):
            self.codes[self.begin + self.length + gap] = 0
        self.group_begin = np.repeat(group_begins, np.diff(np.r_[group_begins, len(strings)]))
        self.group_end = np.repeat(np.r_[group_begins[1:], len(strings)], np.diff(np.r_[group_begins, len(strings)]))
        self.shared = self._shared_beginnings(group_begins)

    def _shared_beginnings(self, group_begins: np.ndarray) -> np.ndarray:
        """How many characters each string shares with the one before it; -1 where a group begins."""
        shared = np.zeros(len(self.length), np.int64)
        shared[group_begins] = -1
        left, depth = np.flatnonzero(shared == 0), 0
        while len(left):
            codes = self.codes[self.begin[left] + depth]
            left = left[(codes == self.codes[self.begin[left - 1] + depth]) & (codes > 0)]
            depth += 1
            shared[left] = depth
        return shared

    def one_edit_apart(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of all pairs of a group that are exactly one edit apart, in both orders."""
        found = [self._near(np.arange(at, min(at + QUERIES, len(self.length)))) for at in range(0, len(self.length), QUERIES)]
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])

    def _near(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Walk the beginnings of the sorted list, one character further at a time.

        ``low`` to ``high`` is a range of strings with a common beginning of ``depth``
        characters. ``row`` holds its edit distances to the first ``depth - 1``, ``depth``
        and ``depth + 1`` characters of the query; further off they are above one.
        """
        low, high = self.group_begin[query], self.group_end[query]
        row = [np.full(len(query), distance, np.int8) for distance in (2, 0, 1)]
        found, depth = [], 0
        while len(query):
            ends = self.length[low] == depth  # the first of a range may be the beginning itself
            place = self.length[query] - depth + 1
            near = ends & (place >= 0) & (place <= 2)
            near[near] = np.choose(place[near], [cell[near] for cell in row]) == 1
            found.append((query[near], low[near]))
            low = low + ends

            borders = np.r_[np.flatnonzero(self.shared <= depth), len(self.length)]
            first, last = np.searchsorted(borders, low), np.searchsorted(borders, high)
            parent = np.repeat(np.arange(len(query)), last - first)
            border = np.arange(len(parent)) + np.repeat(first - np.cumsum(last - first) + last - first, last - first)
            query, low, high = query[parent], borders[border], borders[border + 1]
            row = [cell[parent] for cell in row]
            sign, at = self.codes[self.begin[low] + depth], self.begin[query] + np.minimum(depth, self.length[query])
            before = np.minimum(row[1] + 1, row[0] + (self.codes[at - 1] != sign))
            same = np.minimum(np.minimum(row[2], before) + 1, row[1] + (self.codes[at] != sign))
            after = np.minimum(same + 1, row[2] + (self.codes[at + 1] != sign))
            kept = np.minimum(np.minimum(before, same), after) <= 1
            query, low, high = query[kept], low[kept], high[kept]
            row = [cell[kept] for cell in (before, same, after)]
            depth += 1
        return np.concatenate([a for a, _ in found] or [query]), np.concatenate([b for _, b in found] or [query])


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` from distinct ``words(word, n)``.

    ``form`` is the near word with the largest ``n``, ties in code-point order, if it
    occurs ``times`` as often as the word or more; else it is null, as ``form_n``.
    ``root`` is the last word that forms lead to, the word itself if it has none.
    ``times`` must be above 1. Rows with a null or empty word are left out; a null ``n``
    counts as 0. Other columns are ignored.
    """
    words = words.where("word <> ''").select("word", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    chosen = F.col("form_n") >= times * F.greatest("n", F.lit(1))
    found = written(near_words(words).withColumns({"form": F.when(chosen, F.col("form")), "form_n": F.when(chosen, F.col("form_n"))}))
    return found.join(_roots(found, times), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(found: DataFrame, times: int) -> DataFrame:
    """``(word, root)`` for words with a form; every round doubles the steps taken."""
    most = found.agg(F.max("form_n")).first()[0] or 1
    steps = 1 + math.log(most, times)  # each form is that much more frequent than the last
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for i in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        last, roots = roots, written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        discard(last)
    return roots
