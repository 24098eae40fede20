"""Periodic runs of words: passages that repeat themselves back to back.

A run is a stretch of words in which words one period apart are equal, longest on
both sides. It is found as a maximal pair: its first place and the one a period
later begin the same words for the rest of the run, and differ before and after. Such
pairs are read off the tree of LCP intervals over the text's suffixes, from the
deepest interval up. Every interval keeps the places of its suffixes in order, with the
class of the word on their left; where places of different classes come together
within half the interval's depth, a run begins, and its length is already known.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtrail.llm.batches import add_columns, texts_of

#: Words of texts whose suffixes are sorted together; a longer text is sorted alone.
WORDS_AT_ONCE = 200_000

Run = tuple[int, int, int]  # start, length, period, in words

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def has_repeat(words: np.ndarray, length: int) -> bool:
    """Whether a window of `length` words may come twice; never false when one does."""
    if len(words) <= length:
        return False
    sums = np.zeros(len(words) + 1, np.uint64)
    spread = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    np.cumsum((spread ^ (spread >> np.uint64(32))) * _powers(_BASE, len(words)), out=sums[1:])
    windows = np.sort((sums[length:] - sums[:-length]) * _powers(_INVERSE, len(words))[: len(words) - length + 1])
    return bool((windows[1:] == windows[:-1]).any())


def _sorted_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the words each shares with the one before it, if `least` or more (else 0).

    Ranks of stretches of 1, 2, 4, ... words are kept: they order the suffixes, and
    the length two suffixes share is put together from them.
    """
    levels = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    size = 1
    while levels[-1].max() + 1 < len(words):
        rank = levels[-1]
        after = np.zeros(len(words), np.int64)
        after[:-size] = rank[size:] + 1
        levels.append(np.unique(rank.astype(np.int64) * (len(words) + 1) + after, return_inverse=True)[1].astype(np.int32))
        size *= 2
    order = np.argsort(levels[-1], kind="stable")
    shared = np.zeros(len(words), np.int64)
    # Two suffixes that share `least` words have the same rank on the last level of that length or less.
    first = levels[min(least.bit_length(), len(levels)) - 1]
    close = np.flatnonzero(first[order[1:]] == first[order[:-1]]) + 1
    a, b = order[close - 1].copy(), order[close].copy()
    for level in range(len(levels) - 1, -1, -1):
        # The words that end the texts differ, so no place beyond the last one is reached while both agree.
        same = levels[level][np.minimum(a, len(words) - 1)] == levels[level][np.minimum(b, len(words) - 1)]
        a[same] += 1 << level
        b[same] += 1 << level
    shared[close] = b - order[close]
    shared[shared < least] = 0
    return order, shared


def maximal_pairs(words: np.ndarray, least_words: int, least_times: int) -> Iterator[Run]:
    """Runs in texts that are joined by words found nowhere else; such a word also stands first and last.

    A run can come twice if more than two intervals of one depth are joined.
    """
    # A pair shares all words of its run but one period.
    least = least_words - least_words // least_times
    order, shared = _sorted_suffixes(words, least)
    at, word = order.tolist(), words.tolist()
    first: dict[int, list[int]] = {}  # places of an interval, by where it begins and where it ends
    last: dict[int, list[int]] = {}
    for n in np.argsort(-shared, kind="stable")[: np.count_nonzero(shared)].tolist():
        depth = int(shared[n])
        left = last.pop(n - 1, None) or [at[n - 1]]
        right = first.pop(n, None) or [at[n]]
        begin, end = n - len(left), n + len(right) - 1
        few, many = (left, right) if len(left) < len(right) else (right, left)
        # From the right: a run's first place then meets the one a period later before any multiple of it.
        for place in reversed(few):
            spot = bisect_left(many, place)
            for a, b in ((many[spot - 1] if spot else None, place), (place, many[spot] if spot < len(many) else None)):
                if a is None or b is None:
                    continue
                period = b - a
                if (
                    (least_times - 1) * period <= depth
                    and period + depth >= least_words
                    and word[a - 1] != word[b - 1]
                    and word[a + depth] != word[b + depth]
                ):
                    yield a, depth + period, period
            many.insert(spot, place)
        first[begin] = last[end] = many


def runs_of(texts: list[np.ndarray], least_words: int = 24, least_times: int = 3) -> list[list[Run]]:
    """The runs of every text (given as word numbers), by start, then period."""
    found: list[set[Run]] = [set() for _ in texts]
    least = least_words - least_words // least_times
    some = [n for n, words in enumerate(texts) if has_repeat(words, least)]
    while some:
        chosen, size = [], 0
        while some and (not chosen or size + len(texts[some[-1]]) <= WORDS_AT_ONCE):
            chosen.append(some.pop())
            size += len(texts[chosen[-1]])
        # Word numbers start at 0, so the negative ones are free for the ends of texts.
        parts = [np.array([-1])]
        for n, own in enumerate(chosen):
            parts += [texts[own], np.array([-2 - n])]
        starts = np.cumsum([1] + [len(texts[own]) + 1 for own in chosen])
        for start, length, period in maximal_pairs(np.concatenate(parts), least_words, least_times):
            n = int(np.searchsorted(starts, start, "right")) - 1
            found[chosen[n]].add((start - int(starts[n]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without the repeats: of every run only the first period stays."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[n] for n in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def find_runs(df: DataFrame, text: str = "text", least_words: int = 24, least_times: int = 3) -> DataFrame:
    """Add `n_words`, `runs` and `collapsed` to every row; existing columns of these names are replaced.

    Words are what ASCII blanks separate. `runs` lists start, length and period (in
    words, the smallest one) of every run of at least `least_words` words and
    `least_times` periods, by start, then period. `collapsed` has the words joined by
    one blank, without those that a run repeats. A NULL text counts as empty: no
    runs, and an empty collapsed text.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        split = [t.encode("utf-8", "replace").split() for t in texts_of(batch, text)]
        found = runs_of([np.fromiter(map(numbers.__getitem__, w), np.int64, len(w)) for w in split], least_words, least_times)
        rows = [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in found]
        short = [b" ".join(collapse(w, r)).decode() for w, r in zip(split, found, strict=True)]
        return [pa.array([len(w) for w in split], pa.int64()), pa.array(rows, kind), pa.array(short, pa.string())]

    entry = "struct<start:bigint,length:bigint,period:bigint>"
    return add_columns(df, f"n_words bigint, runs array<{entry}>, collapsed string", compute)


def summary(found: DataFrame) -> DataFrame:
    """One row per text of `find_runs`: its number of runs, the strongest one, and digests.

    The strongest run repeats its period most often (ties: smallest start, then period);
    its columns are NULL for a text without runs. runs_sha256 covers a line
    `start,length,period` per run, collapsed_sha256 the collapsed text.
    """
    strongest = F.array_min(
        F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"]))
    )
    line = lambda r: F.concat(F.concat_ws(",", *[r[n].cast("string") for n in ("start", "length", "period")]), F.lit("\n"))
    best = lambda name: F.col(f"_best.{name}").alias(name)
    return found.withColumn("_best", strongest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        best("start"), best("length"), best("period"),
        F.floor(1000 * F.col("_best.length") / F.col("_best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
