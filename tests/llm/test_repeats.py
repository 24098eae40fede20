"""Runs of words against brute force, and odd texts."""

import hashlib

import numpy as np

from webtrail.llm import repeats


def every_run(words: list, least_words: int, least_times: int) -> list[tuple[int, int, int]]:
    """For every period, the longest stretches that keep it; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // least_times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least_words, least_times * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force_on_random_repetitive_texts():
    rng = np.random.default_rng(1)
    for _ in range(150):
        texts = []
        for _ in range(rng.integers(1, 5)):
            words: list[int] = []
            while len(words) < rng.integers(0, 120):
                words += rng.integers(0, rng.integers(1, 5), rng.integers(1, 14)).tolist() * int(rng.integers(1, 9))
            texts.append(np.array(words, np.int64))
        for least_words, least_times in ((24, 3), (6, 2), (5, 4)):
            want = [every_run(t.tolist(), least_words, least_times) for t in texts]
            assert repeats.runs_of(texts, least_words, least_times) == want


def test_very_long_texts_of_one_run():
    assert repeats.runs_of([np.zeros(300_000, np.int64)]) == [[(0, 300_000, 1)]]
    assert repeats.runs_of([np.arange(300_000) % 1000]) == [[(0, 300_000, 1000)]]


def test_rows_of_every_kind(spark):
    repeated = "start " + "one two three\n" * 10 + "one two end"
    texts = [None, "", " \t\n", "a b c", repeated, repeated, "la " * 23, "la " * 24]
    df = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = repeats.find_runs(df)
    rows = {r.doc_id: r for r in found.collect()}
    assert [[tuple(x) for x in rows[n].runs] for n in range(8)] == [[], [], [], [], [(1, 32, 3)], [(1, 32, 3)], [], [(0, 24, 1)]]
    assert [rows[n].collapsed for n in (0, 2, 3, 4, 7)] == ["", "", "a b c", "start one two three end", "la"]
    short = {r.doc_id: r for r in repeats.summary(found).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(short[4]) == (4, 1, 1, 32, 3, 10_666, sha("1,32,3\n"), sha("start one two three end"))
    assert tuple(short[0]) == (0, 0, None, None, None, None, sha(""), sha(""))
    assert repeats.find_runs(df.limit(0)).count() == 0
