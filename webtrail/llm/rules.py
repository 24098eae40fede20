"""Quality scores from a sparse ensemble of rules over text statistics.

Small trees are grown on labelled texts. Every path from a root to a node is a rule: a
few limits on statistics that hold together. A logistic model with a lasso penalty
keeps the rules that matter, and these are compiled into one Spark expression. The
statistics are Spark expressions too, so scoring runs without Python.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtrail.llm.batches import without
from webtrail.llm.samples import lowest_hashes

#: Most different texts per label that training reads.
TEXTS_PER_LABEL = 3000
TREES, DEPTH, LEAST_ROWS = 60, 3, 10
#: Lasso penalty on rule weights, and steps of the fit.
PENALTY, STEPS = 0.0015, 1000

BLANKS = "\\x20\\x09-\\x0D"
#: Characters counted as shares of the text's characters that are no blanks.
CLASSES = {"capitals": "\\p{Lu}", "digits": "0-9", "signs": "!#$%&*+/<=>@\\[\\\\\\]^_`{|}~"}
#: Columns added while a text is scored start like this.
OWN = "_statistic_"
STATISTICS = ("words", "word_length", "different_words", "different_lines", "line_words", *CLASSES)

#: One limit of a rule: statistic, whether it must lie above, and the limit.
Limit = tuple[str, bool, float]


def statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add a column (OWN and its name) per entry of STATISTICS, over the whole text; NULL counts as empty.

    words: their number. word_length: mean characters. different_words, different_lines:
    share that is left when repeats go. line_words: words per line that has any.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = F.split(F.regexp_replace(body, F.lit(f"^[{BLANKS}]++"), F.lit("")), f"[{BLANKS}]+")
    left = lambda inside: F.length(F.regexp_replace(F.col("_solid"), F.lit(f"[{inside}]++"), F.lit("")))
    solid = F.greatest(F.length("_solid"), F.lit(1))
    words, lines = F.greatest(F.size("_words"), F.lit(1)), F.greatest(F.size("_lines"), F.lit(1))
    numbers = {
        "words": F.size("_words"),
        "word_length": F.length("_solid") / words,
        "different_words": F.size(F.array_distinct("_words")) / words,
        "different_lines": F.size(F.array_distinct("_lines")) / lines,
        "line_words": F.size("_words") / lines,
    } | {name: (F.length("_solid") - left(inside)) / solid for name, inside in CLASSES.items()}
    return (
        df.withColumn("_words", F.array_remove(split, ""))
        .withColumn("_lines", F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{BLANKS}]")))
        .withColumn("_solid", F.array_join("_words", ""))
        .withColumns({OWN + n: numbers[n].cast("double") for n in STATISTICS})
        .drop("_words", "_lines", "_solid")
    )


@dataclass(frozen=True)
class Rule:
    """Limits that must all hold, and what the rule then adds to the log odds."""

    limits: tuple[Limit, ...]
    weight: float = 0.0

    def holds(self, x: np.ndarray) -> np.ndarray:
        """For which rows (one column per statistic) the rule holds."""
        out = np.ones(len(x), bool)
        for name, above, limit in self.limits:
            column = x[:, STATISTICS.index(name)]
            out &= column > limit if above else column <= limit
        return out

    def expression(self) -> Column:
        """The same condition on the columns of `statistics`."""
        held = F.lit(True)
        for name, above, limit in self.limits:
            column = F.col(OWN + name)
            held &= column > limit if above else column <= limit
        return held


@dataclass
class Model:
    """Log odds of a good text before any rule, and the rules with their weights."""

    start: float
    rules: list[Rule]


def _split(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[float, float]:
    """Best limit on one statistic: impurity left (weighted Gini) and the limit."""
    order = np.argsort(x, kind="stable")
    x, w, good = x[order], w[order], (w * y)[order]
    below, good_below = np.cumsum(w)[:-1], np.cumsum(good)[:-1]
    above, good_above = w.sum() - below, good.sum() - good_below
    left = good_below * (1 - good_below / below) + good_above * (1 - good_above / above)
    at = np.arange(1, len(x))
    left[(x[1:] <= x[:-1]) | (at < LEAST_ROWS) | (len(x) - at < LEAST_ROWS)] = np.inf
    best = int(left.argmin())
    return left[best], float(x[best] + x[best + 1]) / 2


def _paths(
    x: np.ndarray, y: np.ndarray, w: np.ndarray, rng: np.random.Generator, above: tuple[Limit, ...] = ()
) -> Iterator[tuple[Limit, ...]]:
    """Paths to all nodes of a tree, each split on the best of a few statistics drawn at random."""
    if len(above) == DEPTH or len(y) < 2 * LEAST_ROWS or y.min() == y.max():
        return
    drawn = rng.choice(len(STATISTICS), 3, replace=False)
    (left, limit), name = min((_split(x[:, n], y, w), n) for n in drawn)
    if math.isinf(left):
        return
    for side in (False, True):
        path = (*above, (STATISTICS[name], side, limit))
        yield path
        inside = (x[:, name] > limit) == side
        yield from _paths(x[inside], y[inside], w[inside], rng, path)


def _tightest(path: tuple[Limit, ...]) -> tuple[Limit, ...]:
    """The path without limits that a later one on the same statistic and side implies."""
    kept = {(name, above): limit for name, above, limit in path}
    return tuple(sorted((name, above, limit) for (name, above), limit in kept.items()))


def _lasso(held: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[float, np.ndarray]:
    """Start and rule weights of the penalised logistic fit (accelerated proximal gradient)."""
    w = w / w.sum()
    spread = np.sqrt(w @ held - (w @ held) ** 2) + 1e-9
    x = np.column_stack([np.ones(len(y)), held / spread])
    step = 4 / np.linalg.norm(x.T @ (x * w[:, None]), 2)
    limit = np.r_[0.0, np.full(held.shape[1], PENALTY * step)]
    weights = ahead = np.zeros(x.shape[1])
    pace = 1.0
    for _ in range(STEPS):
        slope = x.T @ (w * (0.5 * np.tanh(0.5 * (x @ ahead)) + 0.5 - y))
        moved = ahead - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - limit, 0)
        next_pace = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / next_pace * (new - weights)
        weights, pace = new, next_pace
    return float(weights[0]), weights[1:] / spread


def train(x: np.ndarray, y: np.ndarray, w: np.ndarray | None = None, seed: int = 5) -> Model:
    """Fit the ensemble to statistics (row, statistic), labels 0 and 1, and row weights.

    With one label only, or no rows, there are no rules and every text scores alike.
    """
    w = np.ones(len(y)) if w is None else w
    share = (w @ y + 1) / (w.sum() + 2)
    if not len(y) or y.min() == y.max():
        return Model(math.log(share / (1 - share)), [])
    rng = np.random.default_rng(seed)
    # Trees see both labels alike, so that rare bad texts shape them as much as good ones.
    even = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    found: dict[bytes, Rule] = {}
    for _ in range(TREES):
        some = rng.choice(len(y), len(y), p=even)
        for path in _paths(x[some], y[some], np.ones(len(y)), rng):
            rule = Rule(_tightest(path))
            # Rules that hold for the same rows, or for exactly the others, say the same.
            held = rule.holds(x)
            found.setdefault(np.packbits(held ^ held[0]).tobytes(), rule)
    rules = list(found.values())
    if not rules:
        return Model(math.log(share / (1 - share)), [])
    start, weights = _lasso(np.column_stack([r.holds(x) for r in rules]).astype(float), y, w)
    return Model(start, [Rule(r.limits, float(a)) for r, a in zip(rules, weights, strict=True) if a])


def fit(docs: DataFrame, labels: DataFrame, usable: Column, text: str = "text") -> Model:
    """Learn from a bounded sample of labelled texts: `labels` has doc_id and quality (0 or 1).

    `usable` says which labels may be learnt from. The sample is chosen by a hash of the
    text, so it is the same on every run and copies count once. Its rows weigh as
    much as the labels they stand for.
    """
    good = F.col("quality").cast("int")
    known = labels.where(usable & good.isin(0, 1)).select("doc_id", good.alias("_good"))
    # One document for every different text of a label; texts themselves are not moved.
    first = (
        docs.select("doc_id", F.xxhash64(text).alias("_order"))
        .join(known, "doc_id")
        .groupBy("_good", "_order")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    chosen = first.join(lowest_hashes(first, "_order", TEXTS_PER_LABEL, "_good"), ["_good", "_order"])
    # At most TEXTS_PER_LABEL rows per label, so this side is safe to broadcast.
    sample = statistics(docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id"), text)
    rows = sample.select("_good", "_order", F.array(*[OWN + n for n in STATISTICS]).alias("_numbers")).distinct().collect()
    rows.sort(key=lambda r: (r["_good"], r["_order"]))
    counts = {r["_good"]: r["count"] for r in known.groupBy("_good").count().collect()}
    x = np.array([r["_numbers"] for r in rows], float).reshape(-1, len(STATISTICS))
    y = np.array([r["_good"] for r in rows], int)
    stands_for = {good: counts[good] / (y == good).sum() for good in set(y.tolist())}
    return train(x, y, np.array([stands_for[good] for good in y.tolist()]))


def rate(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add `score` (0 to 1, high for good texts) and `predicted` (1 from 0.5 on) to every row.

    Existing columns of these names are replaced. A NULL text scores like an empty one.
    """
    odds = F.lit(model.start)
    for rule in model.rules:
        odds += F.when(rule.expression(), rule.weight).otherwise(0.0)
    kept = without(df, ["score", "predicted"])
    rated = statistics(kept, text).withColumn("score", 1 / (1 + F.exp(-odds)))
    return rated.select(*[f"`{c}`" for c in kept.columns], "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
