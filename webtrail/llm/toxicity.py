"""Toxicity scores that see through disguised spelling.

A disguised word (digits and signs for letters, blanks or dots between letters,
letters repeated) is taken for a clean word sent through a noisy channel. Its
signs span a lattice of letters, and the Viterbi path under a character trigram
model restores the most likely word or words. The restored text is then scored
by words and word beginnings that mark toxic texts in the labelled rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtrail.llm.batches import add_columns, map_batches, slices, texts_of

#: Letters that a sign can stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
SIGNS = re.escape("".join(DISGUISES))
GAPS = r" ._\-"
# Where a disguise may be: a sign beside a letter, a letter three times in a
# row, or three single letters with gaps between them.
SUSPECT = re.compile(
    rf"[{SIGNS}](?=[^\W\d_])|(?<=[^\W\d_])[{SIGNS}]|([^\W\d_])\1\1|(?<![^\W_])[^\W_][{GAPS}][^\W_][{GAPS}][^\W_](?![^\W_])"
)
JOINED = re.compile(rf"[\w{SIGNS}]+")
SPACED = re.compile(rf"[^\W_](?:[{GAPS}][^\W_](?![^\W_]))+")
#: Restored stretches up to this length are remembered; longer ones hardly come twice.
REMEMBERED = 60
#: After so many signs, what lies half as many letters back is settled, so that long stretches need little memory.
SETTLED_AFTER = 256
#: Log costs of the channel: a sign for a letter, a repeated letter, a gap inside a word.
SIGN_COST, REPEAT_COST, GAP_COST = -1.0, -0.7, -0.3
#: Log cost of a sign that follows a word and stands for itself; an exclamation mark often does.
PLAIN_COST = dict.fromkeys(DISGUISES, -5.0) | {"!": 0.0}
UNSEEN = -9.0
#: Different words that a task counts before it hands them on.
WORDS_TOGETHER = 200_000
LATIN_END = 0xCA

#: Labelled texts that training reads at most, toxic and clean; and terms it keeps at most.
TOXIC_TEXTS, CLEAN_TEXTS, TERMS = 800, 3200, 40_000
#: Label ids are counted in so many hash ranges (a power of two) before the sample is ranked.
RANGE_BITS = 12
#: A term marks toxic texts if it follows so many different words there, and is so much rarer elsewhere.
LEAST_CONTEXTS, LEAST_SHARE = 8, 0.9
BEGINNINGS = (4, 5, 6)
#: Score of a text without any marking term whose words lean to neither side.
CLEAN_SCORE = 0.02

NOT_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def _words(text: str) -> list[bytes]:
    """Lower-case words, in bytes; every ASCII sign but letters separates them."""
    return text.lower().encode("utf-8", "replace").translate(NOT_LETTERS).split()


@dataclass
class Model:
    """Character trigrams of the corpus's words, and the marking terms with their share of toxic texts."""

    trigrams: dict[str, float]
    words: dict[bytes, float]
    beginnings: dict[int, dict[bytes, float]]
    #: Log odds of every word known from the labelled texts, also of those that mark nothing.
    leanings: dict[bytes, float] = field(default_factory=dict)
    restored: dict[str, str] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"restored": {}}


def _ways(sign: str, before: str) -> Iterator[tuple[str, float]]:
    """What a sign can add to the word, with the channel's cost. A blank ends a word."""
    if sign in " ._-":
        yield "", GAP_COST
        yield " ", 0.0
        return
    if sign.isalpha():
        yield sign, 0.0
    for letter in DISGUISES.get(sign, ""):
        yield letter, SIGN_COST
    if sign == before[-1:] or before[-1:] in DISGUISES.get(sign, "-"):
        yield "", REPEAT_COST


def restore_word(model: Model, disguised: str) -> str:
    """The most likely clean text of one disguised stretch (Viterbi over its lattice).

    A state is the last two characters; of the ways into a state the best one stays.
    Signs after the last letter may also stand for themselves, and then end the word.
    """
    known = model.restored.get(disguised)
    if known is not None:
        return known
    done = []
    paths = {"  ": (0.0, "")}
    signs = disguised.lower()
    ended = lambda state: 0.0 if state[-1] == " " else model.trigrams.get(state + " ", UNSEEN)
    last_letter = len(signs.rstrip("".join(DISGUISES)))
    for at, sign in enumerate(signs, 1):
        new: dict[str, tuple[float, str]] = {}
        for state, (score, text) in paths.items():
            if at > last_letter:
                total = score + PLAIN_COST[sign] + ended(state)
                if "  " not in new or total > new["  "][0]:
                    new["  "] = (total, text + sign)
                if state == "  ":
                    continue
            for letter, cost in _ways(sign, state):
                if letter == " " and state[-1] == " ":
                    continue
                total = score + cost + (model.trigrams.get(state + letter, UNSEEN) if letter else 0.0)
                # The model knows words from their beginning, which follows two blanks.
                after = "  " if letter == " " else (state + letter)[-2:]
                if after not in new or total > new[after][0]:
                    new[after] = (total, text + letter)
        paths = new or paths
        if at % SETTLED_AFTER == 0:
            settled = max(paths.values())[1][: -SETTLED_AFTER // 2]
            done.append(settled)
            paths = {k: (s, t[len(settled) :]) for k, (s, t) in paths.items() if t.startswith(settled)}
    best = "".join([*done, max((s + ended(state), t) for state, (s, t) in paths.items())[1]])
    if len(disguised) <= REMEMBERED:
        if len(model.restored) > 200_000:
            model.restored.clear()
        model.restored[disguised] = best
    return best


def restore(model: Model, text: str) -> str:
    """The text with its disguised words in plain spelling; other text stays as it is."""
    out, done, limit = [], 0, len(text)
    found = SUSPECT.search(text)
    while found:
        start = found.start()
        if found[0][1:2] and found[0][1] in " ._-":
            stretch = SPACED.match(text, start)
        else:
            while start > done and (text[start - 1].isalnum() or text[start - 1] in DISGUISES):
                start -= 1
            stretch = JOINED.match(text, start)
        end = stretch.end() if stretch else found.end()
        out += [text[done:start], restore_word(model, text[start:end])]
        done = end
        found = SUSPECT.search(text, max(end, found.start() + 1)) if end < limit else None
    return "".join([*out, text[done:]])


def score(model: Model, text: str) -> float:
    """Chance that a (restored) text is toxic: that not every marking term in it is by accident.

    Texts without any marking term are ranked below 2 * CLEAN_SCORE by what their other words lean to.
    """
    words = set(_words(text))
    clean = 1.0
    for word in words & model.words.keys():
        clean *= 1 - model.words[word]
    for size, known in model.beginnings.items():
        for start in {w[:size] for w in words} & known.keys():
            clean *= 1 - known[start]
    known = [model.leanings[w] for w in words & model.leanings.keys()]
    leaning = math.tanh(sum(known) / (len(known) + 1))
    return 1 - clean * (1 - CLEAN_SCORE * (1 + leaning))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and word beginnings of labelled texts, each with the word before it."""
    for batch in slices(batches, 50):
        for text, toxic in zip(texts_of(batch, "text"), batch.column("toxic").to_pylist(), strict=True):
            words = [w.decode("utf-8", "replace") for w in _words(text)]
            rows = set()
            for before, word in zip(["", *words], words, strict=False):
                rows.add((word, 0, before))
                rows.update((word[:n], n, before) for n in BEGINNINGS if len(word) > n)
            term, size, before = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(term, pa.string()), pa.array(size, pa.int32()), pa.array(before, pa.string()),
                 pa.array([toxic] * len(rows), pa.int32())],
                names=["term", "size", "before", "toxic"],
            )


def _latin_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word of Latin letters occurs, in parts of bounded size."""
    counts: Counter[bytes] = Counter()

    def part() -> pa.RecordBatch:
        # In UTF-8, letters beyond Latin ones have a byte of at least LATIN_END.
        latin = [w for w in counts if max(w) < LATIN_END]
        return pa.RecordBatch.from_arrays(
            [pa.array([w.decode("utf-8", "replace") for w in latin], pa.string()), pa.array([counts[w] for w in latin], pa.int64())],
            names=["word", "texts"],
        )

    for batch in slices(batches):
        for text in texts_of(batch, "text"):
            counts.update(set(_words(text)))
        if len(counts) > WORDS_TOGETHER:
            yield part()
            counts.clear()
    yield part()


def character_model(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Log chance of a letter after the two before it, from the words of all documents.

    Signs stand for Latin letters only, so words of other scripts stay out. That bounds
    what reaches the driver by the alphabet, while the counts grow with the corpus.
    Words of one text only are left out, and frequent ones are damped.
    """
    words = (
        map_batches(docs.select(F.col(text).alias("text")), _latin_words, "word string, texts bigint")
        .groupBy("word")
        .agg(F.sum("texts").alias("texts"))
        .where("texts > 1")
    )
    framed = F.concat(F.lit("  "), "word", F.lit(" "))
    places = F.sequence(F.lit(1), F.length("word") + 1)
    rows = (
        words.select(F.sqrt("texts").alias("weight"), F.explode(F.transform(places, lambda at: F.substring(framed, at, F.lit(3)))).alias("letters"))
        .groupBy("letters")
        .agg(F.sum("weight").alias("weight"))
        .collect()
    )
    pairs: Counter[str] = Counter()
    for row in rows:
        pairs[row["letters"][:2]] += row["weight"]
    return {r["letters"]: math.log(r["weight"] / (pairs[r["letters"][:2]] + 1)) for r in rows}


def _sample(labels: DataFrame) -> DataFrame:
    """The TOXIC_TEXTS toxic and CLEAN_TEXTS clean labels whose ids have the lowest hashes.

    Hash ranges are counted first. Only labels of the lowest ranges that hold
    enough of them are ranked, so one task never sorts all rows of a label.
    """
    most = F.when(F.col("toxic") == 1, TOXIC_TEXTS).otherwise(CLEAN_TEXTS)
    hashed = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("_order")
    ).withColumn("_range", F.shiftright("_order", 64 - RANGE_BITS))
    lower = Window.partitionBy("toxic").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        hashed.groupBy("toxic", "_range")
        .count()
        .withColumn("_lower", F.coalesce(F.sum("count").over(lower), F.lit(0)))
        .where(F.col("_lower") < most)
        .select("toxic", "_range")
    )
    rank = F.row_number().over(Window.partitionBy("toxic").orderBy("_order", "doc_id"))
    # At most 2 ** RANGE_BITS ranges per label, so this side is safe to broadcast.
    return (
        hashed.join(F.broadcast(ranges), ["toxic", "_range"])
        .withColumn("_rank", rank)
        .where(F.col("_rank") <= most)
        .select("doc_id", "toxic")
    )


def fit(docs: DataFrame, labels: DataFrame, usable: Column) -> Model:
    """Learn marking terms from a bounded sample of labelled texts, and the character model from all texts.

    `usable` says which labels may be learnt from. The sample is chosen by a
    hash of the document's id and is the same on every run. A term counts once
    for each word it follows, so copies of one text do not make its words
    toxic. Without toxic labels every text scores as clean.
    """
    chosen = _sample(labels.where(usable & F.col("toxic").isin(0, 1)))
    # At most TOXIC_TEXTS + CLEAN_TEXTS rows, so this side is safe to broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    counts = (
        map_batches(texts, _terms, "term string, size int, before string, toxic int")
        .groupBy("term", "size", "toxic", "before")
        .agg(F.lit(1).alias("one"))
        .groupBy("term", "size")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )
    rate = F.col("bad") / TOXIC_TEXTS
    share = rate / (rate + (F.col("good") + 0.5) / CLEAN_TEXTS)
    # A beginning is shared by many words, so a single clean text speaks against it.
    marks = (
        (F.col("bad") >= LEAST_CONTEXTS)
        & (share >= LEAST_SHARE)
        & ((F.col("size") == 0) | (F.col("good") == 0))
    )
    rows = (
        counts.select("term", "size", "bad", "good", (F.col("bad") + F.col("good")).alias("seen"), F.when(marks, share).alias("share"))
        .where(F.col("share").isNotNull() | (F.col("size") == 0) & (F.col("seen") > 1))
        .orderBy(F.col("share").isNull(), F.desc("seen"), "term", "size")
        .limit(TERMS)
        .collect()
    )
    leaning = lambda r: math.log((r["bad"] + 0.5) / TOXIC_TEXTS) - math.log((r["good"] + 0.5) / CLEAN_TEXTS)
    marking = [r for r in rows if r["share"] is not None]
    return Model(
        character_model(docs),
        {r["term"].encode(): r["share"] for r in marking if r["size"] == 0},
        _by_length({r["term"].encode(): r["share"] for r in marking if r["size"]}),
        {r["term"].encode(): leaning(r) for r in rows if r["size"] == 0},
    )


def _by_length(terms: dict[bytes, float]) -> dict[int, dict[bytes, float]]:
    out: dict[int, dict[bytes, float]] = {}
    for term, share in terms.items():
        out.setdefault(len(term), {})[term] = share
    return out


def rate(df: DataFrame, model: Model, text: str = "text", restored: str | None = None) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 from 0.5 on) to every row.

    A NULL or empty text scores as clean. With `restored`, a column of that
    name gets the text in plain spelling.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        plain = [restore(model, t) for t in texts_of(batch, text)]
        scores = [score(model, t) for t in plain]
        columns = [pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32())]
        return columns + ([pa.array(plain, pa.string())] if restored else [])

    extra = f", `{restored}` string" if restored else ""
    return add_columns(df, f"score double, predicted int{extra}", compute)
