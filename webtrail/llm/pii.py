"""Personal data in texts: fixed patterns, and a character network for what they miss.

The patterns find e-mail addresses, IP addresses, card and phone numbers in
their usual notation. A bidirectional LSTM with a conditional random field on
top (trained in numpy from labelled spans) adds other notations: phone numbers
without a country code, card numbers grouped by dots, spaced addresses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtrail.llm.batches import add_columns, texts_of
from webtrail.llm.samples import lowest_hashes

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Characters a window holds, and from one window's start to the next.
WINDOW, STRIDE = 144, 96
WINDOWS_AT_ONCE = 1024
TRAIN_CHARS = 96
HIDDEN = 12
#: Most texts whose slices carry the training examples.
CARRIER_TEXTS, CARRIER_CHARS = 600, 160
#: A span without any of these signs is never personal data of the four kinds.
TELLING = re.compile(r"[0-9@]")


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _byte(digits: str) -> bool:
    """Whether a run of digits, however many zeros lead it, is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def pattern_spans(text: str) -> list[Span]:
    """Spans in usual notation, by start, then in the order of KINDS.

    The leftmost matches of each kind that do not overlap; a match that fails
    the kind's test (parts over 255, check digit, number of digits) is dropped.
    """
    spans = list(_emails(text))
    for m in IP.finditer(text):
        if all(map(_byte, m[0].split("."))):
            spans.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@dataclass
class Model:
    """Weights per reading direction (ahead, back), and the label field on top."""

    signs: list[np.ndarray]  # 4H x 128, the input part of every character
    state: list[np.ndarray]  # 4H x H
    out: list[np.ndarray]  # labels x H
    bias: np.ndarray  # labels
    follows: np.ndarray  # labels x labels, score of the second after the first

    def parts(self) -> list[np.ndarray]:
        return [*self.signs, *self.state, *self.out, self.bias, self.follows]


def _codes(text: str) -> np.ndarray:
    """Characters as 0 to 127: ASCII as it is, 1 for every other sign."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return np.where((codes < 128) & (codes > 1), codes, 1).astype(np.uint8)


def _read(m: Model, side: int, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Label scores (position, label, window) of one reading direction."""
    n = HIDDEN
    h = c = np.zeros((n, steps.shape[1]), np.float32)
    scores = np.empty((len(steps), len(m.bias), steps.shape[1]), np.float32)
    for t, now in enumerate(steps):
        x = np.take(m.signs[side], now, axis=1, mode="clip") + m.state[side] @ h
        gates = 0.5 * np.tanh(0.5 * x[: 3 * n]) + 0.5  # input, keep, output
        fresh = np.tanh(x[3 * n :])
        c_new = gates[n : 2 * n] * c + gates[:n] * fresh
        shown = np.tanh(c_new)
        h_new = gates[2 * n :] * shown
        if trace is not None:
            trace.append((now, h, c, gates, fresh, shown, h_new))
        h, c = h_new, c_new
        np.matmul(m.out[side], h, out=scores[t])
    return scores


def _gradients(m: Model, side: int, trace: list, wrong: np.ndarray) -> list[np.ndarray]:
    """Back-propagation through time of one direction: slopes of signs, state and out."""
    n = HIDDEN
    d_signs, d_state, d_out = (np.zeros_like(p[side]) for p in (m.signs, m.state, m.out))
    dh_later = dc = np.zeros((n, wrong.shape[2]), np.float32)
    for (now, h, c, gates, fresh, shown, h_new), slope in zip(reversed(trace), wrong[::-1], strict=True):
        d_out += slope @ h_new.T
        dh = m.out[side].T @ slope + dh_later
        dc = dc + dh * gates[2 * n :] * (1 - shown**2)
        d_gates = np.concatenate([dc * fresh, dc * c, dh * shown]) * gates * (1 - gates)
        inputs = np.concatenate([d_gates, dc * gates[:n] * (1 - fresh**2)])
        np.add.at(d_signs.T, now, inputs.T)
        d_state += inputs @ h.T
        dh_later = m.state[side].T @ inputs
        dc = dc * gates[n : 2 * n]
    return [d_signs, d_state, d_out]


def _field_gradients(
    scores: np.ndarray, follows: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the field's loss at the scores and at the transitions (forward-backward)."""
    size, _, batch = scores.shape
    step = np.exp(follows)
    weight = np.exp(scores - scores.max(axis=1, keepdims=True))
    ahead, back = np.empty_like(weight), np.ones_like(weight)
    ahead[0] = weight[0] / weight[0].sum(axis=0)
    for t in range(1, size):
        ahead[t] = (step.T @ ahead[t - 1]) * weight[t]
        ahead[t] /= ahead[t].sum(axis=0)
    for t in range(size - 2, -1, -1):
        back[t] = step @ (weight[t + 1] * back[t + 1])
        back[t] /= back[t].sum(axis=0)
    share = ahead * back
    share /= share.sum(axis=1, keepdims=True)
    right = weight[1:] * back[1:]
    total = np.einsum("tib,ij,tjb->tb", ahead[:-1], step, right)
    pairs = np.einsum("tib,tjb->ij", ahead[:-1] / total[:, None], right) * step
    np.add.at(pairs, (labels[:-1].ravel(), labels[1:].ravel()), -1)
    positions, windows = np.indices(labels.shape)
    share[positions, labels, windows] -= 1
    return share, pairs


def train(examples: list[tuple[str, list[Span]]], rounds: int = 300, seed: int = 11) -> Model:
    """Fit the network to texts with labelled spans (Adam on random batches)."""
    rng = np.random.default_rng(seed)
    size = len(KINDS) + 1
    init = lambda *shape: rng.normal(0, 0.25, shape).astype(np.float32)  # noise that breaks ties
    both = lambda *shape: [init(*shape), init(*shape)]
    model = Model(
        both(4 * HIDDEN, 128), both(4 * HIDDEN, HIDDEN), both(size, HIDDEN),
        np.zeros(size, np.float32), init(size, size),
    )
    texts = np.full((len(examples), TRAIN_CHARS), ord(" "), np.uint8)
    labels = np.zeros((len(examples), TRAIN_CHARS), np.int64)
    for row, (text, spans) in enumerate(examples):
        codes = _codes(text)[:TRAIN_CHARS]
        texts[row, : len(codes)] = codes
        for kind, start, end in spans:
            labels[row, start:end] = KINDS.index(kind) + 1
    weights = model.parts()
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    batch = 64
    for step in range(1, rounds + 1):
        chosen = rng.integers(0, len(examples), batch)
        now, want = texts[chosen].T, labels[chosen].T
        traces: tuple[list, list] = ([], [])
        scores = _read(model, 0, now, traces[0]) + _read(model, 1, now[::-1], traces[1])[::-1]
        wrong, pairs = _field_gradients(scores + model.bias[:, None], model.follows, want)
        wrong = (wrong / batch).astype(np.float32)
        a = _gradients(model, 0, traces[0], wrong)
        b = _gradients(model, 1, traces[1], wrong[::-1])
        slopes = [a[0], b[0], a[1], b[1], a[2], b[2], wrong.sum(axis=(0, 2)), pairs / batch]
        rate = 0.02 * min(1, 2 * (1 - step / (rounds + 1)))
        for w, g, m, v in zip(weights, slopes, mean, square, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def _best_labels(scores: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Viterbi: the best label sequence of every window (position, window)."""
    size, _, batch = scores.shape
    before = np.zeros(scores.shape, np.int8)
    total = scores[0]
    for t in range(1, size):
        ways = total[:, None] + follows[:, :, None]
        before[t] = ways.argmax(axis=0)
        total = ways.max(axis=0) + scores[t]
    best = np.empty((size, batch), np.int8)
    best[-1] = total.argmax(axis=0)
    for t in range(size - 1, 0, -1):
        best[t - 1] = before[t, best[t], np.arange(batch)]
    return best


def windows_to_read(text: str) -> list[int]:
    """Starts of the windows that hold a telling sign.

    No span without such a sign is ever kept, so the other windows cannot add
    one and reading them would not change the result.
    """
    last = max(0, len(text) - WINDOW + STRIDE - 1) // STRIDE
    wanted: set[int] = set()
    for found in TELLING.finditer(text):
        at = found.start()
        wanted.update(range(max(0, (at - WINDOW) // STRIDE + 1), min(at // STRIDE, last) + 1))
    return [n * STRIDE for n in sorted(wanted)]


def _plausible(kind: str, text: str, start: int, end: int) -> bool:
    """What every span of a kind has, in any notation; none is a part of a longer word."""
    found = text[start:end]
    if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum():
        return False
    digits = sum(map(str.isdigit, found))
    if kind == "email":
        return "@" in found[1:-1] and "." in found
    if kind == "ip":
        parts = re.findall(r"[0-9]+", found)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 12 <= digits <= 19 if kind == "card" else 9 <= digits <= 15


def _spans_of_windows(m: Model, texts: list[str], where: list[tuple[int, int]]) -> list[list[tuple]]:
    """Per text, the spans decoded in its windows, each with its distance from the window's ends."""
    out: list[list[tuple]] = [[] for _ in texts]
    for at in range(0, len(where), WINDOWS_AT_ONCE):
        some = where[at : at + WINDOWS_AT_ONCE]
        codes = np.full((len(some), WINDOW), ord(" "), np.uint8)
        for row, (n, start) in enumerate(some):
            piece = _codes(texts[n][start : start + WINDOW])
            codes[row, : len(piece)] = piece
        steps = np.ascontiguousarray(codes.T)
        scores = _read(m, 0, steps) + _read(m, 1, steps[::-1])[::-1] + m.bias[:, None]
        best = _best_labels(scores, m.follows).T
        edges = np.diff(best, axis=1, prepend=0, append=0) != 0
        for row in np.flatnonzero(best.any(axis=1)):
            n, start = some[row]
            cuts = np.flatnonzero(edges[row]).tolist()
            for a, b in zip(cuts, [*cuts[1:], WINDOW], strict=True):
                if a < WINDOW and best[row, a]:
                    room = min(a if start else WINDOW, WINDOW - b)
                    out[n].append((room, start + a, start + b, KINDS[best[row, a] - 1]))
    return out


def model_spans(m: Model, texts: list[str], windows=windows_to_read) -> list[list[Span]]:
    """Spans the network finds in whole texts.

    Overlapping windows are decoded on their own; over the whole text, the span
    seen farthest from its window's ends then wins over those it overlaps.
    """
    found = _spans_of_windows(m, texts, [(n, a) for n, t in enumerate(texts) for a in windows(t)])
    out = []
    for text, spans in zip(texts, found, strict=True):
        kept: list[Span] = []
        taken: set[int] = set()
        for _, start, end, kind in sorted(set(spans), key=lambda s: (-s[0], s[1:])):
            while end > start and text[end - 1 : end].isspace() or end > len(text):
                end -= 1
            while start < end and text[start].isspace():
                start += 1
            if taken.isdisjoint(range(start, end)) and _plausible(kind, text, start, end):
                taken.update(range(start, end))
                kept.append((kind, start, end))
        out.append(kept)
    return out


def all_spans(m: Model, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
    """Pattern spans (flag True) and the network's spans that touch none of them (False)."""
    out = []
    for text, added in zip(texts, model_spans(m, texts), strict=True):
        fixed = pattern_spans(text)
        new = [s for s in added if all(s[2] <= f[1] or s[1] >= f[2] for f in fixed)]
        both = [(*s, True) for s in fixed] + [(*s, False) for s in new]
        out.append(sorted(both, key=lambda s: (s[1], KINDS.index(s[0]))))
    return out


def labelled_examples(carriers: list[str], seed: int = 3) -> list[tuple[str, list[Span]]]:
    """Training texts: made-up personal data in many notations, set into slices of real texts.

    Numbers that are no personal data (dates, amounts, versions, keys) are set
    in too, without a label. Data the patterns find in a slice is labelled.
    """
    rng = np.random.default_rng(seed)
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *options: options[rng.integers(len(options))]
    word = lambda: "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(2, 9)))

    def grouped(sizes: tuple[int, ...], separator: str) -> str:
        return separator.join(map(digits, sizes))

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        bare = pick(f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"({a}){b}-{c}")
        return pick("", "", f"+{rng.integers(1, 99)} ", f"00{rng.integers(1, 99)} ", "1-") + bare

    def made_up(kind: str) -> str:
        if kind == "email":
            at = pick("@", "@", " @ ", "@ ")
            return pick(word(), digits(2), f"{word()}.{word()}") + at + f"{word()}{pick('', '3')}.{pick('com', 'org', 'example.com')}"
        if kind == "ip":
            return pick(".", ".", "[.]", " . ").join(str(rng.integers(0, 256)) for _ in range(4))
        if kind == "card":
            return grouped(pick((4, 4, 4, 4), (4, 6, 5), (16,)), pick(" ", "-", ".", "/"))
        return phone()

    def harmless() -> str:
        return pick(
            f"20{digits(2)}-0{digits(1)}-1{digits(1)}", f"{digits(1)}.{digits(1)}.{digits(2)}", digits(rng.integers(1, 9)),
            f"{digits(2)}:{digits(2)}", f"{digits(3)},{digits(2)}", rng.bytes(20).hex(), f"@{word()}", f"{digits(2)}%",
        )

    examples = []
    for text in carriers or [" ".join(word() for _ in range(12)) for _ in range(CARRIER_TEXTS)]:
        for _ in range(3):
            kind = pick(*KINDS, "", "")
            piece = made_up(kind) if kind else harmless()
            cut = text.find(" ", rng.integers(0, 50)) + 1
            start = cut if cut else len(text[:40]) + 1
            whole = f"{text[: start - 1]:<{start - 1}} {piece}{pick('', '.', ',')} {text[start:]}"[: TRAIN_CHARS]
            spans = [s for s in pattern_spans(whole) if s[2] <= start or s[1] >= start + len(piece)]
            if kind and start + len(piece) <= TRAIN_CHARS:
                spans.append((kind, start, start + len(piece)))
            examples.append((whole, spans))
    return examples


def carrier_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """A bounded sample of slices from anywhere in the texts, the same on every run; copies count once."""
    body = F.col(text)
    order = F.xxhash64(body)
    start = F.pmod(order, F.greatest(F.length(body) - CARRIER_CHARS, F.lit(1))) + 1
    slices = docs.where(F.length(body) > 0).select(
        F.substring(body, start.cast("int"), F.lit(CARRIER_CHARS)).alias("text"), order.alias("_order")
    )
    # At most CARRIER_TEXTS rows, so this side is safe to broadcast.
    chosen = F.broadcast(lowest_hashes(slices, "_order", CARRIER_TEXTS))
    return slices.join(chosen, "_order").distinct().orderBy("_order", "text").select("text")


def fit(docs: DataFrame, text: str = "text") -> Model:
    """Train the network on made-up data set into a sample of the texts at hand."""
    return train(labelled_examples([row["text"] for row in carrier_texts(docs, text).collect()]))


def find(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add `pii`: the spans of every whole text, by start (code points, end exclusive).

    Each entry has its kind, start, end and whether a fixed pattern found it. A
    NULL or empty text has an empty list.
    """
    kind = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])
    )

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = [
            [{"kind": k, "start": a, "end": b, "by_pattern": p} for k, a, b, p in spans]
            for spans in all_spans(model, texts_of(batch, text))
        ]
        return [pa.array(rows, kind)]

    entry = "struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>"
    return add_columns(df, f"pii array<{entry}>", compute)


def masked(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of `pii` in the text by its kind in brackets, and drop `pii`.

    Of overlapping spans the first one names the place and the rest is cut.
    """
    body = F.col(text)
    done = F.aggregate(
        "pii",
        F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")),
        lambda acc, s: F.struct(
            F.when(
                s["start"] >= acc["at"],
                F.concat(
                    acc["out"],
                    F.substring(body, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")),
                    F.lit("["), F.upper(s["kind"]), F.lit("]"),
                ),
            ).otherwise(acc["out"]).alias("out"),
            F.greatest(s["end"], acc["at"]).alias("at"),
        ),
    )
    rest = F.substring(body, (done["at"] + 1).cast("int"), F.length(body))
    return df.withColumn(
        text, F.when(F.size("pii") > 0, F.concat(done["out"], rest)).otherwise(body)
    ).drop("pii")
