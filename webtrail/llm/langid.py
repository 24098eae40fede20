"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in windows of bytes, from both ends, gives every byte
position a probability for each language, and a document gets the mean over all
its positions. It is trained in numpy by back-propagation through time on
windows of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtrail.llm.batches import add_columns, texts_of
from webtrail.llm.samples import lowest_hashes

#: Bytes the network reads at a time, when training and when predicting.
TRAIN_BYTES, WINDOW_BYTES = 48, 160
#: Windows computed together; bounds the memory of a task.
WINDOWS_AT_ONCE = 2048
#: Most labelled texts per language that training reads, and the slice of each.
TEXTS_PER_LANGUAGE, SLICE_CHARS = 400, 400
HIDDEN = 8
UNDETERMINED = "und"
PAD = 0


@dataclass
class Direction:
    """Weights of one reading direction. Gates: update, reset, candidate."""

    byte: np.ndarray  # 3H x 256, the input part of every byte, bias included
    state: np.ndarray  # 3H x H
    out: np.ndarray  # languages x H

    def parts(self) -> list[np.ndarray]:
        return [self.byte, self.state, self.out]


@dataclass
class Model:
    languages: list[str]
    ahead: Direction
    back: Direction
    bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(d: Direction, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Language scores (position, language, window) of byte windows (position, window)."""
    n = d.state.shape[1]
    h = np.zeros((n, steps.shape[1]), np.float32)
    scores = np.empty((len(steps), len(d.out), steps.shape[1]), np.float32)
    for t, now in enumerate(steps):
        x = np.take(d.byte, now, axis=1, mode="clip")
        u = d.state @ h
        gates = x[: 2 * n]
        gates += u[: 2 * n]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate = np.tanh(x[2 * n :] + gates[n:] * u[2 * n :])
        new = candidate + gates[:n] * (h - candidate)
        if trace is not None:
            trace.append((now, h, gates, u[2 * n :], candidate, new))
        h = new
        np.matmul(d.out, h, out=scores[t])
    return scores


def _gradients(d: Direction, trace: list, wrong: np.ndarray) -> list[np.ndarray]:
    """Back-propagation through time; `wrong` is the loss's slope at the scores."""
    n = d.state.shape[1]
    grads = [np.zeros_like(p) for p in d.parts()]
    later = 0.0
    for (now, h, gates, u, candidate, new), slope in zip(reversed(trace), wrong[::-1], strict=True):
        update, reset = gates[:n], gates[n:]
        grads[2] += slope @ new.T
        dh = d.out.T @ slope + later
        d_cand = dh * (1 - update) * (1 - candidate**2)
        d_update = dh * (h - candidate) * update * (1 - update)
        d_reset = d_cand * u * reset * (1 - reset)
        inputs = np.concatenate([d_update, d_reset, d_cand])
        states = np.concatenate([d_update, d_reset, d_cand * reset])
        np.add.at(grads[0].T, now, inputs.T)
        grads[1] += states @ h.T
        later = dh * update + d.state.T @ states
    return grads


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def train(texts: list[str], languages: list[str], rounds: int = 400, seed: int = 7) -> Model:
    """Fit the network to labelled texts (Adam, random windows, equal weight per language)."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    init = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)  # noise that breaks ties
    direction = lambda: Direction(init(3 * HIDDEN, 256), init(3 * HIDDEN, HIDDEN), init(len(names), HIDDEN))
    model = Model(names, direction(), direction(), np.zeros(len(names), np.float32))
    data = [[t.encode("utf-8", "replace") for t, x in zip(texts, languages, strict=True) if x == n] for n in names]
    data = [b" ".join(group) for group in data]
    data = [np.frombuffer(b * (1 + TRAIN_BYTES // max(len(b), 1)) + b" " * TRAIN_BYTES, np.uint8) for b in data]
    weights = [*model.ahead.parts(), *model.back.parts(), model.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    batch = 128
    for step in range(1, rounds + 1):
        label = rng.integers(0, len(names), batch)
        begin = [rng.integers(0, len(data[k]) - TRAIN_BYTES) for k in label]
        steps = np.stack([data[k][a : a + TRAIN_BYTES] for k, a in zip(label, begin, strict=True)], axis=1)
        ahead, back = [], []
        scores = _read(model.ahead, steps, ahead) + _read(model.back, steps[::-1], back)[::-1]
        wrong = _softmax(scores + model.bias[:, None])
        wrong[:, label, np.arange(batch)] -= 1
        wrong /= batch * TRAIN_BYTES
        slopes = [
            *_gradients(model.ahead, ahead, wrong),
            *_gradients(model.back, back, wrong[::-1]),
            wrong.sum(axis=(0, 2)),
        ]
        rate = 0.03 * min(1, 2 * (1 - step / (rounds + 1)))
        for w, g, m, v in zip(weights, slopes, mean, square, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def predict(model: Model, texts: list[str]) -> np.ndarray:
    """Mean language probabilities over all byte positions of each text (text, language)."""
    total = np.zeros((len(texts), len(model.languages)))
    size = np.zeros(len(texts))
    held: list[np.ndarray] = []
    owners: list[np.ndarray] = []
    waiting = 0

    def compute() -> None:
        nonlocal waiting
        data, owner = np.concatenate(held), np.concatenate(owners)
        for at in range(0, len(data), WINDOWS_AT_ONCE):
            windows = np.ascontiguousarray(data[at : at + WINDOWS_AT_ONCE].T)
            scores = _read(model.ahead, windows)
            scores += _read(model.back, windows[::-1])[::-1]
            scores += model.bias[:, None]
            real = windows != PAD
            share = np.einsum("tkb,tb->kb", _softmax(scores), real.astype(np.float32))
            np.add.at(total, owner[at : at + WINDOWS_AT_ONCE], share.T)
            np.add.at(size, owner[at : at + WINDOWS_AT_ONCE], real.sum(axis=0))
        held.clear()
        owners.clear()
        waiting = 0

    for n, text in enumerate(texts):
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        count = -(-len(data) // WINDOW_BYTES)
        if count:
            padded = np.full(count * WINDOW_BYTES, PAD, np.uint8)
            padded[: len(data)] = data
            held.append(padded.reshape(count, WINDOW_BYTES))
            owners.append(np.full(count, n))
            waiting += count
        if waiting >= WINDOWS_AT_ONCE:
            compute()
    if waiting:
        compute()
    return total / np.maximum(size, 1)[:, None]


def training_texts(docs: DataFrame, usable: Column, text: str = "text", lang: str = "lang") -> DataFrame:
    """A bounded sample of labelled texts: slices from anywhere in a text, the same on every run.

    At most TEXTS_PER_LANGUAGE different texts per language, chosen by a hash of the text.
    """
    body = F.col(text)
    order = F.xxhash64(body)
    start = F.pmod(order, F.greatest(F.length(body) - SLICE_CHARS, F.lit(1))) + 1
    labelled = docs.where(usable & F.col(lang).isNotNull() & body.rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"),
        F.substring(body, start.cast("int"), F.lit(SLICE_CHARS)).alias("text"),
        order.alias("_order"),
    )
    chosen = lowest_hashes(labelled, "_order", TEXTS_PER_LANGUAGE, "lang")
    # At most TEXTS_PER_LANGUAGE rows per language, so this side is safe to broadcast.
    return (
        labelled.join(F.broadcast(chosen), ["lang", "_order"])
        .distinct()
        .orderBy("lang", "_order", "text")
        .select("lang", "text")
    )


def identify(df: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Add `lang_pred` and `score` (its probability, 0 to 1) to every row.

    A text that is NULL or has no letter gets `und` and 0, and so does every
    text when there is no model (nothing was labelled).
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = texts_of(batch, text)
        known = [model is not None and any(map(str.isalpha, t)) for t in texts]
        if not any(known):
            return [pa.array([UNDETERMINED] * len(texts)), pa.array([0.0] * len(texts))]
        share = predict(model, [t if k else "" for t, k in zip(texts, known, strict=True)])
        best = share.argmax(axis=1)
        return [
            pa.array([model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]),
            pa.array([float(min(s[b], 1.0)) if k else 0.0 for s, b, k in zip(share, best, known, strict=True)]),
        ]

    return add_columns(df, "lang_pred string, score double", compute)
