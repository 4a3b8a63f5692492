"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A text is read as runs of letters.  Each word enters as three numbers: how much more often the word
itself, and on average and at most its 5-byte character n-grams, occur in toxic training texts than
in others.  The network reads overlapping windows of words; a text's score is that of its most toxic
window.  Training picks the same window of every text, so long texts gain nothing by their length.

Everything is numpy: training runs on the driver over a bounded sample, scoring in Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.llm.graph import saved, short_batches
from tessera.llm.words import ASCII_LOWER, span_hashes, text_slices, word_starts

WINDOW, STRIDE = 64, 48
HIDDEN = 8
BUCKETS = 1 << 18
GRAM = 5
FOLDS = 4

_NOT_LETTER = np.ones(256, bool)
_NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False

Weights = dict[str, np.ndarray]


@dataclass
class ToxicityModel:
    words: np.ndarray      # log odds of each word bucket
    grams: np.ndarray      # log odds of each n-gram bucket
    weights: Weights
    prior: float           # log odds of a toxic text, added to every score


@dataclass
class _Vocabulary:
    """Distinct words of some texts: buckets of each and of its n-grams."""
    word: np.ndarray
    gram: np.ndarray
    gram_starts: np.ndarray
    token: np.ndarray      # word number of every token
    bounds: np.ndarray     # first token of each text, and the end

    def inputs(self, words: np.ndarray, grams: np.ndarray) -> np.ndarray:
        if not len(self.word):
            return np.zeros((1, 3), np.float32)
        odds, count = grams[self.gram], np.diff(np.append(self.gram_starts, len(self.gram)))
        return np.stack([words[self.word], np.add.reduceat(odds, self.gram_starts) / count,
                         np.maximum.reduceat(odds, self.gram_starts)], 1).astype(np.float32)


def _read(data: np.ndarray, offsets: np.ndarray) -> _Vocabulary:
    data = ASCII_LOWER[data]
    inside, starts, bounds = word_starts(data, offsets, _NOT_LETTER)
    hashes, first, token = np.unique(span_hashes(data, inside, starts), return_index=True, return_inverse=True)
    ends = np.flatnonzero(np.append(inside, False) & ~np.append(inside[1:], [False, False])) + 1
    edge = offsets[1:][(offsets[1:] > 0)]
    ends = np.union1d(ends, edge[inside[edge - 1]]) if len(data) else ends
    at, size = starts[first], (ends - starts)[first]
    # Lay the words out with a blank before and blanks behind, so that n-grams see where a word begins.
    room = size + GRAM
    place = np.cumsum(room) - room
    spaced = np.full(int(room.sum()) + GRAM, 32, np.uint64)
    step = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    spaced[np.repeat(place + 1, size) + step] = data[np.repeat(at, size) + step]
    grams = np.maximum(1, size + 2 - GRAM)
    gram_starts = np.cumsum(grams) - grams
    where = np.repeat(place - gram_starts, grams) + np.arange(int(grams.sum()))
    code = np.zeros(len(where), np.uint64)
    for i in range(GRAM):
        code = (code << np.uint64(8)) | spaced[where + i]
    bucket = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)
    return _Vocabulary((hashes >> np.uint64(46)).astype(np.int64), bucket.astype(np.int64), gram_starts, token, bounds)


def _read_all(texts: pa.Array) -> _Vocabulary:
    """The vocabularies of all slices of a column, one behind the other; words may occur in several."""
    parts, words, grams, tokens = [], 0, 0, 0
    for _, data, offsets in text_slices(texts):
        v = _read(data, offsets)
        parts.append((v.word, v.gram, v.gram_starts + grams, v.token + words, v.bounds[:-1] + tokens))
        words, grams, tokens = words + len(v.word), grams + len(v.gram), tokens + len(v.token)
    columns = [np.concatenate(c) for c in zip(*parts)]
    return _Vocabulary(*columns[:4], np.append(columns[4], tokens))


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first token, tokens) of all overlapping windows; a text without words has none."""
    n = np.diff(bounds)
    count = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(n)), count)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    return text, bounds[:-1][text] + start, np.minimum(WINDOW, n[text] - start)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    out = np.exp(np.minimum(-x, 60))
    out += 1
    return np.reciprocal(out, out=out)


def _gru(projected: np.ndarray, real: np.ndarray, u: np.ndarray, steps: range, tape: list | None) -> np.ndarray:
    """Hidden states [time, window, HIDDEN] for inputs already multiplied by their weights."""
    h = np.zeros((projected.shape[1], HIDDEN), np.float32)
    out = np.empty((WINDOW, *h.shape), np.float32)
    for t in steps:
        inner = h @ u
        gates = _sigmoid(projected[t][:, :2 * HIDDEN] + inner[:, :2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = 2 * _sigmoid(2 * (projected[t][:, 2 * HIDDEN:] + r * inner[:, 2 * HIDDEN:])) - 1
        moved = np.where(real[t][:, None], new + z * (h - new), h)
        if tape is not None:
            tape.append((t, h, z, r, new, inner[:, 2 * HIDDEN:]))
        h = out[t] = moved
    return out


def _gru_gradient(d_out: np.ndarray, real: np.ndarray, u: np.ndarray, tape: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of ``u``."""
    d_in = np.zeros((WINDOW, d_out.shape[1], 3 * HIDDEN), np.float32)
    d_u, dh = np.zeros_like(u), np.zeros(d_out.shape[1:], np.float32)
    for t, h, z, r, new, inner in reversed(tape):
        dh = dh + d_out[t]
        live = real[t][:, None]
        d_new = dh * (1 - z) * (1 - new * new) * live
        d_z = dh * (h - new) * z * (1 - z) * live
        d_r = d_new * inner * r * (1 - r)
        d_in[t] = np.concatenate([d_z, d_r, d_new], 1)
        d_inner = np.concatenate([d_z, d_r, d_new * r], 1)
        d_u += h.T @ d_inner
        dh = np.where(live, dh * z, dh) + d_inner @ u.T
    return d_in, d_u


def _forward(w: Weights, x: np.ndarray, token: np.ndarray, size: np.ndarray, tapes: tuple | None = None) -> tuple:
    """Logit of each window, and what the gradient needs.  x: inputs by word; token: [time, window]."""
    real = np.arange(WINDOW)[:, None] < size
    seen = x[token]
    ahead, back = (_gru(seen @ w[f"in{k}"] + w[f"bias{k}"], real, w[f"state{k}"],
                        range(WINDOW) if k == 0 else range(WINDOW - 1, -1, -1), tapes and tapes[k]) for k in (0, 1))
    states = np.concatenate([ahead, back], 2)
    weight = np.where(real, states @ w["attention"], -1e9)
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = (states * weight[:, :, None]).sum(0)
    return pooled @ w["out"] + w["out_bias"], (real, states, weight, pooled)


def _gradient(w: Weights, x: np.ndarray, token: np.ndarray, size: np.ndarray, goal: np.ndarray) -> Weights:
    tapes = [], []
    logit, (real, states, weight, pooled) = _forward(w, x, token, size, tapes)
    d_logit = ((_sigmoid(logit) - goal) / len(goal)).astype(np.float32)
    d_pooled = d_logit[:, None] * w["out"]
    d_weight = (states * d_pooled).sum(2)
    d_weight = weight * (d_weight - (weight * d_weight).sum(0))
    d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * w["attention"]
    out = {"out": pooled.T @ d_logit, "out_bias": d_logit.sum(keepdims=True),
           "attention": (states * d_weight[:, :, None]).sum((0, 1))}
    for k in (0, 1):
        d_in, out[f"state{k}"] = _gru_gradient(d_states[:, :, k * HIDDEN:(k + 1) * HIDDEN], real, w[f"state{k}"], tapes[k])
        flat = d_in.reshape(-1, 3 * HIDDEN)
        out[f"in{k}"], out[f"bias{k}"] = x[token].reshape(-1, x.shape[1]).T @ flat, flat.sum(0)
    return out


def _logits(w: Weights, x: np.ndarray, vocabulary: _Vocabulary, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    out = np.zeros(len(start), np.float32)
    for i in range(0, len(start), 1024):
        out[i:i + 1024] = _forward(w, x, _tokens(vocabulary, start[i:i + 1024]), size[i:i + 1024])[0]
    return out


def _tokens(vocabulary: _Vocabulary, start: np.ndarray) -> np.ndarray:
    return vocabulary.token[np.minimum(start + np.arange(WINDOW)[:, None], len(vocabulary.token) - 1)]


def _log_odds(bucket: np.ndarray, toxic: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Log odds by bucket from how often each of its members occurs in toxic and in other texts."""
    a, b = (np.bincount(bucket, count, BUCKETS) for count in (toxic, other))
    return (np.log((a + 1) / (b + 1)) - np.log((a.sum() + 1) / (b.sum() + 1)) * ((a + b) > 0)).astype(np.float32)


def fit(texts: list[str], toxic: list[int], prevalence: float, steps: int = 400, seed: int = 1) -> ToxicityModel:
    """Learn from labelled texts.  ``prevalence`` is the share of toxic texts where scores will be used.

    While the network trains, each text's inputs come from the log odds of the other folds, since a
    word that only this text has tells nothing about new ones.
    """
    v, y = _read_all(pa.array(texts, pa.string())), np.array(toxic)
    text_of_token = np.repeat(np.arange(len(y)), np.diff(v.bounds))
    fold = np.arange(len(y)) % FOLDS
    grams = np.diff(np.append(v.gram_starts, len(v.gram)))

    def odds(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        label = y[text_of_token]
        a, b = (np.bincount(v.token[chosen & (label == k)], minlength=len(v.word)) for k in (1, 0))
        return _log_odds(v.word, a, b), _log_odds(v.gram, np.repeat(a, grams), np.repeat(b, grams))

    text, start, size = _windows(v.bounds)
    x = np.concatenate([v.inputs(*odds(fold[text_of_token] != k)) for k in range(FOLDS)])
    shift = fold[text] * len(v.word)

    rng = np.random.RandomState(seed)
    small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    w = {"attention": small(2 * HIDDEN), "out": small(2 * HIDDEN), "out_bias": np.zeros(1, np.float32)}
    for k in (0, 1):
        w |= {f"in{k}": small(3, 3 * HIDDEN), f"bias{k}": np.zeros(3 * HIDDEN, np.float32), f"state{k}": small(HIDDEN, 3 * HIDDEN)}
    mean = {k: np.zeros_like(p) for k, p in w.items()}
    square = {k: np.zeros_like(p) for k, p in w.items()}
    density = np.concatenate([[0], np.cumsum(np.maximum(0, x[v.token + fold[text_of_token] * len(v.word)]).sum(1))])
    rank, queue = density[start + size] - density[start], []
    for step in range(1, steps + 1):
        if not queue:
            order = np.lexsort((-rank, text))
            top = order[np.flatnonzero(np.diff(text[order], prepend=-1))]
            queue = np.array_split(rng.permutation(top), max(1, len(top) // 128))
        part = queue.pop()
        for k, g in _gradient(w, x, _tokens(v, start[part]) + shift[part], size[part], y[text[part]]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] = w[k] - 0.01 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6) - 1e-4 * w[k]
        if step in (steps // 4, steps // 2, 3 * steps // 4):
            rank = np.concatenate([_forward(w, x, _tokens(v, start[i:i + 1024]) + shift[i:i + 1024], size[i:i + 1024])[0]
                                   for i in range(0, len(start), 1024)])
    share = min(max(float(y.mean()), 1e-3), 1 - 1e-3)
    prevalence = min(max(prevalence, 1e-3), 1 - 1e-3)
    return ToxicityModel(*odds(np.ones(len(v.token), bool)), w, float(np.log(prevalence / (1 - prevalence)) - np.log(share / (1 - share))))


def score(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic: that of its most toxic window.  Texts without letters score near 0."""
    out = np.full(len(texts), -6.0)
    for first, data, offsets in text_slices(texts, 1 << 20):
        v = _read(data, offsets)
        text, start, size = _windows(v.bounds)
        if len(text):
            logits = _logits(model.weights, v.inputs(model.words, model.grams), v, start, size)
            at = np.flatnonzero(np.diff(text, prepend=-1))
            out[first + text[at]] = np.maximum.reduceat(logits, at) + model.prior
    return _sigmoid(out)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityModel:
    """Fit on about ``per_class`` toxic and as many other texts, chosen by a hash of doc_id.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0, 1 or null).  The bound keeps training on
    the driver short at any size of the input.  Raises ValueError unless both classes occur.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    count = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(count) < 2:
        raise ValueError("labels need both toxic and other texts")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    share = F.when(F.col("toxic") == 1, per_class / count[1]).otherwise(per_class / count[0])
    chosen = saved(known.where(place < share), "toxicity-sample")
    rows = sorted((r.text, r.toxic) for r in docs.where("text is not null").join(chosen, "doc_id").select("text", "toxic").collect())
    return fit([r[0] for r in rows], [r[1] for r in rows], count[1] / (count[0] + count[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity, the probability (0 to 1) that ``text`` is toxic; null and empty texts score near 0."""
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(score(model, texts), pa.float64())

    # Marked nondeterministic so that a filter on the result doesn't run the model twice.
    return short_batches(docs).withColumn("toxicity", F.arrow_udf(scored, DoubleType()).asNondeterministic()("text"))
