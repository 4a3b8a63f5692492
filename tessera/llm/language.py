"""Language identification with string kernels.

A text is the set of byte 2-, 3- and 4-grams that occur in it (a blended spectrum, presence
only, in hashed buckets).  The kernel of two texts is the cosine of their sets.  A Nyström map
over landmark texts turns the kernel into short vectors; one ridge regression per language
learns on them.  Scoring is then two matrix products for a batch of texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.graph import saved, short_batches
from tessera.llm.words import ASCII_LOWER, text_slices

BUCKETS = 1 << 13
BLOCK_BYTES = 4096
ORDERS = (2, 3, 4)
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray   # BUCKETS x landmarks, columns of length 1
    weights: np.ndarray     # landmarks x languages
    bias: np.ndarray
    sharpness: float = 8.0


def _blocks(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut rows into blocks of at most BLOCK_BYTES: (offsets of the blocks, row of each block)."""
    lengths = np.diff(offsets)
    pieces = np.maximum(1, -(-lengths // BLOCK_BYTES))
    row = np.repeat(np.arange(len(lengths)), pieces)
    place = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = offsets[:-1][row] + lengths[row] * place // pieces[row]
    return np.append(starts, offsets[-1]), row


def ngram_presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: 1.0 in the bucket of every n-gram that it contains."""
    n = len(offsets) - 1
    out = np.zeros((n, BUCKETS), np.float32)
    codes = ASCII_LOWER[data].astype(np.uint32)
    row = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
    flat, gram = out.reshape(-1), codes
    for order in range(2, max(ORDERS) + 1):
        if len(codes) < order:
            break
        gram = gram[:-1] * np.uint32(0x01000193) + codes[order - 1:]
        if order in ORDERS:
            first, last = row[:len(gram)], row[order - 1:]
            bucket = ((gram ^ np.uint32(order)) * np.uint32(0x9E3779B1)) >> np.uint32(19)
            flat[(first * BUCKETS + bucket)[first == last]] = 1
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(1e-6, np.sqrt((rows * rows).sum(1, keepdims=True)))


def fit(texts: list[str], languages: list[str], landmarks_per_language: int = 24,
        ridge: float = 1e-2, seed: int = 1) -> LanguageModel:
    """Learn from labelled texts.  With one language only, that language is always answered."""
    names = sorted(set(languages))
    features, label = [], []
    for first, data, offsets in text_slices(pa.array(texts, pa.string()), 1 << 18):
        cut, row = _blocks(offsets)
        features.append(_unit(ngram_presence(data, cut)).astype(np.float16))
        label += [names.index(languages[first + r]) for r in row]
    x, y = np.concatenate(features), np.array(label)
    rng = np.random.RandomState(seed)
    chosen = np.concatenate([rng.permutation(np.flatnonzero(y == k))[:landmarks_per_language]
                             for k in range(len(names))])
    marks = x[chosen].astype(np.float32)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    kernel = np.concatenate([x[i:i + 512].astype(np.float32) @ marks.T for i in range(0, len(x), 512)])
    z = kernel.astype(np.float64) @ root
    share = np.bincount(y, minlength=len(names))
    weight = (1 / share)[y][:, None]
    goal = np.where(y[:, None] == np.arange(len(names)), 1.0, -1.0)
    mean_z, mean_y = (weight * z).sum(0) / weight.sum(), (weight * goal).sum(0) / weight.sum()
    zc = z - mean_z
    solved = np.linalg.solve(zc.T @ (weight * zc) + ridge * np.eye(z.shape[1]) / len(z) * weight.sum(),
                             zc.T @ (weight * (goal - mean_y)))
    return LanguageModel(names, marks.T.copy(), (root @ solved).astype(np.float32),
                         (mean_y - mean_z @ solved).astype(np.float32))


def score(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(index of the best language, its probability) for every text, over all of its blocks."""
    best, sure = np.zeros(len(column), np.int64), np.zeros(len(column))
    for first, data, offsets in text_slices(column, 1 << 19):
        cut, row = _blocks(offsets)
        x = ngram_presence(data, cut)
        kernel = (x @ model.landmarks) / np.maximum(1e-6, np.sqrt(x.sum(1, keepdims=True)))
        margin = kernel @ model.weights + model.bias
        size = np.maximum(1, np.diff(cut))[:, None]
        rows = np.flatnonzero(np.diff(row, prepend=-1))
        margin = np.add.reduceat(margin * size, rows) / np.add.reduceat(size, rows)
        odds = np.exp(model.sharpness * (margin - margin.max(1, keepdims=True)))
        here = slice(first, first + len(rows))
        best[here], sure[here] = margin.argmax(1), 1 / odds.sum(1)
    return best, sure


def training_sample(labelled: DataFrame, per_language: int = 400) -> DataFrame:
    """At most about ``per_language`` different texts of each language, chosen by a hash of the text.

    ``labelled`` has text and lang.  Repeated texts count once, so neither copies nor missing ids
    enlarge the sample.  The first pass estimates each language's number of texts, which gives its
    cut in hash order; only counts and the sample are shuffled.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    share = saved(known.groupBy("lang").agg(
        (F.lit(float(per_language)) / F.approx_count_distinct(F.xxhash64("text"))).alias("share")), "language-shares")
    place = F.xxhash64("text").bitwiseAND(F.lit((1 << 20) - 1)) / float(1 << 20)
    return known.withColumn("place", place).join(share, "lang").where("place < share").select("text", "lang").distinct()


def train(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fit on a bounded sample; see ``training_sample``.  Raises ValueError without labelled texts."""
    rows = training_sample(labelled, per_language).collect()
    rows = sorted((r.text, r.lang) for r in rows)
    if not rows:
        raise ValueError("no row has both text and lang")
    return fit([r[0] for r in rows], [r[1] for r in rows])


def has_letter(text: Column | str) -> Column:
    """Whether a text has any letter; false for null."""
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and lang_score to every row; all other columns stay.

    A null text and a text without a letter are ``und`` with score 0.  Existing columns of
    these two names are replaced.
    """
    def predicted(text: pa.Array) -> pa.Array:
        best, sure = score(model, text)
        names = np.array(model.languages, object)[best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure, pa.float64())],
                                          names=["lang_pred", "lang_score"])

    # Marked nondeterministic so that a filter on the result doesn't run the model twice.
    run = F.arrow_udf(predicted, "struct<lang_pred: string, lang_score: double>").asNondeterministic()
    columns = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    known = has_letter("text")
    return short_batches(docs).withColumn("_found", run("text")).select(
        *columns, F.when(known, F.col("_found.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(known, F.col("_found.lang_score")).otherwise(0.0).alias("lang_score"))
