"""Document fingerprints from closed syncmers.

A run of K bytes is a closed syncmer if the smallest of its S-byte parts stands at its start or its
end.  That depends on the run alone, so an edit changes only the runs that it touches.  A
fingerprint keeps the syncmers with the smallest hashes, and where each stands in the text.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tessera.llm.words import mix, text_slices

K, S = 16, 6
ANCHORS = 128
_ANCHOR_DIGITS = 16


def syncmers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) of the closed syncmers of one or more texts laid end to end."""
    if len(data) < K:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    wide = data.astype(np.uint64)
    short = wide[:len(wide) - S + 1].copy()
    for i in range(1, S):
        short = (short << np.uint64(8)) | wide[i:len(wide) - S + 1 + i]
    short = mix(short)
    width = K - S + 1
    least, covered = short, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    place = np.flatnonzero((short[:len(least)] == least) | (short[width - 1:] == least))
    # Three parts of S bytes, the last ones overlapping, cover all K bytes.
    parts = short[place], short[place + S], short[place + K - S]
    return mix(parts[0] * np.uint64(3) + mix(parts[1] * np.uint64(5) + mix(parts[2]))), place


def fingerprints(texts: pa.Array) -> list[str]:
    """Each text's anchors in hash order, 16 hexadecimal digits each: 8 of hash, 8 of position."""
    out = []
    for _, data, offsets in text_slices(texts, 1 << 19):
        hashes, place = syncmers(data)
        bounds = np.searchsorted(place, offsets)
        for i in range(len(offsets) - 1):
            a, b = offsets[i], offsets[i + 1]
            inside = slice(bounds[i], np.searchsorted(place, b - K, "right"))
            found, where = hashes[inside] >> np.uint64(32), place[inside] - a
            if not len(found) and b > a:
                size = np.arange(1, b - a + 1, dtype=np.uint64)
                found = mix(np.array([(mix(data[a:b] + (size << np.uint64(8)))).sum(dtype=np.uint64)])) >> np.uint64(32)
                where = np.zeros(1, np.int64)
            found, first = np.unique(found, return_index=True)
            anchors = (found[:ANCHORS] << np.uint64(32)) | where[first[:ANCHORS]].astype(np.uint64)
            out.append(anchors.astype(">u8").tobytes().hex())
    return out


def alike(one: str | None, other: str | None) -> float:
    """Share of two texts' anchors that match in hash and keep their order (0 to 1).

    Text inserted or deleted anywhere shifts what follows but leaves its order.

    Among the smallest hashes of both together, those that both have estimate the overlap.  Two empty
    texts are alike; an empty text and another are not.
    """
    one, other = one or "", other or ""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.frombuffer(bytes.fromhex(x), ">u8").astype(np.uint64) for x in (one, other))
    ha, hb = a >> np.uint64(32), b >> np.uint64(32)
    union = np.union1d(ha, hb)
    if max(len(a), len(b)) == ANCHORS:
        union = union[:ANCHORS]
    _, i, j = np.intersect1d(ha, hb, assume_unique=True, return_indices=True)
    seen = ha[i] <= union[-1]
    low = np.uint64(0xFFFFFFFF)
    order = np.argsort(a[i][seen] & low)
    # ends[n] is the least place at which n + 1 matches in order can end.
    ends: list[int] = []
    for place in (b[j][seen] & low)[order].tolist():
        n = bisect_left(ends, place)
        ends[n:n + 1] = [place]
    jaccard = len(ends) / len(union)
    return 2 * jaccard / (1 + jaccard)


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array(fingerprints(texts), pa.string())


@F.arrow_udf(DoubleType())
def _likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    return pa.array(map(alike, one.to_pylist(), other.to_pylist()), pa.float64())


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text column.  Equal texts have equal ones; a null or empty text has an empty one.

    Texts shorter than a syncmer have one anchor for the whole text.
    """
    return _fingerprint(text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """How alike two texts are by their fingerprints; see ``alike``."""
    return _likeness(one, other)
