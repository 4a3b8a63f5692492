"""Pack tokenized documents into training sequences of a fixed capacity.

Every task packs the documents of its own partition as they arrive, so nothing is shuffled.  A
bounded number of sequences stays open.  A piece goes to the open sequence with the least room
that still holds it, found in a bitset with one bit for each amount of free space.  When too many
are open, the fullest closes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tessera.llm.graph import short_batches
from tessera.llm.words import ASCII_LOWER, span_hashes, text_slices, word_starts

#: Words whose ids are remembered, at about 40 bytes each; then the memory starts anew.
CACHED_WORDS = 1_000_000
SLICE = 1 << 21
_SPACE = np.isin(np.arange(256), [0x20, 0x0A])
_NOT_PLAIN = (~np.isin(np.arange(256), np.frombuffer(b" \n,.abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))).astype(np.uint8)
_loaded: dict[int, WordIds] = {}


class WordIds:
    """Token ids of texts as little-endian 32-bit numbers, put together from those of their words.

    With a tokenizer that drops white space and marks word ends, a text's ids are those of its
    words in a row, so each word is only encoded once.  Words are told apart by 64-bit hashes.
    Other tokenizers encode each text whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        together, *apart = self._each(["a b", "a", "b"])
        self.by_word = bool(suffix) and not len(self._each([" \n"])[0]) and together.tolist() == np.concatenate(apart).tolist()
        capital, small = self._each(["Ab", "ab"])
        self.folds_case = capital.tolist() == small.tolist()
        self._forget()

    def _each(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        """Hashes of the known words in order, and where the ids of each begin and end."""
        self.known, self.start, self.end = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.ids, self.used = np.zeros(1 << 20, "<u4"), 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words.

        Those of letters go together as one text, in which the ends of words tell them apart.  A comma or
        full stop behind one is a word of its own to the tokenizer.
        """
        parts = np.array([1 if w.isalpha() else 2 if w[-1] in ",." and w[:-1].isalpha() else 0 for w in words])
        plain = parts > 0
        joined = self._each([" ".join(w for w, n in zip(words, parts.tolist()) if n)])[0]
        ends = np.flatnonzero(self.ends[joined]) + 1
        if len(ends) == parts.sum():
            ends = ends[np.cumsum(parts[plain]) - 1]
        else:
            plain[:], joined, ends = False, joined[:0], ends[:0]
        odd = self._each([w for w, letters in zip(words, plain) if not letters])
        new = np.concatenate([joined, *odd])
        ends = np.concatenate([ends, len(joined) + np.cumsum([len(x) for x in odd], dtype=np.int64)]) + self.used
        while self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(new)] = new
        hashes = np.concatenate([hashes[plain], hashes[~plain]])
        order = np.argsort(hashes)
        place = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, place, hashes[order])
        self.start = np.insert(self.start, place, np.concatenate([[self.used], ends[:-1]])[order])
        self.end = np.insert(self.end, place, ends[order])
        self.used += len(new)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text; a null one is empty."""
        if not self.by_word:
            yield from (ids.tobytes() for ids in self._each(texts.fill_null("").to_pylist()))
            return
        for _, data, offsets in text_slices(texts, SLICE):
            if len(self.known) > CACHED_WORDS:
                self._forget()
            inside, starts, bounds = word_starts(data, offsets, _SPACE)
            if self.folds_case and len(starts):
                # Words of plain letters have the same ids in any case.
                plain = np.repeat(np.maximum.reduceat(_NOT_PLAIN[data], starts) == 0, np.diff(np.append(starts, len(data))))
                data = np.concatenate([data[:starts[0]], np.where(plain, ASCII_LOWER[data[starts[0]:]], data[starts[0]:])])
            hashes, first, word = np.unique(span_hashes(data, inside, starts), return_index=True, return_inverse=True)
            new = self.known[self._find(hashes)] != hashes
            if new.any():
                first = first[new]
                gaps = np.append(np.flatnonzero(~inside), len(data))
                stop = np.minimum(gaps[np.searchsorted(gaps, starts[first])], offsets[np.searchsorted(offsets, starts[first], "right")])
                raw = data.tobytes()
                self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[first].tolist(), stop.tolist())])
            at = self._find(hashes)[word]
            length = self.end[at] - self.start[at]
            upto = np.concatenate([[0], np.cumsum(length)])
            ids = self.ids[np.repeat(self.start[at] - upto[:-1], length) + np.arange(upto[-1])]
            for a, b in zip(upto[bounds[:-1]].tolist(), upto[bounds[1:]].tolist()):
                yield ids[a:b].tobytes()

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash among the known ones, if it is there."""
        return np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)


def word_ids(tokenizer_json: str) -> WordIds:
    """The tokenizer, loaded once in each worker process."""
    key = hash(tokenizer_json)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordIds(tokenizer_json)
    return _loaded[key]


class OpenSequences:
    """At most ``limit`` unfinished sequences, found by their free space."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = self.count = 0

    def _take(self, space: int) -> int:
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.count -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of this length."""
        fits = self.spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
            if self.count > self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return sequence, self.capacity - space


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0,
                   open_sequences: int = 8192) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and lay the tokens out in sequences of ``capacity``.

    ``tokenizer_json`` is the content of a tokenizer file.  Each text's ids are followed by
    ``end_id``; a null text is just that.  Only documents longer than a sequence are cut.  Repeated
    rows and rows without doc_id are packed like any other.

    Returns one row per piece: doc_id, piece (from 0), start (place in the document), length, ids
    (little-endian unsigned 32-bit), sequence_id and offset (place in the sequence; no gaps).
    Pieces that arrive together are placed from long to short.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_json)
        bins = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            row, piece, ids = [], [], []
            for i, found in enumerate(encoder.encode(batch.column(1))):
                found += end
                for k in range(0, len(found), 4 * capacity):
                    row.append(i)
                    piece.append(k // (4 * capacity))
                    ids.append(found[k:k + 4 * capacity])
            length = np.array([len(x) // 4 for x in ids], np.int64)
            place = np.zeros((len(ids), 2), np.int64)
            for i in np.argsort(-length, kind="stable").tolist():
                place[i] = bins.place(int(length[i]))
            piece = np.array(piece, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece.astype(np.int32)), pa.array(piece * capacity),
                 pa.array(length), pa.array(ids, pa.binary()), pa.array(place[:, 0]), pa.array(place[:, 1])], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return short_batches(docs).select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long")
