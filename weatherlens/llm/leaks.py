"""Test items that leaked into training documents, exact, edited or paraphrased.

A model trained on its own test items scores too well.  Rare word pairs of the
items serve as seeds: where a document holds one, the words around it are
aligned with the item by Smith-Waterman, whose score allows for changed, added
and dropped words.  Each such edit breaks few pairs, so a copy that reaches the
least score keeps a known number of them.  Every item has so many seeds that no
such copy can lack them all; which ones is chosen by how many documents hold them.

The items are the query set.  They are taken in blocks of a stated size, and
each block is sent to all executors and met by every document in place, so
neither a passage that many documents share nor a large item set crowds one
task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from weatherlens.llm.batches import parts_by_size
from weatherlens.llm.shingles import NOT_ALPHANUMERIC, Words, runs

SEED = 2
LEAST_WORDS = 2
# Thai, Lao, Burmese, Khmer, kana and Chinese characters are written without blanks: each counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
# Ideographic and full-width punctuation.
WIDE_MARKS = re.compile("[\u3000-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")
FILTER_BITS = 20
SIGNS_AT_ONCE = 8_000_000
LEAKS = "doc_id bigint, item_id bigint, score double, first_word bigint, n_words bigint"


def word_hashes(words: Words, text: str | None) -> np.ndarray:
    """One hash per word of a text, without case and punctuation."""
    text = (text or "").lower()
    if not text.isascii() and UNSPACED.search(text):
        text = UNSPACED.sub(r" \g<0> ", WIDE_MARKS.sub(" ", text))
    return words.hashes(text)


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word sequences (1 for an equal word, -1 for a changed, added or dropped one): score and end in ``passage``."""
    steps = np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(above[:-1] + np.where(passage == word, 1, -1), above[1:] - 1)
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + steps) - steps, 0)
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
        above = row
    return best, end


class Items:
    """A block of test items, and where each word pair stands in them."""

    def __init__(self, rows: list[tuple[int, str]], least_score: float):
        words = Words(NOT_ALPHANUMERIC)
        hashed = [(item_id, word_hashes(words, text)) for item_id, text in rows]
        hashed = [(item_id, w) for item_id, w in hashed if len(w) >= LEAST_WORDS]
        self.least_score = least_score
        self.ids, self.words = [item_id for item_id, _ in hashed], [w for _, w in hashed]
        self.own = [runs(w, SEED) for w in self.words]
        # A score counts equal words less edits, and each edit ends at most one stretch of equal words.
        self.unbroken = np.array([math.ceil(least_score * len(w) - 1e-9) - 1 for w in self.words], np.int64)
        self.place = np.concatenate([np.arange(len(p)) for p in self.own] or [np.empty(0, np.int64)])
        self.item = np.repeat(np.arange(len(self.own)), [len(p) for p in self.own])
        self._order(np.concatenate(self.own or [np.empty(0, np.uint64)]))

    def _order(self, pairs: np.ndarray) -> None:
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.place, self.item = pairs[order], self.place[order], self.item[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.pairs >> np.uint64(64 - FILTER_BITS)] = True

    def keep_rare(self, documents: dict[int, int]) -> None:
        """Keep each item's rarest pairs as seeds, one more than a leak can lack; ``documents`` counts, by pair, the documents that hold it."""
        held = np.array([documents.get(int(p), 0) for p in self.pairs.view(np.int64)])
        order = np.lexsort((self.place, held, self.item))
        starts = np.searchsorted(self.item[order], np.arange(len(self.ids) + 1))
        rank = np.arange(len(order)) - starts[self.item[order]]
        kept = np.sort(order[rank <= (np.diff(starts) - self.unbroken)[self.item[order]]])
        pairs, self.place, self.item = self.pairs[kept], self.place[kept], self.item[kept]
        self._order(pairs)

    def found(self, pairs: np.ndarray) -> np.ndarray:
        """Positions in a document's pairs that may hold one of the block's, checked exactly."""
        near = np.flatnonzero(self.maybe[pairs >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.pairs, pairs[near]), len(self.pairs) - 1)
        return near[self.pairs[at] == pairs[near]]

    def leaks(self, words: np.ndarray) -> list[tuple[int, float, int, int]]:
        """Items that align with a part of the document: (item_id, score, first word, words), the best part for each."""
        pairs = runs(words, SEED)
        hits = self.found(pairs) if len(pairs) and len(self.pairs) else pairs[:0]
        if not len(hits):
            return []
        first, last = (np.searchsorted(self.pairs, pairs[hits], side) for side in ("left", "right"))
        seed = np.concatenate([np.arange(a, b) for a, b in zip(first, last, strict=True)])
        item, begin = self.item[seed], np.repeat(hits, last - first) - self.place[seed]
        order, best = np.lexsort((begin, item)), {}
        item, begin = item[order], begin[order]
        parts = np.flatnonzero(np.diff(item, prepend=-1).astype(bool) | (np.diff(begin, prepend=0) > 8))
        for start, end in zip(parts, [*parts[1:], len(item)], strict=True):
            own = self.words[item[start]]
            slack = max(4 + len(own) // 4, len(own) - int(self.unbroken[item[start]]))
            low = max(0, int(begin[start]) - slack)
            high = int(begin[end - 1]) + len(own) + slack
            if np.isin(self.own[item[start]], pairs[low:high - 1]).sum() < self.unbroken[item[start]]:
                continue
            score, stop = alignment(own, words[low:high])
            share = score / len(own)
            if share >= self.least_score and share > best.get(item[start], (0.0,))[0]:
                _, span = alignment(own[::-1], words[low:low + stop][::-1])  # the same alignment, read from its end
                best[item[start]] = (share, low + stop - span, span)
        return [(self.ids[i], *found) for i, found in best.items()]


def _parts(items: DataFrame, block: int) -> Iterator[list[tuple[int, str]]]:
    """The items in parts of about ``block`` characters."""
    part, size = [], 0
    for row in items.where("text is not null").select("item_id", "text").toLocalIterator():
        part.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= block:
            yield part
            part, size = [], 0
    if part:
        yield part


def _blocks(documents: DataFrame, items: DataFrame, least_score: float, block: int) -> Iterator:
    """Blocks of items with their seeds chosen, each as a broadcast variable."""
    for part in _parts(items, block):
        found = Items(part, least_score)
        if not len(found.pairs):
            continue
        shared = documents.sparkSession.sparkContext.broadcast(found)
        counts = documents.select("text").mapInArrow(_counter(shared), "pair bigint, documents bigint").groupBy("pair").sum("documents")
        found.keep_rare(dict(map(tuple, counts.collect())))
        yield documents.sparkSession.sparkContext.broadcast(found)


def _counter(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, words = shared.value, Words(NOT_ALPHANUMERIC)
        distinct = np.unique(items.pairs)
        held = np.zeros(len(distinct), np.int64)
        for part in parts_by_size(batches, SIGNS_AT_ONCE):
            for text in part["text"].to_pylist():
                pairs = runs(word_hashes(words, text), SEED)
                if len(pairs):
                    held[np.searchsorted(distinct, np.unique(pairs[items.found(pairs)]))] += 1
        some = held > 0
        yield pa.RecordBatch.from_arrays([pa.array(distinct[some].view(np.int64)), pa.array(held[some])], ["pair", "documents"])

    return count


def leaked_items(documents: DataFrame, items: DataFrame, least_score: float = 0.5, block: int = 10_000_000) -> DataFrame:
    """One row per document and test item found in it: doc_id, item_id, ``score`` and the words of the document it covers.

    ``score`` is the alignment's share of a full match.  Case, punctuation and
    blanks don't count; in scripts written without blanks each character is a
    word.  Null texts hold and leak nothing, nor do items of a single word,
    which cannot be told from everyday use.  Repeated documents and items give
    repeated rows.  Of several places with an item the best counts, the first
    of equal ones.  Long texts are searched whole.  Items of about ``block``
    characters are held in memory at a time.
    """
    def search(shared):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, words = shared.value, Words(NOT_ALPHANUMERIC)
            for part in parts_by_size(batches, SIGNS_AT_ONCE):
                rows = [(doc_id, *leak) for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True)
                        for leak in found.leaks(word_hashes(words, text))]
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema=schema)

        return scan

    names = ["doc_id", "item_id", "score", "first_word", "n_words"]
    schema = pa.schema([(n, pa.float64() if n == "score" else pa.int64()) for n in names])
    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    result = documents.sparkSession.createDataFrame([], LEAKS)
    for shared in _blocks(documents, items, least_score, block):
        result = result.unionByName(rows.mapInArrow(search(shared), LEAKS))
    return result


def without_leaks(documents: DataFrame, items: DataFrame, least_score: float = 0.5, block: int = 10_000_000) -> DataFrame:
    """The documents in which :func:`leaked_items` finds nothing, decided in place without a join."""
    def clean(shared):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, words = shared.value, Words(NOT_ALPHANUMERIC)
            for part in parts_by_size(batches, SIGNS_AT_ONCE):
                free = [not found.leaks(word_hashes(words, text)) for text in part["text"].to_pylist()]
                yield part.filter(pa.array(free))

        return scan

    result = documents
    for shared in _blocks(documents, items, least_score, block):
        result = result.mapInArrow(clean(shared), documents.schema)
    return result
