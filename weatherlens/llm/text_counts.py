"""Counts over whole texts by a table-driven byte transducer.

One table gives each byte its kind, another what happens when a byte of one
kind follows one of another: a word begins or ends.  Since the state after a
byte depends on that byte alone, NumPy takes all steps of a part of the column
at once.  The word spans found go into a hash table of first occurrences; a
span counts as known only after its bytes were compared with the stored ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from weatherlens.llm.batches import parts_by_size

PART_BYTES = 1 << 20

# Kinds of bytes, as flags.  Words are runs of bytes that are no blanks.
INSIDE, CAPITAL, SYMBOL, CONTINUES = 1, 2, 4, 8
BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#$%&*|"


def _kinds() -> np.ndarray:
    kinds = np.full(256, INSIDE, np.uint8)
    kinds[list(BLANKS)] = 0
    kinds[ord("A"):ord("Z") + 1] |= CAPITAL
    kinds[list(SYMBOLS)] |= SYMBOL
    kinds[0x80:0xC0] |= CONTINUES
    return kinds


KINDS = _kinds()
# STEPS[before, after], where 1 is a byte inside a word: what the step from one byte to the next puts out.
NOTHING, BEGINS, ENDS = 0, 1, 2
STEPS = np.array([[NOTHING, BEGINS], [ENDS, NOTHING]], np.uint8)

LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _spans(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words; a text's end also ends its last word."""
    inside = np.zeros(len(kinds) + 2, np.uint8)
    inside[1:-1] = kinds & INSIDE
    steps = STEPS[inside[:-1], inside[1:]]
    starts, ends = np.flatnonzero(steps == BEGINS), np.flatnonzero(steps == ENDS)
    border = np.unique(offsets[1:-1])
    border = border[(inside[border] & inside[border + 1]).astype(bool)]  # two texts meet within a run
    if len(border):
        starts, ends = np.sort(np.concatenate([starts, border])), np.sort(np.concatenate([ends, border]))
    return starts, ends


class _Spans:
    """Word spans that can be hashed and compared byte by byte; ``owner`` is the text that each lies in."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray):
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        at = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))  # the eight bytes from each place on
        self.raw, self.starts, self.ends, self.owner = memoryview(data), starts, ends, owner
        self.length = ends - starts
        self.head = at[starts] & LOW_BYTES[np.minimum(self.length, 8)]
        self.tail = np.where(self.length > 8, at[np.maximum(ends - 8, 0)], np.uint64(0))
        self.long = self.length > 16  # head and tail don't cover them

    def _bytes(self, i: int) -> bytes:
        return bytes(self.raw[self.starts[i]:self.ends[i]])

    def hashes(self) -> np.ndarray:
        value = (self.head * MIX[0]) ^ (self.tail * MIX[1]) ^ ((self.owner.astype(np.uint64) << np.uint64(32)) + self.length.astype(np.uint64)) * MIX[2]
        for i in np.flatnonzero(self.long):
            value[i] ^= np.uint64(hash(self._bytes(i)) & 0xFFFFFFFFFFFFFFFF)
        value = (value ^ (value >> np.uint64(31))) * MIX[0]
        return value ^ (value >> np.uint64(29))

    def equal(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        same = ((self.head[some] == self.head[others]) & (self.tail[some] == self.tail[others])
                & (self.length[some] == self.length[others]) & (self.owner[some] == self.owner[others]))
        for k in np.flatnonzero(same & self.long[some]):
            same[k] = self._bytes(some[k]) == self._bytes(others[k])
        return same


def _firsts(spans: _Spans) -> np.ndarray:
    """One index for each distinct span of each text, from an open-addressing table probed for all spans at once."""
    count = len(spans.starts)
    room = 1 << max(4, (2 * count).bit_length())
    holders = np.full(room, -1, np.int64)
    slots = (spans.hashes() & np.uint64(room - 1)).astype(np.int64)
    waiting, firsts = np.arange(count), []
    while len(waiting):
        at = slots[waiting]
        free = holders[at] < 0
        holders[at[free]] = waiting[free]  # of several that want one slot, one gets it
        holder = holders[at]
        placed = holder == waiting
        firsts.append(waiting[placed])
        known = placed | spans.equal(waiting, holder)
        waiting = waiting[~known]
        slots[waiting] = (slots[waiting] + 1) & (room - 1)
    return np.concatenate(firsts) if firsts else np.empty(0, np.int64)


def counted(texts: pa.Array) -> dict[str, np.ndarray]:
    """For each text: n_words, n_distinct, n_capitals, n_symbols and n_chars (code points); null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, places, values = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    kinds = KINDS[data]
    starts, ends = _spans(kinds, offsets)
    per_text = lambda found: np.diff(np.searchsorted(found, offsets))
    n_words = per_text(starts)
    owner = np.repeat(np.arange(len(texts)), n_words)
    firsts = _firsts(_Spans(data, starts, ends, owner))
    return {"n_words": n_words, "n_distinct": np.bincount(owner[firsts], minlength=len(texts)),
            "n_capitals": per_text(np.flatnonzero(kinds & CAPITAL)), "n_symbols": per_text(np.flatnonzero(kinds & SYMBOL)),
            "n_chars": np.diff(offsets) - per_text(np.flatnonzero(kinds & CONTINUES))}


def with_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the counts of :func:`counted` and ``digest`` (SHA-256 of the text) per row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_by_size(batches, PART_BYTES):
            counts = counted(part["text"])
            digests = [hashlib.sha256((t.as_buffer() if t.is_valid else None) or b"").digest() for t in part["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "lang": part["lang"], "digest": pa.array(digests, pa.binary()),
                                              **{name: pa.array(values, pa.int64()) for name, values in counts.items()}})

    return docs.select(docs["doc_id"].cast("bigint"), docs["lang"].cast("string"), "text").mapInArrow(
        run, "doc_id bigint, lang string, digest binary, n_words bigint, n_distinct bigint, n_capitals bigint, n_symbols bigint, n_chars bigint")
