"""Hashes of words and of runs of words, computed on a text's bytes without a loop over its words."""

from __future__ import annotations

import re

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
SEGMENT = 1 << 20
BLANKS = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, base: np.uint64, count: int) -> np.ndarray:
    if len(_powers[which]) < count:
        steps = np.full(1 << (count - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which]


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers, so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """Word hashes of texts; words are runs of bytes not in ``separators``, with A-Z taken as a-z."""

    def __init__(self, separators: bytes = BLANKS):
        codes = mixed(np.arange(1, 257, dtype=np.uint64))
        codes[65:91] = codes[97:123]
        self.codes = codes
        self.inside = np.ones(258, np.uint8)
        self.inside[list(separators)] = 0
        self.gap = re.compile(b"[" + re.escape(separators) + b"]")

    def _segments(self, text: bytes):
        """Parts of about a megabyte, cut between words."""
        start = 0
        while len(text) - start > SEGMENT:
            cut = self.gap.search(text, start + SEGMENT)
            if not cut:
                break
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def hashes(self, text: str | None) -> np.ndarray:
        """One 64-bit hash per word, in order."""
        encoded = (text or "").encode("utf-8", "surrogatepass")
        parts = [self._hashes(s) for s in self._segments(encoded)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def _hashes(self, text: bytes) -> np.ndarray:
        signs = np.frombuffer(text, np.uint8)
        inside = np.zeros(len(signs) + 2, np.int8)
        inside[1:-1] = self.inside[signs]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, np.uint64)
        total = np.zeros(len(signs) + 1, np.uint64)
        np.cumsum(self.codes[signs] * _power("up", BASE, len(signs))[:len(signs)], out=total[1:])
        return mixed((total[ends] - total[starts]) * _power("down", INVERSE, len(signs))[starts])


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` neighbouring words; none if there are fewer words."""
    count = len(words) - length + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for place in range(length):
        total = total * BASE + words[place:place + count]
    return mixed(total)


def shingle_set(words: np.ndarray, length: int = 5) -> np.ndarray:
    """The distinct runs of ``length`` words, sorted; with fewer words, the whole sequence as one; without words, none."""
    return np.unique(runs(words, min(length, len(words)))) if len(words) else words
