"""Byte-level BPE token ids of whole texts, as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

# How byte-level BPE vocabularies of this family split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANK_BEFORE_SPACE = re.compile(r"\s ")


def _byte_of_sign() -> dict[str, int]:
    """Vocabulary files write each byte as one printable sign: itself if printable, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Token ids for texts under a ``tokenizers`` JSON file with a byte-level BPE model and a special token.

    Words repeat, so each new word is merged once, together with the space
    before it, and its ids are remembered until there are ``remembered`` words.
    A word that follows a space after another blank is not independent of what
    stands before it, so texts with such places are encoded in one go.
    """

    def __init__(self, file_text: str, remembered: int = 300_000):
        spec = json.loads(file_text)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        sign = _byte_of_sign()
        ranks = {bytes(sign[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.model = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special, self.remembered = special, remembered
        self.ids: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode the words in one call, with a special token between them to find their ends."""
        between, mark = next(iter(self.special.items()))
        ids = self.model.encode_to_numpy(between.join([" " + w for w in words]), allowed_special="all")
        ends = [*(4 * np.flatnonzero(ids == mark)).tolist(), 4 * len(ids)]
        data, start = ids.astype("<u4").tobytes(), 0
        for word, end in zip(words, ends, strict=True):
            self.ids[word] = data[start:end]
            start = end + 4

    def _whole(self, text: str) -> bytes:
        return self.model.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() if text else b""

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words = [None if BLANK_BEFORE_SPACE.search(t) or any(s in t for s in self.special) else t.split(" ") for t in texts]
        if len(self.ids) > self.remembered:
            self.ids = {}
        new = set().union(*[w[1:] for w in words if w]) - self.ids.keys()
        if new:
            self._learn(list(new))
        return [self._whole(text) if parts is None else self._whole(parts[0]) + b"".join(map(self.ids.__getitem__, parts[1:]))
                for text, parts in zip(texts, words, strict=True)]
