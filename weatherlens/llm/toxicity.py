"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Labels say whether a document is toxic, not where.  One half of the labelled
sample therefore shows which words stand out in toxic documents; in the other
half those words, where the document is toxic, are the labelled tokens.  The
field learns from them how far each level of evidence can be trusted and how
toxic words follow each other.  Forward-backward gives each word's chance of
being toxic within its whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from weatherlens.llm.batches import parts_by_size
from weatherlens.llm.storage import checkpointed

WORD = re.compile(r"[^\W\d_]+")
PAD = -1  # the level of places behind a text's last word
LEVELS = 8
WINDOW = 25
SIGNS_AT_ONCE = 8_000_000


def _lowered(text: str) -> str:
    """The text in lower case, with every character in its place; of all characters only this one would become two."""
    return text.replace("\u0130", "i").lower()


@dataclass
class ToxicityModel:
    """Words with their level of evidence, and the field's weights: one per level, then for entering, leaving and staying in a toxic span."""

    words: dict[str, int]
    weights: np.ndarray
    _plain: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    def _step(self, level: int) -> np.ndarray:
        enter, leave, stay = self.weights[LEVELS:]
        return np.exp(np.array([[0, enter + self.weights[level]], [leave, stay + self.weights[level]]]))

    def _gap(self, length: int) -> np.ndarray:
        """The product of ``length`` steps over words without evidence, scaled."""
        if length not in self._plain:
            power = self._step(0) if length == 1 else self._gap(length // 2) @ self._gap(length - length // 2)
            if length > 4096:
                return power / power.max()
            self._plain[length] = power / power.max()
        return self._plain[length]

    def marginals(self, places: list[int], levels: list[int], words: int) -> list[float]:
        """The chance of being toxic of the words at ``places``, which have evidence, in a text of ``words`` words."""
        gaps = np.diff([-1, *places, words]) - 1
        steps = [self._gap(g) @ self._step(level) if g else self._step(level) for g, level in zip(gaps, levels)]
        forward, ahead = [], np.array([1.0, 0.0])
        for step in steps:
            ahead = ahead @ step
            ahead /= ahead.sum()
            forward.append(ahead)
        back = self._gap(gaps[-1]).sum(axis=1) if gaps[-1] else np.ones(2)
        chances = []
        for ahead, step in zip(reversed(forward), reversed(steps), strict=True):
            both = ahead * back
            chances.append(float(both[1] / both.sum()))
            back = step @ back
            back /= back.sum()
        return chances[::-1]

    def tag(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score, which is its likeliest word's chance, and (start, end, chance) in characters of words at 0.5 or more."""
        lowered = _lowered(text or "")
        found = WORD.findall(lowered)
        if self.words.keys().isdisjoint(found):
            return 0.0, []
        places = [i for i, word in enumerate(found) if word in self.words]
        chances = self.marginals(places, [self.words[found[i]] for i in places], len(found))
        toxic = {place: chance for place, chance in zip(places, chances, strict=True) if chance >= 0.5}
        where = WORD.finditer(lowered) if toxic else ()
        return max(chances), [(m.start(), m.end(), toxic[i]) for i, m in enumerate(where) if i in toxic]


def _evidence(all_toxic: int, all_clean: int) -> Column:
    """Level 0 (none) to LEVELS - 1 from the numbers of ``toxic`` and ``clean`` documents that hold a word."""
    odds = F.log((F.col("toxic") + 0.5) / (all_toxic + 1)) - F.log((F.col("clean") + 0.5) / (all_clean + 1))
    level = F.greatest(F.lit(0.0), F.least(F.lit(LEVELS - 1.0), odds * F.log1p("toxic") / 4))
    return F.when(F.col("toxic") > 2, level).otherwise(0).cast("int")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {True: Counter(), False: Counter()}
    for part in parts_by_size(batches, SIGNS_AT_ONCE):
        for text, toxic in zip(part["text"].to_pylist(), part["toxic"].to_pylist(), strict=True):
            counts[bool(toxic)].update({"", *WORD.findall(_lowered(text))})
    words = list(counts[True].keys() | counts[False].keys())
    yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *[pa.array([counts[k][w] for w in words], pa.int64()) for k in (True, False)]],
                                     ["word", "toxic", "clean"])


def _windows(levels: dict[str, int]):
    """Stretches of WINDOW words around evidence, and each document's first one: the words' levels, and whether each is toxic.

    A text's last stretch is filled up with PAD.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_by_size(batches, SIGNS_AT_ONCE):
            seen, tags = [], []
            for text, toxic in zip(part["text"].to_pylist(), part["toxic"].to_pylist(), strict=True):
                values = [levels.get(word, 0) for word in WORD.findall(_lowered(text))]
                for start in range(0, len(values), WINDOW):
                    window = values[start:start + WINDOW]
                    if start == 0 or any(window):
                        window += [PAD] * (WINDOW - len(window))
                        seen.append(window)
                        tags.append([int(bool(toxic) and v > 0) for v in window])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(seen, kind), pa.array(tags, kind)], ["levels", "tags"])

    return cut


def _fit(batches: Iterator[pa.RecordBatch], rounds: int = 200) -> Iterator[pa.RecordBatch]:
    """Maximum likelihood weights of one part of the windows, by gradient ascent with a small penalty."""
    parts = [(np.array(b["levels"].to_pylist()), np.array(b["tags"].to_pylist())) for b in batches if b.num_rows]
    if not parts:
        return
    levels, tags = (np.concatenate(x) for x in zip(*parts, strict=True))
    real, levels = levels != PAD, np.maximum(levels, 0)
    before = np.pad(tags, ((0, 0), (1, 0)))[:, :-1]

    def totals(chance: np.ndarray, enter: np.ndarray, leave: np.ndarray, stay: np.ndarray) -> np.ndarray:
        return np.array([*np.bincount(levels[real], chance[real], LEVELS), enter[real].sum(), leave[real].sum(), stay[real].sum()])

    seen = totals(tags, (1 - before) * tags, before * (1 - tags), before * tags)
    weights, speed = np.zeros(LEVELS + 3), np.full(LEVELS + 3, 1e-6)
    for _ in range(rounds):
        enter, leave, stay = weights[LEVELS:]
        steps = np.empty((*levels.shape, 2, 2))
        own = weights[levels]
        steps[..., 0, 0], steps[..., 1, 0] = 1, np.exp(leave)
        steps[..., 0, 1], steps[..., 1, 1] = np.exp(enter + own), np.exp(stay + own)
        steps[~real] = np.eye(2)
        ahead = np.zeros((levels.shape[1] + 1, len(levels), 2))
        ahead[0, :, 0] = 1
        for t in range(levels.shape[1]):
            ahead[t + 1] = np.einsum("na,nab->nb", ahead[t], steps[:, t])
            ahead[t + 1] /= ahead[t + 1].sum(axis=1, keepdims=True)
        back, pairs = np.ones((len(levels), 2)), np.empty_like(steps)
        for t in range(levels.shape[1] - 1, -1, -1):
            pairs[:, t] = ahead[t][:, :, None] * steps[:, t] * back[:, None, :]
            pairs[:, t] /= pairs[:, t].sum(axis=(1, 2), keepdims=True)
            back = np.einsum("nab,nb->na", steps[:, t], back)
            back /= back.sum(axis=1, keepdims=True)
        slope = (seen - totals(pairs[..., 1].sum(axis=2), pairs[..., 0, 1], pairs[..., 1, 0], pairs[..., 1, 1])) / len(levels) - 1e-4 * weights
        speed += slope**2
        weights = weights + 0.5 * slope / np.sqrt(speed)
    yield pa.RecordBatch.from_arrays([pa.array([weights.tolist()], pa.list_(pa.float64())), pa.array([len(levels)])], ["weights", "windows"])


def train(labelled: DataFrame, parts: int = 4) -> ToxicityModel:
    """Fit the field to documents (text, toxic).

    ``labelled`` should be a sample of bounded size.  Null texts and labels are
    left out.  Without toxic documents the model finds nothing.
    """
    rows = checkpointed(labelled.where("text is not null and toxic is not null").select("text", "toxic").dropDuplicates())
    first = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    counts = checkpointed(rows.where(first).mapInArrow(_count_words, "word string, toxic bigint, clean bigint").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    total = counts.agg(*[F.coalesce(F.sum(F.when(F.col("word") == "", F.col(kind))), F.lit(0)) for kind in ("toxic", "clean")]).first()
    levels = dict(counts.where("word != ''").select("word", _evidence(*total).alias("level")).where("level > 0").collect())
    fitted = (rows.where(~first).mapInArrow(_windows(levels), "levels array<int>, tags array<int>")
              .repartition(parts).mapInArrow(_fit, "weights array<double>, windows bigint").collect())
    if not levels or not fitted:
        return ToxicityModel({}, np.zeros(LEVELS + 3))
    return ToxicityModel(levels, np.average([r["weights"] for r in fitted], axis=0, weights=[r["windows"] for r in fitted]))


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: doc_id, ``score`` (0 to 1) and ``spans``, the toxic words as (start, end, chance) in characters.

    Empty and null texts score 0.  Whole texts are read, however long; repeated
    rows are each scored, and an empty table gives an empty result.  Other
    columns of ``docs`` are not used.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())])
        for part in parts_by_size(batches, SIGNS_AT_ONCE):
            scores, spans = zip(*map(model.tag, part["text"].to_pylist()), strict=True)
            rows = [[dict(zip(("start", "end", "chance"), s, strict=True)) for s in own] for own in spans]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores, pa.float64()), pa.array(rows, pa.list_(span))], ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score, "doc_id bigint, score double, spans array<struct<start int, end int, chance double>>")
