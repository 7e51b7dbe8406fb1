"""Language of whole texts in two steps: first the family, then the language within it.

Languages of one family share many letter sequences, so a single classifier
over all languages spends its weights on the easy distinctions.  Here linear
support vector machines first tell families apart, and further ones, one for
each pair of languages in a family, then see only related languages.  All of
them weigh the shares of hashed byte triples of the lower-cased text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from weatherlens.llm.batches import parts_by_size
from weatherlens.llm.storage import checkpointed

# Languages by family; one that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "da", "sv", "no", "is"],
    "romance": ["fr", "es", "pt", "it", "ca", "ro"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}
UNKNOWN = "und"
BINS = 2048
SEGMENT = 1 << 20
SIGNS_AT_ONCE = 8_000_000


def triple_shares(text: str) -> np.ndarray:
    """Share of each hashed byte triple in the lower-cased text; zeros for texts of under three bytes."""
    signs = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    counts = np.zeros(BINS)
    for start in range(0, max(len(signs) - 2, 0), SEGMENT):
        part = signs[start:start + SEGMENT + 2]
        triples = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
        counts += np.bincount((triples * np.uint32(0x9E3779B1)) >> np.uint32(21), minlength=BINS)
    return counts / max(counts.sum(), 1)


@dataclass
class Duel:
    """A linear classifier between two labels; a positive margin speaks for ``first``."""

    first: str
    second: str
    weights: np.ndarray
    bias: float


def _chances(labels: list[str], duels: list[Duel], shares: np.ndarray) -> dict[str, float]:
    """Each label's chance, from the margins of all pairs."""
    points = dict.fromkeys(labels, 0.0)
    for duel in duels:
        margin = float(np.clip(2 * (shares @ duel.weights + duel.bias), -30, 30))
        points[duel.first] -= math.log1p(math.exp(-margin))
        points[duel.second] -= math.log1p(math.exp(margin))
    highest = max(points.values())
    odds = {label: math.exp(p - highest) for label, p in points.items()}
    return {label: o / sum(odds.values()) for label, o in odds.items()}


@dataclass
class LanguageModel:
    """Languages by family, and the pairwise classifiers between families and inside each."""

    families: dict[str, list[str]]
    between: list[Duel]
    inside: dict[str, list[Duel]]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its chance; ``und`` and 0 for texts without letters or a model without languages."""
        if not text or not self.families or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        shares = triple_shares(text)
        families = _chances(list(self.families), self.between, shares)
        family = max(families, key=families.get)
        languages = _chances(self.families[family], self.inside[family], shares)
        language = max(languages, key=languages.get)
        return language, families[family] * languages[language]


def _sampled(labelled: DataFrame, rows: int) -> tuple[DataFrame, list[str]]:
    """About ``rows`` documents of each language, picked by a hash of the text, and the languages."""
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    chance = F.lit(0.0)
    for lang, count in counts.items():
        chance = F.when(F.col("lang") == lang, min(1.0, rows / count)).otherwise(chance)
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    return labelled.where(place < chance), sorted(counts)


def train(labelled: DataFrame, families: dict[str, list[str]] | None = None, rows: int = 1000) -> LanguageModel:
    """Fit the classifiers on about ``rows`` documents (text, lang) of each language; null texts and languages are left out."""
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.functions import array_to_vector

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_by_size(batches, SIGNS_AT_ONCE):
            values = [triple_shares(text) for text in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["lang"], pa.array(values, pa.list_(pa.float64()))], ["lang", "shares"])

    sample, languages = _sampled(labelled.where("text is not null and lang is not null").select("text", "lang"), rows)
    known = {lang: family for family, members in (families or FAMILIES).items() for lang in members}
    grouped: dict[str, list[str]] = {}
    for lang in languages:
        grouped.setdefault(known.get(lang, lang), []).append(lang)
    if len(languages) < 2:
        return LanguageModel(grouped, [], {f: [] for f in grouped})
    points = checkpointed(sample.mapInArrow(shares, "lang string, shares array<double>")).select(
        "lang", array_to_vector("shares").alias("features"))

    def duel(first: str, second: str, of_first: list[str], of_second: list[str]) -> Duel:
        chosen = points.where(F.col("lang").isin(of_first + of_second)).withColumn("label", F.col("lang").isin(of_first).cast("double"))
        fitted = LinearSVC(maxIter=30, regParam=0.01).fit(chosen)
        return Duel(first, second, fitted.coefficients.toArray(), fitted.intercept)

    between = [duel(a, b, grouped[a], grouped[b]) for a, b in combinations(grouped, 2)]
    inside = {f: [duel(a, b, [a], [b]) for a, b in combinations(members, 2)] for f, members in grouped.items()}
    return LanguageModel(grouped, between, inside)


def predicted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, ``lang_pred`` and ``score`` (0 to 1), from its whole text alone.

    Repeated rows are each judged, and an empty table gives an empty result.
    Of equally likely languages the first in the model is taken.  Other columns
    of ``docs`` are not used.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_by_size(batches, SIGNS_AT_ONCE):
            languages, scores = zip(*map(model.predict, part["text"].to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(languages), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
