"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

Each sentence has a probability from its words and their beginnings, which inflected forms share. A document is
toxic unless every sentence is harmless (noisy-or), so fitting document labels teaches which sentences are to
blame.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.llm.batches import sent_whole_if_small, slices

# Documents that the model is fitted on, at most; chosen by a hash of their ids.
TRAINING_DOCUMENTS = 4_000
# Bytes of all their texts together, and of the longest one that takes part.
TRAINING_BYTES, LONGEST_TRAINING_TEXT = 40_000_000, 400_000
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
WORD_EDGES = ".,;:!?\"'()[]{}<>*#$%&|-_"
BEGINNINGS = (3, 4, 5)
CACHED_WORDS = 300_000
STEPS, RATE, DECAY = 300, 0.1, 0.02
THRESHOLD = 0.3


def sentences(text: str | None) -> list[list[str]]:
    """Lower-cased words of each sentence; a text without any has one empty sentence."""
    return [[w.strip(WORD_EDGES) for w in s.split()] for s in SENTENCE_END.split((text or "").lower())]


def word_features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}…" for n in BEGINNINGS if len(word) >= n)]


class SentenceModel:
    """Weights of telling features; all others count nothing."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def word_weights(self) -> _WordWeights:
        return _WordWeights(self.weights)

    def sentence_scores(self, text: str | None, words: _WordWeights) -> np.ndarray:
        totals = np.array([sum(map(words.__getitem__, s)) for s in sentences(text)], float)
        return 1 / (1 + np.exp(-totals - self.bias))


class _WordWeights(dict):
    """The weight of each word met so far."""

    def __init__(self, features: dict[str, float]):
        super().__init__()
        self.features = features

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = weight = sum(self.features.get(f, 0.0) for f in word_features(word))
        return weight


def document_score(sentence_scores: np.ndarray) -> float:
    return float(1 - np.exp(np.log1p(-np.minimum(sentence_scores, 1 - 1e-12)).sum()))


def _telling(texts: list[str | None], toxic: np.ndarray) -> dict[str, int]:
    """Features whose presence goes with the label more than the best of as many unrelated ones would, numbered."""
    seen, bad = Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):
        found = {f for w in set(chain.from_iterable(sentences(text))) for f in word_features(w)}
        seen.update(found)
        if label:
            bad.update(found)
    rate, least = toxic.mean(), 2 * np.log(len(seen) + 1) + 2
    telling = []
    for feature, n in seen.items():
        b = bad[feature]
        gain = (b * np.log(b / (n * rate)) if b else 0.0) + ((n - b) * np.log((n - b) / (n * (1 - rate))) if b < n else 0.0)
        if 2 * gain > least:
            telling.append(feature)
    return {feature: i for i, feature in enumerate(sorted(telling))}


def fitted_model(texts: list[str | None], toxic: np.ndarray) -> SentenceModel:
    """Fit sentence weights to document labels by gradient steps on the noisy-or likelihood.

    Without documents of both labels the model gives every sentence the share of toxic ones, or 0.1 without any.
    """
    toxic = toxic.astype(float)
    rate = float(toxic.mean()) if len(toxic) else 0.1
    if rate in (0.0, 1.0) or not len(toxic):
        return SentenceModel({}, float(np.log((rate + 1e-3) / (1 - rate + 1e-3))))
    telling = _telling(texts, toxic)
    owner, feature, sentence = [], [], []
    for number, text in enumerate(texts):
        for words in sentences(text):
            found = [telling[f] for w in words for f in word_features(w) if f in telling]
            feature += found
            sentence += [len(owner)] * len(found)
            owner.append(number)
    owner, feature, sentence = np.array(owner), np.array(feature, np.int64), np.array(sentence, np.int64)
    values = np.zeros(len(telling) + 1)
    values[-1] = np.log(rate * len(texts) / len(owner))
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        totals = values[-1] + np.bincount(sentence, values[feature], minlength=len(owner))
        chance = np.clip(1 / (1 + np.exp(-totals)), 1e-9, 1 - 1e-9)
        harmless = np.bincount(owner, np.log1p(-chance), minlength=len(texts))
        pull = np.where(toxic > 0, 1 / np.expm1(-np.minimum(harmless, -1e-9)), -1.0)
        slope = chance * pull[owner]
        gradient = np.append(np.bincount(feature, slope[sentence], minlength=len(telling)), slope.sum()) / len(texts)
        gradient[:-1] -= DECAY * values[:-1] / len(texts)
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        values += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return SentenceModel({f: float(values[i]) for f, i in telling.items()}, float(values[-1]))


def training_rows(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, most_bytes: int = TRAINING_BYTES) -> pd.DataFrame:
    """``(doc_id, text, toxic)`` of labelled documents, bounded in number and in bytes whatever the length of texts."""
    marked = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).checkpoint()
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    rows = docs.join(sent_whole_if_small(chosen), "doc_id").where(size <= LONGEST_TRAINING_TEXT).select("doc_id", "text", "toxic").limit(documents)
    total = F.sum(size).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    return rows.withColumn("total", total).where(F.col("total") <= most_bytes).drop("total").toPandas()


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """Fit on at most ``documents`` rows of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` marks 0 or 1."""
    rows = training_rows(docs, labels, documents).sort_values(["doc_id", "text"], na_position="first")
    return fitted_model(list(rows.text), rows.toxic.to_numpy())


def toxicity_scores(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, predicted, worst_sentence, worst_score)`` for every row, in one pass without a shuffle.

    ``worst_sentence`` is the number, from 0, of the first sentence with the highest score. Null counts as empty,
    an empty text as one harmless sentence.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = StructType(rows.schema.fields[:1])
    for name, kind in (("score", "double"), ("predicted", "integer"), ("worst_sentence", "integer"), ("worst_score", "double")):
        schema.add(name, kind)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = model.word_weights()
        for part in slices(batches):
            found = [model.sentence_scores(text, words) for text in part["text"].to_pylist()]
            scores = [document_score(s) for s in found]
            columns = [
                pa.array(scores, pa.float64()),
                pa.array([int(s >= THRESHOLD) for s in scores], pa.int32()),
                pa.array([int(s.argmax()) for s in found], pa.int32()),
                pa.array([float(s.max()) for s in found], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], schema.names)

    return rows.mapInArrow(run, schema)
