"""Toxicity grades of documents by cumulative-link ordinal regression.

One weight vector over sparse text features is shared by all grades; each boundary between two
neighbouring grades has its own threshold. The model gives the chance of reaching every grade, and
from these the expected severity. Features are words and their beginnings, so that inflected and
compound forms of a known stem count too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.tables import tidy

#: Most labelled rows that a model is fitted on: those with the smallest hash of doc_id.
TRAINING_ROWS = 5_000

#: Lengths of the word beginnings that count as features.
STEMS = (4, 5, 6, 7, 8)

_WORDS = re.compile(r"[^\W\d_]+")


def features_of(word: str) -> list[str]:
    return [word + " ", *(word[:n] for n in STEMS if len(word) >= n)]


def words_of(text: str) -> set[str]:
    return set(_WORDS.findall(text.lower()))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """P(grade > k) = sigmoid(score - thresholds[k]), where score sums the weights of a text's words."""

    weights: dict[str, float]
    thresholds: list[float]

    def scores(self, texts: list[str], known: dict[str, float] | None = None) -> np.ndarray:
        """known: weights of words seen before, which grows."""
        known = {} if known is None else known
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            words = words_of(text)
            for word in words.difference(known):
                known[word] = sum(self.weights.get(feature, 0.0) for feature in features_of(word))
            out[i] = sum(map(known.__getitem__, words)) / scale(len(words))
        return out

    def reached(self, scores: np.ndarray) -> np.ndarray:
        """Per text, the chance of a grade above each threshold."""
        return _sigmoid(scores[:, None] - np.array(self.thresholds))


def scale(n_words: int) -> float:
    """Long texts hold more distinct words of any kind, so their sums are damped."""
    return math.sqrt(1 + n_words / 200)


def fit(texts: list[str], grades: list[int], min_texts: int = 4, min_evidence: float = 12.0, ridge: float = 0.02, steps: int = 400) -> OrdinalModel:
    """Fits thresholds and weights by gradient steps on the ordinal likelihood.

    Only features count that occur in ``min_texts`` texts at least and whose presence says something
    about a grade above 0, by a log-likelihood ratio of ``min_evidence`` or more.
    """
    grades_ = np.array(grades)
    top = int(grades_.max(initial=0))
    if top == 0 or grades_.min() > 0:  # one side only: nothing to tell apart
        return OrdinalModel({}, [20.0 if top == 0 else -20.0] * max(1, top))
    words = [words_of(text) for text in texts]
    counts, positive = Counter(), Counter()
    for found, grade in zip(words, grades, strict=True):
        features = {feature for word in found for feature in features_of(word)}
        counts.update(features)
        if grade > 0:
            positive.update(features)
    n, p = len(texts), float((grades_ > 0).mean())

    def evidence(feature: str) -> float:
        here, hits = counts[feature], positive[feature]
        total = 0.0
        for k, m in ((hits, here), (n * p - hits, n - here)):
            for part, rate in ((k, p), (m - k, 1 - p)):
                if part > 0:
                    total += part * math.log(part / (m * rate))
        return 2 * total

    chosen = [f for f, count in counts.items() if count >= min_texts and positive[f] > count * p and evidence(f) >= min_evidence]
    place = {feature: i for i, feature in enumerate(sorted(chosen))}
    row, column, value = [], [], []
    for i, found in enumerate(words):
        for feature, times in Counter(f for word in found for f in features_of(word) if f in place).items():
            row.append(i)
            column.append(place[feature])
            value.append(times / scale(len(found)))
    row, column, value = np.array(row, int), np.array(column, int), np.array(value, float)

    weights = np.zeros(len(place))
    reached = np.array([(grades_ > k).mean() for k in range(top)])
    thresholds = -np.log(np.clip(reached, 1e-6, 1) / np.clip(1 - reached, 1e-6, 1))
    momentum, square = np.zeros(len(place) + top), np.zeros(len(place) + top)
    for step in range(1, steps + 1):  # Adam
        scores = np.bincount(row, value * weights[column], n) if len(row) else np.zeros(n)
        chance = _sigmoid(scores[:, None] - thresholds)
        # P(grade = k) is the difference of neighbouring chances; slopes of its logarithm follow
        edges = np.hstack([np.ones((n, 1)), chance, np.zeros((n, 1))])
        slopes = np.hstack([np.zeros((n, 1)), chance * (1 - chance), np.zeros((n, 1))])
        at = np.arange(n)
        likelihood = np.maximum(edges[at, grades_] - edges[at, grades_ + 1], 1e-9)
        by_score = (slopes[at, grades_] - slopes[at, grades_ + 1]) / likelihood
        by_threshold = np.zeros(top)
        np.add.at(by_threshold, grades_[grades_ > 0] - 1, (-slopes[at, grades_] / likelihood)[grades_ > 0])
        np.add.at(by_threshold, grades_[grades_ < top], (slopes[at, grades_ + 1] / likelihood)[grades_ < top])
        gradient = np.r_[np.bincount(column, value * by_score[row], len(place)) - ridge * weights * n / 100, by_threshold] / n
        momentum = 0.9 * momentum + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        move = 0.05 * (momentum / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights += move[: len(place)]
        thresholds = np.maximum.accumulate(thresholds + move[len(place) :])
    return OrdinalModel({f: float(weights[i]) for f, i in place.items() if abs(weights[i]) > 1e-3}, thresholds.tolist())


def graded(texts: list[str], toxic: list[int]) -> list[int]:
    """Severity grades for texts that are only labelled as toxic (1) or not (0).

    Of the toxic texts, those that a two-grade model scores above the median get grade 2.
    """
    flags = np.array(toxic)
    scores = fit(texts, toxic).scores(texts)
    return (flags + (flags > 0) * (scores > np.median(scores[flags > 0]) if flags.any() else 0)).tolist()


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], list[int]]:
    """Texts and toxic flags of at most ``rows`` labelled documents, chosen by a hash of doc_id."""
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(rows)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.col("text").isNotNull()).limit(rows)
    sample = sorted((r["doc_id"], r["toxic"], r["text"]) for r in found.collect())
    return [text for _, _, text in sample], [toxic for _, toxic, _ in sample]


def score_toxicity(docs: DataFrame, model: OrdinalModel, cut: float = 0.2) -> DataFrame:
    """Every document's expected severity: doc_id, severity, grade and toxic.

    severity is the expected grade, grade the number of boundaries that the text passes with a chance
    of ``cut`` or more, and toxic whether it passes the first. A null or empty text scores as one
    without known words. Repeated rows stay, an empty table gives no rows, and other columns are
    ignored. No row is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            if len(known) > 200_000:
                known.clear()
            texts = (text.as_py() or "" for text in batch.column(1))
            chances = model.reached(np.array([model.scores([text], known)[0] for text in texts]))
            grades = (chances >= cut).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chances.sum(axis=1)), pa.array(grades.astype(np.int32)), pa.array(grades > 0)],
                names=["doc_id", "severity", "grade", "toxic"],
            )

    return docs.select("doc_id", "text").mapInArrow(tidy(run), "doc_id bigint, severity double, grade int, toxic boolean")


def grade_documents(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Scores all documents by a model fitted on the labelled ones; without labels nothing is toxic."""
    texts, toxic = training_sample(docs, labels, rows)
    model = fit(texts, graded(texts, toxic)) if texts else OrdinalModel({}, [20.0])
    return score_toxicity(docs, model)
