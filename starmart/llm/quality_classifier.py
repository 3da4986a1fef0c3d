"""Grading texts with an ordinal cumulative-link regression on hashed text.

Ratings are ordered grades 0, 1, 2, ...  One weight per text feature adds up to
a score, shared by all grades, and ordered thresholds cut the score's line into
grades: the probability of more than grade k is the logistic function of the
score minus threshold k.  That gives an expected grade, and the probability of
the best grade for selecting texts.

Features are hashes of the words in a text, of their shapes (letters and
digits taken out), and of how much the text repeats itself.  Only features
that occur with noticeably other grades than average get a weight.

The model is fitted to a bounded sample of rated texts; all texts are scored
where they lie.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from starmart.llm.storage import hash_sample

# About as many rated texts serve to fit the model, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
MIN_TEXTS = 8
MIN_ASSOCIATION = 4.0
STEPS = 300
# Least probability of the best grade for a text to be selected.
MIN_PROBABILITY = 0.6
_RATE = 0.05
_SHRINKAGE = 1e-5
_REMEMBERED_WORDS = 100_000

_LETTERS = re.compile(r"[^\W_]+")


def _hash(kind: str, value: str) -> int:
    return zlib.crc32(f"{kind} {value}".encode("utf-8", "replace"))


class _WordFeatures(dict):
    """Features of a word: its letters, and its shape if it has more than letters and digits."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        shape = _LETTERS.sub("a", word)
        found = (_hash("word", "".join(_LETTERS.findall(word))),)
        if shape != "a":
            found += (_hash("shape", shape),)
        if len(self) < _REMEMBERED_WORDS:
            self[word] = found
        return found


_WORDS = _WordFeatures()


def text_features(text: str | None) -> np.ndarray:
    """Distinct features of a text; NULL and blank texts have those of a text without words."""
    words = (text or "").lower().split()
    distinct = set(words)
    found = set().union(*map(_WORDS.__getitem__, distinct))
    found.add(_hash("variety", f"{10 * len(distinct) // max(1, len(words))} {len(words).bit_length()}"))
    return np.fromiter(found, np.int64, len(found))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    features: np.ndarray  # sorted hashes of the features with a weight
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one less than there are grades

    def known(self, found: np.ndarray) -> np.ndarray:
        """Positions of those of the features that have a weight."""
        if not len(self.features):
            return np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        return at[self.features[at] == found]

    def exceeds(self, texts: Iterator[str | None]) -> np.ndarray:
        """For each text, the probability of more than grade 0, 1, ..."""
        scores = np.array([self.weights[self.known(text_features(text))].sum() for text in texts])
        return _logistic(scores[:, None] - self.thresholds)


def _informative(found: list[np.ndarray], grades: np.ndarray) -> np.ndarray:
    """Features in enough texts whose mean grade is far from the average, in standard errors."""
    features, index, texts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    spread = max(grades.var(), 1e-9)
    surplus = np.bincount(index, np.repeat(grades - grades.mean(), [len(x) for x in found]))
    return features[(texts >= MIN_TEXTS) & (np.abs(surplus) > MIN_ASSOCIATION * np.sqrt(texts * spread))]


def fit_grades(found: list[np.ndarray], grades: np.ndarray, n_grades: int) -> GradeModel:
    """Maximum likelihood fit, by gradient steps of adaptive size, to texts given by their features."""
    shares = (np.bincount(grades, minlength=n_grades) + 1) / (len(grades) + n_grades)
    below = np.cumsum(shares)[:-1]
    start = np.log(below / (1 - below))
    model = GradeModel(np.empty(0, np.int64), np.empty(0), start)
    if not len(grades):
        return model
    model.features = _informative(found, grades.astype(float))
    used = [model.known(x) for x in found]
    text = np.repeat(np.arange(len(used)), [len(x) for x in used])
    feature = np.concatenate(used).astype(np.int64)
    n = len(model.features)
    # Thresholds are a first value and positive distances, so they stay in order.
    x = np.concatenate((np.zeros(n), start[:1], np.log(np.diff(start))))
    mean, square = np.zeros(len(x)), np.zeros(len(x))
    for step in range(1, STEPS + 1):
        gaps = np.exp(x[n + 1 :])
        cuts = np.concatenate(([-np.inf], x[n] + np.concatenate(([0], np.cumsum(gaps))), [np.inf]))
        scores = np.bincount(text, x[:n][feature], len(used))
        upper, lower = _logistic(cuts[grades + 1] - scores), _logistic(cuts[grades] - scores)
        likelihood = np.maximum(upper - lower, 1e-12) * len(used)
        upper, lower = upper * (1 - upper) / likelihood, lower * (1 - lower) / likelihood
        by_cut = np.bincount(grades, lower, n_grades)[1:] - np.bincount(grades, upper, n_grades)[:-1]
        by_gap = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate(
            (np.bincount(feature, (upper - lower)[text], n) + _SHRINKAGE * x[:n], by_gap[:1], by_gap[1:] * gaps)
        )
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        x = x - _RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights = x[:n]
    model.thresholds = x[n] + np.concatenate(([0], np.cumsum(np.exp(x[n + 1 :]))))
    return model


def rated_texts(docs: DataFrame, grades: DataFrame, doc_id: str = "doc_id", text: str = "text", grade: str = "grade") -> DataFrame:
    """The texts that :func:`train` draws from ``docs``, with their grades.

    The ids are drawn first, so other texts are never moved to meet a grade.
    Ids and grades are rows of ``grades``.
    """
    listed = grades.where(F.col(grade).isNotNull()).select(F.col(doc_id).alias("_id"), grade).distinct()
    present = listed.join(docs.select(doc_id), F.col("_id") == F.col(doc_id), "left_semi")
    drawn = hash_sample(present, F.xxhash64("_id", grade), SAMPLE_ROWS, present.count())
    return docs.select(doc_id, text).join(F.broadcast(drawn), F.col(doc_id) == F.col("_id")).drop("_id")


def train(rated: DataFrame, n_grades: int, doc_id: str = "doc_id", text: str = "text", grade: str = "grade") -> GradeModel:
    """Fit to about :data:`SAMPLE_ROWS` of the rated texts.

    Rows without a grade are left out.  Rows that repeat an id and its grade
    count once, with the first of their texts in binary order, so an id rated
    very often can't fill the sample.  NULL counts as an id.  Without any rated
    text, every text gets the same grade.
    """
    chosen = rated.where(F.col(grade).isNotNull()).select(
        F.col(grade).cast("long").alias("grade"), F.col(text).alias("text"), F.xxhash64(doc_id, grade).alias("order")
    )
    n_rated = chosen.agg(F.count_distinct("order")).first()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array((text_features(x.as_py()) for x in batch.column(2)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found], names=["order", "grade", "features"])

    sample = hash_sample(chosen, F.col("order"), SAMPLE_ROWS, n_rated).groupBy("order", "grade").agg(F.min("text"))
    rows = sample.mapInArrow(run, "order long, grade long, features array<long>").toArrow().sort_by("order")
    grades = rows.column("grade").to_numpy().astype(np.int64)
    return fit_grades([x.values.to_numpy() for x in rows.column("features")], grades, n_grades)


def grade_texts(
    docs: DataFrame, model: GradeModel, min_probability: float = MIN_PROBABILITY, text: str = "text"
) -> DataFrame:
    """``docs`` with ``expected_grade``, ``best_probability`` and ``kept``.

    ``best_probability`` is that of the highest grade, and ``kept`` says whether
    it reaches ``min_probability``.  NULL texts are graded as empty ones, long
    texts by all of their words; an empty table gives an empty result.
    Columns of these names are replaced; all rows and other columns stay.
    """
    added = ["expected_grade", "best_probability", "kept"]
    rows = docs.drop(*added)
    names, at = [*rows.columns, *added], rows.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tail = model.exceeds(x.as_py() for x in batch.column(at)) if len(batch) else np.zeros((0, 1))
            made = [tail.sum(axis=1), tail[:, -1], tail[:, -1] >= min_probability]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, made)], names=names)

    kinds = [DoubleType(), DoubleType(), BooleanType()]
    schema = StructType([*rows.schema.fields, *map(StructField, added, kinds)])
    return rows.mapInArrow(run, schema)


def grade_of_labels(quality: Column, toxic: Column) -> Column:
    """One grade for two labels: 0 for poor texts, 1 for good but toxic ones, 2 for good ones."""
    return F.when(quality == 0, 0).when(toxic == 1, 1).when((quality == 1) & (toxic == 0), 2)
