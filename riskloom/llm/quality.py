"""Document quality by ordinal regression on graded ratings.

All grades share one vector of weights over hashed character trigrams; ordered thresholds cut the
resulting score into grades: P(grade > k) = sigmoid(score - threshold k). That gives an expected
grade, and the probability of at least a wanted grade for selecting documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.passengers import pack, unpack
from riskloom.llm.text_arrays import Texts, chunks, texts_of

FEATURES = 1024
# Rated documents that the fit takes at most, chosen by a hash of their id.
RATED_SAMPLE = 8_000
FIT_STEPS = 400
RIDGE = 1e-4


def trigram_shares(texts: Texts) -> np.ndarray:
    """One row per text: square roots of the shares that its byte trigrams have in each bucket."""
    data = texts.data.astype(np.uint32)
    out = np.zeros((len(texts), FEATURES), np.float32)
    if len(data) < 3:
        return out
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    codes = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    whole = owner[:-2] == owner[2:]
    cells = owner[:-2][whole] * FEATURES + codes[whole]
    out += np.bincount(cells, minlength=out.size).reshape(out.shape)
    return np.sqrt(out / np.maximum(out.sum(axis=1, keepdims=True), 1))


@dataclass
class GradeModel:
    """Weights and ordered thresholds; `grades` are the ratings that the fit has seen, ascending."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def above(self, features: np.ndarray) -> np.ndarray:
        """P(grade > grades[k]) in column k."""
        return _sigmoid((features @ self.weights)[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(features: np.ndarray, ratings: np.ndarray) -> GradeModel:
    """Maximum likelihood of the cumulative-link model with a small ridge penalty, by Adam."""
    grades, level = np.unique(ratings, return_inverse=True)
    cuts = len(grades) - 1
    if cuts < 1:
        return GradeModel(np.zeros(FEATURES), np.zeros(0), grades)
    # The first threshold and the logarithms of the gaps keep the thresholds in order.
    shares = np.array([(level > k).mean() for k in range(cuts)])
    start = -np.log(shares / (1 - shares))
    theta = np.concatenate([np.zeros(FEATURES), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    moment, speed = np.zeros_like(theta), np.zeros_like(theta)
    rows = np.arange(len(level))
    for step in range(1, FIT_STEPS + 1):
        weights, gaps = theta[:FEATURES], np.exp(theta[FEATURES + 1 :])
        thresholds = theta[FEATURES] + np.append(0, np.cumsum(gaps))
        above = np.ones((len(level), cuts + 2))
        above[:, 1:-1] = _sigmoid((features @ weights)[:, None] - thresholds)
        above[:, -1] = 0
        chance = np.maximum(above[rows, level] - above[rows, level + 1], 1e-9)
        slope = above * (1 - above)
        d_low, d_high = slope[rows, level] / chance, slope[rows, level + 1] / chance
        d_cut = np.zeros((len(level), cuts + 2))
        d_cut[rows, level] += d_low
        d_cut[rows, level + 1] -= d_high
        by_cut = d_cut[:, 1:-1].mean(axis=0)
        gradient = np.concatenate(
            [
                -features.T @ (d_low - d_high) / len(level) + RIDGE * weights,
                [by_cut.sum()],
                gaps * np.cumsum(by_cut[::-1])[::-1][1:],
            ]
        )
        moment = 0.9 * moment + 0.1 * gradient
        speed = 0.99 * speed + 0.01 * gradient**2
        theta = theta - 0.3 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    thresholds = theta[FEATURES] + np.append(0, np.cumsum(np.exp(theta[FEATURES + 1 :])))
    return GradeModel(theta[:FEATURES], thresholds, grades)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        rows = [x.tobytes() for x in trigram_shares(texts_of(batch["text"]))]
        yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(rows, pa.binary())], ["grade", "features"])


def learn_grades(documents: DataFrame, ratings: DataFrame, sample: int = RATED_SAMPLE) -> GradeModel | None:
    """Fit on at most `sample` rated documents; None if no document has a rating.

    `ratings` has doc_id and grade (any whole numbers, higher is better). Of several ratings of
    one document the lowest counts; null grades and ids are left out.
    """
    rated = ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select(F.col("grade").cast("long").alias("grade"), "text")
        .mapInArrow(_features, "grade long, features binary")
        .toArrow()
    )
    if not rows.num_rows:
        return None
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return fit_grades(features, rows["grade"].to_numpy())


def _grade(model: GradeModel | None, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            if model is None:
                expected = probability = pa.nulls(batch.num_rows, pa.float64())
            else:
                above = model.above(trigram_shares(texts_of(batch["text"])))
                expected = pa.array(model.grades[0] + above @ np.diff(model.grades).astype(float))
                cut = int(np.searchsorted(model.grades, least))
                edge = np.full(batch.num_rows, float(cut == 0))
                probability = pa.array(above[:, cut - 1] if 0 < cut < len(model.grades) else edge)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, expected, probability], [*batch.schema.names, "expected_grade", "good_enough"]
            )

    return run


def grade_documents(documents: DataFrame, model: GradeModel | None, least: int) -> DataFrame:
    """Add expected_grade and good_enough, the probability of at least the grade `least`.

    Both are null without a model. Null, empty and very short texts are graded by the thresholds
    alone. Columns of the input with these names are replaced; all rows and other columns stay.
    """
    made = {"expected_grade", "good_enough"}
    rows = documents.drop(*[c for c in documents.columns if c.lower() in made])
    schema = StructType([*rows.schema.fields]).add("expected_grade", "double").add("good_enough", "double")
    return rows.mapInArrow(_grade(model, least), schema)


def rating_of_labels(labels: DataFrame) -> DataFrame:
    """Grades from two yes-or-no labels: 0 poor, 1 well-formed but toxic, 2 good."""
    toxic = F.coalesce("toxic", F.lit(0)) == 1
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(toxic, 1).when(F.col("quality") == 1, 2).alias("grade"))


def drop_poor_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are more likely than not at least well-formed, with all their columns."""
    graded = grade_documents(pack(documents), learn_grades(documents, rating_of_labels(labels)), 1)
    return unpack(graded.where("coalesce(good_enough, 1) >= 0.5"), documents.columns)
