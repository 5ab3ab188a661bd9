"""Quality grades of whole texts by ordinal regression.

All grades share one set of weights over hashed words; ordered thresholds cut the score into grades.
The model gives the expected grade and the probability of reaching a grade, which selects documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.linear import Sample, fit_sparse, labelled_features, sigmoid, spread, text_scores
from eventflow.llm.words import map_texts, slices
from eventflow.plans.tables import read_table

LEAST_GAP = 0.5  # between the thresholds of adjacent grades


class Grader(NamedTuple):
    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray  # score at which the next grade becomes likelier than not


def fit_grades(docs: DataFrame, ratings: DataFrame, most: int = 10_000) -> Grader:
    """A grader from ``ratings`` (doc_id, label: grades from 0 on) of ``docs``, of which ``most`` at most are used.

    With fewer than two different grades there is nothing to tell apart, and every text gets the grade seen.
    """
    found = labelled_features(docs, ratings, most)
    grades = found.column("label").to_numpy()
    top = int(grades.max(initial=0))
    # a share of half a rating for each side keeps thresholds finite where a grade is missing
    above = np.array([((grades > k).sum() + 0.5) / (len(grades) + 1) for k in range(top)])
    cuts = -np.log(above / (1 - above))
    if len(np.unique(grades)) < 2:
        return Grader(np.empty(0, np.int64), np.empty(0), cuts)
    own = Sample(found.column("features"))
    del found
    rows = np.arange(len(grades))

    def slopes(weights: np.ndarray) -> np.ndarray:
        nonlocal cuts
        scores = own.scores(weights)
        for last in (False, True):
            reach = np.ones((len(grades), top + 2))
            reach[:, -1] = 0
            reach[:, 1:-1] = sigmoid(scores[:, None] - cuts)
            at_least, more = reach[rows, grades], reach[rows, grades + 1]
            if last:
                return own.gradient(at_least + more - 1)
            own_chance = np.maximum(at_least - more, 1e-3)
            bend = reach * (1 - reach)
            pull = np.zeros_like(reach)
            pull[rows, grades] += bend[rows, grades] / own_chance
            pull[rows, grades + 1] -= bend[rows, grades + 1] / own_chance
            step = pull[:, 1:-1].sum(0) / np.maximum(1.0, (pull[:, 1:-1] ** 2).sum(0))
            apart = LEAST_GAP * np.arange(top)  # thresholds that met could not part again
            cuts = np.maximum.accumulate(cuts - np.clip(step, -0.5, 0.5) - apart) + apart

    weights = fit_sparse(slopes, len(own.used))
    kept = np.flatnonzero(weights)
    return Grader(own.used[kept], weights[kept], cuts)


def grade_texts(docs: DataFrame, model: Grader, least: int = 1, chance: float = 0.5) -> DataFrame:
    """``docs`` with expected_grade, reaches (probability of grade ``least`` or more) and selected.

    Columns of ``docs`` with these names are replaced. A null text is graded as an empty one.
    """
    names = ["expected_grade", "reaches"]
    schema = ", ".join(f"`{c}` {t}" for c, t in docs.drop(*names, "selected").dtypes)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = spread(model.buckets, model.weights)
        for batch in slices(batches):
            scores = text_scores(batch.column("text").fill_null(""), weights)
            reach = sigmoid(scores[:, None] - model.thresholds)
            reached = reach[:, least - 1] if len(model.thresholds) >= least else np.zeros(len(scores))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reach.sum(1)), pa.array(reached)],
                                             [*batch.schema.names, *names])

    graded = map_texts(docs.drop(*names, "selected"), run, f"{schema}, expected_grade double, reaches double")
    return graded.withColumn("selected", F.col("reaches") >= chance)


def usefulness() -> Column:
    """A grade from the labels: 0 for poor text, 1 for good text that is toxic, 2 for good text.

    Without a quality, or for good text without a toxicity, there is no grade (null).
    """
    good = F.col("quality") == 1
    return F.when(F.col("quality") == 0, 0).when(good & (F.col("toxic") == 1), 1).when(good & (F.col("toxic") == 0), 2)


def select_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are likelier good than poor, by a model fitted on ``labels``; columns unchanged."""
    model = fit_grades(docs, labels.select("doc_id", usefulness().alias("label")))
    added = ("expected_grade", "reaches", "selected")
    held = docs.toDF(*(f"_own_{c}" if c in added else c for c in docs.columns))
    return grade_texts(held, model).where("selected").select(*held.columns).toDF(*docs.columns)


def grades_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's expected grade and whether it is selected."""
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    model = fit_grades(docs, labels.select("doc_id", usefulness().alias("label")))
    return grade_texts(docs.select("doc_id", "text"), model).drop("text")
