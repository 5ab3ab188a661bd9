"""Toxicity scores of whole texts, from a classifier that is indifferent to whom a text mentions.

A linear model learns from labelled documents. For every labelled text that mentions a group of people,
the mention is swapped for another of its kind, and the model is penalised for any change of the score.
Weight can therefore not settle on the mentions themselves, however often insults stand beside them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.linear import Sample, fit_sparse, labelled_features, sigmoid, spread, text_scores
from eventflow.llm.words import map_texts, slices
from eventflow.plans.tables import read_table

# Neutral words for groups of people. A mention is swapped for the next one of its own line.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("african", "american", "european", "mexican", "chinese", "indian", "arab"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("deaf", "blind", "disabled", "autistic"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)


def swap_identities(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """``text`` with every identity term replaced by the next one of its line, in lower case."""
    following = {t: line[(i + 1) % len(line)] for line in terms for i, t in enumerate(line)}
    pattern = r"\b(" + "|".join(following) + r")\b"
    return re.sub(pattern, lambda m: following[m[0].lower()], text, flags=re.IGNORECASE)


class Classifier(NamedTuple):
    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 10_000, indifference: float = 1.0,
                 terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> Classifier:
    """A classifier from ``labels`` (doc_id, label 0 or 1) of ``docs``, of which ``most`` at most are used.

    ``indifference`` weighs the squared score changes under swapped identities. Without labelled texts of
    both kinds, the result scores every text by the share of toxic labels.
    """
    found = labelled_features(docs, labels, most, lambda text: swap_identities(text, terms))
    toxic = found.column("label").to_numpy().astype(float)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = np.log(share / (1 - share))
    if not 0 < toxic.sum() < len(toxic):
        return Classifier(np.empty(0, np.int64), np.empty(0), float(bias))
    own = Sample(found.column("features"))
    mentions = found.filter(pc.greater(pc.list_value_length(found.column("changed")), 0))
    before, after = (Sample(mentions.column(c), own.used) if len(mentions) else None for c in ("features", "changed"))
    del found, mentions

    def slopes(weights: np.ndarray) -> np.ndarray:
        nonlocal bias
        scores = own.scores(weights)
        chance = sigmoid(scores + bias)
        bias -= (chance - toxic).sum() / max(1.0, (chance * (1 - chance)).sum())
        slope = own.gradient(sigmoid(scores + bias) - toxic)
        if before:
            change = 2 * indifference * (before.scores(weights) - after.scores(weights))
            slope += before.gradient(change) - after.gradient(change)
        return slope

    weights = fit_sparse(slopes, len(own.used))
    kept = np.flatnonzero(weights)
    return Classifier(own.used[kept], weights[kept], float(bias))


def score_toxicity(docs: DataFrame, model: Classifier, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``threshold`` on) for every row of ``docs``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = spread(model.buckets, model.weights)
        for batch in slices(batches):
            scores = sigmoid(text_scores(batch.column("text").fill_null(""), weights) + model.bias)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = map_texts(docs.select("doc_id", "text"), run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity. A quarter of the ids is held out: their labels are never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
