"""Bounded training samples of labelled documents, and logistic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The fold of a row: crc32 of its key written as text, modulo ``folds``; null keys are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(y, part, text) of at most ``per_class`` labelled documents of each class.

    Documents are chosen by a hash of their key, so every run picks the same.
    Keys labelled both ways, null labels and labels other than 0 and 1 are left
    out. Of near copies within a class about one is kept, so that a text copied
    many times does not pass its words off as typical. ``part`` spreads the rows
    evenly over 0..5 for fitting and calibrating on different rows. The sample is
    written once to the checkpoint folder.
    """
    clear = (labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_id"))
             .agg(F.min(label).alias("y"), F.max(label).alias("_high")).filter("y = _high and _id is not null"))
    picked = [clear.filter(F.col("y") == y).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for y in (0, 1)]
    # At most twice per_class short rows.
    chosen = F.broadcast(picked[0].unionByName(picked[1]).select("_id", "y"))
    part = F.pmod(F.xxhash64(F.lit("part"), "_near"), F.lit(6)).cast("int")
    rows = (docs.join(chosen, docs[key] == F.col("_id"))
            .select(F.col("_id").cast("string").alias("_id"), F.col("y").cast("int").alias("y"), F.coalesce(F.col(text), F.lit("")).alias("text")))

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(_near=[near_copy_key(t) for t in frame["text"]])

    marked = rows.mapInPandas(mark, "_id string, y int, text string, _near string")
    return marked.groupBy("y", "_near").agg(F.min_by("text", "_id").alias("text")).select("y", part.alias("part"), "text").checkpoint()


def near_copy_key(text: str) -> str:
    """The smallest hash over a text's runs of three words: near copies mostly share it, other texts hardly ever."""
    words = text.split()
    return min(xxhash.xxh64_hexdigest(" ".join(words[i : i + 3])) for i in range(max(len(words) - 2, 1)))


@dataclass(frozen=True)
class Logistic:
    """A logistic model over standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        z = (features - self.centre) / self.scale
        return 1.0 / (1.0 + np.exp(-np.clip(self.weights[0] + z @ self.weights[1:], -30, 30)))


def fit_logistic(features: np.ndarray, y: np.ndarray, prior: float, ridge: float = 1.0) -> Logistic:
    """Fit by Newton's method, the classes weighted so that class 1 has the share ``prior``.

    Without examples of both classes every score is the prior.
    """
    width = features.shape[1]
    if len(np.unique(y)) < 2:
        bias = np.log(prior / (1 - prior))
        return Logistic(np.zeros(width), np.ones(width), np.concatenate(([bias], np.zeros(width))))
    centre, scale = features.mean(0), features.std(0)
    scale = np.where(scale > 1e-9, scale, 1.0)
    x = np.column_stack((np.ones(len(y)), (features - centre) / scale))
    share = y.mean()
    row = np.where(y == 1, prior / share, (1 - prior) / (1 - share))
    w = np.zeros(width + 1)
    penalty = np.diag([1e-6] + [ridge] * width)
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (row * (y - p)) - penalty @ w
        step = np.linalg.solve((x * (row * p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, slope)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return Logistic(centre, scale, w)


def class_share(labels: DataFrame, label: str, unknown: float = 0.5) -> float:
    """Share of class 1 among all labels, kept off 0 and 1; ``unknown`` if there are no labels."""
    ones, total = labels.filter(F.col(label).isin(0, 1)).agg(F.sum(label), F.count("*")).first()
    return ((ones or 0) + 2 * unknown) / (total + 2)
