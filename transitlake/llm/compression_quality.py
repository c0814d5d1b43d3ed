"""A quality classifier that compares how well two dictionaries compress a text.

One zstandard dictionary is built from documents labelled good, one from those
labelled bad. A text is cut into short windows, so that the dictionary and not
the text itself explains most matches, and each window is compressed with
both. The difference of the compressed sizes, relative to their size, tells
which side the text resembles; a logistic fit on other labelled documents turns
it into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from transitlake.llm.batches import texts, with_columns
from transitlake.llm.labelled import Logistic, class_share, fit_logistic, training_sample

WINDOW_BYTES = 1024
DICTIONARY_BYTES = 16 * 1024
LEVEL = 1
# Labelled documents per class, and windows of each, that training uses.
SAMPLE_PER_CLASS = 3000
WINDOWS_PER_TEXT = 8


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text and the calibration of their comparison."""

    good: bytes
    bad: bytes
    calibration: Logistic


def windows(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i : i + WINDOW_BYTES] for i in range(0, len(data), WINDOW_BYTES)] or [b""]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary; of few samples, their text itself serves as one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    extra = {}
    if dictionary:
        extra["dict_data"] = zstandard.ZstdCompressionDict(dictionary)
        extra["dict_data"].precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_dict_id=False, **extra)


def features(text: str, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> list[float]:
    """Relative difference of the sizes overall, its extremes over the windows, and the smallest ratio."""
    parts = windows(text)
    sizes = np.array([(len(good.compress(p)), len(bad.compress(p)), len(p) + 1) for p in parts], dtype=float)
    by_good, by_bad, raw = sizes.T
    each = (by_bad - by_good) / np.maximum(by_good, by_bad)
    total = (by_bad.sum() - by_good.sum()) / np.maximum(by_good, by_bad).sum()
    # Short last windows say little about how repetitive a text is.
    ratio = np.minimum(by_good, by_bad) / np.maximum(raw, WINDOW_BYTES / 4)
    full = ratio[:-1] if len(parts) > 1 else ratio
    return [total, each.min(), each.max(), np.log(full.min() + 0.01), np.log(by_good.sum() / raw.sum())]


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each class (label 1: good).

    Only the keys in ``labels`` are learned from; the caller leaves out what is
    held out. Half of the sample builds the dictionaries, half calibrates.
    """
    sample = training_sample(docs, labels, label, per_class)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for y, text in zip(frame["y"], frame["text"]):
                parts = windows(text)
                spread = np.unique(np.linspace(0, len(parts) - 1, WINDOWS_PER_TEXT).astype(int))
                yield pd.DataFrame({"y": y, "piece": [parts[i] for i in spread]})

    # Bounded: per_class documents of each class, WINDOWS_PER_TEXT windows of WINDOW_BYTES each.
    pieces = sample.filter("part < 3").mapInPandas(cut, "y int, piece binary").orderBy("y", "piece").toPandas()
    good, bad = (build_dictionary([bytes(p) for p in pieces["piece"][pieces["y"] == y]]) for y in (1, 0))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = compressor(good), compressor(bad)
        for frame in frames:
            yield pd.DataFrame({"y": frame["y"], "x": [features(t, *pair) for t in frame["text"]]})

    rows = sample.filter("part >= 3").mapInPandas(measure, "y int, x array<double>").orderBy("y", "x").toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), 5)
    return QualityModel(good, bad, fit_logistic(x, rows["y"].to_numpy(), class_share(labels, label)))


def score(df: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``score``, the probability that a text is good, to each row without a shuffle.

    Null counts as the empty text, which is scored like any other. A column
    already named ``score`` is replaced.
    """

    def start():
        pair = compressor(model.good), compressor(model.bad)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            return [pa.array(model.calibration.score(np.array([features(t, *pair) for t in texts(batch, text)])))]

        return compute

    return with_columns(df, start, [T.StructField("score", T.DoubleType())], keep)
