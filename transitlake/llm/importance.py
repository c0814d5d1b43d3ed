"""Resample documents towards a target distribution.

Words and runs of words are hashed into buckets. How much more frequent a
bucket is in the target texts than in the documents is its gain, and the gains
of a document's features add up to its weight. Random noise of the Gumbel
distribution on top of the weights turns picking the highest scores into
sampling by importance without replacement.

Texts are taken apart by Arrow kernels, whole batches at a time: the words are
numbered by dictionary encoding, shifted numbers form the runs, and only
distinct runs are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.llm.batches import SLICE_ROWS, bound_batches, with_columns
from transitlake.llm.words import groups
from transitlake.operators.ordering import with_position

# Words are runs of ASCII digits and letters and of anything outside ASCII; this is what separates them.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000


def numbered_words(column: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The words of all texts as numbers, the distinct words, and the number of words of each text."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(column, "")), SEPARATOR)
    flat, owner = pc.list_flatten(parts), pc.list_parent_indices(parts).to_numpy()
    filled = pc.greater(pc.binary_length(flat), 0)
    counts = np.bincount(owner[filled.to_numpy(zero_copy_only=False)], minlength=len(column))
    coded = flat.filter(filled).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.cast(pa.binary()).to_pylist(), counts


def feature_buckets(column: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``longest`` words: the bucket of every run in order, and the number of runs of each text."""
    words, distinct, counts = numbered_words(column)
    runs = words
    hashes = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct))
    yield hashes[runs] % buckets, counts
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    for size in range(2, longest + 1):
        # The run before and the word after it; runs end with their text.
        begins = np.flatnonzero(left >= size)
        before = runs[np.searchsorted(np.flatnonzero(left >= size - 1), begins)]
        pairs = pa.array(before.astype(np.int64) * len(distinct) + words[begins + size - 1]).dictionary_encode()
        kinds = pairs.dictionary.to_numpy()
        # A checksum continues from that of the shorter run.
        hashes = np.fromiter((zlib.crc32(b" " + distinct[k % len(distinct)], int(hashes[k // len(distinct)])) for k in kinds.tolist()),
                             np.int64, len(kinds))
        runs = pairs.indices.to_numpy()
        yield hashes[runs] % buckets, np.maximum(counts - size + 1, 0)


def bucket_counts(df: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    bound_batches(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_ROWS):
                for part in groups(batch.column(0).slice(begin, SLICE_ROWS)):
                    for found, _ in feature_buckets(part, longest, buckets):
                        total += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    # One row per bucket reaches the driver.
    rows = (df.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(buckets, np.int64)
    total[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return total


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in the target and in the documents, rounded down."""
    sides = [(float(counts.sum() + len(counts)), (counts + 1).astype(float).tolist()) for counts in (own, target)]
    (own_total, own_counts), (target_total, target_counts) = sides
    return np.array([math.floor(1000 * math.log(t * own_total / (s * target_total))) for s, t in zip(own_counts, target_counts)], np.int64)


def add_weights(df: DataFrame, gains: np.ndarray, text: str = "text", longest: int = 1, keep: list[str] | None = None) -> DataFrame:
    """Append n_words, n_features and weight, the sum of the gains of a text's features, without a shuffle."""

    def weigh(column: pa.Array) -> np.ndarray:
        total = np.zeros((3, len(column)), np.int64)
        for size, (found, counts) in enumerate(feature_buckets(column, longest, len(gains)), 1):
            sums = np.concatenate(([0], np.cumsum(gains[found])))
            stops = np.cumsum(counts)
            total += counts * (size == 1), counts, sums[stops] - sums[stops - counts]
        return total

    def start():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            column = batch.column(batch.schema.get_field_index(text))
            return [pa.array(v) for v in np.concatenate([weigh(part) for part in groups(column)], axis=1)]

        return compute

    return with_columns(df, start, [T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight")], keep)


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", longest: int = 1, buckets: int = BUCKETS,
             percent: int = 10, min_words: int = 20, seed: int = 2024, keep: list[str] | None = None) -> DataFrame:
    """Draw ``percent`` of the documents so that the drawn ones resemble the texts of ``target``.

    Appends n_words, n_features, weight, score and rank to every row; same-named
    input columns are replaced. Rows of at least ``min_words`` words take part;
    the drawn ones are ranked from 1 by score, ties by ``key``, and rank is null
    for all others. The noise in ``score`` depends on ``seed`` and ``key``
    alone, so runs agree. A null text has no features and weight 0; a null key
    counts as empty. ``keep`` names the input columns to return (default: all).
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    new = {"n_words", "n_features", "weight", "score", "rank"}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    renamed = docs.withColumns({"_key": F.col(key), "_text": F.col(text).cast("string")})
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_key").cast("string"), F.lit(""))), 256)
    u = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    weighed = add_weights(renamed, gains, "_text", longest, [*kept, "_key"])
    # The order below needs its input twice.
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(u)))).checkpoint()
    fit = F.col("n_words") >= min_words
    drawn = scored.filter(fit).count() * percent // 100
    placed = with_position(scored.withColumn("_out", ~fit), [F.col("_out"), F.desc("score"), F.col("_key")], "_place")
    return placed.select(*kept, "n_words", "n_features", "weight", "score",
                         F.when(F.col("_place") <= drawn, F.col("_place")).alias("rank"))
