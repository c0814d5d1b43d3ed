"""Quality rules on repetition within a document, from suffix arrays over its words.

The suffixes of all documents of a batch are sorted together by prefix
doubling; a document's number is part of its first words' ranks, so no repeat
spans two documents. The longest common prefixes of neighbouring suffixes give
every maximal repeated passage; the union of their spans is the repeated part
of the document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.llm.batches import with_columns
from transitlake.llm.words import groups, split_words

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"

# A repeated passage has at least this many words.
MIN_REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Limits of the verdict on maximal repeats.
MAX_COVERED = 0.3
MAX_LONGEST = 100

FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()),
    T.StructField("longest_repeat", T.LongType()),
]


def longest_repeats(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on occur elsewhere in the same document.

    ``codes`` numbers the words of all documents in order, ``counts`` holds each
    document's number of words.
    """
    n = len(codes)
    if n == 0:
        return np.zeros(0, np.int64)
    ends = np.repeat(np.cumsum(counts), counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    rank = np.empty(n, np.int64)
    active = np.arange(n)
    key = owner * (int(codes.max()) + 1) + codes
    group = np.zeros(n, np.int64)
    levels, step = [], 0
    while len(active):
        # Members of a group hold consecutive places from the group's rank on.
        order = np.lexsort((key, group)) if step else np.argsort(key, kind="stable")
        active, key, group = active[order], key[order], group[order]
        new_group = np.concatenate(([True], group[1:] != group[:-1]))
        new_rank = new_group | np.concatenate(([True], key[1:] != key[:-1]))
        first = np.maximum.accumulate(np.where(new_group, np.arange(len(active)), 0))
        place = np.maximum.accumulate(np.where(new_rank, np.arange(len(active)), 0))
        rank[active] = group + place - first
        levels.append(rank.astype(np.int32))
        alone = new_rank & np.concatenate((new_rank[1:], [True]))
        active = active[~alone]
        step = step * 2 or 1
        group = rank[active]
        ahead = active + step
        within = ahead < ends[active]
        key = np.where(within, rank[np.minimum(ahead, n - 1)] + 1, 0)

    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1], suffixes[1:]
    shared = levels[0][left] == levels[0][right]
    left, right = left[shared], right[shared]
    common = np.zeros(len(left), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < ends[left]) & (b < ends[right])
        same = inside & (levels[depth][np.minimum(a, n - 1)] == levels[depth][np.minimum(b, n - 1)])
        common += np.where(same, 1 << depth, 0)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def repeated_words(longest: np.ndarray, counts: np.ndarray, min_words: int) -> np.ndarray:
    """Words of each document covered by repeated passages of at least ``min_words`` words."""
    starts = np.flatnonzero(longest >= min_words)
    edges = np.zeros(len(longest) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + longest[starts], -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(edges[:-1]) > 0)))
    stops = np.cumsum(counts)
    return covered[stops] - covered[stops - counts]


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def measure(column: pa.Array, min_words: int) -> list[np.ndarray]:
    """The FIELDS of each text of a column."""
    words, counts = split_words(column)
    codes = words.dictionary_encode().indices.to_numpy()
    longest = longest_repeats(codes, counts)
    covered = repeated_words(longest, counts, min_words)
    peak = np.zeros(len(counts), np.int64)
    np.maximum.at(peak, np.repeat(np.arange(len(counts)), counts), longest)
    texts = [t or "" for t in column.to_pylist()]
    chars = [len(t) - sum(map(t.count, BLANKS)) for t in texts]
    symbols = [sum(map(t.count, SYMBOLS)) for t in texts]
    return [np.asarray(x, np.int64) for x in (counts, chars, symbols, list(map(repeated_lines, texts)), covered, peak)]


def apply_rules(df: DataFrame, text: str = "text", keep: list[str] | None = None,
                max_covered: float = MAX_COVERED, max_longest: int = MAX_LONGEST) -> DataFrame:
    """Append repetition measures and a verdict to each row, without a shuffle.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    longest_repeat, base_failed and kept; same-named input columns are replaced.
    ``base_failed`` marks texts of fewer than MIN_WORDS words or with over
    MAX_REPEATED_PERCENT of their words in repeated passages. Of the others,
    those are kept whose repeats cover at most ``max_covered`` of the words and
    reach at most ``max_longest`` words. A null or empty text fails.
    """

    def start():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            column = batch.column(batch.schema.get_field_index(text))
            found = [measure(part, MIN_REPEAT_WORDS) for part in groups(column)]
            return [pa.array(np.concatenate(values)) for values in zip(*found)]

        return compute

    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    failed = (n < MIN_WORDS) | (repeated * 100 > n * MAX_REPEATED_PERCENT)
    sound = (repeated <= n * F.lit(max_covered)) & (F.col("longest_repeat") <= max_longest)
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in {"base_failed", "kept"}]
    return (with_columns(df, start, FIELDS, kept)
            .withColumn("base_failed", failed).withColumn("kept", ~failed & sound))
