"""Group spelling variants: frequent words that are one letter apart.

Words one edit apart share either their first or their last half, so words are
gathered by these halves. Within such a group, blocks of words are laid out as
padded matrices of code points and compared pair by pair: two words are a
single edit apart if their common beginning and their common end together
reach the longer word's length minus one. A group of very many words is split,
and every pair of its parts is compared by a task of its own.

A word's form is the most frequent word near it, if that is much more frequent;
following forms leads to the word's root.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Latin letters with accents, as in most European languages.
WORD = r"[A-Za-zÀ-ÿ]+"
# Rows of one block of a comparison, and the most words of a group that one task compares with each other.
BLOCK = 128
GROUP = 4096


def count_words(docs: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): the words of at least ``min_letters`` letters that occur ``min_count`` times or more.

    Only the letters A to Z are lower-cased. Null texts have no words.
    """
    lowered = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    return (docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))).alias("word"))
            .filter(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count))


def gather(words: DataFrame, group: int = GROUP) -> DataFrame:
    """Post each word under its halves: (longer, side, half, low, high, part, word, n).

    ``longer`` is the length of the longer word of the pairs to be found there,
    so each word is posted for partners up to its own length and for partners
    one letter longer. Groups above ``group`` words are split into parts, and
    ``low`` and ``high`` name the two parts that meet.
    """
    size = F.length("word")
    ways = F.array(*[F.struct(longer.alias("longer"), F.lit(side).alias("side"), cut("word", F.floor(longer / 2).cast("int")).alias("half"))
                     for longer in (size, size + 1) for side, cut in (("first", F.left), ("last", F.right))])
    posted = words.select("word", "n", F.explode(ways).alias("way")).select("word", "n", "way.*")
    key = ["longer", "side", "half"]
    crowded = posted.groupBy(*key).agg(F.count("*").alias("size")).filter(F.col("size") > group)
    parts = F.coalesce(F.ceil(F.col("size") / group), F.lit(1)).cast("int")
    spread = (posted.join(crowded, key, "left").withColumn("parts", parts)
              .withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    return spread.select(*key, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "word", "n")


def letters(words: list[str]) -> np.ndarray:
    """One row of code points for each word, padded with zeros."""
    padded = np.array(words, dtype=np.str_)
    codes = padded.view(np.uint32).reshape(len(words), -1)
    return codes.astype(np.min_scalar_type(int(codes.max(initial=0))))


def common_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of ``a`` and each of ``b``, how many columns agree from the first on."""
    width = min(a.shape[1], b.shape[1])
    total = np.zeros((len(a), len(b)), np.min_scalar_type(width))
    same = np.ones(total.shape, bool)
    for column in range(width):
        same &= a[:, column, None] == b[None, :, column]
        total += same
        if not column % 4 and not same.any():
            break
    return total


class Block:
    """Some words in a row with their matrices, read from the beginning and from the end."""

    def __init__(self, rows: pd.DataFrame, cell: np.ndarray, first: int):
        rows = rows.iloc[first : first + BLOCK]
        words = rows["word"].tolist()
        self.first = first
        self.cell = cell[first : first + BLOCK]
        self.size = np.array([len(w) for w in words])
        self.ahead, self.back = letters(words), letters([w[::-1] for w in words])
        self.longer = rows["longer"].to_numpy()
        self.by_end = rows["side"].to_numpy() == "last"
        self.part = rows["part"].to_numpy()
        self.apart = rows["low"].to_numpy() != rows["high"].to_numpy()

    def near(self, other: Block) -> tuple[np.ndarray, np.ndarray]:
        """The rows of both blocks that form pairs one edit apart, each pair in one of its groups only."""
        smaller = np.minimum(self.size[:, None], other.size[None, :])
        start = np.minimum(common_length(self.ahead, other.ahead), smaller)
        end = np.minimum(common_length(self.back, other.back), smaller)
        longer = self.longer[:, None]
        found = (start.astype(np.int64) + end >= longer - 1) & (self.cell[:, None] == other.cell[None, :])
        found &= np.maximum(self.size[:, None], other.size[None, :]) == longer
        # Words that share both halves meet twice; the group of first halves reports them.
        found &= ~self.by_end[:, None] | (start < longer // 2)
        # Words of one part meet in that part's own comparison.
        found &= ~self.apart[:, None] | (self.part[:, None] != other.part[None, :])
        if self.first == other.first:
            found = np.triu(found, 1)
        a, b = np.nonzero(found)
        return a + self.first, b + other.first


CELL = ["longer", "side", "half", "low", "high"]


def compare(rows: pd.DataFrame) -> pd.DataFrame:
    """(word, n_near, near_n, near): for rows in order of their groups, how many words are near and the best of them."""
    cell = (rows[CELL] != rows[CELL].shift()).any(axis=1).cumsum().to_numpy()
    blocks = [Block(rows, cell, first) for first in range(0, len(rows), BLOCK)]
    pairs = [a.near(b) for i, a in enumerate(blocks) for b in takewhile_meeting(a, blocks[i:])]
    a, b = (np.concatenate(side) for side in zip(*pairs))
    word, near = np.concatenate((a, b)), np.concatenate((b, a))
    # The best near word is the most frequent one, of equally frequent ones the first in order.
    order = np.lexsort((rows["word"].to_numpy(), -rows["n"].to_numpy()))
    place = np.empty(len(rows), np.int64)
    place[order] = np.arange(len(rows))
    best = np.full(len(rows), len(rows))
    np.minimum.at(best, word, place[near])
    n_near = np.bincount(word, minlength=len(rows))
    hit = np.flatnonzero(n_near)
    top = order[best[hit]]
    return pd.DataFrame({"word": rows["word"].to_numpy()[hit], "n_near": n_near[hit],
                         "near_n": rows["n"].to_numpy()[top], "near": rows["word"].to_numpy()[top]})


def takewhile_meeting(block: Block, following: list[Block]) -> Iterator[Block]:
    """The blocks from ``block`` on that share a group with it."""
    for other in following:
        if other.cell[0] > block.cell[-1]:
            return
        yield other


def near_words(words: DataFrame, group: int = GROUP) -> DataFrame:
    """(word, n_near, near_n, near) for the words that have others one edit apart, with the most frequent of those."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            if frame.empty:
                continue
            # The last group may go on in the next batch.
            same = (frame[CELL] == frame[CELL].iloc[-1]).all(axis=1).to_numpy()
            if same.all() and held and (held[-1][CELL].iloc[-1] == frame[CELL].iloc[-1]).all():
                held.append(frame)
                continue
            ready = pd.concat([*held, frame[~same]], ignore_index=True)
            held = [frame[same]]
            if len(ready):
                yield compare(ready)
        if held:
            yield compare(pd.concat(held, ignore_index=True))

    posted = gather(words, group)
    found = (posted.repartition(*CELL).sortWithinPartitions(*CELL)
             .mapInPandas(search, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.near_n", "best.near"))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's chain of forms ends. ``forms`` has (word, form) without cycles.

    Every round doubles the length of the steps.
    """
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = steps.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        steps = (steps.join(further, F.col("root") == F.col("_at"), "left")
                 .select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")).checkpoint())
        if steps.filter("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def group_variants(docs: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5,
                   ratio: int = 5, group: int = GROUP) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word of the texts.

    ``n`` counts the word and ``n_near`` the frequent words one inserted,
    deleted or replaced letter away. ``form`` is the most frequent of these
    (ties: the first in code-point order) if it occurs at least ``ratio`` times
    as often, else null; ``root`` is the end of the chain of forms, the word
    itself if it has none. Without frequent words the result is empty.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variant")
    words = count_words(docs, text, min_letters, min_count).checkpoint()
    chosen = F.col("near_n") >= ratio * F.col("n")
    known = (words.join(near_words(words, group), "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                     F.when(chosen, F.col("near")).alias("form"), F.when(chosen, F.col("near_n")).alias("form_n")).checkpoint())
    roots = follow(known.filter("form is not null"))
    return (known.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
