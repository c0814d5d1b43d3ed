"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: whole words, or word beginnings
where endings vary, that occur in toxic documents far more often than in
others. It is kept as a trie. A word is looked up by walking the trie together
with the word's Levenshtein automaton, whose state is the row of edit distances
between the trie path and every beginning of the word.

Each term found is judged in a window of words around it: terms between
quotation marks count apart from terms used directly, and terms close together
count as an attack. A logistic fit turns these sums into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.llm.batches import with_columns
from transitlake.llm.labelled import Logistic, class_share, fit_logistic, training_sample
from transitlake.llm.words import groups, split_words

END = "\0"  # closes a whole word; a term without it is a word beginning
# Keys of the weights in the trie. Letters are single characters, so no letter is taken for one of these.
WHOLE, BEGINNING = "whole", "beginning"
MIN_TERM = 3
MAX_TERM = 16
# Terms of at least this many letters may be misspelled by one letter.
FUZZY_LETTERS = 5
FAR = 2  # any distance beyond one edit
WINDOW = 10
# Share of toxic documents that is assumed without any labels.
TOXIC_SHARE = 0.05
OPENING, CLOSING = "\"“„«‹", "\"”“»›"

SAMPLE_PER_CLASS = 3000
MAX_LEXICON = 2000
MIN_SUPPORT = 4
MIN_SUPPORT_SHARE = 0.01
MIN_ODDS = 20.0
N_FEATURES = 6


@dataclass(frozen=True)
class Match:
    weight: float
    edits: int


class Lexicon:
    """A trie of weighted terms with lookup by edit distance."""

    def __init__(self, terms: dict[str, float]):
        self.root: dict = {}
        near = set()
        for term, weight in terms.items():
            letters = term.rstrip(END)
            node = self.root
            for letter in letters:
                node = node.setdefault(letter, {})
            node[WHOLE if term.endswith(END) else BEGINNING] = weight
            half = len(letters) // 2
            if len(letters) < FUZZY_LETTERS:
                near.add(re.escape(letters))
            else:
                near.update((re.escape(letters[:half]), f".{{{half - 1},{half + 1}}}{re.escape(letters[half:])}"))
        # One edit leaves one half of a term unchanged. Tokens without such a half need no walk of the trie.
        self.possible = r"^[^\pL\pN]*(?:" + "|".join(sorted(near)) + ")" if near else ""

    def find(self, word: str) -> Match | None:
        """The closest term, of equally close ones the weightiest."""
        best: Match | None = None
        size = len(word)
        # One edit keeps the automaton within one letter of the trie's depth, so its state is three distances.
        stack = [(self.root, 0, (FAR, 0, 1 if size else FAR))]
        while stack:
            node, depth, state = stack.pop()
            allowed = 1 if depth >= FUZZY_LETTERS else 0
            at_end = state[size - depth + 1] if -1 <= size - depth <= 1 else FAR
            for kind, edits in ((WHOLE, at_end), (BEGINNING, min(state))):
                if edits <= allowed and kind in node:
                    found = Match(node[kind], edits)
                    if best is None or (found.edits, -found.weight) < (best.edits, -best.weight):
                        best = found
            for letter, child in node.items():
                if letter not in (WHOLE, BEGINNING):
                    after = advance(state, word, depth, letter)
                    if min(after) < FAR:
                        stack.append((child, depth + 1, after))
        return best


def advance(state: tuple[int, int, int], word: str, depth: int, letter: str) -> tuple[int, int, int]:
    """One step of the Levenshtein automaton of ``word`` on ``letter``.

    The state holds the edit distances of the letters read so far to the
    beginnings of the word of ``depth`` - 1, ``depth`` and ``depth`` + 1 letters.
    """
    near = word[max(depth - 1, 0) : depth + 2]
    if depth == 0:
        near = " " + near
    same = [own == letter for own in near] + [False] * (3 - len(near))
    size = len(word)
    low = min(state[1] + 1, state[0] + (not same[0]))
    middle = min(state[2] + 1, low + 1, state[1] + (not same[1])) if depth < size else FAR
    high = min(middle + 1, state[2] + (not same[2])) if depth + 1 < size else FAR
    return min(low, FAR), min(middle, FAR), min(high, FAR)


def bare(token: str) -> str:
    """The word within a token: letters and digits at its core, without punctuation around them."""
    return re.sub(r"^[\W_]+|[\W_]+$", "", token)


def term_counts(sample: DataFrame) -> DataFrame:
    """(term, toxic, clean): in how many documents of each class a word or word beginning occurs."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for begin in range(0, len(frame), 500):
                seen = Counter(), Counter()
                part = frame.iloc[begin : begin + 500]
                for y, text in zip(part["y"], part["text"]):
                    closed = {w + END for w in map(bare, set(text.lower().split())) if w}
                    seen[y].update({w[:n] for w in closed for n in range(MIN_TERM, min(len(w), MAX_TERM) + 1)})
                terms = list(seen[0].keys() | seen[1].keys())
                yield pd.DataFrame({"term": terms, "toxic": [seen[1][t] for t in terms], "clean": [seen[0][t] for t in terms]})

    counted = sample.select("y", "text").mapInPandas(count, "term string, toxic long, clean long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def choose_terms(found: pd.DataFrame) -> dict[str, float]:
    """Reduce telling terms to the shortest of each family, lengthened while no document is lost."""
    weight = dict(zip(found["term"], found["odds"]))
    support = dict(zip(found["term"], found["toxic"]))
    longer: dict[str, list[str]] = {}
    for term in support:
        longer.setdefault(term[:-1], []).append(term)
    chosen = {}
    for term in support:
        if not any(term[:n] in support for n in range(MIN_TERM, len(term))):
            while more := [t for t in longer.get(term, ()) if support[t] >= 0.95 * support[term]]:
                term = max(more, key=lambda t: (support[t], t))
            chosen[term] = float(np.log(weight[term]))
    return chosen


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """At most MAX_LEXICON terms -> log odds of occurring in toxic rather than clean documents."""
    sizes = {row["y"]: row["n"] for row in sample.groupBy("y").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    odds = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    telling = (term_counts(sample).filter(F.col("toxic") >= max(MIN_SUPPORT, MIN_SUPPORT_SHARE * toxic))
               .withColumn("odds", odds).filter(F.col("odds") >= MIN_ODDS)
               .orderBy(F.desc("toxic"), "term").limit(10 * MAX_LEXICON).toPandas())
    chosen = choose_terms(telling)
    return dict(sorted(chosen.items(), key=lambda item: (-item[1], item[0]))[:MAX_LEXICON])


def features(column: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Per text: direct, misspelled and quoted term weights, densest window, strongest term, rate."""
    tokens, counts = split_words(pc.utf8_lower(column))
    coded = tokens.dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False)
    result = np.zeros((len(column), N_FEATURES))
    if not lexicon.possible or not len(distinct):
        return result
    possible = np.flatnonzero(pc.match_substring_regex(coded.dictionary, lexicon.possible).to_numpy(zero_copy_only=False))
    matches = {i: m for i in possible if (m := lexicon.find(bare(distinct[i])))}
    if not matches:
        return result
    hit = np.zeros(len(distinct), bool)
    hit[list(matches)] = True
    stops = np.cumsum(counts)
    places = np.flatnonzero(hit[codes])
    owners = np.searchsorted(stops, places, side="right")
    for owner in np.unique(owners):
        begin, end = stops[owner] - counts[owner], stops[owner]
        own = places[owners == owner]
        sums = np.zeros(3)
        strongest = 0.0
        for at in own:
            match = matches[codes[at]]
            before = [distinct[c] for c in codes[max(begin, at - WINDOW) : at + 1]]
            after = [distinct[c] for c in codes[at : min(end, at + WINDOW + 1)]]
            sums[2 if is_quoted(before, after) else min(match.edits, 1)] += match.weight
            strongest = max(strongest, match.weight if not match.edits else match.weight / 2)
        near = np.searchsorted(own, own + WINDOW, side="right") - np.arange(len(own))
        result[owner] = [*np.log1p(sums), np.log1p(near.max()), strongest, np.log1p(100 * len(own) / counts[owner])]
    return result


def is_quoted(before: list[str], after: list[str]) -> bool:
    """Whether a quotation opened in the words up to a term is closed in those from it on."""
    opened = False
    for token in before:
        if token[0] in OPENING:
            opened = True
        if opened and token is not before[-1] and bare_end(token) in CLOSING:
            opened = False
    return opened and any(bare_end(token) in CLOSING for token in after)


def bare_end(token: str) -> str:
    """The last character of a token that is no sentence punctuation."""
    return (token.rstrip(".,;:!?") or token)[-1]


@dataclass(frozen=True)
class ToxicityModel:
    """The learned terms with their weights, and the calibration of the sums."""

    terms: dict[str, float]
    calibration: Logistic


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled documents of each class (label 1: toxic).

    Only the keys in ``labels`` are learned from. Two thirds of the sample give
    the lexicon, one third the calibration.
    """
    sample = training_sample(docs, labels, label, per_class)
    terms = learn_lexicon(sample.filter("part < 4"))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(terms)
        for frame in frames:
            yield pd.DataFrame({"y": frame["y"], "x": list(features(pa.array(frame["text"], pa.string()), lexicon))})

    rows = sample.filter("part >= 4").mapInPandas(measure, "y int, x array<double>").orderBy("y", "x").toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), N_FEATURES)
    return ToxicityModel(terms, fit_logistic(x, rows["y"].to_numpy(), class_share(labels, label, TOXIC_SHARE)))


def score(df: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``score``, the probability that a text is toxic, to each row without a shuffle.

    Null and empty texts hold no term and get the score of a text without terms.
    A column already named ``score`` is replaced.
    """

    def start():
        lexicon = Lexicon(model.terms)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            column = pc.fill_null(batch.column(batch.schema.get_field_index(text)), "")
            found = [features(part, lexicon) for part in groups(column)]
            return [pa.array(model.calibration.score(np.concatenate(found)))]

        return compute

    return with_columns(df, start, [T.StructField("score", T.DoubleType())], keep)
