"""Spelling variants against a comparison of all words with each other. All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from transitlake.llm import spelling


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def plain(texts: list[str | None]) -> dict[str, tuple]:
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= 6)
    n = {w: c for w, c in n.items() if c >= 5}
    near = {w: sorted((v for v in n if abs(len(v) - len(w)) < 2 and edits(v, w) == 1), key=lambda v: (-n[v], v)) for w in n}
    form = {w: found[0] if found and n[found[0]] >= 5 * n[w] else None for w, found in near.items()}
    result = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        result[w] = (form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None)
    return result


@pytest.mark.parametrize("group,block", [(4096, 128), (12, 7)])
def test_variants_equal_all_comparisons(spark, monkeypatch, group, block):
    rng = random.Random(5)
    words = ["".join(rng.choices("abÉé", k=rng.randint(6, 9))) for _ in range(120)]
    words += [w[:i] + rng.choice(["", "a", "÷", w[i] + "b"]) + w[i + 1:] for w in words for i in (0, 3, 5)]
    words += ["quayside", "quaysid", "quayide", "x" * 400, "x" * 399, "short"]
    count = [rng.choice([3, 5, 6, 25, 40, 150, 800]) for _ in words[:-6]] + [700, 120, 20, 5, 30, 99]
    said = [w.upper() if i % 3 == 0 and w.isascii() else w for w, c in zip(words, count) for i in range(c)]
    rng.shuffle(said)
    texts = [" - ".join(said[i::40]) for i in range(40)] + [None, "", "12 東京", "quayside quayside"]
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], "doc_id long, text string, word string, n string")
    monkeypatch.setattr(spelling, "BLOCK", block)
    rows = spelling.group_variants(docs, group=group).collect()
    assert {r.word: tuple(r)[1:] for r in rows} == plain(texts) and len(rows) == len({r.word for r in rows})
    assert any(r.form and r.root != r.form for r in rows)


def test_texts_without_frequent_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "quayside")], "doc_id long, text string")
    assert spelling.group_variants(docs).count() == 0
