"""Importance resampling against a plain evaluation. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from transitlake.llm import importance

MILL, QUAY = "The mill stood by the quay in 1999; ", "Nobody came, naïve 東京 rain fell\x00on "
TEXTS = [None, "", " .,- ", "One", MILL * 3, MILL * 3, QUAY * 5, (MILL + QUAY) * 4, "ÉTÉ été " * 30, MILL * 4000, *[f"{MILL}{i} " * (i % 5 + 2) for i in range(60)]]
TARGET = [None, QUAY, QUAY + "été", ""]


def features(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i : i + k]).encode() for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("longest,buckets", [(1, 10_000), (3, 50)])
def test_resampling_equals_a_plain_evaluation(spark, longest, buckets):
    docs = spark.createDataFrame([(i * 7 % 71, t, "x", "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, score string, lang string")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = importance.resample(docs, target, longest=longest, buckets=buckets, percent=40).collect()

    count = lambda texts: Counter(zlib.crc32(f) % buckets for t in texts for f in features(t, longest)[1])
    own, wanted = count(TEXTS), count(TARGET)
    s_all, t_all = sum(own.values()) + buckets, sum(wanted.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((own[b] + 1) * t_all)))
    expected = {}
    for i, text in enumerate(TEXTS):
        key = i * 7 % 71
        n, parts = features(text, longest)
        weight = sum(gain(zlib.crc32(f) % buckets) for f in parts)
        u = (int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected[key] = [n, len(parts), weight, weight + math.floor(-1000 * math.log(-math.log(u)))]
    fit = sorted((k for k, v in expected.items() if v[0] >= 20), key=lambda k: (-expected[k][3], k))
    rank = {k: i for i, k in enumerate(fit[: 40 * len(fit) // 100], 1)}
    assert len(rank) > 3
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in found} == {k: [*v, rank.get(k)] for k, v in expected.items()}
    assert found[0].lang == "kept" and len(found) == len(TEXTS)


def test_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, MILL * 5), (1, MILL * 5), (1, MILL * 5)], "doc_id long, text string")
    rows = importance.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3] and {r.weight for r in rows} == {rows[0].weight}
    assert importance.resample(docs.limit(0), docs).count() == 0
