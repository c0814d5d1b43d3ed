"""Corpus jobs over whole stored tables against plain evaluations, document by document."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import table_folder
from transitlake.llm import bpe, mixing, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(folder, *columns):
    frame = pd.read_parquet(f"{table_folder(folder)}/documents.parquet", columns=list(columns))
    return [tuple(None if pd.isna(v) else v for v in row) for row in frame.itertuples(index=False)]


def plain_targets(sizes):
    """Share all words by weight; what exceeds three times a source's size is shared again."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    found, left, spare = {}, {s for s in sizes if sizes[s]}, sum(sizes.values())
    while left:
        share = spare / sum(weights[s] for s in left)
        above = {s for s in left if share * weights[s] > 3 * sizes[s]}
        for s in above or left:
            found[s] = 3 * sizes[s] if above else share * weights[s]
        if not above:
            break
        spare -= sum(found[s] for s in above)
        left -= above
    return defaultdict(float, found)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_mix_equals_plain_selection(spark, folder):
    rows = queries.mix_documents(spark, table_folder(folder)).collect()
    size = {d: len(WORD.findall(t or "")) for d, t in documents(folder, "doc_id", "text")}
    source = dict(documents(folder, "doc_id", "source"))
    sizes = Counter()
    for d in size:
        sizes[source[d]] += size[d]
    target = plain_targets(sizes)
    docs = queries.read_table(spark, table_folder(folder), "documents")
    weight = mixing.symbol_weight("text", "size")
    keys = docs.withColumn("size", mixing.word_count("text")).select("doc_id", mixing.sampling_key([F.col("doc_id")], weight, 7).alias("key"))
    copies, filled, full = {}, Counter(), set()
    for d, _ in sorted(map(tuple, keys.collect()), key=lambda row: row[1]):
        s = source[d]
        epochs = target[s] // sizes[s] if sizes[s] else 0
        # Taken once more while more than half of the document fits.
        fits = s not in full and filled[s] + size[d] / 2 < target[s] - epochs * sizes[s]
        if not fits and size[d]:
            full.add(s)
        filled[s] += size[d]
        copies[d] = epochs + fits if size[d] else 0
    assert len(rows) == len(size)
    for r in rows:
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[source[r.doc_id]])
        assert r.target == pytest.approx(target[source[r.doc_id]])
        assert r.taken == copies[r.doc_id] * r.size


def test_section_tokens_equal_plain_attribution(spark):
    encoding = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=bpe.parse_ranks(bpe.rank_bytes()), special_tokens={})
    expected = {}
    for doc, text in documents("odd", "doc_id", "text"):
        text = text or ""
        owner = [i for i, c in enumerate(text) for _ in c.encode()]
        line, lines = 0, []
        for c in text:
            lines.append(line)
            line += c == "\n"
        counts, at = Counter({n: 0 for n in lines}), 0
        for token in encoding.encode_ordinary(text):
            end = at + len(encoding.decode_single_token_bytes(token))
            held = Counter(lines[c] for c in set(owner[at:end]))
            counts[min(held, key=lambda n: (-held[n], n))] += 1
            at = end
        expected |= {(doc, n): count for n, count in counts.items()}
    rows = queries.count_section_tokens(spark, table_folder("odd")).collect()
    assert len(rows) == len(expected) and {(r.doc_id, r.section): r.n_tokens for r in rows} == expected


@pytest.mark.parametrize("job", [queries.score_quality, queries.score_toxicity])
def test_scores_without_any_label(spark, scratch, job):
    docs = [(i, t, "x", "en") for i, t in enumerate([None, "", "The mill stood by the quay. " * 5, "Rain fell"])]
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string").write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    rows = job(spark, scratch).collect()
    assert sorted(r.doc_id for r in rows) == [0, 1, 2, 3] and all(0 <= r.score <= 1 for r in rows)


def test_token_budget_counts_the_encoded_corpus(spark):
    # Made-up result of the pipeline: document 1 is repeated.
    rows = [(1, "en", "web", 10), (1, "en", "web", 10), (2, "en", "web", 5), (3, None, "web", 25), (4, "de", None, 0)]
    corpus = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_tokens long")
    report = corpus_pipeline.token_budget(corpus)
    assert {tuple(r) for r in report.collect()} == {
        ("en", "web", 2, 3, 25, 0.5), (None, "web", 1, 1, 25, 0.5), ("de", None, 1, 1, 0, 0.0)}
    assert corpus_pipeline.token_budget(corpus.limit(0)).count() == 0
