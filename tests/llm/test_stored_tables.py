"""Corpus jobs over whole stored tables: archives against plain hashing, and scores on labels they never saw."""

from __future__ import annotations

import hashlib
import zlib

import pandas as pd
import pytest

from conftest import table_folder
from transitlake.llm import queries


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_archived_pages_equal_plain_hashing(spark, folder):
    path = table_folder(folder)
    pages = pd.read_parquet(f"{path}/pages.parquet", columns=["page_id", "html"])
    payloads = {int(p): (h if isinstance(h, str) else "").encode() for p, h in zip(pages.page_id, pages.html)}
    first = {}
    for page in sorted(payloads):
        first.setdefault(payloads[page], page)
    expected = {}
    for page, payload in payloads.items():
        source = first[payload] if len(payload) >= 100 else page
        kind = ("response", None) if source == page else ("revisit", source)
        expected[page] = (len(payload), hashlib.sha256(payload).hexdigest(), *kind)
    rows = queries.archive_pages(spark, path).drop("url").collect()
    assert len(rows) == len(expected) and {r[0]: tuple(r)[1:] for r in rows} == expected


@pytest.mark.parametrize("job,label,folds,held_out,accuracy", [
    (queries.score_quality, "quality", 3, 1, 0.95), (queries.score_toxicity, "toxic", 4, 2, 0.97)])
def test_scores_on_held_out_labels(spark, job, label, folds, held_out, accuracy):
    path = table_folder("sf0.1")  # small tables hold too few toxic documents to learn from and to judge by
    labels = pd.read_parquet(f"{path}/labels.parquet").set_index("doc_id")[label].dropna()
    rows = job(spark, path).collect()
    assert {r.doc_id for r in rows} == set(pd.read_parquet(f"{path}/documents.parquet", columns=["doc_id"]).doc_id)
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held_out) for r in rows)
    unseen = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels.index]
    assert len(unseen) > 50 and sum(unseen) / len(unseen) >= accuracy
