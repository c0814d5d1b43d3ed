"""The corpus operators against brute force, exact round trips and odd rows. All texts are made up."""

from __future__ import annotations

import base64
import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from transitlake.llm import bpe, html_text, mixing, permutation_index, queries, repetition, simhash, token_spans, toxicity, warc
from transitlake.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n\t ", "One", "It's  a test.\n\nIt's  naïve 東京 \x1c end  ", "a b c d e f g h i " * 6,
         "x" * 900, "Mill road and quay, " * 60, "same text here", "same text here", "日本語の文章です。" * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, "kept", 5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, IDS int")


@pytest.fixture(scope="module")
def ranks() -> bytes:
    """Every byte, and a few pairs of them."""
    tokens = [bytes([i]) for i in range(256)] + [b"te", b"st", b" a", b"It", b"an", b"test"]
    return b"\n".join(base64.b64encode(t) + b" " + str(i).encode() for i, t in enumerate(tokens))


@pytest.mark.parametrize("chunk,overlap", [(1 << 16, 1 << 10), (64, 20)])
def test_encoding_equals_the_whole_text(docs, ranks, chunk, overlap):
    whole = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})
    encoded = bpe.encode(docs, ranks, chunk_chars=chunk, overlap=overlap)
    rows = bpe.decode(encoded, ranks).collect()
    assert len(rows) == len(TEXTS) and rows[0].score == "kept"
    for row in rows:
        assert bpe.unpack(row.ids).tolist() == whole.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


@pytest.mark.parametrize("rule", token_spans.RULES)
def test_section_counts_add_up(docs, ranks, rule):
    total = {r.doc_id: r.n for r in bpe.encode(docs, ranks).select("doc_id", (F.length("ids") / 4).alias("n")).collect()}
    rows = token_spans.count_by_section(docs, ranks, "doc_id", rule=rule).collect()
    for key, n in total.items():
        assert sum(r.n_tokens for r in rows if r.doc_id == key) == n


def test_crossing_token_follows_the_rule():
    starts, ends, edges = np.array([0, 2]), np.array([2, 7]), np.array([0, 3, 8])
    assert [token_spans.allocate(starts, ends, edges, r).tolist() for r in token_spans.RULES] == [[0, 0], [0, 1], [0, 1]]


def brute_print(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >= 1 << 63 else value


def test_simhash(docs):
    for row in simhash.add_fingerprint(docs).collect():
        assert row.simhash == brute_print(row.text)
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs, "doc_id").collect()}
    assert groups[9] == 8 and groups[1] == groups[2] == 0 and len(groups) == len(TEXTS)


@pytest.mark.parametrize("pairwise", [100, 2])
def test_close_fingerprints_are_connected(spark, monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    rng = np.random.default_rng(4)
    prints = set()
    for base in rng.integers(-(2**63), 2**63 - 1, 12):
        value = int(base)
        for _ in range(8):
            prints.add(value)
            value ^= 1 << int(rng.integers(0, 63)) ^ 1 << int(rng.integers(0, 63))
    prints = sorted(prints)
    df = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "id long, simhash long")
    found = {r.node: r.component for r in connected_components(simhash.close_links(df)).collect()}
    low = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            low[i] = min(low[j] for j, b in enumerate(prints) if ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    assert [found.get(i, i) for i in range(len(prints))] == low


def test_repetition(docs):
    for row in repetition.apply_rules(docs).collect():
        words = WORD.findall(row.text or "")
        seen = {}
        for i in range(len(words) - 7):
            seen.setdefault(tuple(words[i : i + 8]), []).append(i)
        covered = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(8)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert not (row.base_failed and row.kept)


def test_mixing_reaches_targets_and_repeats_itself(spark):
    rows = [(i, None if i % 7 == 0 else "abc"[i % 3], i % 40, 1.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size int, w double")
    first = mixing.mix(df, "source", "size", "w", ["doc_id"]).collect()
    assert sorted(first) == sorted(mixing.mix(df, "source", "size", "w", ["doc_id"]).collect())
    by = {}
    for r in first:
        by.setdefault((r.source, r.source_size, r.target), []).append(r.taken)
        assert r.taken <= 3 * r.size
    assert math.isclose(sum(t for _, _, t in by), sum(r.size for r in first))
    assert all(abs(sum(taken) - key[2]) <= 40 and key[2] <= 3 * key[1] + 1e-6 for key, taken in by.items())
    assert mixing.mix(df.limit(0), "source", "size", "w", ["doc_id"]).count() == 0


def test_mixing_when_the_last_document_is_long_and_light(spark):
    key = mixing.sampling_key([F.col("id")], F.lit(0.05), 7)
    last = spark.range(1000, 1200).filter(key > 40).first().id
    rows = [(i, "a", 10, 1.0) for i in range(20)] + [(last, "a", 1000, 0.05), (5000, "b", 1040, 1.0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size int, w double")
    copies = {r.doc_id: r.copies for r in mixing.mix(df, "source", "size", "w", ["doc_id"]).collect()}
    # The target of 1600 words is one pass of 1200, and the short documents again.
    assert copies[last] == 1 and all(copies[i] == 2 for i in range(20))


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 16)).round(3)
    vectors[50:80] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = permutation_index.nearest(df, df.filter("vec_id % 50 = 0"), k=5).collect()
    hits = 0
    for q in range(0, 900, 50):
        scores = (vectors * vectors[q]).sum(axis=1)
        want = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i], i))[:5]
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        hits += len(set(want) & set(got))
    assert hits >= 0.9 * 5 * 18 and {r.query_id for r in found} == set(range(0, 900, 50))


@pytest.mark.parametrize("spread", [0, 0.2, 0.5])
def test_recall_with_vectors_of_unequal_length(spark, spread):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(8192, 64))
    vectors *= np.exp(rng.normal(size=(8192, 1)) * spread) / np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(pd.DataFrame({"vec_id": range(8192), "embedding": list(vectors)}))
    found = permutation_index.nearest(df, df.filter("vec_id % 80 = 0")).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(rows["vec_id"]))
    assert len(found) == 103 * 20 and hits >= 0.9 * len(found)


def test_lexicon_finds_one_edit():
    lexicon = toxicity.Lexicon({"blockhead\0": 3.0, "grumb": 2.0, "oaf\0": 1.0})
    edits = {w: (m.edits if (m := lexicon.find(w)) else None) for w in ("blockhead", "blokhead", "grumbling", "grunbling", "oaf", "oat", "quay")}
    assert edits == {"blockhead": 0, "blokhead": 1, "grumbling": 0, "grunbling": 1, "oaf": 0, "oat": None, "quay": None}
    assert toxicity.is_quoted(["she", "said", '"you', "oaf"], ["oaf", 'there"', "and"])
    assert not toxicity.is_quoted(["you", "oaf"], ["oaf", "there"])


def test_lexicon_with_masked_terms():
    # Made-up masked insults.
    lexicon = toxicity.Lexicon({"gr*mb\0": 3.0, "bl*ckh": 2.0, "gr": 1.0})
    assert [lexicon.find(w) for w in ("gr*mb", "bl*ckhead", "bl*khead", "quay")] == [
        toxicity.Match(3.0, 0), toxicity.Match(2.0, 0), toxicity.Match(2.0, 1), None]
    found = toxicity.features(pa.array(["you gr*mb!", "the quay"]), lexicon)
    assert found[0][0] == np.log1p(3.0) and not found[1].any()


def test_html_and_archives(spark, scratch):
    page = ("<html><body><nav><a href='/'>Home</a></nav><div class='post-{0}'><h1>Mill &amp; quay</h1><p>One  road{1}"
            "<p>Two<script>var a='</p>'</script></div><div class='comments'><p>I object to it all, at length</p></div></body></html>")
    rows = [(1, "http://a.example/1", page.format(1, "")), (2, "http://a.example/2", page.format(2, " more")),
            (3, None, None), (4, "x", ""), (5, "http://a.example/5", page.format(1, ""))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert text == {1: "Mill & quay\nOne road\nTwo", 2: "Mill & quay\nOne road more\nTwo", 3: "", 4: "", 5: "Mill & quay\nOne road\nTwo"}
    warc.write_archives(pages, f"{scratch}/warc", "page_id", "url", "html")
    records = {int(r.record_id): r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert {k: r.refers_to for k, r in records.items()} == {1: None, 2: None, 3: None, 4: None, 5: "1"}
    assert bytes(records[2].payload).decode() == rows[1][2] and records[5].payload_bytes == len(rows[4][2])


def test_title_and_lead_outside_the_body_are_kept(spark):
    page = ("<html><body><div class='links'><a href='/a'>Elsewhere</a></div><article><h1><a href='/'>Title {0}</a></h1>{1}"
            "<div class='article-body'><p>" + "The mill stood by the quay. " * 20 + "</p></div></article></body></html>")
    rows = [(i, "http://a.example/", page.format(i, "<p>The lead.</p>" if i else "")) for i in range(4)]
    # One page of the host has its lead before the article.
    rows.append((4, "http://a.example/", page.format(4, "").replace("<article>", "<p>The lead.</p><article>")))
    text = {r.page_id: r.text.split("\n") for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [text[i][:-1] for i in range(4)] == [["Title 0"], *[[f"Title {i}", "The lead."] for i in (1, 2, 3)]]
    assert "The lead." in text[4] and "Title 4" in text[4]
    bare = spark.createDataFrame([(1, "http://b.example/", "<h1>Title</h1><div>" + "A long text. " * 9 + "</div>")], "page_id long, url string, html string")
    assert html_text.extract(bare).first().text.startswith("Title\nA long")


LONG = "<p>" + "The mill stood by the quay. " * 9 + "</p>"


@pytest.mark.parametrize("page", [
    "<div class='content sidebar-right'><h1>Title</h1>{0}</div>",
    "<form action='/'><nav>Menu</nav><div class='page'><h1>Title</h1>{0}</div><footer>Imprint</footer></form>",
    "<form><div class='content sidebar-right'><article><h1>Title</h1>{0}</article><div class='sidebar'>Weather</div></div></form>",
    "<div class='post comments-open'><h1>Title</h1>{0}<div class='comments'>{0}{0}{0}{0}</div></div>",
    "<article><header><h1>Title</h1></header>{0}</article><div class='related'><article>Another</article></div>",
    "<main><div class='entry-header'><h1>Title</h1></div>{0}<form>Search</form></main><div class='ad'>{0}{0}{0}{0}</div>",
])
def test_wrappers_of_the_article_are_no_asides(page):
    parsed = html_text.parse("<html><body>" + page.format(LONG) + "</body></html>")
    assert html_text.main_text(parsed, None) == "Title\n" + LONG[3:-4].strip()


def test_pages_without_an_id_are_archived(spark, scratch):
    page = "<p>The mill stood by the quay.</p>" * 9
    rows = [(None, "http://a.example/", page), (1, "http://a.example/1", page), (2, None, page), (None, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = queries.archive_pages(spark, scratch).collect()
    assert sorted((r.page_id or 0, r.refers_to or 0, r.payload_bytes) for r in found) == [
        (0, 0, 0), (0, 0, len(page)), (1, 0, len(page)), (2, 1, len(page))]


def test_texts_that_share_an_id_compete_within_their_groups(spark):
    mill, quay, road = ("The mill stood by the quay. " * 9, "Nobody came along on Sundays, it rained. " * 9, "A long road leads north " * 9)
    rows = [(1, mill), (2, mill), (2, quay), (3, road), (3, quay + " "), (4, road), (4, road), (5, "One"), (5, "One"), (None, mill)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, mill), (1, mill), (2, quay), (3, road), (5, "One")])


def test_stages_leave_the_columns_of_documents_alone(spark, scratch):
    added = ["score", "n_words", "target", "copies", "ids", "taken", "kept", "simhash", "_key", "component_id"]
    line = "The mill stood by quay {0} while {1} boats went north and nobody counted the {2} sacks of flour on board that {0}th day. "
    rows = [(i, line.format(i, i * 7, i * 31) * (1 + 9 * (i == 3)), "ab"[i % 2], *(f"{c} {i}" for c in added)) for i in range(40)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *added])
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int").limit(0).write.parquet(f"{scratch}/labels.parquet")
    given = {r.doc_id: tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).checkpoint()
        found = docs.collect()
        assert docs.columns == ["doc_id", "text", "source", *added] and found, name
        assert all(given[r.doc_id] == tuple(r) for r in found), name


def test_damaged_archive_is_refused():
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_frames(b"no archive"))
