"""Jobs that apply the corpus operators to stored tables: job(spark, folder) -> DataFrame.

``folder`` holds the Parquet datasets ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text). Every job reads its whole table and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import (
    bpe,
    compression_quality,
    html_text,
    importance,
    mixing,
    permutation_index,
    repetition,
    simhash,
    token_spans,
    toxicity,
    warc,
)
from transitlake.llm.labelled import fold
from transitlake.session import run_dir
from transitlake.sources.tables import table_path

# Folds of the labelled documents: (number of folds, the one held out of training).
TOXIC_FOLDS = (4, 2)
QUALITY_FOLDS = (3, 1)
TOXIC_FROM = 0.3
GOOD_FROM = 0.5
SHINGLE_WORDS = 3
MAX_BITS = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's token ids and of the bytes they decode to."""
    ranks = bpe.rank_bytes()
    encoded = bpe.encode(read_table(spark, folder, "documents"), ranks, keep=["doc_id"])
    return bpe.decode(encoded, ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, favouring text with few symbols."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text", mixing.word_count("text").alias("size"))
    # The texts are read once; the mix works on four short columns.
    sized = docs.select("doc_id", "source", "size", mixing.symbol_weight("text", "size").alias("weight")).checkpoint()
    return mixing.mix(sized, "source", "size", "weight", ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model learned from the labelled documents that are not held out."""
    folds, held_out = TOXIC_FOLDS
    return toxicity.train(docs, labels.filter(fold("doc_id", folds) != held_out))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity_model(docs, read_table(spark, folder, "labels")), keep=["doc_id"])
    folds, held_out = TOXIC_FOLDS
    return scored.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return permutation_index.nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    folds, held_out = QUALITY_FOLDS
    model = compression_quality.train(docs, labels.filter(fold("doc_id", folds) != held_out))
    scored = compression_quality.score(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return scored.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def count_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every line of every document, adding up to the document's count."""
    return token_spans.count_by_section(read_table(spark, folder, "documents"), bpe.rank_bytes(), "doc_id")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = html_text.extract(read_table(spark, folder, "pages"), keep=["page_id", "url"])
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to compressed archives, read them back and list their records."""
    path = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path, "page_id", "url", "html")
    # A page without an id has the empty id in the archive.
    number = lambda name: F.nullif(F.col(name), F.lit("")).cast("long").alias(name)
    return warc.read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to"), F.col("target_uri").alias("url"))


def check_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    checked = repetition.apply_rules(read_table(spark, folder, "documents"), keep=["doc_id"])
    return checked.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", "kept", "longest_repeat")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group of near duplicates."""
    grouped = simhash.near_duplicates(read_table(spark, folder, "documents"), "doc_id", shingle=SHINGLE_WORDS, max_bits=MAX_BITS)
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents so that their words resemble those of the benchmark texts."""
    drawn = importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
