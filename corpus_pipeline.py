"""Prepare a training corpus: filter documents, remove near duplicates, mix sources, encode.

Each stage takes the documents its predecessor kept and returns those it keeps;
between stages they are written to the cluster's shared folder, so a lost
executor costs only the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm import bpe, mixing, queries, repetition, simhash, toxicity
from transitlake.session import run_dir


def shielded(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` under names that no operator gives its results, and those names by the original ones."""
    names = {c: f"_in_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def restored(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    return docs.select(*[F.col(inner).alias(c) for c, inner in names.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit; the labels in ``folder`` train the model."""
    model = queries.toxicity_model(docs, queries.read_table(spark, folder, "labels"))
    inner, names = shielded(docs)
    return restored(toxicity.score(inner, model, names["text"]).filter(F.col("score") < queries.TOXIC_FROM), names)


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the rules on length and repetition."""
    inner, names = shielded(docs)
    return restored(repetition.apply_rules(inner, names["text"]).filter("kept"), names)


def repeated_values(docs: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that more than one row has, stored."""
    return (docs.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n")).filter("n > 1")
            .select(key).checkpoint())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Different texts may share an id, as where corpora are joined; each competes
    only within its own group. Rows without an id stay.
    """
    if repeated_values(docs, "doc_id").isEmpty():
        return _first_of_groups(docs, "doc_id")
    # Here only id and text together name a document.
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    keyed = docs.withColumn("_key", named)
    kept = _first_of_groups(keyed, "_key")
    repeated = repeated_values(keyed, "_key")
    if not repeated.isEmpty():
        once = kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
        kept = kept.join(repeated, "_key", "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def _first_of_groups(docs: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` without those that have a near duplicate with a smaller key."""
    groups = simhash.near_duplicates(docs, key, shingle=queries.SHINGLE_WORDS, max_bits=queries.MAX_BITS)
    surplus = groups.filter(F.col("component_id") != F.col(key)).select(key).distinct()
    return docs.join(surplus, key, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents a weighted mix of the sources takes, repeated as often as it takes them."""
    inner, names = shielded(docs)
    sized = inner.withColumn("_words", mixing.word_count(names["text"]))
    weighed = sized.withColumn("_weight", mixing.symbol_weight(names["text"], "_words"))
    mixed = mixing.mix(weighed, names["source"], "_words", "_weight", [names["doc_id"]])
    return restored(mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))), names)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed token ids of each document, with the text that they decode to."""
    ranks = bpe.rank_bytes()
    encoded = bpe.encode(docs, ranks, keep=[c for c in docs.columns if c != "text"])
    return (bpe.decode(encoded, ranks, decoded="text").withColumn("text", F.col("text").cast("string"))
            .withColumn("n_tokens", (F.length("ids") / 4).cast("long")))


STAGES = [
    ("toxicity", drop_toxic),
    ("repetition", drop_repetitive),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the stored result of the last."""
    docs = queries.read_table(spark, folder, "documents")
    root = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs


def token_budget(corpus: DataFrame) -> DataFrame:
    """What an encoded corpus holds per language and source: documents, copies, tokens and the share of all tokens."""
    counts = corpus.groupBy("lang", "source").agg(
        F.count_distinct("doc_id").alias("documents"), F.count(F.lit(1)).alias("copies"), F.sum("n_tokens").alias("tokens"))
    # One short row per language and source is left by now.
    share = F.try_divide("tokens", F.sum("tokens").over(Window.partitionBy()))
    return counts.withColumn("share", F.coalesce(share, F.lit(0.0)))


def token_budget_report(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the corpus in ``folder`` and count its tokens per language and source, to check the mix before training."""
    return token_budget(run(spark, folder))
