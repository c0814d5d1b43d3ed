"""Near-duplicate documents by SimHash fingerprints.

A fingerprint takes, for each of 64 bits, the majority over the hashes of the
document's word shingles. Fingerprints are cut into blocks; two that differ in
few bits agree on some blocks wholly (the pigeonhole principle), so joining on
those blocks finds all close pairs, which are then verified by their Hamming
distance. Equal fingerprints are joined once, however many documents share them.

A block value shared by very many fingerprints is not joined pair by pair: its
members are linked through the fingerprints one bit away from them. Two
fingerprints within two bits of each other have such a neighbour in common,
and no neighbour has more than 65 fingerprints around it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.llm.batches import with_columns
from transitlake.llm.components import connected_components
from transitlake.llm.words import groups, split_words

BITS = 64
BLOCKS = 4
SEED = 42
# Fingerprints that share a block value are compared pair by pair up to this number.
PAIRWISE = 100


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One fingerprint per document from its ``counts`` consecutive hashes; zero for none."""
    prints = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        starts = (np.cumsum(counts) - counts)[filled]
        for bit in range(BITS):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), starts)
            prints[filled] |= (2 * ones.astype(np.int64) > counts[filled]).astype(np.uint64) << np.uint64(bit)
    return prints


def fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text over its shingles of ``shingle`` words, repeats included."""
    words, counts = split_words(pc.ascii_lower(column))
    whole = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    stops = np.cumsum(counts)
    begins = np.repeat(stops - counts, whole) + np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole)
    ends = np.repeat(stops, whole)
    # Texts shorter than a shingle lack its last words; null parts are skipped by the join.
    parts = [words.take(pa.array(begins + k, mask=begins + k >= ends)) for k in range(shingle)]
    joined = pc.binary_join_element_wise(*parts, pa.scalar(" ", words.type), null_handling="skip")
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in joined.to_numpy(zero_copy_only=False)), np.uint64, len(joined))
    return majority_bits(hashes, whole)


def add_fingerprint(df: DataFrame, text: str = "text", shingle: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Append the column ``simhash``, the fingerprint as a signed 64-bit integer.

    ASCII letters are compared in lower case. A text with fewer words than a
    shingle counts as one shingle; a text without words, or null, gets zero.
    """

    def start():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            column = batch.column(batch.schema.get_field_index(text))
            return [pa.array(np.concatenate([fingerprints(part, shingle) for part in groups(column)]).view(np.int64))]

        return compute

    return with_columns(df, start, [T.StructField("simhash", T.LongType())], keep)


def _block(number: int) -> Column:
    width = BITS // BLOCKS
    return F.shiftrightunsigned("simhash", number * width).bitwiseAND(F.lit((1 << width) - 1))


def close_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct fingerprints ``simhash`` with an ``id`` each. Every
    close pair is linked directly or, within crowded blocks, through others
    that are close themselves; no link joins ids without such a chain.
    """
    if not 0 < max_bits <= 2:
        raise ValueError("links are exact for a distance of one or two bits")
    equal = BLOCKS - max_bits
    keys = [F.struct(F.lit(i).alias("which"), F.concat_ws("-", *map(_block, chosen)).alias("value"))
            for i, chosen in enumerate(combinations(range(BLOCKS), equal))]
    posted = prints.select("id", "simhash", F.explode(F.array(*keys)).alias("block")).select("id", "simhash", "block.*")
    sizes = posted.groupBy("which", "value").agg(F.count("*").alias("n")).filter("n > 1")
    shared = posted.join(sizes, ["which", "value"])

    few = shared.filter(F.col("n") <= PAIRWISE)
    a, b = few.alias("a"), few.alias("b")
    apart = F.bit_count(F.col("a.simhash").bitwiseXOR(F.col("b.simhash")))
    pairs = (a.join(b, (F.col("a.which") == F.col("b.which")) & (F.col("a.value") == F.col("b.value"))
                    & (F.col("a.id") < F.col("b.id")) & (apart <= max_bits))
             .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))

    crowded = shared.filter(F.col("n") > PAIRWISE).select("id", "simhash").distinct()
    return pairs.union(_neighbour_links(crowded, max_bits)).distinct()


def _neighbour_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Link fingerprints that share a neighbour one bit away, each to the smallest id around it."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < BITS - 1 else -(1 << b)).cast("long") for b in range(BITS)])
    around = prints.select("id", "simhash", F.explode(flips).alias("flip")).select(
        "id", "flip", F.col("simhash").bitwiseXOR(F.col("flip")).alias("near"))
    if max_bits == 1:
        # Only a fingerprint itself and those one bit from it are one bit apart.
        own = around.filter("flip = 0").select(F.col("id").alias("a"), "near")
        return own.join(around.filter("flip <> 0"), "near").select("a", F.col("id").alias("b"))
    low = F.min("id").over(Window.partitionBy("near"))
    return around.select(F.col("id").alias("a"), low.alias("b")).filter("a <> b")


def near_duplicates(df: DataFrame, key: str, text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(key, simhash, component_id): the smallest key reachable over close fingerprints.

    ``key`` must be orderable. Repeated rows are returned as often as they
    occur. Rows with a null key are returned too; they take the component of
    their fingerprint, null if no row with a key reaches it.
    """
    prints = add_fingerprint(df.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text", shingle,
                             ["_key"]).checkpoint()
    nodes = prints.groupBy("simhash").agg(F.min("_key").alias("id"))
    grouped = connected_components(close_links(nodes.filter("id is not null"), max_bits))
    joined = nodes.join(grouped, nodes["id"] == grouped["node"], "left")
    members = joined.select("simhash", F.coalesce("component", "id").alias("component_id"))
    return prints.join(members, "simhash").select(F.col("_key").alias(key), "simhash", "component_id")
