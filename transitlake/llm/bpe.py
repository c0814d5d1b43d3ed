"""Byte-level BPE encoding and decoding of whole documents.

A document longer than one chunk is cut into overlapping chunks that many
tasks pre-tokenise at once. Two neighbouring chunks are stitched at the first
pre-token boundary both of them see in their overlap: from a shared boundary
on, the split pattern reads the same text and so finds the same pre-tokens.
The pieces between the stitches are then encoded in parallel and their ids put
together in order. Documents of a single chunk need no stitching and no shuffle.

Token ids are stored packed, as little-endian unsigned 32-bit integers in one
binary cell; decoding concatenates the raw bytes of the tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.llm.batches import texts, with_columns

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
# A match near the end of a chunk may depend on characters the chunk lacks.
LOOKAHEAD = 8


def rank_bytes(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The contents of a rank file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes -> id, from lines of base64 token and id."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


def build_encoding(data: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=parse_ranks(data), special_tokens={})


def token_table(data: bytes) -> list[bytes]:
    """The bytes of each token id; ids without a token are empty."""
    ranks = parse_ranks(data)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def pack(ids: list[int]) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


def unpack(cell: bytes) -> np.ndarray:
    return np.frombuffer(cell, dtype="<u4")


def encode(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids", keep: list[str] | None = None,
           chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Append the packed token ids of each text as the binary column ``ids``.

    Null and empty texts get an empty cell. Every row is encoded, repeated rows
    and null keys included; an input column already named ``ids`` is replaced.
    ``keep`` limits the input columns returned.
    """
    if overlap <= LOOKAHEAD or chunk_chars <= 2 * overlap:
        raise ValueError("a chunk must be longer than two overlaps, an overlap longer than the lookahead")
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() != ids.lower()]
    source = df.select(*dict.fromkeys([*kept, text]))
    size = F.coalesce(F.length(text), F.lit(0))
    short = _encode_rows(source.filter(size <= chunk_chars), ranks, text, ids, kept)
    long = source.filter(size > chunk_chars).withColumn("_text_key", F.sha2(F.col(text), 256))
    encoded = _encode_long(long.select("_text_key", F.col(text).alias("_text")), ranks, chunk_chars, overlap)
    joined = long.join(encoded, "_text_key").select(*kept, F.col("_ids").alias(ids))
    return short.unionByName(joined)


def decode(df: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded",
           keep: list[str] | None = None) -> DataFrame:
    """Append the bytes that packed ids stand for; a null cell decodes to no bytes.

    The bytes of single tokens may end within a character, so the result is binary.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def start():
        table = token_table(shared.value)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            cells = batch.column(batch.schema.get_field_index(ids)).to_pylist()
            return [pa.array([b"".join([table[i] for i in unpack(c or b"").tolist()]) for c in cells], pa.binary())]

        return compute

    return with_columns(df, start, [T.StructField(decoded, T.BinaryType())], keep)


def _encode_rows(df: DataFrame, ranks: bytes, text: str, ids: str, keep: list[str]) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def start():
        encoding = build_encoding(shared.value)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            return [pa.array([pack(encoding.encode_ordinary(t)) for t in texts(batch, text)], pa.binary())]

        return compute

    return with_columns(df, start, [T.StructField(ids, T.BinaryType())], keep)


def _encode_long(long: DataFrame, ranks: bytes, chunk_chars: int, overlap: int) -> DataFrame:
    """(_text_key, _ids) for each distinct long text."""
    distinct = long.groupBy("_text_key").agg(F.first("_text").alias("_text"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, text in zip(frame["_text_key"], frame["_text"]):
                starts = range(0, len(text), chunk_chars)
                for first in range(0, len(starts), 64):
                    part = starts[first : first + 64]
                    yield pd.DataFrame({"_text_key": key, "chunk": [s // chunk_chars for s in part],
                                        "piece": [text[s : s + chunk_chars + overlap] for s in part]})

    # The chunks are read three times; the written copy also spreads one long text over many tasks.
    chunks = (distinct.mapInPandas(cut, "_text_key string, chunk long, piece string")
              .repartition("_text_key", "chunk").checkpoint())

    def boundaries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = regex.compile(PATTERN)
        for frame in frames:
            rows = [stitch_points(split, piece, chunk_chars, overlap) for piece in frame["piece"]]
            yield pd.DataFrame({"_text_key": frame["_text_key"], "chunk": frame["chunk"],
                                "head": [r[0] for r in rows], "tail": [r[1] for r in rows]})

    seen = chunks.mapInPandas(boundaries, "_text_key string, chunk long, head array<int>, tail array<int>")
    order = Window.partitionBy("_text_key").orderBy("chunk")
    shared_points = F.array_intersect("head", F.lag("tail").over(order))
    cuts = (seen.withColumn("begin", F.when(F.col("chunk") == 0, 0).otherwise(F.array_min(shared_points)))
            .select("_text_key", "chunk", "begin",
                    F.lead("begin").over(order).alias("next"), F.lead("chunk").over(order).alias("has_next")))
    # A text with an overlap that holds no shared boundary is encoded as one piece.
    stitched = cuts.groupBy("_text_key").agg(F.bool_and(F.col("begin").isNotNull()).alias("stitched"))
    last = F.col("has_next").isNull()
    length = F.when(last, F.length("piece")).otherwise(F.lit(chunk_chars) + F.col("next")) - F.col("begin")
    pieces = (chunks.join(cuts, ["_text_key", "chunk"]).join(stitched.filter("stitched"), "_text_key")
              .select("_text_key", "chunk", F.expr("piece").substr(F.col("begin") + 1, length).alias("piece")))
    whole = (distinct.join(stitched.filter("not stitched"), "_text_key")
             .select("_text_key", F.lit(0).cast("long").alias("chunk"), F.col("_text").alias("piece")))
    parts = _encode_rows(pieces.unionByName(whole), ranks, "piece", "part", ["_text_key", "chunk"])
    # Casting to string and back only relabels the bytes; array_join appends them in one go.
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("chunk", "part"))), lambda p: p["part"].cast("string"))
    return parts.groupBy("_text_key").agg(F.array_join(in_order, "").cast("binary").alias("_ids"))


def stitch_points(split: regex.Pattern, piece: str, chunk_chars: int, overlap: int) -> tuple[list[int], list[int]]:
    """Boundaries a chunk sees in its first ``overlap`` characters and in those it shares with the next.

    Both lists count from the start of the respective overlap. A boundary after
    white space is left out: encoding a piece that ends in white space could
    split that run otherwise than the whole text does.
    """
    head, tail = [], []
    for match in split.finditer(piece):
        at = match.start()
        if at == 0 or piece[at - 1].isspace() or at > len(piece) - LOOKAHEAD:
            continue
        if at <= overlap:
            head.append(at)
        if at >= chunk_chars:
            tail.append(at - chunk_chars)
    return head, tail
