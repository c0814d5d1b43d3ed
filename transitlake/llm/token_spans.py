"""Token counts of the sections of a document, from one encoding of the whole text.

Encoding each section by itself would change the tokens at its edges, so a
document is encoded once and its tokens' character spans are joined with the
sections' spans. A token that crosses a boundary is given whole to one section
by an explicit rule, so the counts of the sections add up to the document's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.llm.batches import texts, with_columns
from transitlake.llm.bpe import build_encoding, token_table

RULES = ("first", "last", "most")
SECTIONS = T.ArrayType(T.StructType([
    T.StructField("section", T.IntegerType()),
    T.StructField("start_char", T.LongType()),
    T.StructField("end_char", T.LongType()),
    T.StructField("n_tokens", T.LongType()),
]))


def character_ends(data: np.ndarray, byte_ends: np.ndarray) -> np.ndarray:
    """How many characters have begun before each byte offset of UTF-8 ``data``."""
    begun = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return begun[byte_ends]


def allocate(starts: np.ndarray, ends: np.ndarray, edges: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token span [start, end), for sections [edges[i], edges[i + 1]).

    ``first`` takes the section of the token's first character, ``last`` that of
    its last, ``most`` the one holding most of its characters (the earlier on a tie).
    """
    first = np.searchsorted(edges, starts, side="right") - 1
    last = np.searchsorted(edges, np.maximum(ends - 1, starts), side="right") - 1
    if rule == "first":
        return first
    if rule == "last":
        return last
    best = first.copy()
    for i in np.flatnonzero(last > first):
        inner = np.arange(first[i], last[i] + 1)
        share = np.minimum(ends[i], edges[inner + 1]) - np.maximum(starts[i], edges[inner])
        best[i] = inner[np.argmax(share)]
    return best


def section_edges(text: str) -> np.ndarray:
    """Character offsets of the lines of a text, the end included; a line keeps its line break."""
    breaks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), dtype="<u4") == 10) + 1
    return np.unique(np.concatenate(([0], breaks, [len(text)])))


def count_by_section(df: DataFrame, ranks: bytes, key: str, text: str = "text", rule: str = "most") -> DataFrame:
    """One row per document and line: key, section, start_char, end_char, n_tokens.

    Sections count from 0 and their spans cover the text without gaps. A null or
    empty text has no section and no row; repeated rows give repeated results.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def start():
        encoding = build_encoding(shared.value)
        lengths = np.array([len(t) for t in token_table(shared.value)], dtype=np.int64)

        def sections(content: str) -> tuple[np.ndarray, np.ndarray]:
            ids = np.asarray(encoding.encode_ordinary(content), dtype=np.int64)
            byte_ends = np.cumsum(lengths[ids])
            data = np.frombuffer(content.encode(), dtype=np.uint8)
            ends = character_ends(data, byte_ends)
            # A token that begins within a character belongs to that character.
            inside = (data[byte_ends - lengths[ids]] & 0xC0) == 0x80
            starts = np.concatenate(([0], ends[:-1])) - inside
            edges = section_edges(content)
            return edges, np.bincount(allocate(starts, ends, edges, rule), minlength=len(edges) - 1)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [sections(t) if t else (np.zeros(1, np.int64), np.zeros(0, np.int64)) for t in texts(batch, text)]
            sizes = [len(counts) for _, counts in found]
            none = [np.zeros(0, np.int64)]
            values = pa.StructArray.from_arrays(
                [pa.array(np.concatenate([np.arange(n) for n in sizes] or none), pa.int32()),
                 pa.array(np.concatenate([e[:-1] for e, _ in found] or none), pa.int64()),
                 pa.array(np.concatenate([e[1:] for e, _ in found] or none), pa.int64()),
                 pa.array(np.concatenate([c for _, c in found] or none), pa.int64())],
                names=[f.name for f in SECTIONS.elementType])
            return [pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), values)]

        return compute

    wanted = df.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    return _explode(with_columns(wanted.withColumnRenamed("_text", text), start,
                                 [T.StructField("_sections", SECTIONS)], ["_key"]), key)


def _explode(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col("_key").alias(key), F.inline("_sections"))
