"""WARC archives compressed with zstandard and a shared dictionary.

An archive begins with a skippable frame that holds the dictionary; after it,
every record is a frame of its own, so a reader can start at any record. Spark
writes and reads the files, on whatever storage the path names: each task
writes one archive.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Magic number of the skippable frame that carries the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528
# An empty skippable frame: Spark's text writer ends each row with it instead of a line break.
ROW_END = "P*M\x18\x00\x00\x00\x00"
DICTIONARY_BYTES = 64 * 1024
DICTIONARY_SAMPLES = 500
LEVEL = 3
MIN_REVISIT_BYTES = 100

RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary")


class DamagedArchive(ValueError):
    """An archive whose frames, headers, lengths or digests contradict each other."""


def header_value(text: str) -> str:
    """A header value on one line: line breaks and other controls become percent codes."""
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in text)


def format_record(record_id: str, uri: str | None, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """The bytes of a response record, or of a revisit when ``refers_to`` names an earlier one."""
    body = b"" if refers_to is not None else payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:record:{header_value(record_id)}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}",
             "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(body)}"]
    if uri is not None:
        lines.append(f"WARC-Target-URI: {header_value(uri)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:record:{header_value(refers_to)}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    payload: bytes


def parse_record(data: bytes) -> Record:
    """Read one record and check its version, length and digest."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
    if not gap or not lines[0].startswith("WARC/1."):
        raise DamagedArchive("a record does not begin with a WARC header")
    length = int(headers.get("Content-Length", -1))
    if length < 0 or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise DamagedArchive(f"record {headers.get('WARC-Record-ID')} does not have its stated length")
    payload = rest[:length]
    if headers.get("WARC-Type") == "response":
        if headers["WARC-Payload-Digest"] != "sha256:" + hashlib.sha256(payload).hexdigest():
            raise DamagedArchive(f"record {headers.get('WARC-Record-ID')} does not have its stated digest")
    return Record(headers, payload)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from some payloads; empty if they are too few or too small."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def dictionary_frame(dictionary: bytes) -> bytes:
    return struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary


def read_frames(archive: bytes | memoryview) -> Iterator[bytes]:
    """The content of each record frame, decoded with the archive's own dictionary."""
    view = memoryview(archive)
    if len(view) < 8 or struct.unpack_from("<I", view)[0] != DICTIONARY_MAGIC:
        raise DamagedArchive("the archive does not begin with a dictionary frame")
    at = 8 + struct.unpack_from("<I", view, 4)[0]
    dictionary = bytes(view[8:at])
    shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    decoder = zstandard.ZstdDecompressor(**shared)
    while at < len(view):
        magic = struct.unpack_from("<I", view, at)[0] if at + 8 <= len(view) else None
        if magic in SKIPPABLE:
            at += 8 + struct.unpack_from("<I", view, at + 4)[0]
        elif magic == FRAME_MAGIC:
            frame = decoder.decompressobj()
            # Feed growing pieces: the end of a frame shows only when it is decoded.
            parts, size = [], 1 << 16
            while not frame.eof:
                if at >= len(view):
                    raise DamagedArchive("the last frame is cut short")
                piece = view[at : at + size]
                parts.append(frame.decompress(piece))
                at += len(piece) - len(frame.unused_data)
            yield b"".join(parts)
        else:
            raise DamagedArchive(f"no frame begins at byte {at}")


def mark_revisits(df: DataFrame, key: str, payload: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add payload_digest and refers_to: the smallest key with the same payload, if it is another.

    Payloads below ``min_bytes`` refer to none. Only digests that occur more
    than once are joined back, one short row each.
    """
    hashed = df.withColumn("payload_digest", F.sha2(F.coalesce(F.col(payload), F.lit("").cast("binary")), 256))
    large = hashed.filter(F.length(payload) >= min_bytes)
    first = (large.groupBy(F.col("payload_digest").alias("_digest")).agg(F.min(key).alias("_first"), F.count("*").alias("_n"))
             .filter("_n > 1").drop("_n"))
    return (hashed.join(first, F.col("payload_digest") == F.col("_digest"), "left")
            .withColumn("refers_to", F.when(F.col("_first") != F.col(key), F.col("_first"))).drop("_digest", "_first"))


def write_archives(df: DataFrame, path: str, key: str, uri: str, payload: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write a record for every row below the new folder ``path``, one archive per task.

    Null payloads are empty, a null uri leaves its header out. Equal payloads
    are stored once; the others refer to the record with the smallest key. A
    null key is written as the empty id.
    """
    source = df.select(F.col(key).alias("key"), F.col(uri).alias("uri"), F.col(payload).cast("binary").alias("payload"))
    # A bounded sample: the dictionary only helps compression.
    samples = [bytes(r[0][:32768]) for r in source.select("payload").filter("length(payload) > 0").limit(DICTIONARY_SAMPLES).collect()]
    dictionary = train_dictionary(samples)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        if shared:
            shared["dict_data"].precompute_compress(level=LEVEL)
        encoder = zstandard.ZstdCompressor(level=LEVEL, write_checksum=True, **shared)
        frames = [dictionary_frame(dictionary)]
        for batch in batches:
            for key_, uri_, payload_, digest, refers in zip(*(c.to_pylist() for c in batch.columns)):
                record = format_record(key_ or "", uri_, date, payload_ or b"", digest, refers)
                frames.append(encoder.compress(record))
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
                frames = []

    rows = mark_revisits(source, "key", "payload").select(
        F.col("key").cast("string"), "uri", "payload", "payload_digest", F.col("refers_to").cast("string"))
    # The cast relabels the bytes and does not change them.
    rows.mapInArrow(archive, "frame binary").select(F.col("frame").cast("string")).write.text(path, lineSep=ROW_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``, checked while they are read.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for
    revisits, whose own ``payload`` is empty. A damaged archive raises.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string()) for n in names])
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for frame in read_frames(archive.as_buffer()):
                    record = parse_record(frame)
                    rows.append(describe(record))
                    size += len(record.payload)
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("content")
    return files.mapInArrow(records, RECORD_SCHEMA)


def describe(record: Record) -> dict:
    """One result row of a record."""
    bare = lambda name: (value := record.headers.get(name)) and value.removeprefix("<urn:record:").removesuffix(">")
    return {"record_id": bare("WARC-Record-ID"), "record_type": record.headers["WARC-Type"],
            "target_uri": record.headers.get("WARC-Target-URI"), "refers_to": bare("WARC-Refers-To"),
            "payload_digest": record.headers["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_bytes": int(record.headers["X-Payload-Length"]), "payload": record.payload}
