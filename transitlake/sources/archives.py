"""Delivered feed archives: ZIP validity, entry lists, member bytes and CSV records.

Archives arrive as rows of a DataFrame (``archive_id`` and ``content`` bytes).
Executors decode them with ``mapInPandas``: Python opens the ZIP and tokenises
CSV text, streaming each member so that memory stays bounded by the batch
size, and hands back Arrow batches. Everything after tokenising (column
conformance, missing-value words, typing, validation, load status) is Spark
expressions in the JVM.

A single archive is one binary cell, so it must stay below 2 GiB; feeds
larger than that should be delivered unpacked. The members of a large archive
are unpacked by one task, which cuts them into pieces of whole records; many
tasks then parse the pieces.
"""

from __future__ import annotations

import csv
import io
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.schemas import MAX_WANTED, MEMBER_TABLES, TABLE_MEMBERS, WANTED_COLUMNS

EXPECTED_MEMBERS = tuple(TABLE_MEMBERS.values())
BATCH_ROWS = 20_000
SCAN_ROWS = "spark.sql.parquet.columnarReaderBatchSize"

# What reading a damaged, encrypted or unusually compressed member, or endless quotes, may raise.
DAMAGE = (zlib.error, zipfile.BadZipFile, lzma.LZMAError, NotImplementedError, RuntimeError, EOFError, OSError, csv.Error)
# The record number of the row that marks a member which cannot be read to its end.
UNREADABLE = -1

# The decoders below run in executor Python workers. Shipping them by value
# means executors need only PySpark and pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType(), False),
        T.StructField("is_valid", T.BooleanType(), False),
        T.StructField("member", T.StringType(), True),
    ]
)

MEMBER_BYTES_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType(), False),
        T.StructField("member", T.StringType(), False),
        T.StructField("content", T.BinaryType(), False),
        T.StructField("n_bytes", T.LongType(), False),
    ]
)

FIELDS_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType(), False),
        T.StructField("member", T.StringType(), False),
        T.StructField("record_no", T.LongType(), False),
        T.StructField("field", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

VALUE_COLUMNS = tuple(f"c{i}" for i in range(1, MAX_WANTED + 1))

# One row per archive (member NULL), one marker row per expected member present
# at the root (record_no 0), and one row per data record (record_no from 1)
# with the member's wanted columns in table order as c1..c5.
RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType(), False),
        T.StructField("is_valid", T.BooleanType(), False),
        T.StructField("member", T.StringType(), True),
        T.StructField("record_no", T.LongType(), True),
        *[T.StructField(c, T.StringType(), True) for c in VALUE_COLUMNS],
    ]
)


def open_archive(content: bytes | None) -> zipfile.ZipFile | None:
    """The archive as a ZipFile, or None when the bytes are not a readable ZIP."""
    if not content:
        return None
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, ValueError, EOFError):
        return None


def csv_rows(raw: io.BufferedIOBase) -> Iterator[list[str]]:
    """Records of a header-first CSV stream; the header comes first.

    UTF-8 with an optional byte-order mark; LF or CRLF line ends; quoted fields
    may hold commas, line breaks and doubled quotes. Blank lines are skipped.
    """
    # Set here, since it holds for the worker process that reads.
    csv.field_size_limit(min(sys.maxsize, 2**31 - 1))
    text = io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline="")
    for row in csv.reader(text):
        if row:
            yield row


def _member_records(zf: zipfile.ZipFile, member: str) -> tuple[list[str], Iterator[list[str]]]:
    rows = csv_rows(zf.open(member))
    header = next(rows, [])
    return header, rows


def _frames(columns: dict[str, list], schema: T.StructType) -> pd.DataFrame:
    return pd.DataFrame({f.name: columns[f.name] for f in schema.fields})


class _Batch:
    """Column lists that are flushed as a pandas frame every BATCH_ROWS rows."""

    def __init__(self, schema: T.StructType):
        self.schema = schema
        self.reset()

    def reset(self) -> None:
        self.cols: dict[str, list] = {f.name: [] for f in self.schema.fields}
        self.n = 0

    def add(self, *values) -> None:
        for f, v in zip(self.schema.fields, values):
            self.cols[f.name].append(v)
        self.n += 1

    def full(self) -> bool:
        return self.n >= BATCH_ROWS

    def flush(self) -> pd.DataFrame:
        frame = _frames(self.cols, self.schema)
        self.reset()
        return frame


def _manifest_batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out = _Batch(MANIFEST_SCHEMA)
    for frame in frames:
        for archive_id, content in zip(frame["archive_id"], frame["content"]):
            zf = open_archive(content)
            if zf is None:
                out.add(int(archive_id), False, None)
                continue
            names = zf.namelist()
            for name in names or [None]:
                out.add(int(archive_id), True, name)
            if out.full():
                yield out.flush()
    if out.n:
        yield out.flush()


def _member_bytes_batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out = _Batch(MEMBER_BYTES_SCHEMA)
    for frame in frames:
        for archive_id, content in zip(frame["archive_id"], frame["content"]):
            zf = open_archive(content)
            if zf is None:
                continue
            names = set(zf.namelist())
            for member in EXPECTED_MEMBERS:
                if member in names:
                    try:
                        data = zf.read(member)
                    except DAMAGE:
                        continue
                    out.add(int(archive_id), member, data, len(data))
                    yield out.flush()
    if out.n:
        yield out.flush()


def _conform_positions(header: list[str], wanted: tuple[str, ...]) -> list[int | None]:
    """Index in the header of each wanted column (first occurrence), or None."""
    first: dict[str, int] = {}
    for i, name in enumerate(header):
        first.setdefault(name, i)
    return [first.get(name) for name in wanted]


RECORDS_ARROW_SCHEMA = pa.schema(
    [
        pa.field("archive_id", pa.int64(), False),
        pa.field("is_valid", pa.bool_(), False),
        pa.field("member", pa.string()),
        pa.field("record_no", pa.int64()),
        *[pa.field(c, pa.string()) for c in VALUE_COLUMNS],
    ]
)


ARROW_BLOCK_BYTES = 8 << 20


def _arrow_record_stream(zf: zipfile.ZipFile, member: str, wanted: tuple[str, ...]):
    """A streaming Arrow CSV reader over the wanted columns of a member.

    Every field stays text (empty fields are empty text, absent columns NULL);
    blank lines are skipped and a byte-order mark is ignored. The member is
    decompressed and parsed block by block, so memory stays bounded by the
    block size whatever the member's size. Raises ``pa.ArrowInvalid`` when Arrow
    cannot read the member as a rectangular UTF-8 table.
    """
    return pacsv.open_csv(
        zf.open(member),
        read_options=pacsv.ReadOptions(use_threads=False, block_size=ARROW_BLOCK_BYTES),
        parse_options=pacsv.ParseOptions(newlines_in_values=True),
        convert_options=pacsv.ConvertOptions(
            include_columns=list(wanted),
            include_missing_columns=True,
            column_types={name: pa.string() for name in wanted},
            null_values=[],
            strings_can_be_null=False,
            quoted_strings_can_be_null=False,
        ),
    )


ARROW_ERRORS = (pa.ArrowInvalid, pa.ArrowNotImplementedError, UnicodeDecodeError)


def _batch_of(archive_id: int, member: str | None, is_valid: bool, first_record: int,
              columns: list[pa.Array] | None, n: int) -> pa.RecordBatch:
    arrays = [
        pa.array(np.full(n, archive_id, dtype=np.int64)),
        pa.array(np.full(n, is_valid, dtype=bool)),
        pa.array([member] * n, pa.string()),
        pa.array(np.arange(first_record, first_record + n, dtype=np.int64)) if first_record is not None
        else pa.nulls(n, pa.int64()),
    ]
    for i in range(MAX_WANTED):
        if columns is not None and i < len(columns):
            arrays.append(columns[i])
        else:
            arrays.append(pa.nulls(n, pa.string()))
    return pa.RecordBatch.from_arrays(arrays, schema=RECORDS_ARROW_SCHEMA)


def _fallback_records(
    zf: zipfile.ZipFile, member: str, wanted: tuple[str, ...], skip: int = 0
) -> Iterator[pa.RecordBatch]:
    """Records of a member read with Python's csv module, after the first ``skip`` records."""
    header, rows = _member_records(zf, member)
    positions = _conform_positions(header, wanted)
    cols: list[list] = [[] for _ in wanted]
    first = skip + 1
    count = 0
    for number, row in enumerate(rows, start=1):
        if number <= skip:
            continue
        n = len(row)
        for values, p in zip(cols, positions):
            values.append(row[p] if p is not None and p < n else None)
        count += 1
        if count == BATCH_ROWS:
            yield _batch_of(0, member, True, first, [pa.array(v, pa.string()) for v in cols], count)
            first += count
            count = 0
            cols = [[] for _ in wanted]
    if count:
        yield _batch_of(0, member, True, first, [pa.array(v, pa.string()) for v in cols], count)


def _archive_batches(batches: Iterator[pa.RecordBatch], read: Callable[..., Iterator[pa.RecordBatch]],
                     finish: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marker rows of archives and members, passed through ``finish``, and what ``read`` gives for each member."""
    for batch in batches:
        ids = batch.column("archive_id").to_pylist()
        contents = batch.column("content")
        for i, archive_id in enumerate(ids):
            zf = open_archive(contents[i].as_py())
            yield finish(_batch_of(archive_id, None, zf is not None, None, None, 1))
            if zf is None:
                continue
            names = set(zf.namelist())
            for member in EXPECTED_MEMBERS:
                if member not in names:
                    continue
                yield finish(_batch_of(archive_id, member, True, 0, None, 1))
                try:
                    yield from read(zf, archive_id, member)
                except DAMAGE:
                    # Fails this member's load; other members and archives go on.
                    yield finish(_batch_of(archive_id, member, True, UNREADABLE, None, 1))


def _arrow_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read(zf: zipfile.ZipFile, archive_id: int, member: str) -> Iterator[pa.RecordBatch]:
        return _readable_records(zf, archive_id, member, WANTED_COLUMNS[MEMBER_TABLES[member]])

    yield from _archive_batches(batches, read, lambda batch: batch)


def _readable_records(zf: zipfile.ZipFile, archive_id: int, member: str, wanted: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """All records of a member, by Arrow as far as it can read them and by the csv module from there."""
    done = 0
    try:
        for chunk in _arrow_record_stream(zf, member, wanted):
            columns = [chunk.column(name).cast(pa.string()) for name in wanted]
            yield _batch_of(archive_id, member, True, done + 1, columns, chunk.num_rows)
            done += chunk.num_rows
    except ARROW_ERRORS:
        for part in _fallback_records(zf, member, wanted, skip=done):
            yield _batch_of(archive_id, member, True, part.column("record_no")[0].as_py(),
                            [part.column(c) for c in VALUE_COLUMNS[: len(wanted)]], part.num_rows)


# Archives of at least this many bytes have their members parsed in pieces.
SPLIT_FROM = 4 << 20
PIECE_BYTES = 8 << 20
# A record that reaches over this many pieces, or this many line breaks in quotes in a row, is not worth cutting around.
PIECES_HELD = 4
BREAKS_TRIED = 100
QUOTED_FIELD = re.compile(rb'(?:(?<=[,\r\n])|\A)"[^"]*(?:""[^"]*)*"(?=[,\r\n]|\Z)')


def _last_record_end(data: bytes) -> int:
    """Where the last complete record of ``data`` ends, 0 if none is found; ``data`` begins with a record."""
    end = len(data) + 1
    for _ in range(BREAKS_TRIED):
        end = data.rfind(b"\n", 0, end - 1) + 1
        if not end or not data.count(b'"', 0, end) % 2:
            return end
    return 0


def _header(data: bytes) -> bytes:
    """The first record of a member that goes on after it, without a byte-order mark and blank lines before it."""
    data = data.removeprefix(b"\xef\xbb\xbf").lstrip(b"\r\n")
    end = data.find(b"\n") + 1
    while end and data.count(b'"', 0, end) % 2:
        end = data.find(b"\n", end) + 1
    return data[:end]


def _piece_sizes(member: io.BufferedIOBase) -> list[int] | None:
    """Sizes of consecutive pieces of whole records; None if quotes within fields leave the records in doubt."""
    sizes: list[int] = []
    held = b""
    while True:
        block = member.read(PIECE_BYTES)
        held += block
        end = _last_record_end(held) if block else len(held)
        if b'"' in held[:end] and b'"' in QUOTED_FIELD.sub(b"", held[:end]):
            return None
        if end:
            sizes.append(end)
            held = held[end:]
        elif len(held) > PIECES_HELD * PIECE_BYTES:
            return None
        if not block:
            return sizes


class _Piece:
    """Part of a member with the member's header, opened like a member of an archive."""

    def __init__(self, content: bytes):
        self.content = content

    def open(self, member: str) -> io.BytesIO:
        return io.BytesIO(self.content)


PIECES_ARROW_SCHEMA = RECORDS_ARROW_SCHEMA.append(pa.field("piece", pa.binary()))
PIECES_SCHEMA = T.StructType([*RECORDS_SCHEMA.fields, T.StructField("piece", T.BinaryType(), True)])


def _with_piece(batch: pa.RecordBatch, piece: bytes | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array([piece] * batch.num_rows, pa.binary())], schema=PIECES_ARROW_SCHEMA)


def _cut_member(zf: zipfile.ZipFile, archive_id: int, member: str) -> Iterator[pa.RecordBatch]:
    """A member as numbered pieces, or as records where it cannot be cut safely."""
    with zf.open(member) as stream:
        sizes = _piece_sizes(stream)
    if sizes is None:
        yield from map(_with_piece, _readable_records(zf, archive_id, member, WANTED_COLUMNS[MEMBER_TABLES[member]]))
        return
    with zf.open(member) as stream:
        header = b""
        for number, size in enumerate(sizes):
            piece = stream.read(size)
            yield _with_piece(_batch_of(archive_id, member, True, number, None, 1), header + piece)
            header = header or _header(piece)


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _archive_batches(batches, _cut_member, _with_piece)


def _piece_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse pieces; records and marker rows pass as they are."""
    for batch in batches:
        pieces = batch.column("piece")
        rows = pa.RecordBatch.from_arrays(batch.columns[:-1], schema=RECORDS_ARROW_SCHEMA)
        yield rows.filter(pieces.is_null())
        for i in np.flatnonzero(pieces.is_valid().to_numpy(zero_copy_only=False)):
            archive_id, member, number = (batch.column(c)[int(i)].as_py() for c in ("archive_id", "member", "record_no"))
            wanted = WANTED_COLUMNS[MEMBER_TABLES[member]]
            for part in _readable_records(_Piece(pieces[int(i)].as_py()), archive_id, member, wanted):
                numbers = np.asarray(part.column("record_no")) + (number << 32)
                yield part.set_column(3, RECORDS_ARROW_SCHEMA.field(3), pa.array(numbers))


FIELDS_ARROW_SCHEMA = pa.schema(
    [
        pa.field("archive_id", pa.int64(), False),
        pa.field("member", pa.string(), False),
        pa.field("record_no", pa.int64(), False),
        pa.field("field", pa.string()),
        pa.field("value", pa.string()),
    ]
)


def _arrow_text_stream(zf: zipfile.ZipFile, member: str):
    """A streaming Arrow reader of every field of a member as text, header row first.

    Raises ``pa.ArrowInvalid`` when Arrow cannot read the member as a
    rectangular UTF-8 table.
    """
    read = pacsv.ReadOptions(use_threads=False, autogenerate_column_names=True,
                             block_size=ARROW_BLOCK_BYTES)
    parse = pacsv.ParseOptions(newlines_in_values=True)
    width = len(pacsv.open_csv(zf.open(member), read_options=read, parse_options=parse).schema)
    return pacsv.open_csv(
        zf.open(member),
        read_options=read,
        parse_options=parse,
        convert_options=pacsv.ConvertOptions(
            column_types={f"f{i}": pa.string() for i in range(width)},
            null_values=[],
            strings_can_be_null=False,
            quoted_strings_can_be_null=False,
        ),
    )


def _fields_batch(archive_id: int, member: str, record_no, fields, values) -> pa.RecordBatch:
    n = len(record_no)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(n, archive_id, dtype=np.int64)),
            pa.array([member] * n, pa.string()),
            pa.array(record_no, pa.int64()),
            pa.array(fields, pa.string()),
            values if isinstance(values, pa.Array) else pa.array(values, pa.string()),
        ],
        schema=FIELDS_ARROW_SCHEMA,
    )


def _fallback_field_batches(
    archive_id: int, zf: zipfile.ZipFile, member: str, skip: int = 0
) -> Iterator[pa.RecordBatch]:
    """Fields of a member read with Python's csv module, after the first ``skip`` records."""
    header, rows = _member_records(zf, member)
    record_no: list[int] = []
    fields: list[str] = []
    values: list[str | None] = []
    for number, row in enumerate(rows, start=1):
        if number <= skip:
            continue
        for i, name in enumerate(header):
            record_no.append(number)
            fields.append(name)
            values.append(row[i] if i < len(row) else None)
        if len(record_no) >= BATCH_ROWS:
            yield _fields_batch(archive_id, member, record_no, fields, values)
            record_no, fields, values = [], [], []
    if record_no:
        yield _fields_batch(archive_id, member, record_no, fields, values)


def _arrow_field_batches(batches: Iterator[pa.RecordBatch], members: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("archive_id").to_pylist()
        contents = batch.column("content")
        for i, archive_id in enumerate(ids):
            zf = open_archive(contents[i].as_py())
            if zf is None:
                continue
            names = set(zf.namelist())
            for member in members:
                if member not in names:
                    continue
                header: list[str] | None = None
                done = 0
                try:
                    for chunk in _arrow_text_stream(zf, member):
                        if header is None:
                            header = [chunk.column(i)[0].as_py() for i in range(chunk.num_columns)]
                            chunk = chunk.slice(1)
                        n = chunk.num_rows
                        if n == 0:
                            continue
                        numbers = np.arange(done + 1, done + n + 1, dtype=np.int64)
                        for i, name in enumerate(header):
                            yield _fields_batch(archive_id, member, numbers, [name] * n, chunk.column(i))
                        done += n
                except ARROW_ERRORS:
                    try:
                        yield from _fallback_field_batches(archive_id, zf, member, skip=done)
                    except DAMAGE:
                        continue
                except DAMAGE:
                    continue


@contextmanager
def single_row_scans(spark: SparkSession) -> Iterator[None]:
    """Let Parquet scans that run inside read one row at a time.

    By default a scan puts thousands of rows in one batch, whose binary column
    cannot pass 2 GiB: a few dozen real archives. The setting belongs to the
    session, so it holds only while archives are read.
    """
    earlier = spark.conf.get(SCAN_ROWS)
    spark.conf.set(SCAN_ROWS, "1")
    try:
        yield
    finally:
        spark.conf.set(SCAN_ROWS, earlier)


def manifest(archives: DataFrame) -> DataFrame:
    """(archive_id, is_valid, member) for every entry of every archive.

    An unreadable archive gives one row with member NULL; entry names are kept
    exactly, folder prefix included.
    """
    return archives.select("archive_id", "content").mapInPandas(
        _manifest_batches, MANIFEST_SCHEMA
    )


def member_bytes(archives: DataFrame) -> DataFrame:
    """Uncompressed bytes of each expected member present at an archive's root."""
    return archives.select("archive_id", "content").mapInPandas(
        _member_bytes_batches, MEMBER_BYTES_SCHEMA
    )


def member_fields(archives: DataFrame, members: tuple[str, ...] = EXPECTED_MEMBERS) -> DataFrame:
    """Every field of every data record of ``members`` (by default the timetable's), as text."""
    return archives.select("archive_id", "content").mapInArrow(
        partial(_arrow_field_batches, members=members), FIELDS_SCHEMA
    )


def member_records(archives: DataFrame) -> DataFrame:
    """Records of the expected members with their wanted columns as c1..c5 (see RECORDS_SCHEMA).

    Members are parsed by Arrow's CSV reader and handed over as Arrow batches;
    a member Arrow cannot read (ragged rows, invalid UTF-8) goes through the
    Python csv module with the same rules.
    """
    return archives.select("archive_id", "content").mapInArrow(
        _arrow_record_batches, RECORDS_SCHEMA
    )


def split_records(archives: DataFrame, split_from: int = SPLIT_FROM) -> DataFrame:
    """``member_records``, with the members of archives of ``split_from`` bytes or more parsed by many tasks.

    Record numbers of such members rise from piece to piece with gaps between;
    marker rows are the same.
    """
    size = F.coalesce(F.octet_length("content"), F.lit(0))
    pieces = archives.where(size >= split_from).select("archive_id", "content").mapInArrow(_cut_batches, PIECES_SCHEMA)
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = pieces.repartition(tasks, "archive_id", "member", "record_no")
    return member_records(archives.where(size < split_from)).union(spread.mapInArrow(_piece_records, RECORDS_SCHEMA))
