"""Row-wise Arrow computations that keep the other columns of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Words are runs of anything but blank and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# Batches are worked on and returned in slices of this many rows, to bound the workers' memory.
SLICE_ROWS = 1024

Compute = Callable[[pa.RecordBatch], "list[pa.Array]"]


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to SLICE_ROWS rows: texts are long, and each task holds several batches."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= SLICE_ROWS:
        spark.conf.set(setting, str(SLICE_ROWS))


def with_columns(df: DataFrame, start: Callable[[], Compute], fields: Sequence[T.StructField],
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Append the columns ``fields`` to ``df``, computed batch by batch without a shuffle.

    ``start`` runs once per task and returns the function that maps a batch to
    one array per field. ``keep`` names the input columns to return (default:
    all). An input column whose name equals a new one, in any case of letters,
    is replaced by it.
    """
    bound_batches(df.sparkSession)
    names = [f.name for f in fields]
    taken = {n.lower() for n in names}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    schema = T.StructType([df.schema[c] for c in kept] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for whole in batches:
            for begin in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(begin, SLICE_ROWS)
                arrays = [batch.column(batch.schema.get_field_index(c)) for c in kept]
                yield pa.RecordBatch.from_arrays(arrays + compute(batch), names=kept + names)
        # Workers outlive the task; what it used goes back to the machine.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The strings of one column; null becomes the empty text."""
    return [t or "" for t in batch.column(batch.schema.get_field_index(column)).to_pylist()]
