"""Splitting batches of texts into words without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in groups of about this many characters, to bound memory.
GROUP_CHARS = 1_000_000


def split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the number of words of each text.

    Words are runs of anything but blank and the controls tab to carriage
    return; a null text has none.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(column, ""))
    flat, owner = pc.list_flatten(parts), pc.list_parent_indices(parts).to_numpy()
    filled = pc.greater(pc.binary_length(flat), 0)
    counts = np.bincount(owner[filled.to_numpy(zero_copy_only=False)], minlength=len(column))
    return flat.filter(filled), counts


def groups(column: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of a text column of about GROUP_CHARS each; one long text may exceed it."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    begin, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > GROUP_CHARS:
            yield column.slice(begin, i - begin)
            begin, total = i, 0
        total += size
    yield column.slice(begin)
