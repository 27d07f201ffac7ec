"""Arrow batches as Python bytes, in slices that bound a task's memory."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = 2 << 20


def text_slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The rows of all batches in slices of about limit bytes of text, one row at least.

    Each slice comes with the UTF-8 bytes of its text column, null as empty.
    """
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column("text")).fill_null(0).to_pylist()
        start = held = 0
        for end, size in enumerate([*sizes, limit]):
            if end > start and (held + size > limit or end == len(sizes)):
                rows = batch.slice(start, end - start)
                yield rows, rows.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
                start, held = end, 0
            held += size


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Sorted rows in batches that split no group, with the offsets at which groups begin and end.

    keys are integer columns. Only the last group of a batch is held back for the next one.
    """
    held = None
    for batch in chain(batches, [None]):
        if batch is None or held is None:
            rows = held if batch is None else batch
        else:
            rows = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if rows is None or not len(rows):
            continue
        new = np.ones(len(rows) + 1, dtype=bool)
        columns = [rows.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new[1:-1] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
        bounds = np.flatnonzero(new)
        held = None
        if batch is not None:
            held, rows, bounds = rows.slice(bounds[-2]), rows.slice(0, bounds[-2]), bounds[:-1]
        if len(rows):
            yield rows, bounds
