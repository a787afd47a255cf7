"""Arrow batches of texts, taken apart so that memory follows a bound and not the longest texts together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000


def text_slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch's rows in order, in slices whose texts hold about ``size`` bytes; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths + 1) // size
    edges = np.r_[0, np.flatnonzero(np.diff(part)) + 1, batch.num_rows] if batch.num_rows else [0]
    for start, end in zip(edges[:-1], edges[1:]):
        yield batch.slice(start, end - start)
