"""Arrow batches cut into parts of bounded size, so that a task's memory does not grow with them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text, or list entries, that are worked on at a time, as far as a single row has no more.
PART = 4_000_000


def parts(batches: Iterator[pa.RecordBatch], column: str, most: int = PART) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most about ``most`` bytes or entries of ``column``."""
    for b in batches:
        values = b[column]
        size = values.value_lengths() if pa.types.is_list(values.type) else pc.binary_length(values)
        part = np.cumsum(np.asarray(size.fill_null(0), np.int64)) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(b)]
        yield from (b.slice(i, j - i) for i, j in zip(cuts[:-1], cuts[1:], strict=True) if j > i)
