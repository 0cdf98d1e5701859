"""Batches of texts in parts of a bounded size."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# The function runs in Python workers; its code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def small_slices(batch: pa.RecordBatch, column: str = "text",
                 size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    total = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < batch.num_rows:
        before = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, before + size, side="right")))
        yield batch.slice(low, high - low)
        low = high
