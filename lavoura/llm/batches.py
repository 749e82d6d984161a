"""Cutting Arrow batches by the size of their texts, so that memory follows bytes, not rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

MOST_BYTES = 8_000_000
MOST_ROWS = 60_000
# Of a batch that Spark hands to a Python worker. Both sides hold it, and keep room for the largest one.
HANDED_OVER = "2m"


def small_batches(spark: SparkSession) -> None:
    """Have this session hand rows to Python in batches of about two megabytes.

    Otherwise a batch has 10,000 rows, which is tens of megabytes of text.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", HANDED_OVER)


def by_bytes(batches: Iterator[pa.RecordBatch], column: int, most: int = MOST_BYTES
             ) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` has about ``most`` bytes, or in one row alone.

    ``column`` holds text or binary values. Slices share the memory of their batch and
    have at most 60,000 rows.
    """
    for b in batches:
        size = pc.fill_null(pc.binary_length(b.column(column)), 0).to_numpy(zero_copy_only=False)
        upto = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        first = 0
        while first < b.num_rows:
            end = int(np.searchsorted(upto, upto[first] + most, side="right")) - 1
            end = min(max(end, first + 1), first + MOST_ROWS, b.num_rows)
            yield b.slice(first, end - first)
            first = end
