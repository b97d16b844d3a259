"""Arrow batches in slices of bounded text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

ROWS = 500
BYTES = 4_000_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Let queries of this session hand Python at most ``ROWS`` rows at once.

    By default these are 10,000, and executors hold each batch of whole texts several times, in
    the JVM and in their Python workers. A smaller limit stays. Spark reads the setting when a
    query runs, so it has to last until then.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= ROWS:
        spark.conf.set(BATCH_ROWS, str(ROWS))


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices that end once their texts reach ``BYTES``."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        filled = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = filled[start - 1] if start else 0
            stop = min(start + ROWS, int(np.searchsorted(filled, before + BYTES)) + 1, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
