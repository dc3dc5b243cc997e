"""Running a function over Arrow batches of a text table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Batch = pa.RecordBatch


def map_batches(df: DataFrame, function: Callable[[Batch], Batch | None], schema: str) -> DataFrame:
    """``df`` with ``function`` applied to every Arrow batch; None adds no rows."""

    def run(batches: Iterator[Batch]) -> Iterator[Batch]:
        for batch in batches:
            if batch.num_rows and (out := function(batch)) is not None:
                yield out

    return df.mapInArrow(run, schema)


def with_row_key(df: DataFrame) -> DataFrame:
    """Adds ``_row``, a 64-bit hash of doc_id and text by which later steps find the row again.

    It comes from the row alone, so a recomputed task gives the same keys. Rows equal in both
    columns share a key and are treated alike.
    """
    return df.withColumn("_row", F.xxhash64("doc_id", "text"))


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values``, one for each count, as a list column."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
