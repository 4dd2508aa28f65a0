"""Vectors in Arrow columns, read as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_width(vectors: DataFrame, column: str) -> int:
    """The commonest number of entries of a vector in ``column``; of equally common ones the greatest, 0 without rows."""
    found = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("width")).count() \
        .agg(F.max(F.struct("count", "width")).alias("most")).first().most
    return found.width if found else 0


def matrices(batches: Iterator[pa.RecordBatch], column: str, width: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows whose ``column`` holds ``width`` finite numbers, and these numbers as one double matrix, batch by batch.

    A null vector, another length, and null, infinite or undefined entries leave a row out.
    """
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table.filter(pc.fill_null(pc.equal(pc.list_value_length(table[column]), width), False))
        values = pc.list_flatten(table[column]).cast(pa.float64()).to_numpy().reshape(-1, width) if width else np.zeros((0, 0))
        finite = np.isfinite(values).all(axis=1)
        if finite.any():
            yield table.filter(pa.array(finite)), values[finite]
