"""Shuffle many small fixed-size records as packed arrays, one binary value per bucket.

A shuffle of hundreds of millions of rows spends most of its time and space on the rows themselves.
Here a task sends one binary value for each bucket it has records for, and the task that gathers a
bucket sees its records as one numpy array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "bucket int, data binary"


def pack(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that occurs, with its records stored byte by byte of each field.

    Bytes of one kind stand together, so the leading zeros of small numbers compress to nothing.
    """
    order = np.argsort(buckets, kind="stable")
    records, buckets = records[order], buckets[order]
    cuts = np.flatnonzero(np.diff(buckets)) + 1
    parts = np.split(records, cuts) if len(records) else []
    data = [b"".join(_bytes(p[f]).T.tobytes() for f in p.dtype.names) for p in parts]
    names = buckets[np.concatenate([[0], cuts]).astype(np.int64)] if len(records) else buckets
    return pa.RecordBatch.from_arrays(
        [pa.array(names.astype(np.int32)), pa.array(data, pa.binary())], ["bucket", "data"])


def _bytes(values: np.ndarray) -> np.ndarray:
    """A row of bytes for each value."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1)


def unpack(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """The records of all rows of a bucket."""
    values = [v.as_py() for v in table.column("data")]
    out = np.empty(sum(map(len, values)) // dtype.itemsize, dtype)
    at = 0
    for value in values:
        n, offset = len(value) // dtype.itemsize, 0
        for name in dtype.names:
            size = dtype[name].itemsize
            part = np.frombuffer(value, np.uint8, n * size, offset).reshape(size, n)
            out[name][at:at + n] = np.ascontiguousarray(part.T).view(dtype[name])[:, 0]
            offset += n * size
        at += n
    return out


def scatter(df: DataFrame, records: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]) -> DataFrame:
    """Rows of packed records from `records`, which gives (records, buckets) for Arrow batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, buckets in records(batches):
            if len(found):
                yield pack(found, buckets)

    return df.mapInArrow(run, SCHEMA)


def gather(packed: DataFrame, dtype: np.dtype, settle: Callable[[np.ndarray], dict],
           schema: str) -> DataFrame:
    """Apply `settle` to all records of each bucket; it returns columns as arrays by name."""

    def run(table: pa.Table) -> pa.Table:
        return pa.table(settle(unpack(table, dtype)))

    return packed.groupBy("bucket").applyInArrow(run, schema)
