"""Embedding columns as numbers that tasks can compute with."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is whole: not null, not empty, and without null, NaN or infinite entries.

    Vectors of another length than the most common one (the greater, if two are equally common)
    lack entries or have too many, and are left out.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    whole = rows.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    lengths = whole.groupBy(F.size(vector).alias("length")).agg(F.count("*").alias("n"))
    common = lengths.agg(F.max_by("length", F.struct("n", "length"))).first()[0]
    return whole.where(F.size(vector) == F.lit(common))


def scaled(vector: Column, scale: int) -> Column:
    """Whole numbers floor(scale * entry) of a vector, computed as doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists of numbers as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
