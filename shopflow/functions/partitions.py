"""How many partitions a shuffle needs to keep its tasks small."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def partitions_for(rows: DataFrame) -> int:
    """As many partitions as give each about ``ROWS_PER_TASK`` of the rows, which are counted.

    The memory that a task needs to sort or group its rows then stays the same however many rows
    there are and whatever the session's number of shuffle partitions.
    """
    return max(1, -(-rows.count() // ROWS_PER_TASK))
