"""How many tasks a shuffle is dealt out to."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task sorts or groups in memory.
ROWS_PER_TASK = 250_000


def task_count(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Partitions for a shuffle of ``rows``, so that a task's memory stays the
    same however large the table is. Shuffled rows compress well, so their
    compressed size, by which Spark merges partitions, says little about that.
    A stored Parquet table is counted from its files' footers."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // rows_per_task))
