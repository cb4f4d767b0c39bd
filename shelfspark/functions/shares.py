"""How many tasks share the rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task sorts or groups at once.
ROWS = 300_000


def tasks_for(rows: DataFrame) -> int:
    """Tasks that take about ROWS rows each, so that a task's memory does not grow with the table.

    The session's number of shuffle partitions is the same for every table, however large.
    """
    return rows.count() // ROWS + 1
