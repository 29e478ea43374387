"""How rows are dealt out to tasks, so that a task's memory does not grow with the input.

Spark combines rows of equal keys where it reads them and again after the shuffle, in a
number of tasks that does not follow the input.  Where hardly two rows are equal, both hold a
table as large as the rows that they get.  Rows that are dealt out first are combined once, in
more tasks the more rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: About so many rows go to a task.
ROWS_PER_TASK = 500_000


def deal(df: DataFrame, rows: int, *columns: str, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """`df`, of about `rows` rows, with those that are equal in `columns` in one task."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, rows // per_task), *columns)
