"""How rows are dealt out over tasks that hold them in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.schemas import PAIR

#: Most rows that a task gets on average. Sorting or grouping so many takes about 100 MB.
ROWS_PER_TASK = 250_000


def by_pair(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` dealt out by store and product, with more parts the more rows there are.

    Sales rows take a few bytes each in a shuffle but over a hundred in memory, so
    parts that Spark sizes by shuffled bytes would be far too large. ``rows``
    are counted, which is quick for a stored table.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // rows_per_task))
    return rows.repartition(parts, *PAIR)
