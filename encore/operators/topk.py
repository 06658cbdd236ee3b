"""Which part of an ordered table holds its first n rows.

A plain top-k sends the best n rows of every scan task to one final task.
Counting rows per range of the sort key first lets the scan skip all ranges
beyond the n-th row, so the final task gets little more than n rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def last_needed(counts: DataFrame, column: str, n: int) -> int | None:
    """The range in which the ``n``-th row lies, or None when all ranges are needed.

    ``counts`` has one row (``column``, n) per range; a null range comes first.
    It is read in order only as far as needed, and the caller bounds the
    number of ranges by the width it gives them.
    """
    seen = 0
    for row in counts.orderBy(column).toLocalIterator():
        seen += row["n"]
        if seen >= n and row[column] is not None:
            return row[column]
    return None
