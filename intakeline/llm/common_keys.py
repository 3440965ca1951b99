"""Joins with groups of any size: rows of very common keys stay where they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys joined by broadcast.  Every key with more than 1 / COMMON_KEYS of all rows is among them.
COMMON_KEYS = 1000


def with_group_value(rows: DataFrame, groups: DataFrame, by: list[str], value: str, spread: Column) -> DataFrame:
    """``rows`` with the ``value`` of their group, NULL where ``groups`` lacks the key.

    ``groups`` has one row per key: ``by``, ``value`` (never NULL) and ``n``, the rows of the key.
    The largest groups are broadcast.  Their rows get ``spread``, which differs from row to
    row and has the type of the first key column, as their key in the shuffled join of the
    others, and so are shared among all tasks.  The ``by`` columns are left out of the result.
    """
    common = groups.orderBy(F.desc("n")).limit(COMMON_KEYS).select(*by, F.col(value).alias("_common"))
    marked = rows.join(F.broadcast(common), by, "left")
    marked = marked.withColumn(by[0], F.when(F.col("_common").isNull(), F.col(by[0])).otherwise(spread))
    # A spread key that equals a real one does no harm: the value found first counts.
    joined = marked.join(groups.select(*by, F.col(value).alias("_other")), by, "left")
    return joined.withColumn(value, F.coalesce("_common", "_other")).drop(*by, "_common", "_other")
