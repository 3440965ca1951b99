"""Ranks inside groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_in_groups(rows: DataFrame, group: str, order: list[Column], folder: str, rank: str = "priority") -> DataFrame:
    """``rows`` with their place, from 1, in their ``group`` (NULL is one) by ``order``, which must leave no ties.

    Rows are dealt to tasks in sorted ranges, so a large group spans several of them.  A
    row's place is its place in its range plus the group's rows in the ranges before.
    ``folder`` is a new one for the dealt rows.
    """
    rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    dealt = rows.sparkSession.read.parquet(folder)
    sizes = dealt.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_own")).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_own").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_group", "_own", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range", group).orderBy(*order))
    placed = dealt.withColumn("_place", place)
    both = placed.join(before, (F.col("_range") == F.col("_own")) & F.col(group).eqNullSafe(F.col("_group")))
    return both.select(*rows.columns, (F.col("_before") + F.col("_place")).cast("int").alias(rank))
