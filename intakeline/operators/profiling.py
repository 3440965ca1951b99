"""Column profiles of a table: missing values, verdicts and distinct counts.

Every profile is one aggregation over the data.  Counts for all columns are
computed together, so the table is scanned once whatever its width, and only a
row per column comes out.  Missing means SQL NULL only: '' and 'N/A' are values.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeline.contract import TableContract
from intakeline.functions.columns import col

DEFAULT_THRESHOLD = 0.3


def _present_counts(names: list[str]) -> list[Column]:
    return [F.count(col(name)).alias(f"present_{i}") for i, name in enumerate(names)]


def _long_form(wide: DataFrame, names: list[str], keys: list[str]) -> DataFrame:
    """Turn one row per group of ``present_<i>`` counts into one row per (group, column)."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"present_{i}").alias("present")) for i, name in enumerate(names)])
    ).alias("p")
    return wide.select(*keys, "total_row", pairs).select(*keys, "p.column_name", "total_row", "p.present")


def percentage(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` as a double; NULL when ``whole`` is 0."""
    return F.when(whole > 0, (part * 100).cast("double") / whole)


def missing_report(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: total_row, missing_row, missing_percentage (one scan)."""
    names = list(columns) if columns is not None else df.columns
    wide = df.agg(F.count(F.lit(1)).alias("total_row"), *_present_counts(names))
    return _with_missing(_long_form(wide, names, []), [])


def grouped_missing_report(df: DataFrame, group: Column, group_name: str, columns: list[str]) -> DataFrame:
    """The missing report of ``columns`` for every value of ``group`` (NULL is one group).

    Partial counts are combined map-side, so a hot group costs no more than a
    cold one and the shuffle carries one row per group and partition.
    """
    wide = df.groupBy(group.alias(group_name)).agg(F.count(F.lit(1)).alias("total_row"), *_present_counts(columns))
    return _with_missing(_long_form(wide, columns, [group_name]), [group_name])


def _with_missing(long: DataFrame, keys: list[str]) -> DataFrame:
    missing = (F.col("total_row") - F.col("present")).alias("missing_row")
    out = long.select(*keys, "column_name", F.col("total_row").cast("bigint").alias("total_row"), missing.cast("bigint"))
    return out.withColumn("missing_percentage", percentage(F.col("missing_row"), F.col("total_row")))


def verdict(column_name: Column, missing_row: Column, total_row: Column, unwanted: list[str], threshold: float = DEFAULT_THRESHOLD) -> Column:
    """'unwanted' for fixed columns, else 'too_sparse' above the threshold, else 'keep'.

    The threshold compares exactly (``missing * 100 > threshold * 100 * total`` in
    decimals), so a column exactly at the threshold is kept.  With no rows nothing
    is too sparse.
    """
    limit = F.lit(Decimal(str(threshold)) * 100)
    sparse = (missing_row * 100) > (limit * total_row)
    return (
        F.when(column_name.isin(unwanted) if unwanted else F.lit(False), F.lit("unwanted"))
        .when((total_row > 0) & sparse, F.lit("too_sparse"))
        .otherwise(F.lit("keep"))
    )


def column_verdicts(df: DataFrame, contract: TableContract, columns: list[str], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The missing report of ``columns`` with each column's verdict."""
    report = missing_report(df, columns)
    return report.withColumn(
        "verdict", verdict(F.col("column_name"), F.col("missing_row"), F.col("total_row"), contract.unwanted, threshold)
    )


def cardinality_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct count per column, NULL counted as one value, with the missing percentage.

    Values are unpivoted to (column, value) pairs and counted per pair with a
    map-side partial aggregate, so the shuffle carries each distinct pair once
    per partition and a column with one huge value stays cheap.  The same pass
    gives the NULL and row counts, so the table is scanned once.
    """
    names = list(columns) if columns is not None else df.columns
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("i"), col(n).cast("string").alias("v")) for i, n in enumerate(names)])).alias("p")
    ).select("p.i", "p.v")
    per_value = pairs.groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("i").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("n").alias("total_row"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("missing_row"),
    )
    index = df.sparkSession.createDataFrame(list(enumerate(names)), "i int, column_name string")
    return index.join(per_column, "i", "left").select(
        "column_name",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        percentage(F.col("missing_row"), F.col("total_row")).alias("missing_percentage"),
    )


def approx_cardinality_profile(df: DataFrame, columns: list[str] | None = None, lg_config_k: int = 14) -> DataFrame:
    """Distinct count per column from HLL sketches, NULL counted as one value.

    One pass with one fixed-size sketch per column (2^lg_config_k buckets,
    merged across tasks); lg_config_k = 14 has a relative standard error near
    0.8%, keeping estimates well inside 5%.  Each sketch is one binary buffer,
    so wide tables stay cheap to aggregate.
    """
    names = list(columns) if columns is not None else df.columns
    aggs = []
    for i, name in enumerate(names):
        # The sketch skips empty strings; a fixed prefix keeps '' a countable value
        # and leaves distinct values distinct.
        sketch = F.hll_sketch_agg(F.concat(F.lit("v"), col(name).cast("string")), lg_config_k)
        aggs.append(F.hll_sketch_estimate(sketch).alias(f"d_{i}"))
        aggs.append(F.max(col(name).isNull().cast("int")).alias(f"n_{i}"))
    wide = df.agg(*aggs)
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    (F.col(f"d_{i}") + F.coalesce(F.col(f"n_{i}"), F.lit(0))).cast("double").alias("n_distinct_approx"),
                )
                for i, name in enumerate(names)
            ]
        )
    ).alias("p")
    return wide.select(pairs).select("p.column_name", "p.n_distinct_approx")


def table_shape(df: DataFrame) -> DataFrame:
    """Rows and columns of a table, and whether it is empty."""
    n_columns = len(df.columns)
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        "n_rows", F.lit(n_columns).cast("int").alias("n_columns"), (F.col("n_rows") == 0).alias("is_empty")
    )
