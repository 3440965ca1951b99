"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intakeline.contract import TableContract, contract_from_table, profiled_columns, table_columns
from intakeline.sources.tables import COLUMN_ROLES, COMPLAINT_RECORDS, read_table


def store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COMPLAINT_RECORDS)


def contract(spark: SparkSession, folder: str) -> TableContract:
    return contract_from_table(read_table(spark, folder, COLUMN_ROLES))


def record_columns(df: DataFrame) -> list[str]:
    return profiled_columns(df.columns)


def all_columns(df: DataFrame) -> list[str]:
    """Every column of the store table, without the month partition a written store adds."""
    return table_columns(df.columns)
