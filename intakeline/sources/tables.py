"""Named Parquet tables under one folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COMPLAINT_RECORDS = "complaint_records"
API_RESPONSES = "api_responses"
LANDING_FILES = "landing_files"
LOAD_LEDGER = "load_ledger"
DATE_RANGES = "date_ranges"
PENDING_COMPLAINTS = "pending_complaints"
COLUMN_ROLES = "column_roles"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; an empty one before the first write."""
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(empty.columns)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
