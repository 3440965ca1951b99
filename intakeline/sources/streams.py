"""Streaming sources: tables and folders read incrementally.

A file stream remembers in its checkpoint which files it has read, so a
restarted query reads only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intakeline.sources.files import as_texts
from intakeline.sources.tables import table_path


def _exact_glob(path: str) -> str:
    """A glob matching exactly ``path``: a stream source needs a folder or a pattern, not a file name."""
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, or one file) with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet`` (a file or a folder of files)."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    return parquet_stream(spark, _exact_glob(path), schema, max_files_per_trigger)


def landing_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landing JSON files as rows (file_id, file_name, written_at, content), one row per file."""
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return as_texts(reader.load(folder)).select(F.xxhash64("path").alias("file_id"), "file_name", "written_at", "content")
