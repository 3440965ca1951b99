"""Landing files: the JSON arrays of records written per fetch window.

A landing table has one row per file: (file_id, file_name, written_at, content).
A content is readable when it is a JSON array whose elements are all objects.
Records are read with the declared record schema, never by per-file inference,
so an extra field or a numeric zip code cannot change the table's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeline.contract import RECORD_FIELDS
from intakeline.functions.json_records import is_json, is_object, json_elements, json_fields, json_type_name, record_of


def parsed(landing: DataFrame) -> DataFrame:
    """Add ``elements`` (the parsed array or NULL) and ``readable``; a table that has them is returned as it is."""
    if {"elements", "readable"} <= set(landing.columns):
        return landing
    p = landing.withColumn("elements", json_elements("content"))
    readable = F.col("elements").isNotNull() & F.coalesce(F.forall("elements", is_object), F.lit(False))
    return p.withColumn("readable", readable)


def read_records(landing: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of every readable file: file_id, file_name, ``keep`` extras, position, record fields."""
    extras = list(keep or [])
    p = parsed(landing).where(F.col("readable"))
    exploded = p.select("file_id", "file_name", *extras, F.posexplode("elements").alias("position", "element"))
    records = exploded.select(
        "file_id", "file_name", *extras, F.col("position").cast("int").alias("position"), record_of(F.col("element")).alias("r")
    )
    return records.select("file_id", "file_name", *extras, "position", *[F.col(f"r.{name}").alias(name) for name in RECORD_FIELDS])


def corrupt_files(landing: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Unreadable files with a reason: 'unparseable', 'not_array' or 'bad_element'; ``keep`` adds columns."""
    p = parsed(landing).where(~F.col("readable"))
    reason = (
        F.when(F.col("elements").isNotNull(), F.lit("bad_element"))
        .when(is_json("content"), F.lit("not_array"))
        .otherwise(F.lit("unparseable"))
    )
    return p.select("file_id", "file_name", "written_at", reason.alias("reason"), F.length("content").cast("bigint").alias("n_chars"), *(keep or []))


def schema_drift(landing: DataFrame) -> DataFrame:
    """Per readable file: fields outside the record schema or holding non-string JSON."""
    p = parsed(landing).where(F.col("readable"))
    elements = p.select("file_id", "file_name", F.posexplode("elements").alias("position", "element"))
    fields = elements.select("file_id", "file_name", "position", F.explode(json_fields(F.col("element"))).alias("field", "value"))
    typed = fields.select("file_id", "file_name", "position", "field", json_type_name(F.col("value")).alias("json_type"))
    drift = typed.where(
        F.col("json_type").isNotNull() & (~F.col("field").isin(list(RECORD_FIELDS)) | (F.col("json_type") != "string"))
    )
    return drift.groupBy("file_id", "file_name", "field", "json_type").agg(
        F.count_distinct("position").cast("bigint").alias("n_elements")
    )


def empty_files(landing: DataFrame) -> DataFrame:
    """Files holding an empty JSON array."""
    p = parsed(landing)
    return p.where(F.col("elements").isNotNull() & (F.size("elements") == 0)).select(
        F.lit("landing").alias("source"), F.col("file_id").alias("id"), F.col("file_name").alias("name")
    )
