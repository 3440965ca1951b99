"""A complaint store whose batches need not agree in their columns or types.

Each batch is stored as it came: with the fields that occur in its records, and with a field of
whole numbers as a number.  Parquet can't read such files as one table: the columns of one
file would hide those of another, or the read would fail on a number where text is expected.  So
batches of one layout share a folder, and the store is read layout by layout, everything as text.

There are as many layouts as versions of the exporter, a handful.  They are all that reaches
the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.contract import RECORD_FIELDS
from intakeline.functions.json_records import integer_fields, record_of
from intakeline.operators.landing import parsed
from intakeline.sources.tables import read_written

#: Where a record came from.
PLACE = ("file_id", "position")


def write_batches(landing: DataFrame, path: str, staging: str, extra: tuple[str, ...]) -> None:
    """Append every readable landing file as a batch of its own; ``extra`` are fields beyond the record schema.

    ``staging`` is a new folder for the records between parsing and storing.
    """
    spark, names = landing.sparkSession, (*RECORD_FIELDS, *extra)
    elements = parsed(landing).where("readable").select("file_id", F.posexplode("elements").alias("position", "element"))
    records = elements.select(
        *PLACE, record_of(F.col("element"), extra).alias("r"), F.json_object_keys("element").alias("present"),
        integer_fields(F.col("element"), names).alias("integers"),
    )
    records.write.parquet(f"{staging}/records")
    records = spark.read.parquet(f"{staging}/records")

    def kind(name: str):
        texts = F.count(f"r.{name}") - F.count_if(F.array_contains("integers", name))
        whole = (texts == 0) & (F.count(f"r.{name}") > 0)
        return F.when(F.bool_or(F.array_contains("present", name)), F.when(whole, f"`{name}` bigint").otherwise(f"`{name}` string"))

    batches = records.groupBy("file_id").agg(F.concat_ws(", ", *[kind(name) for name in names]).alias("fields"))
    batches = batches.withColumn("layout", F.md5("fields"))
    batches.write.parquet(f"{staging}/batches")
    batches = spark.read.parquet(f"{staging}/batches")
    sorted_out = records.select(*PLACE, "r").join(batches.select("file_id", "layout"), "file_id")
    sorted_out.write.partitionBy("layout").parquet(f"{staging}/by_layout")
    for layout, fields in batches.select("layout", "fields").distinct().collect():
        own = spark.read.parquet(f"{staging}/by_layout/layout={layout}")
        columns = [f"CAST(r.{name} AS {kind}) AS {name}" for name, kind in (f.rsplit(" ", 1) for f in fields.split(", ") if f)]
        own.selectExpr(*PLACE, *columns).write.mode("append").parquet(f"{path}/layout={layout}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Every stored record: where it came from, the record fields, then any further column a batch has, as text.

    A column that a batch lacks is NULL there.  The result doesn't depend on the order of batches.
    """
    layouts = sorted(r.layout for r in read_written(spark, path, "layout string").distinct().collect())
    table = spark.createDataFrame([], "file_id bigint, position int, " + ", ".join(f"{n} string" for n in RECORD_FIELDS))
    for layout in layouts:
        part = spark.read.parquet(f"{path}/layout={layout}")
        columns = [F.col(f"`{c}`").cast("string").alias(c) for c in part.columns if c not in PLACE]
        table = table.unionByName(part.select(*PLACE, *columns), allowMissingColumns=True)
    further = sorted(set(table.columns) - {*PLACE, *RECORD_FIELDS})
    return table.select(*PLACE, *RECORD_FIELDS, *further)
