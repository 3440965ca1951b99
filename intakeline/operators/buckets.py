"""Tables in hash buckets of the complaint id, so that a small load touches a small part of them.

* The ids of all stored complaints lie beside the store.  An append reads only the buckets
  of its own ids, and one column instead of the store.
* The current-state table holds the latest version of each complaint.  A merge rewrites only
  the buckets that the new rows fall into.

Both follow the store by its load time: each remembers the last load it has taken in, and takes
in the later ones when it is next used.  That is noted last, so an interrupted run is made up for,
and taking in a load twice changes nothing.  Loads must be stamped in order, by one writer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.contract import KEY, LOAD_COLUMNS, RECORD_FIELDS
from intakeline.operators.store import merge_versions, with_versions
from intakeline.sources.tables import read_written

BUCKETS = 64


def bucket() -> Column:
    return F.pmod(F.xxhash64(KEY), F.lit(BUCKETS)).cast("int")


def _new_loads(store: DataFrame, name: str, notes: str) -> tuple[DataFrame, object]:
    """Rows of ``store`` loaded after the last load noted for ``name``, and the latest of their load times."""
    noted = read_written(store.sparkSession, notes, "store string, loaded_at timestamp")
    last = noted.where(F.col("store") == name).agg(F.max("loaded_at")).first()[0]
    rows = store if last is None else store.where(F.col("loaded_at") > F.lit(last))
    latest = rows.agg(F.max("loaded_at")).first()[0]
    return rows.where(F.col("loaded_at") <= F.lit(latest)), latest


def _note(spark: SparkSession, name: str, latest, notes: str) -> None:
    spark.createDataFrame([(name, latest)], "store string, loaded_at timestamp").coalesce(1).write.mode("append").parquet(notes)


def _touched(rows: DataFrame) -> Column:
    """A condition on the partition column: the buckets of ``rows``, ``BUCKETS`` numbers at most."""
    return F.col("bucket").isin([r.b for r in rows.select(bucket().alias("b")).distinct().collect()])


def index_ids(store: DataFrame, name: str, path: str, keep: tuple[str, ...] = ()) -> None:
    """Add the ids, with the ``keep`` columns, of loads of ``store`` that the id table at ``path`` doesn't have yet."""
    rows, latest = _new_loads(store, name, f"{path}/notes")
    if latest is not None:
        ids = rows.select(KEY, *keep, bucket().alias("bucket")).distinct().hint("rebalance", "bucket").sortWithinPartitions("bucket", KEY)
        ids.write.mode("append").partitionBy("bucket").parquet(f"{path}/ids")
        _note(store.sparkSession, name, latest, f"{path}/notes")


def stored_ids(batch: DataFrame, path: str, keep: str = "") -> DataFrame:
    """Ids of the table at ``path`` in the buckets that ``batch`` touches, with the columns that ``keep`` declares."""
    return read_written(batch.sparkSession, f"{path}/ids", f"{KEY} string, {keep + ', ' if keep else ''}bucket int").where(_touched(batch)).drop("bucket")


def merge_current_state(store: DataFrame, path: str) -> None:
    """Take the new loads of ``store`` into the current-state table at ``path``."""
    spark = store.sparkSession
    rows, latest = _new_loads(store, "store", f"{path}/notes")
    if latest is None:
        return
    new = with_versions(rows)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in new.schema)
    held = read_written(spark, f"{path}/complaints", f"{columns}, bucket int").where(_touched(rows)).drop("bucket")
    merged = merge_versions(held.unionByName(new)).withColumn("bucket", bucket())
    # Each touched bucket is replaced once its new files are complete.
    merged.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{path}/complaints")
    _note(spark, "store", latest, f"{path}/notes")


def current_state(spark: SparkSession, path: str) -> DataFrame:
    """One row per complaint: its latest version and the number of its versions."""
    table = spark.read.parquet(f"{path}/complaints")
    return table.select(*RECORD_FIELDS, *LOAD_COLUMNS, F.size("versions").cast("bigint").alias("n_versions"))
