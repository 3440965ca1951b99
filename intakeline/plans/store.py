"""Jobs over the appended complaint store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.contract import RECORD_FIELDS
from intakeline.operators import buckets, responses
from intakeline.operators import store as ops
from intakeline.operators.appending import by_month_files
from intakeline.plans.common import store
from intakeline.session import run_folder
from intakeline.sources.batches import PLACE, read_batches, write_batches
from intakeline.sources.tables import API_RESPONSES, LANDING_FILES, read_table

#: Fields that later versions of the exporter added.
ADDED_FIELDS = ("consumer_age_band",)


def read_store(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store each landing file as a batch in its own layout, then read the whole store as one table."""
    base = output or run_folder(spark, "batches")
    write_batches(read_table(spark, folder, LANDING_FILES), f"{base}/store", f"{base}/staging", ADDED_FIELDS)
    stored = read_batches(spark, f"{base}/store")
    absent = [F.lit(None).cast("string").alias(name) for name in ADDED_FIELDS if name not in stored.columns]
    return stored.select("*", *absent).select(*PLACE, *RECORD_FIELDS, *ADDED_FIELDS)


def upsert_latest_version(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Current state of each complaint, from a table that takes in the store's new loads.

    With the same ``output``, a later run merges only what was loaded since, and rewrites only
    the hash buckets of those complaints.
    """
    target = output or run_folder(spark, "current_state")
    buckets.merge_current_state(store(spark, folder), target)
    return buckets.current_state(spark, target)


def dedupe_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows with exact copies collapsed, counting the copies."""
    return ops.exact_copies(store(spark, folder))


def conflicting_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that changed between a complaint's first and last loaded versions."""
    return ops.changed_fields(store(spark, folder))


def boundary_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints stored twice because adjacent windows share their date."""
    return ops.boundary_duplicates(store(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Records that arrived in a batch whose window starts after their received date."""
    return ops.late_arrivals(store(spark, folder))


def intake_volume_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints received per ISO week and weekday, with the share arriving late: the load that fetch windows carry."""
    return ops.weekly_volume(store(spark, folder))


def reconcile_store(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints that the service answered but ingestion lost, and revisions that the store never took over."""
    answered = responses.unwrap_records(read_table(spark, folder, API_RESPONSES), keep=["fetched_at"])
    return ops.reconcile(answered, store(spark, folder))


def partition_store_by_month(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rewrite the store partitioned by received month and report each partition.

    One shuffle arranges rows by month with the rebalance hint, so adaptive
    execution writes files of the advisory size: a busy month is split over
    several tasks and small months are merged.  The report is read back from
    the written store.
    """
    target = output or f"{run_folder(spark, 'store_by_month')}/complaints"
    by_month = ops.with_received_month(store(spark, folder))
    by_month_files(by_month).write.mode("errorifexists").partitionBy("received_month").parquet(target)
    # Read back with the written schema so month names are never re-typed by inference.
    return ops.month_summary(spark.read.schema(by_month.schema).parquet(target))
