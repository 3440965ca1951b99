"""Jobs over fetch answers and landing files."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.operators import appending, landing, responses
from intakeline.plans.common import store
from intakeline.plans.landing_store import append_new
from intakeline.session import run_folder
from intakeline.sources.tables import API_RESPONSES, LANDING_FILES, read_table, read_written


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, API_RESPONSES)


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING_FILES)


def quarantine_responses(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Bad fetch answers with reason and wait hint, appended to the dead-letter table at ``output``.

    An answer that the table holds already isn't appended again.  Returns the table.
    """
    target = output or f"{run_folder(spark, 'quarantine')}/responses"
    bad = responses.quarantine(_responses(spark, folder))
    bad.join(read_written(spark, target, "response_id bigint"), "response_id", "left_anti").write.mode("append").parquet(target)
    return spark.read.schema(bad.schema).parquet(target)


def window_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, last status, success and record count of each window fetch in a run."""
    return responses.window_outcomes(_responses(spark, folder))


def exhausted_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows that failed every attempt up to the limit, for the dead-letter record."""
    return responses.exhausted_windows(_responses(spark, folder))


def rerun_failed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows still lacking a good answer across all runs."""
    return responses.windows_to_refetch(_responses(spark, folder))


def unwrap_records(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint records carried by good fetch answers."""
    return responses.unwrap_records(_responses(spark, folder))


def build_ledger_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Append the new complaints of all runs to ``output/store``, and only then each run's row to ``output/ledger``.

    A run's checkpoint stops at its first failed window.  A run that the ledger holds already
    isn't entered again.  Returns the ledger.
    """
    base = output or run_folder(spark, "run_ledger")
    answers = responses.classified(_responses(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = responses.unwrap_records(answers, keep=["fetched_at"])
        best = appending.first_versions(records, ["fetched_at", "response_id", "position"], ["batch_name"])
        append_new(best, store(spark, folder), f"{base}/store", F.concat("batch_name", F.lit(".json")))
        rows = responses.ledger_rows(answers)
        entered = read_written(spark, f"{base}/ledger", "run_id string")
        rows.join(entered, rows["run_id"].eqNullSafe(entered["run_id"]), "left_anti").write.mode("append").parquet(f"{base}/ledger")
    finally:
        answers.unpersist()
    return spark.read.schema(rows.schema).parquet(f"{base}/ledger")


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """All records of readable landing files, with the file they came from."""
    return landing.read_records(_landing(spark, folder))


def corrupt_landing_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Landing files that cannot be read as an array of record objects, set aside with their text at ``output``.

    A file that is set aside already isn't added again.  Returns the files without their text.
    """
    target = output or f"{run_folder(spark, 'quarantine')}/landing_files"
    corrupt = landing.corrupt_files(_landing(spark, folder), keep=["content"])
    corrupt.join(read_written(spark, target, "file_id bigint"), "file_id", "left_anti").write.mode("append").parquet(target)
    return spark.read.schema(corrupt.schema).parquet(target).drop("content")


def landing_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields outside the record schema, or holding non-string JSON, per landing file."""
    return landing.schema_drift(_landing(spark, folder))


def empty_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Good answers and landing files that carry no records."""
    return responses.empty_answers(_responses(spark, folder)).unionByName(landing.empty_files(_landing(spark, folder)))
