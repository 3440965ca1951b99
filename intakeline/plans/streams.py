"""Streaming jobs over the tables, each run until the input available now is processed.

Each job keeps its checkpoint and output in a run folder of its own under the
shared folder; passing the same folders again resumes where the last run
stopped.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from intakeline.plans.common import contract, store
from intakeline.plans.model import check_prediction_columns, saved_model
from intakeline.session import run_folder
from intakeline.sources.streams import table_stream
from intakeline.sources.tables import API_RESPONSES, COMPLAINT_RECORDS, LANDING_FILES, PENDING_COMPLAINTS, read_table
from intakeline.streaming import jobs


def stream_landing_to_store(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream landing files into the store with a keyed append; return the appended complaints."""
    base = work or run_folder(spark, "landing_stream")
    files = table_stream(spark, folder, LANDING_FILES)
    q = jobs.landing_to_store_stream(files, store(spark, folder), f"{base}/store", f"{base}/quarantine", f"{base}/checkpoint")
    jobs.run_to_end(q)
    return jobs.appended_records(spark, f"{base}/store")


def stream_quarantine_responses(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream fetch answers and append the bad ones to the dead-letter table."""
    base = work or run_folder(spark, "quarantine_stream")
    jobs.run_to_end(jobs.quarantine_stream(table_stream(spark, folder, API_RESPONSES), f"{base}/dead_letter", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/dead_letter")


def stream_missing_report(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Keep the store's missing report current while its records stream in."""
    base = work or run_folder(spark, "missing_report_stream")
    jobs.run_to_end(jobs.missing_report_stream(table_stream(spark, folder, COMPLAINT_RECORDS), f"{base}/report", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/report")


def stream_score_complaints(spark: SparkSession, folder: str, work: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Score queued complaints in a stream with the saved model; each is scored once."""
    base = work or run_folder(spark, "score_stream")
    check_prediction_columns(read_table(spark, folder, PENDING_COMPLAINTS), contract(spark, folder).required_for_prediction)
    model = PipelineModel.load(model_dir) if model_dir else saved_model(spark, folder)
    q = jobs.score_stream(table_stream(spark, folder, PENDING_COMPLAINTS), model, f"{base}/scored", f"{base}/checkpoint")
    jobs.run_to_end(q)
    return spark.read.parquet(f"{base}/scored")
