"""Validation jobs over the complaint store.

The store is profiled in one pass; each column is kept, or rejected as a fixed
unwanted column or as too sparse; required columns are checked before anything
is written; then the rejected and accepted column sets are written.  Every row
is validated: sampling is a separate, explicit job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.contract import CATEGORY_FEATURES, TARGET
from intakeline.functions.columns import col
from intakeline.functions.dates import received_month
from intakeline.operators import profiling, quality, split
from intakeline.plans.common import all_columns, contract, record_columns, store
from intakeline.session import run_folder
from intakeline.sources.tables import COMPLAINT_RECORDS, PENDING_COMPLAINTS, read_table


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, missing rows and missing percentage of every store column."""
    df = store(spark, folder)
    return profiling.missing_report(df, all_columns(df))


def column_verdicts(spark: SparkSession, folder: str, threshold: float = profiling.DEFAULT_THRESHOLD) -> DataFrame:
    """Each record column's verdict: 'unwanted', 'too_sparse' or 'keep'."""
    df = store(spark, folder)
    return profiling.column_verdicts(df, contract(spark, folder), record_columns(df), threshold)


def cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values per store column, NULL counted as one."""
    df = store(spark, folder)
    return profiling.cardinality_profile(df, all_columns(df))


def approx_cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct values per store column, for wide tables."""
    df = store(spark, folder)
    return profiling.approx_cardinality_profile(df, all_columns(df))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the store."""
    df = store(spark, folder)
    return profiling.table_shape(df.select(*[col(c) for c in all_columns(df)]))


def require_columns(spark: SparkSession, folder: str, mode: str = "train") -> DataFrame:
    """Whether each column required for training (or prediction) is present and usable."""
    df = store(spark, folder)
    c = contract(spark, folder)
    verdicts = profiling.column_verdicts(df, c, record_columns(df))
    return quality.require_columns(df, verdicts, c, mode)


def _split_lists(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str], list[str]]:
    df = store(spark, folder)
    verdicts = profiling.column_verdicts(df, contract(spark, folder), record_columns(df)).collect()
    accepted, rejected = split.split_by_verdict(verdicts)
    return df, accepted, rejected


def rejected_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every store row with only its rejected columns and the reason message."""
    df, _, rejected = _split_lists(spark, folder)
    return split.rejected_columns(df, rejected)


def accepted_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every store row with only the columns that pass validation."""
    df, accepted, _ = _split_lists(spark, folder)
    return split.accepted_columns(df, accepted)


def missing_rows(spark: SparkSession, folder: str, column: str = "state") -> DataFrame:
    """Store rows where ``column`` is NULL."""
    return split.missing_rows(store(spark, folder), column)


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The reproducible 10% keyed sample of the store."""
    return split.sample_rows(store(spark, folder))


def sample_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Column verdicts computed on the keyed sample only."""
    df = store(spark, folder)
    return profiling.column_verdicts(split.sample_rows(df), contract(spark, folder), record_columns(df))


def missing_report_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The missing report of the record columns for each received month."""
    df = store(spark, folder)
    return profiling.grouped_missing_report(df, received_month("date_received"), "received_month", record_columns(df))


def missing_report_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The missing report of the record columns for each landing batch."""
    df = store(spark, folder)
    return profiling.grouped_missing_report(df, F.col("source_file"), "source_file", record_columns(df))


def verdict_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose verdict in some received month differs from the overall verdict."""
    df = store(spark, folder)
    return quality.verdict_drift(df, received_month("date_received"), "received_month", record_columns(df), contract(spark, folder))


def type_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Present values failing each column's declared type."""
    return quality.type_conformance(store(spark, folder), contract(spark, folder))


def unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows whose received or sent date cannot be read as a timestamp."""
    return quality.unparseable_dates(store(spark, folder))


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of each value of the three categorical features."""
    return quality.category_frequencies(store(spark, folder), list(CATEGORY_FEATURES))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of the dispute label and which values can train."""
    return quality.label_balance(store(spark, folder), TARGET)


class ValidationError(RuntimeError):
    """A required column is absent or too sparse; nothing was written."""


def validate_store(
    df: DataFrame,
    contract_,
    output_folder: str,
    threshold: float = profiling.DEFAULT_THRESHOLD,
    keep_key: bool = False,
) -> DataFrame:
    """Profile ``df``, check required columns, then write rejected and accepted columns.

    The profile is one scan and comes back to the driver as one row per column;
    the two writes are one scan each.  A required column that is absent or too
    sparse raises ``ValidationError`` before anything is written.  The accepted
    set is written first, with ``errorifexists``: a repeated run fails there, before
    it could append its rejected rows again.
    """
    spark = df.sparkSession
    columns = record_columns(df)
    report = profiling.column_verdicts(df, contract_, columns, threshold).collect()
    verdicts = {r["column_name"]: r["verdict"] for r in report}
    problems = []
    for name in contract_.required:
        if name not in df.columns:
            problems.append(f"{name}: absent")
        elif verdicts.get(name) == "too_sparse":
            problems.append(f"{name}: too sparse")
    if problems:
        raise ValidationError("required columns failed: " + ", ".join(problems) + f"; found {df.columns}")
    accepted, rejected = split.split_by_verdict(report, keep_key)
    split.accepted_columns(df, accepted).write.mode("errorifexists").parquet(f"{output_folder}/accepted_data")
    split.rejected_columns(df, rejected).write.mode("append").parquet(f"{output_folder}/rejected_data")
    rows = [
        (
            r["column_name"],
            r["total_row"],
            r["missing_row"],
            r["missing_percentage"],
            r["verdict"],
            "accepted" if r["verdict"] == "keep" else "rejected",
        )
        for r in report
    ]
    return spark.createDataFrame(
        rows,
        "column_name string, total_row bigint, missing_row bigint, missing_percentage double, verdict string, destination string",
    )


def run_validation(spark: SparkSession, folder: str, output_folder: str | None = None) -> DataFrame:
    """Validate the whole store and write its accepted and rejected columns under a run folder."""
    return validate_store(
        store(spark, folder), contract(spark, folder), output_folder or run_folder(spark, "validation")
    )


# Text columns whose values act as categories.
VARIANT_COLUMNS = [
    "product", "company", "state", "company_response", "consumer_consent_provided",
    "submitted_via", "timely", "consumer_disputed",
]


def category_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category spellings that differ only in case, spacing or apostrophes: cleaning rules to write
    before indexing, since each spelling otherwise becomes its own category."""
    return quality.category_variants(store(spark, folder), VARIANT_COLUMNS)


# Categories that cleaning rules cover; the label exists in the store only.
CLEANED_COLUMNS = [
    "company", "product", "issue", "state", "company_response", "consumer_consent_provided", "submitted_via", "consumer_disputed",
]


def category_cleaning_rules(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The canonical spelling of each stray category value, so that variants stop being unseen values.

    Writes the rules, and both the store and the pending complaints with the rules
    applied, under ``output``; returns the rules, read back.
    """
    base = output or run_folder(spark, "category_cleaning")
    stored, pending = store(spark, folder), read_table(spark, folder, PENDING_COMPLAINTS)
    quality.cleaning_rules(stored, pending, CLEANED_COLUMNS).write.parquet(f"{base}/rules")
    rules = spark.read.parquet(f"{base}/rules")
    for name, table in ((COMPLAINT_RECORDS, stored), (PENDING_COMPLAINTS, pending)):
        quality.apply_cleaning_rules(table, rules, CLEANED_COLUMNS).write.parquet(f"{base}/{name}")
    return rules


def dispute_rate_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Dispute rate of labelled complaints per company, and each company's share of the labels."""
    return quality.dispute_rate_by(store(spark, folder), "company")
