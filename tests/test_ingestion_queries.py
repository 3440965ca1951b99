import pytest

from intakeline.plans import ingestion
from tests.oracle import assert_same, sql_text

QUERIES = [
    "quarantine_responses",
    "window_fetch_outcomes",
    "exhausted_windows",
    "rerun_failed_windows",
    "unwrap_records",
    "build_ledger_rows",
    "read_landing",
    "corrupt_landing_files",
    "landing_schema_drift",
    "empty_batches",
]


def test_repeated_runs_enter_ledger_and_quarantine_once(spark, tables, scratch):
    for _ in range(2):
        ledger = ingestion.build_ledger_rows(spark, tables, output=scratch)
        corrupt = ingestion.corrupt_landing_files(spark, tables, output=f"{scratch}/corrupt")
    assert_same(ledger, tables, sql_text("build_ledger_rows"))
    assert_same(corrupt, tables, sql_text("corrupt_landing_files"))
    assert not spark.read.parquet(f"{scratch}/store").isEmpty()
    assert spark.read.parquet(f"{scratch}/corrupt").where("length(content) = n_chars").count() == corrupt.count()
