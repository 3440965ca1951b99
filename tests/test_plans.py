"""Physical plans: work stays in the JVM, scans are pruned, filters reach Parquet."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from intakeline.plans import features, ingestion, loading, store, validation

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF", "MapInArrow")

# Read-only jobs: every one must plan without Python on executors.
READ_ONLY = [
    (validation, "missing_report"), (validation, "column_verdicts"), (validation, "cardinality_profile"),
    (validation, "approx_cardinality_profile"), (validation, "missing_report_by_month"), (validation, "type_conformance"),
    (validation, "category_variants"), (ingestion, "quarantine_responses"), (ingestion, "window_fetch_outcomes"),
    (ingestion, "unwrap_records"), (ingestion, "read_landing"), (ingestion, "landing_schema_drift"),
    (ingestion, "build_ledger_rows"), (loading, "calendar_windows"), (loading, "coverage_gaps"),
    (loading, "ledger_gaps"), (loading, "assign_record_windows"), (store, "conflicting_versions"),
    (store, "boundary_duplicates"), (store, "dedupe_exact_rows"), (features, "tfidf"), (features, "scale_features"),
    (features, "one_hot_encode"), (features, "apply_schema"),
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", READ_ONLY, ids=[n for _, n in READ_ONLY])
def test_no_python_on_executors(spark, sf0001, module, name):
    text = plan_text(getattr(module, name)(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in text]


def test_missing_report_is_one_pruned_scan(spark, sf0001):
    text = plan_text(validation.column_verdicts(spark, sf0001))
    scans = [line for line in text.splitlines() if re.match(r"^\(\d+\) Scan parquet", line)]
    assert len(scans) == 1
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "source_file" not in read_schema and "loaded_at" not in read_schema
    assert len([line for line in text.splitlines() if re.match(r"^\(\d+\) Exchange", line)]) == 1


def test_null_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(validation.missing_rows(spark, sf0001))
    assert "PushedFilters: [IsNull(state)]" in text


def test_keyed_append_reads_only_store_ids(spark, sf0001):
    from intakeline.operators import appending, landing

    batch = landing.read_records(spark.read.parquet(f"{sf0001}/landing_files.parquet"), keep=["written_at"])
    best = appending.first_versions(batch, ["written_at", "file_id", "position"], ["file_name"])
    text = plan_text(appending.not_yet_stored(best, spark.read.parquet(f"{sf0001}/complaint_records.parquet")))
    assert "ReadSchema: struct<complaint_id:string>" in text
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters") and "complaint_id" in line]
    assert any("GreaterThanOrEqual(complaint_id" in line and "LessThanOrEqual(complaint_id" in line for line in pushed)


def test_changed_fields_shuffle_only_repeated_complaints(spark, sf0001):
    text = plan_text(store.conflicting_versions(spark, sf0001))
    assert "ReadSchema: struct<complaint_id:string>" in text
    # The texts are filtered by a broadcast before they are grouped.
    assert "BroadcastHashJoin LeftSemi BuildRight" in text
    assert "SortMergeJoin" not in text


def test_keyed_sample_ignores_partitioning(spark, sf0001):
    from intakeline.operators.split import sample_rows

    df = spark.read.parquet(f"{sf0001}/complaint_records.parquet")
    a = sample_rows(df)
    b = sample_rows(df.repartition(7, F.rand(3)))
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0
