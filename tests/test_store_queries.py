import datetime as dt

import pytest
from pyspark.sql import functions as F

from intakeline.contract import RECORD_FIELDS
from intakeline.operators import store as ops
from intakeline.plans import store
from tests.oracle import assert_same, sql_text

QUERIES = [
    "dedupe_exact_rows",
    "conflicting_versions",
    "boundary_duplicates",
    "late_arrivals",
]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, tables, name):
    assert_same(getattr(store, name)(spark, tables), tables, sql_text(name))


def test_upsert_latest_version(spark, tables, scratch):
    out = store.upsert_latest_version(spark, tables, output=f"{scratch}/current")
    assert_same(out, tables, sql_text("upsert_latest_version"))


def test_partition_store_by_month_round_trip(spark, tables, scratch):
    target = f"{scratch}/by_month"
    report = store.partition_store_by_month(spark, tables, output=target)
    assert_same(report, tables, sql_text("partition_store_by_month"))
    original = spark.read.parquet(f"{tables}/complaint_records.parquet")
    written = spark.read.parquet(target).drop("received_month").select(*original.columns)
    assert written.count() == original.count()
    assert written.exceptAll(original).count() == 0 and original.exceptAll(written).count() == 0


@pytest.mark.parametrize("id_numbers", [1, ops.ID_NUMBERS])
def test_changed_fields_of_odd_rows(spark, monkeypatch, id_numbers):
    """The same changes are found however many ids share a hash number."""
    monkeypatch.setattr(ops, "ID_NUMBERS", id_numbers)
    day = [dt.datetime(2023, 1, d) for d in (1, 2, 3)]
    # Made-up rows: complaint id, issue, state, source file and load time.
    rows = [
        ("once", "a", None, "f1", day[0]),
        ("copied", "a", "NY", "f1", day[0]), ("copied", "a", "NY", "f1", day[0]),
        ("reloaded", "a", None, "f1", day[0]), ("reloaded", "a", None, "f2", day[1]),
        ("back", "a", "NY", "f1", day[0]), ("back", "b", "NY", "f2", day[1]), ("back", "a", "NY", "f3", day[2]),
        ("filled", None, "", "f1", day[0]), ("filled", "a", None, "f2", day[0]),
        (None, "a", "NY", "f1", day[0]), (None, "b", "NY", "f2", day[1]),
        ("undated", "a", "NY", "f1", day[0]), ("undated", "b", "NY", "f1", None),
        ("", "a", "NY", "f1", day[0]), ("", "A", "NY", "f2", day[1]),
    ]
    given = spark.createDataFrame(rows, "complaint_id string, issue string, state string, source_file string, loaded_at timestamp")
    others = [F.lit(None).cast("string").alias(c) for c in RECORD_FIELDS if c not in given.columns]
    stored = given.select("*", *others)
    changed = {(r.complaint_id, r.field, r.first_value, r.last_value) for r in ops.changed_fields(stored).collect()}
    assert changed == {
        ("filled", "issue", None, "a"), ("filled", "state", "", None),
        (None, "issue", "a", "b"), ("undated", "issue", "b", "a"), ("", "issue", "a", "A"),
    }
    assert ops.changed_fields(stored.limit(0)).count() == 0
