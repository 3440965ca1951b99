"""Appends and merges touch only the hash buckets of their own complaints."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from intakeline.contract import RECORD_FIELDS
from intakeline.operators import buckets
from intakeline.operators.store import latest_versions
from intakeline.plans.landing_store import append_new
from tests.test_plans import plan_text

SCHEMA = ", ".join(f"{n} string" for n in [*RECORD_FIELDS, "source_file"]) + ", loaded_at timestamp"


def _rows(spark, rows):
    """Made-up store rows: id, product and the day of January that they were loaded."""
    blank = [None] * (len(RECORD_FIELDS) - 4)
    return spark.createDataFrame(
        [(key, "2023-01-01", None, product, *blank, "f.json", dt.datetime(2023, 1, day, tzinfo=dt.timezone.utc)) for key, product, day in rows], SCHEMA
    )


def _files(path):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/complaints/bucket=*/*.parquet")}


def test_merge_rewrites_only_changed_buckets(spark, scratch):
    rows = [(str(i), "loan", 1) for i in range(200)] + [("7", "card", 2), ("7", "card", 3)]
    buckets.merge_current_state(_rows(spark, rows), scratch)
    before = _files(scratch)
    buckets.merge_current_state(_rows(spark, rows), scratch)
    assert _files(scratch) == before
    rows += [("7", "loan", 4)]
    buckets.merge_current_state(_rows(spark, rows), scratch)
    after = _files(scratch)
    own = spark.createDataFrame([("7",)], "complaint_id string").select(buckets.bucket()).first()[0]
    changed = (before.keys() ^ after.keys()) | {f for f in before.keys() & after.keys() if before[f] != after[f]}
    assert changed and all(f"/bucket={own}/" in f for f in changed)
    found, whole = buckets.current_state(spark, scratch), latest_versions(_rows(spark, rows))
    assert found.exceptAll(whole).count() == 0 and whole.exceptAll(found).count() == 0
    assert found.where("complaint_id = '7'").select("product", "n_versions").first() == ("loan", 2)


def test_append_reads_only_the_buckets_of_its_ids(spark, scratch):
    stored = _rows(spark, [(str(i), "loan", 1) for i in range(200)])
    batch = _rows(spark, [("7", "card", 9), ("new", "card", 9)]).drop("source_file", "loaded_at")
    target = f"{scratch}/store"
    assert [r.complaint_id for r in append_new(batch, stored, target, F.lit("f.json")).collect()] == ["new"]
    assert append_new(batch, stored, target, F.lit("f.json")).count() == 0
    later = _rows(spark, [(str(i), "loan", 1) for i in range(200)] + [("late", "loan", 8)])
    more = batch.withColumn("complaint_id", F.when(F.col("complaint_id") == "7", "late").otherwise("newer"))
    assert [r.complaint_id for r in append_new(more, later, target, F.lit("f.json")).collect()] == ["newer"]
    scan = next(line for line in plan_text(buckets.stored_ids(batch, f"{target}_ids")).splitlines() if line.startswith("PartitionFilters"))
    assert "bucket" in scan and " IN " in scan


def test_ids_lost_by_an_interrupted_run_are_made_up_for(spark, scratch):
    """Rows reach the store before their ids reach the table; the next append takes them in."""
    none = _rows(spark, [])
    batch = _rows(spark, [("1", "card", 9)]).drop("source_file", "loaded_at")
    append_new(batch, none, f"{scratch}/store", F.lit("f.json"))
    assert not os.path.exists(f"{scratch}/store_ids/ids")
    assert append_new(batch, none, f"{scratch}/store", F.lit("f.json")).count() == 0
