import glob
import json
import os

from pyspark.sql import functions as F
from intakeline.plans import landing_store
from tests.oracle import assert_same, sql_text


def test_rewrite_replaces_file(spark, tables, scratch):
    landing_store.write_landing(spark, tables, output=scratch)
    first = {p: open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch}/files/*.json")}
    landing_store.write_landing(spark, tables, output=scratch)
    second = {p: open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch}/files/*.json")}
    assert first == second
    assert not glob.glob(f"{scratch}/files/.*")


def test_append_store_matches_sql_and_replay_adds_nothing(spark, tables, scratch):
    target = f"{scratch}/store"
    out = landing_store.append_store(spark, tables, store_path=target)
    assert_same(out, tables, sql_text("append_store"))
    n = out.count()
    combined = f"{scratch}/combined"
    original = spark.read.parquet(f"{tables}/complaint_records.parquet")
    appended = spark.read.parquet(target).select(*original.columns)
    original.unionByName(appended).write.parquet(f"{combined}/complaint_records.parquet")
    spark.read.parquet(f"{tables}/landing_files.parquet").write.parquet(f"{combined}/landing_files.parquet")
    again = landing_store.append_store(spark, combined, store_path=f"{scratch}/store2")
    assert again.count() == 0
    assert n > 0


def test_run_ingestion_matches_sql_and_records_the_run(spark, tables, scratch):
    out = landing_store.run_ingestion(spark, tables, work=scratch)
    assert_same(out, tables, sql_text("run_ingestion"))
    ledger = spark.read.parquet(f"{scratch}/ledger").collect()
    assert len(ledger) == 1 and ledger[0]["n_rows"] == out.count()
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.count() > 0 and quarantine.where(F.col("reason").isNull()).count() == 0
    assert glob.glob(f"{scratch}/landing/*.json")
    months = spark.read.parquet(f"{scratch}/store").select("received_month").distinct().count()
    assert months >= 1
