"""Jobs that write landing files and append to the store."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.contract import KEY, RECORD_FIELDS
from intakeline.functions.dates import leading_date
from intakeline.operators import appending, buckets, landing, responses
from intakeline.operators.ledger import DEFAULT_FLOOR, incremental_slice
from intakeline.plans.common import store
from intakeline.session import new_run_id, run_folder
from intakeline.sources import files
from intakeline.sources.tables import API_RESPONSES, LANDING_FILES, LOAD_LEDGER, read_table, read_written


def write_landing_files(responses_df: DataFrame, landing_dir: str, manifest_path: str) -> DataFrame:
    """Write one ``<batch_name>.json`` per batch with a good answer; return the files' records read back.

    The files are written by one action (the manifest write), then read back
    with the record schema: batch_name, position and the record fields.
    """
    written = files.write_named_files(appending.latest_batch_files(responses_df), landing_dir)
    written.write.mode("append").parquet(manifest_path)
    spark = responses_df.sparkSession
    manifest = spark.read.parquet(manifest_path).select("file_name")
    if manifest.isEmpty():
        return spark.createDataFrame([], "batch_name string, position int, " + ", ".join(f"{n} string" for n in RECORD_FIELDS))
    back = files.read_whole_files(spark, landing_dir).join(manifest, "file_name", "left_semi")
    records = landing.read_records(back.withColumn("file_id", F.lit(None).cast("bigint")))
    return records.select(F.regexp_replace("file_name", r"\.json$", "").alias("batch_name"), "position", *RECORD_FIELDS)


def write_landing(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the landing file of every fetched batch and read the records back."""
    base = output or run_folder(spark, "landing")
    return write_landing_files(read_table(spark, folder, API_RESPONSES), f"{base}/files", f"{base}/_manifest")


def append_new(batch: DataFrame, existing_store: DataFrame, target: str, source_file: Column) -> DataFrame:
    """Append the rows of ``batch`` that neither the existing store nor ``target`` holds; those rows, read back.

    Stored ids are looked up in a table beside ``target``, which first takes in the loads
    that it lacks.  An existing store without load times can't be followed; its ids are read whole.
    """
    spark, ids = batch.sparkSession, f"{target}_ids"
    loaded_at = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        followed = "loaded_at" in existing_store.columns
        if followed:
            buckets.index_ids(existing_store, "existing", ids)
        buckets.index_ids(read_written(spark, target, f"{KEY} string, loaded_at timestamp"), "target", ids)
        stored = buckets.stored_ids(batch, ids)
        stored = stored if followed else stored.union(existing_store.select(KEY))
        already = stored.join(batch.select(KEY), KEY, "left_semi").distinct()
        rows = appending.as_store_rows(batch.join(already, KEY, "left_anti"), source_file, loaded_at)
        appending.append_to_store(rows, target)
    finally:
        batch.unpersist()
    return spark.read.schema(rows.schema).parquet(target).where(F.col("loaded_at") == loaded_at)


def append_store(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Keyed append of the landing records to the store: complaints not yet stored, first version wins.

    The rows are appended under ``store_path`` (partitioned by received month)
    and the appended rows are returned, read back from the store.
    """
    target = store_path or f"{run_folder(spark, 'append')}/complaints"
    batch = landing.read_records(read_table(spark, folder, LANDING_FILES), keep=["written_at"])
    best = appending.first_versions(batch, ["written_at", "file_id", "position"], ["file_name"])
    return append_new(best, store(spark, folder), target, F.col("file_name")).select(*RECORD_FIELDS, "source_file")


LEDGER_RANGES = "data_file_path string, from_date string, to_date string"


def _first_open_day(windows: DataFrame, from_date: dt.date, to_date: dt.date) -> dt.date | None:
    """The first day of the range that no good window covers; NULL when all are covered."""
    good = windows.where("ok AND window_start < window_end")
    covered = good.select(F.explode(F.sequence("window_start", F.date_sub("window_end", 1))).alias("day")).distinct()
    days = windows.sparkSession.range((to_date - from_date).days).select(F.date_add(F.lit(from_date), F.col("id").cast("int")).alias("day"))
    return days.join(covered, "day", "left_anti").agg(F.min("day")).first()[0]


def ingest(
    responses_df: DataFrame,
    existing_store: DataFrame,
    from_date: dt.date,
    to_date: dt.date,
    work: str,
    store_path: str,
    run_id: str | None = None,
    ledger: DataFrame | None = None,
    resume: bool = True,
    floor: dt.date = DEFAULT_FLOOR,
) -> DataFrame:
    """One ingestion run over the fetch answers of [from_date, to_date).

    1. With ``resume``, the store's checkpoint in ``ledger`` and ``work/ledger``
       replaces ``from_date`` (a backfill passes ``resume=False``); the start never
       falls below ``floor``.
    2. Bad answers of the range are written to ``work/quarantine`` with their
       wait hint, in a partition of the run.
    3. Each batch's latest good answer is written as ``work/landing/<batch>.json``.
    4. Records of good answers dated inside the range, not yet in the store,
       are appended to ``store_path`` by received month; the earliest fetched
       answer, then lowest response id, then array position wins.
    5. One ledger row is written to ``work/ledger`` last, in a partition of the
       run, its ``to_date`` stopping at the first day without a good answer.
       Rerunning the same ``run_id`` replaces that run's quarantine and ledger
       rows, rewrites its landing files and appends no complaint twice.

    Returns the appended rows (record fields and batch_name), read back from
    the store.  Equal dates do nothing; reversed dates are rejected.
    """
    spark = responses_df.sparkSession
    run_id = run_id or new_run_id("ingest")
    if from_date > to_date:
        raise ValueError(f"reversed range: {from_date} > {to_date}")
    if resume:
        runs = read_written(spark, f"{work}/ledger", LEDGER_RANGES)
        if ledger is not None:
            runs = runs.unionByName(ledger.select(runs.columns))
        plan = incremental_slice(
            runs.where(F.col("data_file_path") == store_path), to_date, floor=floor, start=from_date
        ).first()
        if plan is not None:
            from_date = plan["start_date"]
    columns = ", ".join(f"{n} string" for n in RECORD_FIELDS) + ", batch_name string"
    if from_date >= to_date:
        return spark.createDataFrame([], columns)

    in_range = responses_df.where((F.col("window_start") >= F.lit(from_date)) & (F.col("window_end") <= F.lit(to_date)))
    # Parse every body once; the quarantine, landing files, records and ledger read the parsed copy.
    in_range = responses.classified(in_range).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _ingest_parsed(spark, in_range, existing_store, from_date, to_date, work, store_path, run_id)
    finally:
        in_range.unpersist()


def _ingest_parsed(spark, in_range, existing_store, from_date, to_date, work, store_path, run_id) -> DataFrame:
    # Quarantine and ledger rows sit in a partition per ingestion run, so rerunning a
    # run id replaces its rows; landing files are rewritten and the append is keyed.
    write_run(responses.quarantine(in_range), run_id, f"{work}/quarantine")
    written = files.write_named_files(appending.latest_batch_files(in_range), f"{work}/landing")
    written.write.mode("append").parquet(f"{work}/landing_manifest")

    records = responses.unwrap_records(in_range, keep=["fetched_at"])
    day = leading_date("date_received")
    dated = records.where((day >= F.lit(from_date)) & (day < F.lit(to_date)))
    best = appending.first_versions(dated, ["fetched_at", "response_id", "position"], ["batch_name"])
    appended = append_new(best, existing_store, store_path, F.concat("batch_name", F.lit(".json")))

    windows_of_run = responses.run_windows(in_range.withColumn("run_id", F.lit(run_id)))
    summary = windows_of_run.agg(
        F.min(F.when(~F.col("ok"), F.col("window_start"))).alias("first_failed"),
        F.count(F.when(~F.col("ok"), F.lit(1))).alias("n_failed"),
    ).first()
    n_rows = appended.count()
    checkpoint = min(filter(None, [summary["first_failed"], _first_open_day(windows_of_run, from_date, to_date), to_date]))
    ledger_row = spark.createDataFrame(
        [(run_id, from_date.isoformat(), checkpoint.isoformat(), store_path, n_rows, summary["n_failed"], dt.datetime.now(dt.timezone.utc))],
        "run_id string, from_date string, to_date string, data_file_path string, n_rows bigint, n_failed_windows bigint, written_at timestamp",
    )
    write_run(ledger_row, run_id, f"{work}/ledger")
    return appended.select(*RECORD_FIELDS, F.regexp_replace("source_file", r"\.json$", "").alias("batch_name"))


def write_run(df: DataFrame, run_id: str, path: str) -> None:
    """Write the rows of one run as a partition of their own, which a rerun replaces."""
    df.withColumn("ingest_run_id", F.lit(run_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_run_id").parquet(path)


def response_span(responses_df: DataFrame) -> tuple[dt.date, dt.date]:
    """Least window start and greatest window end of the answers (one small aggregate)."""
    row = responses_df.agg(F.min("window_start").alias("lo"), F.max("window_end").alias("hi")).first()
    return row["lo"], row["hi"]


def run_ingestion(
    spark: SparkSession,
    folder: str,
    from_date: dt.date | None = None,
    to_date: dt.date | None = None,
    resume: bool = False,
    work: str | None = None,
) -> DataFrame:
    """Ingest every fetched window of a range into a new store folder; by default the answers' whole span."""
    answers = read_table(spark, folder, API_RESPONSES)
    if from_date is None or to_date is None:
        lo, hi = response_span(answers)
        from_date, to_date = from_date or lo, to_date or hi
    base = work or run_folder(spark, "ingestion")
    return ingest(
        answers, store(spark, folder), from_date, to_date, base, f"{base}/store",
        ledger=read_table(spark, folder, LOAD_LEDGER), resume=resume,
    )
