"""Whole loads into the store: from requested date ranges, and from a folder of landing files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.contract import RECORD_FIELDS
from intakeline.functions.dates import iso_text, leading_date, strict_date
from intakeline.operators import appending, landing, responses, windows
from intakeline.plans.common import store
from intakeline.plans.landing_store import LEDGER_RANGES, append_new, write_run
from intakeline.session import new_run_id, run_folder
from intakeline.sources import api, files
from intakeline.sources.tables import DATE_RANGES, read_table, read_written


def load_ranges(
    requests: DataFrame,
    existing_store: DataFrame,
    work: str,
    store_path: str,
    url_template: str,
    resume: bool = True,
    fetch: Callable[[DataFrame, str, str], DataFrame] = api.fetch_and_store,
) -> DataFrame:
    """Fetch every requested range and append the complaints that aren't stored yet.

    1. Requests with malformed, equal or reversed dates go to ``work/refused_requests``.
       With ``resume``, the others start at the store's checkpoint in ``work/ledger``.
    2. ``fetch(tasks, path, run_id)`` asks for each window once and stores every answer
       under ``work/answers``.  Bad answers also go to ``work/quarantine``.
    3. Each answered batch is written as ``work/landing/<batch>.json``.
    4. Records dated inside their window are appended to ``store_path`` by received
       month; of several with one id, that of the earliest window.
    5. ``work/ledger`` gets one row per request.  No ``to_date`` passes the run's first
       window without a good answer; a request that begins after it records an empty
       range there, so that the next run asks for those days again.

    A failed window keeps no other from loading.  Returns the appended rows.
    """
    spark, run_id = requests.sparkSession, new_run_id("load")
    checked = windows.check_dates(requests)
    write_run(checked.where("status <> 'ok'"), run_id, f"{work}/refused_requests")
    if resume:
        runs = read_written(spark, f"{work}/ledger", LEDGER_RANGES).where(F.col("data_file_path") == store_path)
        checkpoint = runs.agg(F.max(strict_date("to_date"))).first()[0]
        checked = checked.withColumn("from_value", F.greatest("from_value", F.lit(checkpoint).cast("date"))).where("from_value < to_value")
    tasks = windows.fetch_tasks(windows.calendar_windows(checked), url_template)
    answers = responses.classified(fetch(tasks, f"{work}/answers", run_id)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_run(responses.quarantine(answers), run_id, f"{work}/quarantine")
        written = files.write_named_files(appending.latest_batch_files(answers), f"{work}/landing")
        written.write.mode("append").parquet(f"{work}/landing_manifest")

        day = leading_date("date_received")
        records = responses.unwrap_records(answers, keep=["window_start", "window_end"])
        dated = records.where((day >= F.col("window_start")) & (day < F.col("window_end")))
        best = appending.first_versions(dated, ["window_start", "window_end", "position"], ["batch_name"])
        appended = append_new(best, existing_store, store_path, F.concat("batch_name", F.lit(".json")))
        appended = appended.select(*RECORD_FIELDS, F.regexp_replace("source_file", r"\.json$", "").alias("batch_name"))
        write_run(_ledger(checked, tasks, answers, appended, store_path), run_id, f"{work}/ledger")
    finally:
        answers.unpersist()
    return appended


def _ledger(checked: DataFrame, tasks: DataFrame, answers: DataFrame, appended: DataFrame, store_path: str) -> DataFrame:
    good = answers.where("good").select("batch_name", F.lit(True).alias("ok")).distinct()
    loaded = appended.groupBy("batch_name").agg(F.count("*").alias("n"))
    fetched = tasks.join(good, "batch_name", "left").join(loaded, "batch_name", "left")
    stop = F.lit(fetched.where("ok IS NULL").agg(F.min("window_start")).first()[0]).cast("date")
    totals = fetched.groupBy("request_id").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.count_if(F.col("ok").isNull()).alias("n_failed_windows"))
    return checked.where("status = 'ok'").join(totals, "request_id").select(
        "request_id", iso_text(F.least("from_value", stop)).alias("from_date"), iso_text(F.least("to_value", stop)).alias("to_date"),
        F.lit(store_path).alias("data_file_path"), "n_rows", "n_failed_windows", F.current_timestamp().alias("written_at"),
    )


def load_date_ranges(spark: SparkSession, folder: str, url_template: str, work: str | None = None, resume: bool = True) -> DataFrame:
    """Load every range of ``date_ranges`` from the service at ``url_template``, whose window dates are ``[from_date]`` and ``[to_date]``."""
    base = work or run_folder(spark, "range_load")
    return load_ranges(read_table(spark, folder, DATE_RANGES), store(spark, folder), base, f"{base}/store", url_template, resume)


def load_folder(spark: SparkSession, landing_folder: str, existing_store: DataFrame, work: str, store_path: str) -> DataFrame:
    """Append the new complaints of all ``*.json`` files of a folder; one row per file: status, records, appended rows.

    A complaint comes from the first file that holds it, by name, and an id that is stored
    already isn't added.  Files that aren't an array of objects are copied to
    ``work/corrupt``; the folder itself stays as it is.
    """
    found = files.read_whole_files(spark, f"{landing_folder}/*.json").unionByName(files.read_empty_files(spark, landing_folder, ".json"))
    parsed = landing.parsed(found.withColumn("file_id", F.lit(None).cast("bigint"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        files.write_named_files(parsed.where("NOT readable"), f"{work}/corrupt").write.mode("append").parquet(f"{work}/corrupt_manifest")
        best = appending.first_versions(landing.read_records(parsed), ["file_name", "position"], ["file_name"])
        loaded = append_new(best, existing_store, store_path, F.col("file_name")).groupBy(F.col("source_file").alias("file_name")).agg(F.count("*").alias("n"))
        n_records = F.when(F.col("readable"), F.size("elements")).otherwise(0).cast("bigint")
        status = F.when(~F.col("readable"), "corrupt").when(F.size("elements") == 0, "empty").otherwise("loaded")
        report = parsed.join(loaded, "file_name", "left").select(
            "file_name", status.alias("status"), n_records.alias("n_records"), F.coalesce("n", F.lit(0)).alias("n_appended")
        )
        path = f"{work}/reports/{new_run_id('folder')}"
        report.write.parquet(path)
    finally:
        parsed.unpersist()
    return spark.read.parquet(path)
