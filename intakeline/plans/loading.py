"""Jobs that plan loads: date checks, fetch windows and tasks, the ledger checkpoint and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.functions.dates import iso_text, leading_date
from intakeline.operators import ledger, responses, windows
from intakeline.sources.tables import API_RESPONSES, COMPLAINT_RECORDS, DATE_RANGES, LOAD_LEDGER, read_table

# Request URL of the complaint API, with the window dates as markers.
DEFAULT_URL_TEMPLATE = (
    "https://complaints.example.org/api/v1/?date_received_max=[to_date]&date_received_min=[from_date]&field=all&format=json"
)


def _checked(spark: SparkSession, folder: str) -> DataFrame:
    return windows.check_dates(read_table(spark, folder, DATE_RANGES))


def check_iso_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Strict-format and ordering check of every requested range."""
    return _checked(spark, folder).select("request_id", "from_ok", "to_ok", "from_value", "to_value", "status")


def calendar_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch windows of every valid requested range, covering each day once."""
    return windows.calendar_windows(_checked(spark, folder))


def period_end_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch windows cut at period ends only, reporting the leading days that cut skips."""
    return windows.period_end_windows(_checked(spark, folder))


def build_fetch_tasks(
    spark: SparkSession, folder: str, url_template: str = DEFAULT_URL_TEMPLATE, stem: str = windows.DEFAULT_STEM
) -> DataFrame:
    """One fetch task (URL and batch name) per window of every valid requested range."""
    return windows.fetch_tasks(windows.calendar_windows(_checked(spark, folder)), url_template, stem)


def assign_windows(records: DataFrame, from_value: dt.date, to_value: dt.date, stem: str = windows.DEFAULT_STEM) -> DataFrame:
    """Give each stored record dated in [from_value, to_value) the one window that owns it.

    Half-open windows: a record on a shared boundary belongs to the later window.
    Pure date arithmetic per row, so no join and no shuffle beyond the final
    de-duplication of stored copies.
    """
    if not from_value < to_value:
        raise ValueError("from_value must be before to_value")
    start, end = F.lit(from_value), F.lit(to_value)
    day = leading_date("date_received")
    dated = records.select("complaint_id", "source_file", "loaded_at", day.alias("record_date")).where(
        (F.col("record_date") >= start) & (F.col("record_date") < end)
    )
    ws, we = windows.window_of(F.col("record_date"), start, end)
    own = F.concat(F.lit(stem + "_"), iso_text(ws), F.lit("_"), iso_text(we), F.lit(".json"))
    return dated.select(
        "complaint_id", "source_file", "loaded_at", "record_date",
        ws.alias("window_start"), we.alias("window_end"), (F.col("source_file") == own).alias("in_own_batch"),
    ).dropDuplicates(["complaint_id", "source_file", "loaded_at"])


def record_date_span(records: DataFrame) -> tuple[dt.date, dt.date]:
    """First record date and the day after the last (one small aggregate)."""
    row = records.agg(F.min(leading_date("date_received")).alias("lo"), F.max(leading_date("date_received")).alias("hi")).first()
    if row["lo"] is None:
        raise ValueError("no dated records")
    return row["lo"], row["hi"] + dt.timedelta(days=1)


def assign_record_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Owning fetch window of every dated record over the store's whole date span."""
    records = read_table(spark, folder, COMPLAINT_RECORDS)
    lo, hi = record_date_span(records)
    return assign_windows(records, lo, hi)


def incremental_slice(
    spark: SparkSession,
    folder: str,
    end_date: dt.date = dt.date(2025, 1, 1),
    floor: dt.date = ledger.DEFAULT_FLOOR,
    start: dt.date | None = None,
    resume: bool = True,
) -> DataFrame:
    """Next load of each store: checkpoint from its ledger, floor date and optional start."""
    return ledger.incremental_slice(read_table(spark, folder, LOAD_LEDGER), end_date, floor, start, resume)


def ledger_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days each store's ledger never loaded or loaded more than once."""
    return ledger.ledger_gaps(read_table(spark, folder, LOAD_LEDGER))


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days of valid requested ranges that no good fetch answer covers."""
    good = responses.classified(read_table(spark, folder, API_RESPONSES)).where("good").select("window_start", "window_end")
    return ledger.uncovered_days(_checked(spark, folder), good)
