"""The load ledger: one row per finished ingestion run, per store.

Each run covers the days [from_date, to_date).  The ledger decides where the
next run starts and shows days never loaded or loaded by several runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeline.functions.dates import strict_date

# Earliest date a store loads when neither its ledger nor the caller gives a start.
DEFAULT_FLOOR = dt.date(2023, 1, 1)


def _usable(ledger: DataFrame, allow_equal: bool) -> DataFrame:
    f, t = strict_date("from_date"), strict_date("to_date")
    ok = f.isNotNull() & t.isNotNull() & ((f <= t) if allow_equal else (f < t))
    return ledger.withColumn("from_value", f).withColumn("to_value", t).withColumn("usable", F.coalesce(ok, F.lit(False)))


def incremental_slice(
    ledger: DataFrame,
    end_date: dt.date,
    floor: dt.date = DEFAULT_FLOOR,
    start: dt.date | None = None,
    resume: bool = True,
) -> DataFrame:
    """Per store path: checkpoint, the next run's start and end, and whether there is work.

    The start is the checkpoint (greatest usable ``to_date``) when resuming,
    else the explicit start, else the floor; it never falls below the floor.
    A run recorded twice changes nothing, and malformed or reversed rows are
    ignored and counted.
    """
    u = _usable(ledger, allow_equal=True)
    per_path = u.groupBy("data_file_path").agg(
        F.max(F.when(F.col("usable"), F.col("to_value"))).alias("checkpoint"),
        F.count(F.when(~F.col("usable"), F.lit(1))).cast("bigint").alias("ignored_rows"),
    )
    fallback = F.lit(start) if start is not None else F.lit(floor)
    chosen = F.coalesce(F.col("checkpoint"), fallback) if resume else fallback
    start_date = F.greatest(chosen, F.lit(floor))
    return per_path.select(
        "data_file_path",
        "checkpoint",
        start_date.alias("start_date"),
        F.lit(end_date).alias("end_date"),
        F.when(start_date >= F.lit(end_date), F.lit("nothing_to_do")).otherwise(F.lit("load")).alias("status"),
        "ignored_rows",
    )


def _days(start, end_exclusive):
    return F.sequence(start, F.date_sub(end_exclusive, 1), F.expr("INTERVAL 1 DAY"))


def ledger_gaps(ledger: DataFrame) -> DataFrame:
    """Days between a store's first and last run covered by no run ('gap') or several ('overlap')."""
    u = _usable(ledger, allow_equal=False).where("usable")
    runs = u.select("data_file_path", "run_id", "from_value", "to_value")
    covered = (
        runs.select("data_file_path", "run_id", F.explode(_days(F.col("from_value"), F.col("to_value"))).alias("day"))
        .distinct()
        .groupBy("data_file_path", "day")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_runs"))
    )
    spans = runs.groupBy("data_file_path").agg(F.min("from_value").alias("first"), F.max("to_value").alias("last"))
    spine = spans.select("data_file_path", F.explode(_days(F.col("first"), F.col("last"))).alias("day"))
    counted = spine.join(covered, ["data_file_path", "day"], "left").select(
        "data_file_path", "day", F.coalesce("n_runs", F.lit(0)).cast("bigint").alias("n_runs")
    )
    kind = F.when(F.col("n_runs") == 0, F.lit("gap")).when(F.col("n_runs") >= 2, F.lit("overlap"))
    return counted.withColumn("kind", kind).where(F.col("kind").isNotNull()).select("data_file_path", "day", "kind", "n_runs")


def uncovered_days(checked_ranges: DataFrame, good_windows: DataFrame, key: str = "request_id") -> DataFrame:
    """Days of each 'ok' range that no good fetch window covers.

    ``good_windows`` holds (window_start, window_end) of good answers.  Covered
    days are reduced to a distinct set of dates, which is bounded by the
    calendar, before the anti-join.
    """
    covered = (
        good_windows.where(F.col("window_start") < F.col("window_end"))
        .select(F.explode(_days(F.col("window_start"), F.col("window_end"))).alias("day"))
        .distinct()
    )
    wanted = checked_ranges.where(F.col("status") == "ok").select(
        key, F.explode(_days(F.col("from_value"), F.col("to_value"))).alias("day")
    )
    return wanted.join(covered, "day", "left_anti").select(key, "day")
