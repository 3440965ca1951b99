"""Fetch answers: classify them, set bad ones aside, summarise each window
fetch and unwrap the complaint records of good ones.

An answer row carries (response_id, run_id, window_start, window_end, url,
batch_name, attempt, status, fetched_at, body).  Each body is parsed once in
the JVM; every later step reads the parsed elements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeline.contract import RECORD_FIELDS
from intakeline.functions.json_records import (
    is_object,
    json_elements,
    source_record_of,
    wait_hint_seconds,
)

ATTEMPT_LIMIT = 6


def classified(responses: DataFrame) -> DataFrame:
    """Add ``elements`` (parsed body), ``good`` and ``n_records`` to each answer.

    Already classified answers are returned as they are, so a job can parse its
    answers once, persist them, and hand them to several operators.
    """
    if {"elements", "good", "n_records"} <= set(responses.columns):
        return responses
    parsed = responses.withColumn("elements", json_elements("body"))
    good = (
        F.coalesce(F.col("status").between(200, 299), F.lit(False))
        & F.col("elements").isNotNull()
        & F.coalesce(F.forall("elements", is_object), F.lit(False))
    )
    n_records = F.size(F.filter("elements", lambda e: source_record_of(e).isNotNull())).cast("bigint")
    return parsed.withColumn("good", good).withColumn("n_records", F.when(F.col("good"), n_records))


def quarantine(responses: DataFrame) -> DataFrame:
    """Every bad answer with its body, a reason and the wait hint read from the body."""
    bad = classified(responses).where(~F.col("good"))
    reason = (
        F.when(F.col("status").isNull(), F.lit("no_response"))
        .when(~F.col("status").between(200, 299), F.lit("http_error"))
        .otherwise(F.lit("bad_body"))
    )
    return bad.select(
        "response_id", "run_id", "batch_name", "attempt", "status", "body",
        reason.alias("reason"), wait_hint_seconds("body").alias("wait_hint_s"),
    )


def _latest(value, *order):
    return F.max_by(value, F.struct(*order))


def window_outcomes(responses: DataFrame) -> DataFrame:
    """One row per (run_id, batch_name): attempts, last status, success, records and fetch times.

    Records are counted in the good answer with the lowest attempt.
    """
    c = classified(responses)
    good_order = F.when(F.col("good"), F.struct("attempt", "response_id"))
    return c.groupBy("run_id", "batch_name").agg(
        F.min("window_start").alias("window_start"),
        F.min("window_end").alias("window_end"),
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        _latest(F.col("status"), "attempt", "response_id").alias("last_status"),
        F.bool_or("good").alias("ok"),
        F.coalesce(F.min_by("n_records", good_order), F.lit(0)).cast("bigint").alias("n_records"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def exhausted_windows(responses: DataFrame, attempt_limit: int = ATTEMPT_LIMIT) -> DataFrame:
    """Windows of a run that failed on every attempt and reached the attempt limit."""
    c = classified(responses)
    last = _latest(F.struct("status", "body", "fetched_at"), "attempt", "response_id")
    grouped = c.groupBy("run_id", "batch_name").agg(
        F.min("window_start").alias("window_start"),
        F.min("window_end").alias("window_end"),
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.bool_or("good").alias("ok"),
        last.alias("last"),
    )
    return grouped.where(~F.col("ok") & (F.col("attempts") >= attempt_limit)).select(
        "run_id", "batch_name", "window_start", "window_end", "attempts",
        F.col("last.status").alias("last_status"),
        F.col("last.body").alias("last_body"),
        F.col("last.fetched_at").alias("last_fetched_at"),
    )


def windows_to_refetch(responses: DataFrame) -> DataFrame:
    """Windows with no good answer in any run, so the next run fetches them again."""
    c = classified(responses)
    grouped = c.groupBy("window_start", "window_end").agg(
        F.min("batch_name").alias("batch_name"),
        F.count_distinct("run_id").cast("bigint").alias("runs"),
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.bool_or("good").alias("ok"),
    )
    return grouped.where(~F.col("ok")).drop("ok")


def _record_columns(struct_col: str) -> list:
    return [F.col(f"{struct_col}.{name}").alias(name) for name in RECORD_FIELDS]


def unwrap_records(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of a good answer whose ``_source`` is a non-null object.

    Columns: response_id, position (0-based), batch_name, ``keep`` extras, then
    the nineteen record fields as strings.
    """
    extras = list(keep or [])
    good = classified(responses).where(F.col("good"))
    exploded = good.select("response_id", "batch_name", *extras, F.posexplode("elements").alias("position", "element"))
    records = exploded.select(
        "response_id", F.col("position").cast("int").alias("position"), "batch_name", *extras,
        source_record_of(F.col("element")).alias("r"),
    ).where(F.col("r").isNotNull())
    return records.select("response_id", "position", "batch_name", *extras, *_record_columns("r"))


def empty_answers(responses: DataFrame) -> DataFrame:
    """Good answers that carry no record."""
    c = classified(responses)
    return c.where(F.col("good") & (F.col("n_records") == 0)).select(
        F.lit("response").alias("source"), F.col("response_id").alias("id"), F.col("batch_name").alias("name")
    )


def run_windows(responses: DataFrame) -> DataFrame:
    """One row per (run_id, window_start, window_end): success and records of its first good answer."""
    c = classified(responses)
    good_order = F.when(F.col("good"), F.struct("attempt", "response_id"))
    return c.groupBy("run_id", "window_start", "window_end").agg(
        F.bool_or("good").alias("ok"),
        F.coalesce(F.min_by("n_records", good_order), F.lit(0)).cast("bigint").alias("n_records"),
    )


def ledger_rows(responses: DataFrame) -> DataFrame:
    """The ledger row of each run: its range, window counts and rows.

    ``to_date`` stops at the start of the first failed window, so a checkpoint
    never passes a window that has not been fetched.
    """
    w = run_windows(responses)
    return w.groupBy("run_id").agg(
        F.min("window_start").alias("from_date"),
        F.coalesce(F.min(F.when(~F.col("ok"), F.col("window_start"))), F.max("window_end")).alias("to_date"),
        F.count(F.lit(1)).cast("bigint").alias("n_windows"),
        F.count(F.when(~F.col("ok"), F.lit(1))).cast("bigint").alias("n_failed_windows"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("n_records"))), F.lit(0)).cast("bigint").alias("n_rows"),
    )
