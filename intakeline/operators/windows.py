"""Calendar fetch windows.

A requested range [from, to) is cut at period ends chosen by its length: year
ends (31 December) when it spans more than 365 days, month ends when more than
30, Sundays when more than 7, otherwise not at all.  Boundaries are built as a
short array per request (at most one per period), so no per-day rows are made;
``window_of`` gives the window owning any date with date arithmetic alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeline.functions.dates import iso_text, strict_date

DEFAULT_STEM = "complaints"


def check_dates(ranges: DataFrame, from_col: str = "from_date", to_col: str = "to_date") -> DataFrame:
    """Validity of each requested range: from_ok, to_ok, parsed values and a status.

    status is 'invalid' when either date is not strict ``YYYY-MM-DD``, else
    'reversed' when from > to, else 'empty' when equal, else 'ok'.
    """
    fv, tv = strict_date(from_col), strict_date(to_col)
    out = ranges.withColumn("from_value", fv).withColumn("to_value", tv)
    from_ok = F.col("from_value").isNotNull()
    to_ok = F.col("to_value").isNotNull()
    status = (
        F.when(~from_ok | ~to_ok, F.lit("invalid"))
        .when(F.col("from_value") > F.col("to_value"), F.lit("reversed"))
        .when(F.col("from_value") == F.col("to_value"), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("from_ok", from_ok).withColumn("to_ok", to_ok).withColumn("status", status)


def window_size(start: Column, end: Column) -> Column:
    n = F.datediff(end, start)
    return (
        F.when(n > 365, F.lit("year"))
        .when(n > 30, F.lit("month"))
        .when(n > 7, F.lit("week"))
        .otherwise(F.lit("whole"))
    )


def _period_ends(start: Column, end: Column, size: Column) -> Column:
    """Every period end d with start <= d <= end for the given size, ascending."""
    sundays_from = F.next_day(F.date_sub(start, 1), "SU")  # first Sunday on or after start
    weeks = F.when(
        sundays_from <= end, F.sequence(sundays_from, end, F.expr("INTERVAL 7 DAYS"))
    ).otherwise(F.array().cast("array<date>"))
    months = F.filter(
        F.transform(F.sequence(F.trunc(start, "MM"), end, F.expr("INTERVAL 1 MONTH")), lambda m: F.last_day(m)),
        lambda d: (d >= start) & (d <= end),
    )
    years = F.filter(
        F.transform(F.sequence(F.trunc(start, "YEAR"), end, F.expr("INTERVAL 1 YEAR")), lambda y: F.make_date(F.year(y), F.lit(12), F.lit(31))),
        lambda d: (d >= start) & (d <= end),
    )
    return (
        F.when(size == "week", weeks)
        .when(size == "month", months)
        .when(size == "year", years)
        .otherwise(F.array().cast("array<date>"))
    )


def _pairs(boundaries: Column) -> Column:
    n = F.size(boundaries)
    return F.when(
        n >= 2, F.arrays_zip(F.slice(boundaries, 1, n - 1).alias("window_start"), F.slice(boundaries, 2, n - 1).alias("window_end"))
    ).otherwise(F.array().cast("array<struct<window_start: date, window_end: date>>"))


def calendar_windows(checked: DataFrame, key: str = "request_id") -> DataFrame:
    """Windows of every 'ok' range: the range start, period ends strictly inside, the range end.

    Adjacent windows share a boundary; each day of [from, to) lies in exactly
    one half-open window.
    """
    ok = checked.where(F.col("status") == "ok")
    start, end = F.col("from_value"), F.col("to_value")
    size = window_size(start, end)
    inner = F.filter(_period_ends(start, end, size), lambda d: (d > start) & (d < end))
    boundaries = F.concat(F.array(start), inner, F.array(end))
    exploded = ok.select(key, size.alias("size"), F.posexplode(_pairs(boundaries)).alias("window_index", "w"))
    return exploded.select(
        key, "w.window_start", "w.window_end", F.col("window_index").cast("int").alias("window_index"), "size"
    )


def period_end_windows(checked: DataFrame, key: str = "request_id") -> DataFrame:
    """Windows cut at period ends only, the cut of loads made before windows began at ``from``.

    Boundaries are the period ends inside [from, to], both ends included, plus
    ``to`` when it is not one; ``from`` itself is not added, so the days before
    the first period end are skipped (``skipped_days``), which lets a store's
    older loads be audited against the days they never asked for.  A range of 'whole'
    size keeps both ends.
    """
    ok = checked.where(F.col("status") == "ok")
    start, end = F.col("from_value"), F.col("to_value")
    size = window_size(start, end)
    ends = _period_ends(start, end, size)
    with_end = F.when(F.array_contains(ends, end), ends).otherwise(F.concat(ends, F.array(end)))
    boundaries = F.when(size == "whole", F.array(start, end)).otherwise(with_end)
    skipped = F.datediff(F.element_at(boundaries, 1), start)
    exploded = ok.select(key, skipped.alias("skipped_days"), F.posexplode(_pairs(boundaries)).alias("window_index", "w"))
    return exploded.select(
        key, "w.window_start", "w.window_end", F.col("window_index").cast("int").alias("window_index"),
        F.col("skipped_days").cast("int").alias("skipped_days"),
    )


def fetch_tasks(windows: DataFrame, url_template: str, stem: str = DEFAULT_STEM, key: str = "request_id") -> DataFrame:
    """One fetch task per window: the URL with its dates filled in and the batch name."""
    start, end = iso_text("window_start"), iso_text("window_end")
    url = F.replace(F.replace(F.lit(url_template), F.lit("[from_date]"), start), F.lit("[to_date]"), end)
    batch = F.concat_ws("_", F.lit(stem), start, end)
    return windows.select(key, "window_start", "window_end", url.alias("url"), batch.alias("batch_name"))


def window_of(day: Column, start: Column, end: Column) -> tuple[Column, Column]:
    """(window_start, window_end) of the half-open window of [start, end) that owns ``day``."""
    size = window_size(start, end)
    week_start = F.date_sub(F.next_day(day, "SU"), 7)
    week_end = F.next_day(day, "SU")
    month_start = F.date_sub(F.trunc(F.date_add(day, 1), "MM"), 1)
    month_end = F.last_day(F.date_add(day, 1))
    year_start = F.date_sub(F.trunc(F.date_add(day, 1), "YEAR"), 1)
    year_end = F.date_sub(F.add_months(F.trunc(F.date_add(day, 1), "YEAR"), 12), 1)
    raw_start = F.when(size == "week", week_start).when(size == "month", month_start).when(size == "year", year_start).otherwise(start)
    raw_end = F.when(size == "week", week_end).when(size == "month", month_end).when(size == "year", year_end).otherwise(end)
    return F.greatest(start, raw_start), F.least(end, raw_end)
