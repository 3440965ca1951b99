"""Operators on the appended complaint store: versions, copies, boundary
duplicates, late arrivals and the month layout.

Per-key work is written as aggregations (``min_by``/``max_by``, counts) rather
than windows over whole groups, so Spark combines rows map-side before the
shuffle: a key holding a large share of the rows, or a batch appended twice,
costs one partial row per task instead of one giant sorted group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeline.contract import KEY, LOAD_COLUMNS, RECORD_FIELDS
from intakeline.functions.dates import leading_date, received_month, strict_date

#: Complaint ids are hashed to this many numbers to find rows of ids stored more than once.  The
#: numbers found are broadcast; this keeps them under 100 MB in memory, however large the store is.
ID_NUMBERS = 1 << 21

_BATCH_FILE = r"^.+_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"


def batch_window(source_file: Column) -> tuple[Column, Column]:
    """(window_start, window_end) written in a landing file name ``<stem>_<start>_<end>.json``."""
    start = F.regexp_extract(source_file, _BATCH_FILE, 1)
    end = F.regexp_extract(source_file, _BATCH_FILE, 2)
    return strict_date(start), strict_date(end)


def _fields(names=RECORD_FIELDS) -> Column:
    return F.struct(*[F.col(n) for n in names])


def with_versions(store: DataFrame) -> DataFrame:
    """Store rows with ``versions``, the digest of their record fields in an array of its own."""
    text = F.to_json(_fields(), {"ignoreNullFields": "false"})
    return store.select(*RECORD_FIELDS, *LOAD_COLUMNS, F.array(F.md5(text)).alias("versions"))


def merge_versions(rows: DataFrame) -> DataFrame:
    """One row per complaint: the one with the greatest (loaded_at, source_file), and the ``versions`` of all.

    The result has the columns of its input, so later rows can be merged into it.
    """
    rest = [c for c in rows.columns if c not in (KEY, "versions")]
    merged = rows.groupBy(KEY).agg(
        F.max_by(F.struct(*rest), F.struct("loaded_at", "source_file")).alias("latest"),
        F.array_distinct(F.flatten(F.collect_set("versions"))).alias("versions"),
    )
    return merged.select(KEY, *[F.col(f"latest.{c}").alias(c) for c in rest], "versions")


def latest_versions(store: DataFrame) -> DataFrame:
    """One row per complaint: the most recently loaded version, and how many versions exist.

    The latest row has the greatest (loaded_at, source_file).  A version is a
    distinct combination of the record fields, told apart by its digest.
    """
    return merge_versions(with_versions(store)).select(
        *RECORD_FIELDS, *LOAD_COLUMNS, F.size("versions").cast("bigint").alias("n_versions")
    )


def exact_copies(store: DataFrame) -> DataFrame:
    """Each set of rows equal in every column, once, with the size of the set."""
    return store.groupBy(*store.columns).agg(F.count(F.lit(1)).cast("bigint").alias("n_copies"))


def maybe_repeated(store: DataFrame) -> DataFrame:
    """All rows of complaints stored more than once, and those of ids that share a hash number with one.

    Only the ids are shuffled to find them.  The more ids are repeated, the more other rows come along.
    """
    number = F.pmod(F.xxhash64(KEY), F.lit(ID_NUMBERS)).alias("id_number")
    repeated = store.groupBy(KEY).agg(F.count("*").alias("n")).where(F.col("n") > 1)
    numbers = repeated.select(number).distinct()
    return store.select("*", number).join(F.broadcast(numbers), "id_number", "left_semi").drop("id_number")


def changed_fields(store: DataFrame) -> DataFrame:
    """Per complaint, each record field whose value differs between the first and last loaded row.

    A complaint stored once has no changes, so its texts need not be shuffled.
    """
    fields = [n for n in RECORD_FIELDS if n != KEY]
    order = F.struct("loaded_at", "source_file")
    ends = maybe_repeated(store).groupBy(KEY).agg(
        F.min_by(F.struct(_fields(fields).alias("f"), F.col("loaded_at")), order).alias("first"),
        F.max_by(F.struct(_fields(fields).alias("f"), F.col("loaded_at")), order).alias("last"),
    )
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("field"),
                    F.col(f"first.f.{n}").alias("first_value"),
                    F.col(f"last.f.{n}").alias("last_value"),
                )
                for n in fields
            ]
        )
    ).alias("p")
    return (
        ends.select(KEY, pairs, F.col("first.loaded_at").alias("first_loaded_at"), F.col("last.loaded_at").alias("last_loaded_at"))
        .where(~F.col("p.first_value").eqNullSafe(F.col("p.last_value")))
        .select(KEY, "p.field", "p.first_value", "p.last_value", "first_loaded_at", "last_loaded_at")
    )


def boundary_duplicates(store: DataFrame) -> DataFrame:
    """Complaints stored in two adjacent batches because both windows hold their shared boundary date.

    Only rows dated on a window end (earlier file) or a window start (later
    file) take part, so the join sees a small slice of the store.  Windows of different
    lengths can share an end; each such pair of files gives a row.
    """
    ws, we = batch_window(F.col("source_file"))
    dated = store.select(KEY, "source_file", "loaded_at", _fields().alias("v"), leading_date("date_received").alias("d"), ws.alias("ws"), we.alias("we"))

    def side(on: str, name: str) -> DataFrame:
        return (
            dated.where(F.col("d") == F.col(on))
            .groupBy(KEY, F.col("d").alias("boundary_date"), F.col("source_file").alias(name))
            .agg(F.min_by("v", F.struct("loaded_at")).alias(f"{name}_v"))
        )

    earlier = side("we", "earlier_file")
    later = side("ws", "later_file")
    identical = F.col("earlier_file_v").eqNullSafe(F.col("later_file_v")).alias("identical")
    return earlier.join(later, [KEY, "boundary_date"]).select(KEY, "boundary_date", "earlier_file", "later_file", identical)


def late_arrivals(store: DataFrame) -> DataFrame:
    """Stored rows whose received date is before the start of the window of the file they came in."""
    ws, _ = batch_window(F.col("source_file"))
    rows = store.select(KEY, leading_date("date_received").alias("received_date"), "source_file", ws.alias("window_start"), "loaded_at")
    late = rows.where(F.col("received_date") < F.col("window_start"))
    return late.select(
        KEY, "received_date", "source_file", "window_start",
        F.datediff("window_start", "received_date").cast("int").alias("days_late"), "loaded_at",
    ).dropDuplicates([KEY, "source_file", "loaded_at"])


def weekly_volume(store: DataFrame) -> DataFrame:
    """Rows and complaints received per ISO week and weekday, and the share of complaints that came late.

    A complaint came late when every row of it with that date sits in a file whose window
    starts later.  Rows without a real date form one row without week and share.
    """
    opens, _ = batch_window(F.col("source_file"))
    day = leading_date("date_received")
    rows = store.select(KEY, day.alias("day"), F.coalesce(day < opens, F.lit(False)).alias("late"))
    complaints = rows.groupBy("day", KEY).agg(F.count("*").alias("n"), F.every("late").alias("late"))
    days = complaints.groupBy("day").agg(F.sum("n").alias("n_rows"), F.count(KEY).alias("n_complaints"), F.count_if("late").alias("n_late"))
    part = lambda field: F.extract(F.lit(field), "day").cast("int")
    return days.select(
        part("YEAROFWEEK").alias("iso_year"), part("WEEK").alias("iso_week"), part("DAYOFWEEK_ISO").alias("weekday"), "n_rows", "n_complaints",
        F.when(F.col("day").isNotNull(), F.col("n_late") / F.col("n_complaints")).alias("late_share"),
    )


def reconcile(answered: DataFrame, store: DataFrame) -> DataFrame:
    """Compare the newest answered record of each complaint with its current version in the store.

    ``status`` is 'missing', 'changed' or 'same'; ``changed_fields`` names the fields that
    differ, in the store's column order.  Complaints that only the store holds give no row.
    """
    fields = [c for c in store.columns if c in RECORD_FIELDS and c != KEY]
    newest = answered.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.max_by(F.struct("response_id", *fields), F.struct("fetched_at", "response_id", "position")).alias("new")
    )
    current = latest_versions(store).select(KEY, F.struct(*fields).alias("old"))
    differing = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in fields]
    changed = F.when(F.col("old").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing)))
    both = newest.join(current, KEY, "left").withColumn("changed_fields", changed)
    status = F.when(F.col("old").isNull(), "missing").when(F.size("changed_fields") > 0, "changed").otherwise("same")
    return both.select(KEY, "new.response_id", status.alias("status"), "changed_fields")


def with_received_month(store: DataFrame, date_col: str = "date_received") -> DataFrame:
    return store.withColumn("received_month", received_month(date_col))


def month_summary(store_by_month: DataFrame) -> DataFrame:
    """Rows and distinct complaints of each received month (NULL is one group)."""
    return store_by_month.groupBy("received_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.count_distinct(KEY).cast("bigint").alias("n_ids")
    )
