"""Keyed appends: new records become store rows only for complaints not yet stored.

The first version of a complaint wins.  Within a batch the winner is the least
ordering key (for example written time, file and array position), chosen by
an aggregate so copies collapse map-side.  Against the store, only ids are
compared: the store's id column is semi-joined with the batch's ids (which
Spark broadcasts when its measured size allows, else shuffles), so the big
store is never shuffled whole and the batch is anti-joined with a small result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeline.contract import KEY, RECORD_FIELDS
from intakeline.functions.dates import received_month
from intakeline.functions.json_records import source_record_of
from intakeline.operators.responses import classified


def first_versions(candidates: DataFrame, order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per non-null complaint id: the record fields and ``carry`` columns of the least ``order``."""
    payload = F.struct(*[F.col(c) for c in [*RECORD_FIELDS, *carry] if c != KEY])
    best = (
        candidates.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.min_by(payload, F.struct(*[F.col(c) for c in order])).alias("r"))
    )
    return best.select(KEY, *[F.col(f"r.{c}").alias(c) for c in [*RECORD_FIELDS, *carry] if c != KEY])


def not_yet_stored(batch: DataFrame, store: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose complaint id is absent from ``store`` (exact text).

    The least and greatest id of the batch (one small aggregate) bound the
    store scan: the range filter reaches Parquet, which skips row groups whose
    id statistics lie outside it, and store files are written sorted by id so
    those statistics are tight.  The semi-join then decides exactly.
    """
    bounds = batch.agg(F.min(KEY).alias("lo"), F.max(KEY).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return batch
    candidates = store.select(KEY).where(F.col(KEY).between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
    already = candidates.join(batch.select(KEY), KEY, "left_semi").distinct()
    return batch.join(already, KEY, "left_anti")


def as_store_rows(records: DataFrame, source_file: Column, loaded_at: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Record fields plus load columns, the hidden month partition and the ``keep`` columns."""
    return records.select(
        *RECORD_FIELDS,
        source_file.alias("source_file"),
        loaded_at.alias("loaded_at"),
        received_month("date_received").alias("received_month"),
        *keep,
    )


def by_month_files(rows: DataFrame) -> DataFrame:
    """Rows arranged for a write partitioned by received month.

    The rebalance hint lets adaptive execution cut each month into files of the
    advisory size: a busy month is split over several tasks and quiet months
    are merged, instead of every input task writing a small file per month.
    Each file is sorted by complaint id, so id lookups can skip row groups.
    """
    return rows.hint("rebalance", "received_month").sortWithinPartitions("received_month", KEY)


def append_to_store(rows: DataFrame, store_path: str) -> None:
    """Append store rows under ``store_path`` partitioned by received month."""
    by_month_files(rows).write.mode("append").partitionBy("received_month").parquet(store_path)


def latest_batch_files(responses: DataFrame) -> DataFrame:
    """One landing file per batch with a good answer: (file_name, content).

    The latest good answer (fetched_at, then response_id) supplies the
    records, in array order, as one JSON array; NULL fields are written as JSON
    null so all-NULL columns survive, and a batch without records gets ``[]``.
    """
    good = classified(responses).where("good")
    latest = good.groupBy("batch_name").agg(F.max_by("elements", F.struct("fetched_at", "response_id")).alias("elements"))
    elements = F.col("elements")
    records = F.transform(F.filter(elements, lambda e: source_record_of(e).isNotNull()), source_record_of)
    content = F.to_json(records, {"ignoreNullFields": "false"})
    return latest.select(F.concat(F.col("batch_name"), F.lit(".json")).alias("file_name"), content.alias("content"))
