"""Incremental forms of the intake jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intakeline.contract import KEY, RECORD_FIELDS
from intakeline.operators import appending, buckets, landing, responses
from intakeline.operators import model as mx
from intakeline.operators.profiling import percentage

#: Where a landing record was written: the order in which versions of a complaint count.
PLACE = ("written_at", "file_id", "position")
WRITTEN = "written_at timestamp, file_id bigint, position int"


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def quarantine_stream(answers: DataFrame, dead_letter: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every bad fetch answer of the stream to the dead-letter table, exactly once.

    The Parquet file sink commits each micro-batch once in its log, so a
    restart from the checkpoint neither repeats nor skips answers.
    """
    bad = responses.quarantine(answers)
    return _start(bad.writeStream.format("parquet").outputMode("append").option("path", dead_letter), checkpoint, available_now)


def missing_report_stream(records: DataFrame, report_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a running missing report of every column of the stream.

    One global aggregate (a row count and one count per column) lives in the
    checkpointed state store; after each micro-batch the current report
    replaces the published one, so counts survive restarts without double
    counting.
    """
    names = records.columns
    running = records.agg(
        F.count(F.lit(1)).alias("total_row"), *[F.count(F.col(f"`{n}`")).alias(f"present_{i}") for i, n in enumerate(names)]
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        pairs = F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"present_{i}").alias("present")) for i, n in enumerate(names)])
        ).alias("p")
        report = batch.select("total_row", pairs).select(
            "p.column_name",
            F.col("total_row").cast("bigint").alias("total_row"),
            (F.col("total_row") - F.col("p.present")).cast("bigint").alias("missing_row"),
        )
        report = report.withColumn("missing_percentage", percentage(F.col("missing_row"), F.col("total_row")))
        report.write.mode("overwrite").parquet(report_path)

    return _start(running.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


def score_stream(pending: DataFrame, model: PipelineModel, scored_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score complaints as they are queued with a model loaded once; append each score exactly once."""
    scored = mx.with_prediction(mx.probability_yes(model, pending, [KEY]))
    out = scored.select(KEY, "prediction", "prediction_consumer_disputed", "probability")
    return _start(out.writeStream.format("parquet").outputMode("append").option("path", scored_path), checkpoint, available_now)


def landing_to_store_stream(
    files: DataFrame,
    existing_store: DataFrame,
    store_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each new complaint of streamed landing files to the store, in the version written first.

    ``files`` streams (file_id, file_name, written_at, content) in any order.  Each
    micro-batch quarantines unreadable files (in a partition of its own, so a replay
    rewrites rather than repeats them) and appends complaints that neither
    ``existing_store`` nor an earlier micro-batch holds.  When a file arrives after one
    that was written later, its version is appended too, and ``appended_records`` then
    returns it instead of the other.  Stored ids are looked up in hash buckets beside the
    store.  A replayed micro-batch finds its versions stored and appends nothing.
    """
    spark, known, own = files.sparkSession, f"{store_path}_known_ids", f"{store_path}_own_ids"
    store_schema = ", ".join(f"{n} string" for n in [*RECORD_FIELDS, "source_file"]) + f", loaded_at timestamp, received_month string, {WRITTEN}"
    # Make the store folder exist so that it can be read before the first complaint arrives.
    spark.createDataFrame([], store_schema).write.mode("append").partitionBy("received_month").parquet(store_path)
    followed = "loaded_at" in existing_store.columns
    if followed:
        buckets.index_ids(existing_store, "existing", known)

    def append(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        records = landing.read_records(batch, keep=["written_at"])
        best = appending.first_versions(records, PLACE, ["file_name", *PLACE]).persist()
        try:
            # One partition per micro-batch: a replayed micro-batch replaces its own quarantine rows.
            (
                landing.corrupt_files(batch).withColumn("epoch_id", F.lit(epoch_id))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("epoch_id").parquet(quarantine_path)
            )
            buckets.index_ids(spark.read.schema(store_schema).parquet(store_path), "own", own, PLACE)
            new = best.join(buckets.stored_ids(best, known), KEY, "left_anti") if followed else appending.not_yet_stored(best, existing_store)
            earlier = buckets.stored_ids(best, own, WRITTEN).groupBy(KEY).agg(F.min(F.struct(*PLACE)).alias("held"))
            new = new.join(earlier, KEY, "left").where(F.col("held").isNull() | (F.struct(*PLACE) < F.col("held")))
            loaded_at = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
            appending.append_to_store(appending.as_store_rows(new, F.col("file_name"), loaded_at, PLACE), store_path)
        finally:
            best.unpersist()
            batch.unpersist()

    return _start(files.writeStream.foreachBatch(append), checkpoint, available_now)


def appended_records(spark: SparkSession, store_path: str) -> DataFrame:
    """Record fields and file name of the complaints a landing stream appended, each in the version written first."""
    return appending.first_versions(spark.read.parquet(store_path), PLACE, ["source_file"]).withColumnRenamed("source_file", "file_name")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
