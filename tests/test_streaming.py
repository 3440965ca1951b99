"""Streams fed in ordered chunks, stopped and restarted, must end where the batch jobs do."""

import os

from pyspark.ml import PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from intakeline.plans import model
from intakeline.sources.streams import landing_folder_stream, parquet_stream
from intakeline.streaming import jobs


def chunks(spark, table_path, order_col, n):
    df = spark.read.parquet(table_path)
    ranked = df.withColumn("__chunk", F.ntile(n).over(Window.orderBy(order_col, *df.columns[:1])))
    return df.schema, [ranked.where(F.col("__chunk") == i).drop("__chunk") for i in range(1, n + 1)]


def stage(parts, folder):
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)


def test_landing_folder_stream_reads_new_files_only(spark, scratch):
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    # Made-up landing files for the test.
    with open(f"{folder}/complaints_2023-01-01_2023-01-08.json", "w", encoding="utf-8") as f:
        f.write('[{"complaint_id": "1", "zip_code": 12345}, {"complaint_id": "2"}]')
    with open(f"{folder}/complaints_2023-01-08_2023-01-15.json", "w", encoding="utf-8") as f:
        f.write('{"detail": "Throttled, retry in 9 seconds"}')
    existing = spark.createDataFrame([("2",)], "complaint_id string")
    store_path, ck = f"{scratch}/store", f"{scratch}/ck"
    jobs.run_to_end(jobs.landing_to_store_stream(landing_folder_stream(spark, folder), existing, store_path, f"{scratch}/q", ck))
    with open(f"{folder}/complaints_2023-01-15_2023-01-22.json", "w", encoding="utf-8") as f:
        f.write('[\n  {"complaint_id": "3", "date_received": "2023-01-16"},\n  {"complaint_id": "1"}\n]')
    jobs.run_to_end(jobs.landing_to_store_stream(landing_folder_stream(spark, folder), existing, store_path, f"{scratch}/q", ck))
    rows = {r["complaint_id"]: r for r in jobs.appended_records(spark, store_path).collect()}
    assert sorted(rows) == ["1", "3"]
    assert rows["1"]["zip_code"] == "12345"
    assert rows["1"]["file_name"] == "complaints_2023-01-01_2023-01-08.json"
    assert spark.read.parquet(f"{scratch}/q").where("reason = 'not_array'").count() == 1


def test_score_stream_equals_batch_scores(spark, sf001, scratch):
    model_dir = f"{scratch}/m"
    model.train_and_save(spark.read.parquet(f"{sf001}/complaint_records.parquet"), model_dir)
    loaded = PipelineModel.load(model_dir)
    schema, parts = chunks(spark, f"{sf001}/pending_complaints.parquet", "queued_at", 3)
    source, sink, ck = f"{scratch}/in", f"{scratch}/scored", f"{scratch}/ck"
    stage(parts[:2], source)
    jobs.run_to_end(jobs.score_stream(parquet_stream(spark, source, schema, 1), loaded, sink, ck))
    stage(parts[2:], source)
    jobs.run_to_end(jobs.score_stream(parquet_stream(spark, source, schema, 1), loaded, sink, ck))
    streamed = {r["complaint_id"]: r for r in spark.read.parquet(sink).collect()}
    batch = {r["complaint_id"]: r for r in model.score(loaded, spark.read.parquet(f"{sf001}/pending_complaints.parquet")).collect()}
    assert len(streamed) == len(batch) == spark.read.parquet(sink).count()
    for key, row in batch.items():
        assert abs(streamed[key]["probability"] - row["probability"]) < 1e-12
        assert streamed[key]["prediction_consumer_disputed"] == row["prediction_consumer_disputed"]


def test_replayed_landing_micro_batch_adds_nothing(spark, sf001, scratch):
    """Running one micro-batch's work twice (as after a failure) stores and quarantines it once."""
    from pyspark.sql import functions as F

    from intakeline.streaming import jobs as j

    files = spark.read.parquet(f"{sf001}/landing_files.parquet")
    existing = spark.read.parquet(f"{sf001}/complaint_records.parquet")
    captured = {}

    class Capture:
        def foreachBatch(self, fn):
            captured["fn"] = fn
            return self

        def option(self, *args):
            return self

        def trigger(self, **kwargs):
            return self

        def start(self):
            return None

    class Files:
        sparkSession = spark

        @property
        def writeStream(self):
            return Capture()

    j.landing_to_store_stream(Files(), existing, f"{scratch}/store", f"{scratch}/q", f"{scratch}/ck")
    captured["fn"](files, 0)
    first = spark.read.parquet(f"{scratch}/store").count()
    quarantined = spark.read.parquet(f"{scratch}/q").count()
    captured["fn"](files, 0)
    assert spark.read.parquet(f"{scratch}/store").count() == first > 0
    assert spark.read.parquet(f"{scratch}/q").count() == quarantined
    assert spark.read.parquet(f"{scratch}/store").groupBy("complaint_id").count().where(F.col("count") > 1).count() == 0
