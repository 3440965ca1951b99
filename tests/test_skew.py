"""One complaint id holding a third of all rows: per-key jobs stay exact and combine map-side."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from intakeline.contract import RECORD_FIELDS
from intakeline.operators import appending, store


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up store: id 'hot' has 3,000 of 9,000 rows (1,000 copies of each of three versions).
    n = 9000
    base = spark.range(n).select(
        F.when(F.col("id") < 3000, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("complaint_id"),
        F.when(F.col("id") < 3000, F.concat(F.lit("v"), (F.col("id") % 3).cast("string"))).otherwise(F.lit("x")).alias("issue"),
        F.when(F.col("id") < 3000, F.concat(F.lit("complaints_2023-01-0"), ((F.col("id") % 3) + 1).cast("string"), F.lit("_x.json")))
        .otherwise(F.lit("complaints_2023-01-01_x.json")).alias("source_file"),
        F.timestamp_seconds(F.lit(1_672_531_200) + F.when(F.col("id") < 3000, F.col("id") % 3).otherwise(0)).alias("loaded_at"),
    )
    others = [F.lit(None).cast("string").alias(c) for c in RECORD_FIELDS if c not in ("complaint_id", "issue")]
    return base.select("complaint_id", "issue", *others, "source_file", "loaded_at").select(*RECORD_FIELDS, "source_file", "loaded_at")


def test_hot_key_results_are_exact(skewed):
    latest = {r["complaint_id"]: r for r in store.latest_versions(skewed).collect()}
    assert latest["hot"]["issue"] == "v2" and latest["hot"]["n_versions"] == 3 and len(latest) == 6001
    copies = store.exact_copies(skewed).where("complaint_id = 'hot'").collect()
    assert sorted(r["n_copies"] for r in copies) == [1000, 1000, 1000]
    changed = store.changed_fields(skewed).where("complaint_id = 'hot'").collect()
    assert [(r["field"], r["first_value"], r["last_value"]) for r in changed] == [("issue", "v0", "v2")]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_per_key_work_combines_before_the_shuffle(skewed):
    batch = skewed.withColumn("written_at", F.col("loaded_at")).withColumn("file_id", F.lit(1)).withColumn("position", F.lit(0)).withColumn("file_name", F.col("source_file"))
    for df in (
        store.latest_versions(skewed),
        store.exact_copies(skewed),
        store.changed_fields(skewed),
        appending.first_versions(batch, ["written_at", "file_id", "position"], ["file_name"]),
    ):
        text = plan_text(df)
        assert "partial_" in text, text
