"""Worklists, drift and trends: laws on the shared tables, and cases worked out by hand."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from intakeline.operators.ranking import rank_in_groups


def test_large_group_is_ranked_over_many_ranges(spark, scratch):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 10 > 0, "one").alias("company"), (F.xxhash64("id") % 50).alias("score"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = rank_in_groups(rows, "company", [F.desc("score"), F.asc("id")], scratch + "/dealt").toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(scratch + "/dealt").where("company = 'one'").select("_range").distinct().count() > 3
    for _, own in found.groupby(found["company"].fillna("")):
        ordered = own.sort_values(["score", "id"], ascending=[False, True])
        assert ordered["priority"].tolist() == list(range(1, len(own) + 1))


def _complaints(spark, rows):
    columns = "company_response string, consumer_consent_provided string, submitted_via string, issue string, date_received string, date_sent_to_company string"
    return spark.createDataFrame([(r, None, "Web", "fee", "2023-01-01", sent) for r, sent in rows], columns)
