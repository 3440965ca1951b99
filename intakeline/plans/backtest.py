"""Backtest of the dispute classifier: what it would have been worth in each quarter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.contract import KEY, TARGET
from intakeline.functions.dates import leading_date
from intakeline.operators import features as fx
from intakeline.operators import model as mx
from intakeline.plans.common import store
from intakeline.session import run_folder


def _quarter(day: Column) -> Column:
    return F.trunc(day, "quarter")


def known_by_quarter(records: DataFrame) -> DataFrame:
    """Labelled rows with the quarter that each was loaded in, and the one in which it can test a model.

    ``tests`` is the quarter of the received date.  It is NULL without a real date, and when a
    labelled row of the complaint was stored before that quarter: a model then had its answer.
    """
    quarter = _quarter(leading_date("date_received"))
    labelled = records.where(fx.is_labelled()).select(KEY, *mx.INPUT_COLUMNS, TARGET, "loaded_at", quarter.alias("received"))
    first = labelled.groupBy(KEY).agg(F.min("loaded_at").alias("first_loaded"))
    unseen = F.col("first_loaded") >= F.col("received").cast("timestamp")
    return labelled.join(first, KEY).select(
        *mx.INPUT_COLUMNS, TARGET, _quarter(F.col("loaded_at").cast("date")).alias("loaded"), F.when(unseen, F.col("received")).alias("tests")
    )


def _counts(rows: DataFrame, quarter: str) -> dict[dt.date, tuple[int, int]]:
    """Rows and disputed rows of each quarter: a few numbers per year."""
    disputed = F.count_if(fx.indexed_label() == 1.0).alias("disputed")
    found = rows.where(F.col(quarter).isNotNull()).groupBy(quarter).agg(F.count("*").alias("n"), disputed).collect()
    return {r[quarter]: (r["n"], r["disputed"]) for r in found}


def backtest(records: DataFrame, folder: str) -> DataFrame:
    """For each quarter, fit a model on what was stored before it and rank that quarter's complaints.

    ``records`` are the store's rows; ``folder`` is a new one on shared storage.  ``auc`` is NULL
    when the quarter's training or test rows all have one label.
    """
    spark = records.sparkSession
    known_by_quarter(records).write.parquet(folder)
    rows = spark.read.parquet(folder)
    loaded, tested = _counts(rows, "loaded"), _counts(rows, "tests")
    result = []
    for quarter, (n_test, n_positive) in sorted(tested.items()):
        n_train, disputed = (sum(x[k] for day, x in loaded.items() if day < quarter) for k in (0, 1))
        auc = None
        if 0 < disputed < n_train and 0 < n_positive < n_test:
            model = mx.fit_labelled(rows.where(F.col("loaded") < F.lit(quarter)))
            test = rows.where(F.col("tests") == F.lit(quarter)).withColumn("label", fx.indexed_label())
            auc = mx.area_under_roc(mx.probability_yes(model, test, ["label"]))
        if n_train:
            result.append((quarter, n_train, n_test, n_positive, auc))
    return spark.createDataFrame(result, "quarter_start date, n_train bigint, n_test bigint, n_positive bigint, auc double")


def backtest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the dispute model over the whole store."""
    return backtest(store(spark, folder), run_folder(spark, "backtest"))
