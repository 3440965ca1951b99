"""Training, evaluation and scoring jobs for the dispute classifier."""

from __future__ import annotations

import hashlib
import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.contract import KEY, TARGET
from intakeline.operators import features as fx
from intakeline.operators import model as mx
from intakeline.plans.common import contract, store
from intakeline.session import run_folder, shared_folder
from intakeline.sources.tables import PENDING_COMPLAINTS, read_table

ROW_ID = fx.ROW_ID
RELOAD_TOLERANCE = 1e-9


class ModelCheckError(RuntimeError):
    """The saved model did not reproduce the fitted model's probabilities."""


class MissingColumnsError(RuntimeError):
    """Complaints to score lack columns the model needs; nothing was written."""


def test_rows(df: DataFrame) -> DataFrame:
    return df.where(fx.is_labelled() & (fx.split_label() == "test"))


def train_and_save(df: DataFrame, model_dir: str) -> PipelineModel:
    """Fit on training rows and save under ``model_dir``, once a copy saved aside scores held-out rows identically."""
    fitted = mx.fit_classifier(df)
    aside = run_folder(df.sparkSession, "model_candidates")
    fitted.save(aside)
    reloaded = PipelineModel.load(aside)
    gap = mx.max_probability_gap(fitted, reloaded, test_rows(df))
    if gap > RELOAD_TOLERANCE:
        raise ModelCheckError(f"reloaded model differs by {gap}")
    reloaded.write().overwrite().save(model_dir)
    return reloaded


def scored_test_rows(model: PipelineModel, df: DataFrame) -> DataFrame:
    test = test_rows(df).withColumn("label", fx.indexed_label())
    return mx.probability_yes(model, test, [*ROW_ID, "label"])


def model_location(spark: SparkSession, folder: str) -> str:
    """Where the model of the store in ``folder`` is saved: keyed by the store's content.

    One aggregate gives the row count, the last load time and an
    order-independent checksum of each row's keys, label and model inputs, so
    the key changes whenever rows are appended or corrected, without listing
    the store's files on the driver.
    """
    df = store(spark, folder)
    checksum = F.sum(F.xxhash64("complaint_id", "source_file", "loaded_at", TARGET, *mx.INPUT_COLUMNS).cast("decimal(38,0)"))
    state = df.agg(
        F.count(F.lit(1)).alias("n"), F.max("loaded_at").cast("string").alias("last"), checksum.cast("string").alias("sum")
    ).first()
    key = hashlib.sha1(json.dumps([folder.rstrip("/"), state["n"], state["last"], state["sum"]]).encode()).hexdigest()[:20]
    return f"{shared_folder(spark)}/models/dispute/{key}"


def saved_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved model of the store, trained and saved first when there is none."""
    path = model_location(spark, folder)
    try:
        return PipelineModel.load(path)
    except Exception as err:  # no model saved for this store state yet
        if "does not exist" not in str(err) and "PATH_NOT_FOUND" not in str(err) and "FileNotFound" not in str(err):
            raise
    return train_and_save(store(spark, folder), path)


def train_classifier(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Train on the store's training rows, save the model with its feature stages, score held-out rows."""
    base = model_dir or model_location(spark, folder)
    df = store(spark, folder)
    model = train_and_save(df, base)
    return scored_test_rows(model, df)


def evaluate(scored: DataFrame) -> DataFrame:
    """n_test, n_positive, exact AUC and accuracy at the 0.5 cut of scored held-out rows."""
    spark = scored.sparkSession
    counts = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.count(F.when(F.col("label") == 1.0, F.lit(1))).cast("bigint").alias("n_positive"),
        F.avg(((F.col("probability") > 0.5).cast("double") == F.col("label")).cast("double")).alias("accuracy"),
    ).first()
    auc = mx.area_under_roc(scored) if 0 < counts["n_positive"] < counts["n_test"] else None
    return spark.createDataFrame(
        [(counts["n_test"], counts["n_positive"], auc, counts["accuracy"])],
        "n_test bigint, n_positive bigint, auc double, accuracy double",
    )


def evaluate_classifier(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Ranking and labelling quality of the saved model on held-out store rows."""
    model = PipelineModel.load(model_dir) if model_dir else saved_model(spark, folder)
    scored = scored_test_rows(model, store(spark, folder)).persist()
    try:
        return evaluate(scored)
    finally:
        scored.unpersist()


def check_prediction_columns(pending: DataFrame, required: list[str]) -> None:
    missing = [c for c in required if c not in pending.columns]
    if missing:
        raise MissingColumnsError(f"cannot score: missing {missing}; found {pending.columns}")


def score(model: PipelineModel, pending: DataFrame) -> DataFrame:
    """complaint_id, prediction, its Yes/No label and the probability of 'Yes'."""
    scored = mx.with_prediction(mx.probability_yes(model, pending, [KEY]))
    return scored.select(KEY, "prediction", "prediction_consumer_disputed", "probability")


def predict_labels(spark: SparkSession, folder: str, output: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Score pending complaints with the saved model and write the predictions."""
    base = output or run_folder(spark, "predictions")
    pending = read_table(spark, folder, PENDING_COMPLAINTS)
    check_prediction_columns(pending, contract(spark, folder).required_for_prediction)
    model = PipelineModel.load(model_dir) if model_dir else saved_model(spark, folder)
    score(model, pending).write.mode("errorifexists").parquet(f"{base}/scored")
    return spark.read.parquet(f"{base}/scored")


def build_feature_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Model-ready table of labelled store rows; the fitted feature stages are saved beside it."""
    base = output or run_folder(spark, "features")
    df = store(spark, folder)
    fitted = mx.fit_features(df)
    fitted.write().overwrite().save(f"{base}/feature_stages")
    labelled = df.where(fx.is_labelled())
    t = fitted.transform(labelled)
    n_terms = F.aggregate(F.unwrap_udt("issue_tf")["values"], F.lit(0.0), lambda acc, x: acc + x)
    table = t.select(
        *ROW_ID,
        fx.split_label().alias("split"),
        "im_diff_in_days",
        *[F.col(f"si_{c}").cast("int").alias(f"si_{c}") for c in ("company_response", "consumer_consent_provided", "submitted_via")],
        n_terms.cast("int").alias("n_issue_terms"),
        fx.indexed_label().alias("indexed_consumer_disputed"),
    )
    table.write.mode("errorifexists").parquet(f"{base}/table")
    return spark.read.parquet(f"{base}/table")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The assembled feature vector of every store row (one-hot, days, issue tf-idf) and its size."""
    df = store(spark, folder)
    t = mx.fit_features(df).transform(df)
    parts = F.unwrap_udt(mx.FEATURES)  # a dense vector has no size of its own
    return t.select(*ROW_ID, F.col(mx.FEATURES).alias("features"), F.coalesce(parts["size"], F.size(parts["values"])).alias("n_features"))
