"""Feature jobs over the complaint store, each fitted on training rows only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.contract import CATEGORY_FEATURES, TARGET
from intakeline.operators import features as fx
from intakeline.plans.common import contract, store
from intakeline.session import run_folder
from intakeline.sources.tables import PENDING_COMPLAINTS, read_table

ROW_ID = fx.ROW_ID


@dataclass
class Fits:
    """Statistics fitted on training rows."""

    mean: float | None
    modes: dict
    index: DataFrame
    idf: DataFrame
    n_train: int


def fitted(table: DataFrame) -> DataFrame:
    """Write a fitted table once in the shared folder and read it back.

    The category index and the vocabulary are read several times by one plan.
    Spark knows the size of a table that it reads, so it broadcasts a small one
    and leaves the store where it is.
    """
    path = run_folder(table.sparkSession, "fitted")
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def fitted_index(train: DataFrame, modes: dict) -> DataFrame:
    return fitted(fx.category_index(train, modes))


def fitted_idf(train: DataFrame) -> tuple[DataFrame, int]:
    idf, n = fx.fit_idf(train)
    return fitted(idf), n


def fit(df: DataFrame) -> Fits:
    train = fx.training_rows(df)
    modes = fx.fit_modes(train)
    idf, n = fitted_idf(train)
    return Fits(fx.fit_mean(train), modes, fitted_index(train, modes), idf, n)


def apply_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The store with declared columns first and dates read as UTC timestamps."""
    return fx.apply_schema(store(spark, folder), contract(spark, folder))


def diff_in_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days from receipt to sending of every store row."""
    return store(spark, folder).select(*ROW_ID, fx.diff_in_days().alias("diff_in_days"))


def impute_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """diff_in_days with missing values filled by the training mean."""
    df = store(spark, folder)
    mean = fx.fit_mean(fx.training_rows(df))
    d = fx.diff_in_days()
    return df.select(*ROW_ID, d.alias("diff_in_days"), F.coalesce(d, F.lit(mean).cast("double")).alias("im_diff_in_days"))


def impute_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """The three categorical features with missing values filled by their training mode."""
    df = store(spark, folder)
    modes = fx.fit_modes(fx.training_rows(df))
    return df.select(*ROW_ID, *fx.imputed_categories(df, modes))


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted category index of each categorical feature, with the unseen bucket."""
    df = store(spark, folder)
    train = fx.training_rows(df)
    return fx.category_index(train, fx.fit_modes(train))


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot slot of each row's categorical features (NULL slot for unseen values)."""
    df = store(spark, folder)
    train = fx.training_rows(df)
    modes = fx.fit_modes(train)
    return fx.one_hot_long(df, modes, fitted_index(train, modes)).drop("value")


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Tf-idf weights of each row's issue terms, idf fitted on training rows."""
    df = store(spark, folder)
    idf, _ = fitted_idf(fx.training_rows(df))
    return fx.tfidf_long(df, idf)


def issue_idf(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted issue vocabulary with document frequency and idf."""
    idf, _ = fx.fit_idf(fx.training_rows(store(spark, folder)))
    return idf


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-zero feature of every row with its value scaled by the training deviation."""
    df = store(spark, folder)
    f = fit(df)
    values = fx.feature_values(df, f.modes, f.index, f.mean, f.idf)
    train_values = fx.feature_values(fx.training_rows(df), f.modes, f.index, f.mean, f.idf)
    return fx.scaled_long(values, fitted(fx.feature_deviations(train_values, f.n_train)))


def index_label(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled store rows with the label encoded as 0.0 (No) or 1.0 (Yes)."""
    df = store(spark, folder)
    return df.where(fx.is_labelled()).select(*ROW_ID, TARGET, fx.indexed_label().alias("indexed_consumer_disputed"))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled store rows split 80/20 by key into 'train' and 'test'."""
    df = store(spark, folder)
    return df.where(fx.is_labelled()).select(*ROW_ID, fx.split_label().alias("split"))


def unseen_category_values(spark: SparkSession, folder: str) -> DataFrame:
    """Category values of pending complaints that training never saw."""
    df = store(spark, folder)
    train = fx.training_rows(df)
    modes = fx.fit_modes(train)
    index = fitted_index(train, modes).where(F.col("value").isNotNull()).select("column_name", "value")
    pending = read_table(spark, folder, PENDING_COMPLAINTS)
    long = pending.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(modes[c]).cast("string")).alias("value")) for c in CATEGORY_FEATURES])
        ).alias("p")
    ).select("p.column_name", "p.value")
    return (
        long.join(index, ["column_name", "value"], "left_anti")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )


