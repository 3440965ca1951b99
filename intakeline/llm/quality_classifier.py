"""Quality classifier: a regularised quadratic discriminant over document statistics.

Every text is read once and becomes a short vector of transformed statistics.
Class means and covariances come from one distributed sum over the labelled rows;
each covariance is shrunk towards the pooled one and then towards a multiple of
the identity, so that a class with few or equal rows keeps a proper density.  A
score is the logistic value of the difference between the two log densities,
worked out from Cholesky factors that are computed once and shipped with the task.

NULL and empty texts have the statistics of a text without words and get a score
like any other.  Every input row gives one row.  If either label has no rows, every
score is the share of label 1 among the labelled rows, or 0.5 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.llm.textbytes import blocks, hash_words
from intakeline.session import run_folder

STATISTICS = (
    "log_words", "log_word_length", "capitals", "symbols", "digits", "marks", "line_breaks",
    "repeats_last_word", "distinct_words", "letters",
)
#: Share of the pooled covariance, then of the identity, in each class covariance.
POOLED, IDENTITY = 0.2, 0.02
#: Statistics are not independent evidence, so log densities are softened by this factor.
SOFTEN = 4.0

_CLASSES = {
    "capitals": bytes(range(65, 91)), "symbols": b"#*$%&|<>{}[]\\^~_=+@", "digits": b"0123456789",
    "marks": b".,;:!?", "line_breaks": b"\n", "letters": bytes([*range(65, 91), *range(97, 123), *range(128, 256)]),
}


class Discriminant(NamedTuple):
    """Per class: mean, inverse Cholesky factor, and log prior less half the log determinant."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray
    share: float | None


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text."""
    found = []
    for _, data, offsets in blocks(column):
        hashes, rows = hash_words(data, offsets)
        n_bytes, n_words = np.diff(offsets), np.diff(rows)
        sums = {name: _per_row(np.isin(np.arange(256), list(chars))[data], offsets) for name, chars in _CLASSES.items()}
        same = np.zeros(len(hashes), bool)
        same[1:] = hashes[1:] == hashes[:-1]
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(rows[:-1], rows[1:])])
        per_word, per_byte = 1 / np.maximum(n_words, 1), 1 / np.maximum(n_bytes, 1)
        found.append(
            np.column_stack(
                [
                    np.log1p(n_words),
                    np.log1p(n_bytes * per_word),
                    np.sqrt(sums["capitals"] * per_byte),
                    np.log1p(sums["symbols"] * per_word * 10),
                    np.sqrt(sums["digits"] * per_byte),
                    np.log1p(sums["marks"] * per_word * 10),
                    np.sqrt(sums["line_breaks"] * per_word),
                    np.sqrt(_per_row(same, rows) * per_word),
                    distinct / np.maximum(n_words, 1) ** 0.9,
                    sums["letters"] * per_byte,
                ]
            )
        )
    return np.vstack(found) if found else np.zeros((0, len(STATISTICS)))


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[offsets[1:]] - total[offsets[:-1]]


def with_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``statistics`` (array of doubles) of every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column(1))
            ends = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, values.ravel())], ["key", "statistics"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(read, f"key {kind}, statistics array<double>").withColumnRenamed("key", key)


def fit(labelled: DataFrame, label: str = "label") -> Discriminant:
    """Fit the two densities on rows of ``statistics`` and a 0/1 ``label``; other labels are left out."""
    d = len(STATISTICS)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            y = batch.column(1).to_numpy(zero_copy_only=False)
            for k in (0, 1):
                own = x[y == k]
                total[k] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        cells = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], ["cell", "total"])

    rows = labelled.where(F.col(label).isin(0, 1)).select("statistics", F.col(label).cast("int"))
    moments = np.zeros(2 * (1 + d + d * d))
    for cell, total in rows.mapInArrow(sums, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect():
        moments[cell] = total
    moments = moments.reshape(2, -1)
    counts = moments[:, 0]
    if counts.min() == 0:
        none = np.zeros(0)
        return Discriminant(none, none, none, float(counts[1] / counts.sum()) if counts.sum() else 0.5)
    means = moments[:, 1 : d + 1] / counts[:, None]
    spread = moments[:, d + 1 :].reshape(2, d, d) - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = spread.sum(0) / counts.sum()
    factors, offsets = [], []
    for k in (0, 1):
        own = (1 - POOLED) * spread[k] / counts[k] + POOLED * pooled
        own = (1 - IDENTITY) * own + (IDENTITY * np.trace(pooled) / d + 1e-6) * np.eye(d)
        lower = np.linalg.cholesky(own)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), np.array(offsets), None)


def label_odds(model: Discriminant, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for rows of statistics."""
    if model.share is not None:
        return np.full(len(x), model.share)
    logs = [o - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, o in zip(model.means, model.factors, model.offsets)]
    return 1 / (1 + np.exp(np.clip((logs[0] - logs[1]) / SOFTEN, -30, 30)))


def score(statistics: DataFrame, model: Discriminant, key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` for every row of ``with_statistics``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(label_odds(model, x))], ["key", "score"])

    kind = statistics.select(key).schema[0].dataType.simpleString()
    return statistics.select(key, "statistics").mapInArrow(read, f"key {kind}, score double").withColumnRenamed("key", key)


def remainder(key: str, n: int) -> Column:
    """crc32 of the key's decimal text, modulo ``n``: a split that survives repartitioning."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % n


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    folder = run_folder(spark, "quality_statistics")
    with_statistics(spark.read.parquet(f"{tables}/documents.parquet")).write.parquet(folder)
    statistics = spark.read.parquet(folder)
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit(statistics.where(remainder("doc_id", 5) != 0).join(labels, "doc_id"))
    scored = score(statistics, model)
    return scored.select(
        "doc_id",
        (remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"),
    )
