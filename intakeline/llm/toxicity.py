"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes ratios.

A text's features are the different n-grams of ``ORDERS`` characters inside its words,
with a mark at both ends of a word, hashed into ``BUCKETS`` places.  Training reads the
labelled rows twice:

1. Documents with and without the label are counted for every n-gram.  The logarithm of
   the two shares' ratio becomes the n-gram's scale.  An n-gram tells nothing, and is left
   out, if its ratio is within ``CERTAIN`` standard errors of 0 or below ``LEAST_RATIO``.
2. A logistic regression is fitted by Spark to the scaled features.

At most ``TRAINING_ROWS`` labelled rows, those with the least hash of their key, train the
model, so the table of labels sent to the tasks has a fixed bound.  Scoring reads whole
texts and ships two numbers per place.

NULL and empty texts have no features and get the score that the other features leave: the
model's constant.  Every input row gives one row.  If either label has no rows, every score
is the share of label 1 among the labelled rows, or 0 without any.  Labels other than 0 and
1, labels without a text and rows with a NULL key don't train; rows that repeat a key do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intakeline.llm.quality_classifier import remainder
from intakeline.llm.textbytes import blocks, letter_runs, mix
from intakeline.session import run_folder

ORDERS = (3, 4, 5, 6)
BUCKETS = 1 << 20
TRAINING_ROWS = 200_000
#: Documents added to both counts of every n-gram.
SMOOTHING = 0.5
CERTAIN = 3.0
#: Natural logarithm of 2: the n-gram is at least twice as likely under one of the labels.
LEAST_RATIO = 0.693
#: Weight of the squared coefficients in the regression.
PENALTY = 1e-3

_EDGE = 0


class Weights(NamedTuple):
    """Weight of each place (ratio times coefficient) and the constant, or else one score for all."""

    places: np.ndarray
    constant: float
    share: float | None


@cache
def _letters() -> np.ndarray:
    """Lower-case code of every letter; other characters are edges of words."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x30000):
        if chr(code).isalpha():
            lower = chr(code).lower()
            table[code] = ord(lower[0])
    return table


def ngram_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and place of every n-gram of a block, repeated ones included."""
    chars = _letters()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    # An edge goes before each text and after the last one, so no n-gram runs over two texts.
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
    codes = np.full(len(chars) + len(offsets), _EDGE, np.uint32)
    codes[np.arange(len(chars)) + text + 1] = chars
    owner = np.repeat(np.arange(len(offsets)), np.append(np.diff(starts) + 1, 1))
    edges = np.concatenate([[0], np.cumsum(codes == _EDGE)])
    rows, places = [], []
    total = np.zeros(len(codes), np.uint64)
    for k in range(max(ORDERS)):
        total = total[: len(codes) - k] * np.uint64(0x5851F42D4C957F2D) + codes[k:]
        order = k + 1
        if order in ORDERS and len(total):
            first = np.arange(len(total))
            whole = np.flatnonzero(edges[first + order - 1] == edges[first + 1])
            rows.append(owner[whole])
            places.append((mix(total[whole] + np.uint64(order)) >> np.uint64(44)).astype(np.int64))
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(places)


def _features(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and place of every different n-gram, in order; only ``wanted`` places if given.

    N-grams lie inside words, so each different word of the block is cut up once.
    """
    rows, words = letter_runs(data, offsets)
    owners, places = ngram_places(*next(blocks(words.dictionary, len(data)), (0, data[:0], np.zeros(1, np.int64)))[1:])
    if wanted is not None:
        some = wanted[places]
        owners, places = owners[some], places[some]
    places = places[np.argsort(owners, kind="stable")]
    n = np.bincount(owners, minlength=len(words.dictionary))
    word = words.indices.to_numpy()
    some = n[word] > 0
    pairs = _distinct(rows[some] * len(n) + word[some])
    text, word = pairs // max(1, len(n)), pairs % max(1, len(n))
    n, first = n[word], (np.cumsum(n) - n)[word]
    at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
    both = _distinct(np.repeat(text, n) * BUCKETS + places[at])
    return both // BUCKETS, both % BUCKETS


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.diff(values, prepend=-1) != 0]


def training_rows(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label") -> DataFrame:
    """``text`` and 0/1 ``label`` of the labelled documents that train."""
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_key"), "_key", "_label").limit(TRAINING_ROWS)
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    return rows.join(F.broadcast(chosen), "_key").select(F.col("_text").alias("text"), F.col("_label").alias("label"))


def _document_counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Documents of each label, and for each label and place the documents with one of its n-grams."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, texts = np.zeros((2, BUCKETS), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for at, data, offsets in blocks(batch.column(0)):
                own = labels[at : at + len(offsets) - 1]
                texts += np.bincount(own, minlength=2)
                found, places = _features(data, offsets)
                for k in (0, 1):
                    totals[k] += np.bincount(places[own[found] == k], minlength=BUCKETS)
        label, place = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(label, [0, 1])), pa.array(np.append(place, [-1, -1])), pa.array(np.append(totals[label, place], texts))],
            ["label", "place", "n"],
        )

    counted = rows.mapInArrow(count, "label long, place long, n long").groupBy("place").pivot("label", [0, 1]).agg(F.sum("n"))
    table = counted.na.fill(0).toPandas().to_numpy(np.int64).reshape(-1, 3)
    texts, counts = np.zeros(2, np.int64), np.zeros((2, BUCKETS), np.int64)
    texts += table[table[:, 0] < 0, 1:].sum(0)
    table = table[table[:, 0] >= 0]
    counts[:, table[:, 0]] = table[:, 1:].T
    return texts, counts


def log_ratios(texts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logarithm of how much likelier each place is under label 1; 0 where that is uncertain or little."""
    smooth = counts + SMOOTHING
    ratios = np.log(smooth[1] / (texts[1] + 2 * SMOOTHING)) - np.log(smooth[0] / (texts[0] + 2 * SMOOTHING))
    return np.where(np.abs(ratios) >= np.maximum(LEAST_RATIO, CERTAIN * np.sqrt((1 / smooth).sum(0))), ratios, 0.0)


def fit(rows: DataFrame, folder: str) -> Weights:
    """Learn from ``text`` and 0/1 ``label``; ``folder`` is a new one on shared storage."""
    texts, counts = _document_counts(rows)
    if texts.min() == 0:
        return Weights(np.zeros(0), 0.0, float(texts[1] / max(1, texts.sum())))
    ratios = log_ratios(texts, counts)
    used = np.flatnonzero(ratios)
    if not len(used):
        return Weights(np.zeros(0), 0.0, float(texts[1] / texts.sum()))
    scales = ratios[used]

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(BUCKETS, bool)
        wanted[used] = True
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for at, data, offsets in blocks(batch.column(0)):
                n = len(offsets) - 1
                found, places = _features(data, offsets, wanted)
                slots = np.searchsorted(used, places)
                ends = pa.array(np.searchsorted(found, np.arange(n + 1)).astype(np.int32))
                parts = [
                    pa.array(np.zeros(n, np.int8)),
                    pa.array(np.full(n, len(used), np.int32)),
                    pa.ListArray.from_arrays(ends, pa.array(slots.astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(scales[slots])),
                ]
                features = pa.StructArray.from_arrays(parts, ["type", "size", "indices", "values"])
                yield pa.RecordBatch.from_arrays([pa.array(labels[at : at + n].astype(float)), features], ["label", "features"])

    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())])
    rows.mapInArrow(scaled, schema).write.parquet(folder)
    regression = LogisticRegression(regParam=PENALTY, standardization=False, maxIter=60)
    model = regression.fit(rows.sparkSession.read.parquet(folder))
    places = np.zeros(BUCKETS, np.float32)
    places[used] = scales * model.coefficients.toArray()
    return Weights(places, model.intercept, None)


def text_scores(model: Weights, column: pa.Array) -> np.ndarray:
    """Probability of label 1 for each text."""
    if model.share is not None:
        return np.full(len(column), model.share)
    wanted, scores = model.places != 0, np.full(len(column), model.constant)
    for at, data, offsets in blocks(column):
        found, places = _features(data, offsets, wanted)
        scores[at : at + len(offsets) - 1] += np.bincount(found, model.places[places], len(offsets) - 1)
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def score(docs: DataFrame, model: Weights, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` of every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text_scores(model, batch.column(1)), pa.float64())], ["key", "score"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(read, f"key {kind}, score double").withColumnRenamed("key", key)


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = fit(training_rows(docs, labels.where(remainder("doc_id", 4) != 2)), run_folder(spark, "toxicity"))
    return score(docs, model).select(
        "doc_id",
        (remainder("doc_id", 4) == 2).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"),
    )
