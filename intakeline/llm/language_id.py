"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of all one- to three-character n-grams of the labelled texts are summed by
Spark into a table of fixed width, ``BUCKETS`` rows by one column per language.
Its log probabilities (256 KB a language) are shipped to every task, which scores
whole blocks of texts at once with numpy.

A text that is NULL or has no letter is ``und`` with score 0, and so is every text
when no labelled text has been learned.  Every input row gives one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.llm.quality_classifier import remainder
from intakeline.llm.textbytes import blocks

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: Added to every count, so that an n-gram never seen in a language stays possible.
SMOOTHING = 0.5
UNKNOWN = "und"

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class Languages(NamedTuple):
    names: list[str]
    logs: np.ndarray
    priors: np.ndarray


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """For each order, the bucket of the n-gram starting at every character, and each row's first character.

    N-grams that would run over a row's end are cut short there.
    """
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").lower().encode("utf-32-le"), np.uint32)
    text_starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    if text_starts[-1] != len(chars):  # a character changed its length in lower case
        texts = [data[a:b].tobytes().decode("utf-8", "replace").lower() for a, b in zip(offsets[:-1], offsets[1:])]
        text_starts = np.concatenate([[0], np.cumsum([len(x) for x in texts])]).astype(np.int64)
    codes = chars.astype(np.uint64) + np.uint64(1)
    found, total = [], np.zeros(len(codes), np.uint64)
    for order in ORDERS:
        part = codes[order - 1 :] * _FACTORS[order - 1]
        if order > 1:
            ends = text_starts[1:]
            for back in range(1, order):
                last = ends - back
                last = last[(last >= 0) & (last < len(part) + order - 1)]
                at = last[last < len(part)]
                part[at] = 0
        total[: len(part)] += part
        found.append((((total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)).astype(np.int32))
    return found, text_starts


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Languages:
    """Learn from every row whose language is not NULL."""
    rows = labelled.where(F.col(lang).isNotNull()).select(F.coalesce(text, F.lit("")).alias("text"), F.col(lang).alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for row, data, offsets in blocks(batch.column(0)):
                own = names[row : row + len(offsets) - 1]
                found, starts = ngram_buckets(data, offsets)
                for name in set(own):
                    mine = np.repeat(own == name, np.diff(starts))
                    counts = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                    for buckets in found:
                        counts += np.bincount(buckets[mine], minlength=BUCKETS)
                    texts[name] = texts.get(name, 0) + int((own == name).sum())
        for name, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (len(at) + 1)), pa.array(np.append(at, -1)), pa.array(np.append(counts[at], texts[name]))],
                ["lang", "bucket", "n"],
            )

    counted = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(set(counted["lang"]))
    table, texts = np.zeros((BUCKETS, len(names))), np.zeros(len(names))
    column = counted["lang"].map({name: k for k, name in enumerate(names)}).to_numpy()
    buckets, n = counted["bucket"].to_numpy(), counted["n"].to_numpy()
    if names:
        table[buckets[buckets >= 0], column[buckets >= 0]] = n[buckets >= 0]
        texts[column[buckets < 0]] = n[buckets < 0]
    logs = np.log(table + SMOOTHING) - np.log((table + SMOOTHING).sum(0))
    return Languages(names, logs.astype(np.float32), np.log(np.maximum(texts, 1) / max(1, texts.sum())))


def predict_texts(model: Languages, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and its probability for each text."""
    names, scores = [], []
    for _, data, offsets in blocks(column):
        found, starts = ngram_buckets(data, offsets)
        n, logs = np.diff(starts), np.tile(model.priors, (len(starts) - 1, 1))
        full = np.flatnonzero(n)
        if len(full) and model.names:
            for buckets in found:
                logs[full] += np.add.reduceat(model.logs[buckets], starts[full], axis=0)
        if model.names:
            odds = np.exp(logs - logs.max(1, keepdims=True))
            best, score = odds.argmax(1), 1 / odds.sum(1)
        raw = data.tobytes()
        for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            known = bool(model.names) and any(map(str.isalpha, raw[a:b].decode("utf-8", "replace")))
            names.append(model.names[best[k]] if known else UNKNOWN)
            scores.append(float(score[k]) if known else 0.0)
    return names, np.array(scores)


def predict(docs: DataFrame, model: Languages, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict_texts(model, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["key", "lang_pred", "score"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(read, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def identify_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.where(remainder("doc_id", 4) != 2))
    return predict(docs, model).select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
