"""Benchmark decontamination: find documents that quote or paraphrase benchmark passages.

1. One pass counts in how many documents each benchmark word occurs.
2. Passages longer than ``PART`` words are cut into overlapping parts, so that a window of
   a copy always has much of some part.  A randomised SVD of the TF-IDF parts, multiplied
   by Spark over their rows, gives a latent space in which every part is a short vector.
3. One pass folds overlapping word windows of all documents into that space.  Around windows
   that lie near a part, or that hold much of it whatever else they hold, the whole passage is
   compared word by word in the same task: the longest
   common subsequence must hold most of the passage, or half of it together with the
   passage's answer.  Where the benchmark has no ``answer`` column, the third of the
   passage's words that is rarest in the corpus stands for it.

The benchmark is the query set: it is worked through in blocks of ``BLOCK_PARTS``
parts, whose model (a few MB) is shipped to every task.  Passages of fewer than
``LEAST_WORDS`` words occur by chance inside texts, so they only match a document that has
no other words.  NULL and empty texts match nothing.  Rows that share a document id are taken
for one document, and passages that share an id for one passage that is found with any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.llm.textbytes import blocks, hash_words

LEAST_WORDS = 5
RANK = 256
#: No more parts than dimensions: every part of a block then lies wholly in its latent space.
BLOCK_PARTS = RANK
WINDOW, STEP = 32, 16
#: Parts overlap by a window, so every window's length of a passage lies wholly in one of them.
PART = 2 * WINDOW
#: Cosine of a window and a part; and the share of a part's weight that a window holds.  Of two
#: neighbouring windows around a quote of up to ``WINDOW`` words, one holds half of it.
NEAR, HELD = 0.3, 0.45
#: Share of a passage's words, in order, that makes a quote; and a paraphrase that also has the answer.
QUOTED, PARAPHRASED, ANSWERED = 0.75, 0.5, 0.8


class Passages(NamedTuple):
    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray
    idf: np.ndarray
    strange: float
    basis: np.ndarray
    vectors: np.ndarray
    #: Length of each part's vector before it became a unit vector.
    norms: np.ndarray
    #: Which passage each vector is a part of.
    owners: np.ndarray


def _word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    found = []
    for _, data, offsets in blocks(pa.array(texts, pa.string())):
        words, rows = hash_words(data, offsets)
        found += [words[a:b] for a, b in zip(rows[:-1], rows[1:])]
    return found


def _document_counts(docs: DataFrame, vocabulary: np.ndarray, text: str) -> tuple[np.ndarray, int]:
    """In how many documents each word of the vocabulary occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0)):
                words, rows = hash_words(data, offsets)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[at] == words
                owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[known]
                pairs = np.unique(owner * len(vocabulary) + at[known])
                total[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
                total[-1] += len(rows) - 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["word", "n"])

    found = np.zeros(len(vocabulary) + 1, np.int64)
    for word, n in docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        found[word] = n
    return found[:-1], int(found[-1])


def _latent_basis(spark: SparkSession, rows: list[tuple[list[int], list[float]]], n_words: int) -> np.ndarray:
    """Leading right singular vectors of sparse rows: a random sketch, one power step, then an exact small problem."""
    rank = min(RANK, len(rows), n_words)
    table = spark.createDataFrame(rows, "words array<int>, weights array<double>").repartition(8)

    def product(basis: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for words, weights in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    total[words] += np.outer(weights, np.array(weights) @ basis[words])
            at = np.flatnonzero(total.any(1))
            ends = np.arange(len(at) + 1, dtype=np.int32) * basis.shape[1]
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.ListArray.from_arrays(ends, total[at].ravel())], ["word", "row"])

        # A block's parts have at most RANK * PART words, so the tasks' sums are small.
        out, sums = np.zeros_like(basis), table.mapInArrow(multiply, "word long, row array<double>").toArrow()
        np.add.at(out, sums["word"].to_numpy(), sums["row"].combine_chunks().flatten().to_numpy().reshape(-1, basis.shape[1]))
        return out

    start = np.random.default_rng(7).standard_normal((n_words, rank))
    sketch = np.linalg.qr(product(start))[0]
    small = sketch.T @ product(sketch)
    return sketch @ np.linalg.eigh(small)[1][:, ::-1]


def _parts(words: np.ndarray) -> list[np.ndarray]:
    """The passage itself, or overlapping parts of a long one."""
    return [words[k : k + PART] for k in range(0, max(1, len(words) - WINDOW), PART - WINDOW)]


def fit(docs: DataFrame, items: list, text: str = "text") -> Iterator[Passages]:
    """Models of (id, text, answer or None) passages, one per block of parts; passages that are too short are left out."""
    found = [(i, w, a) for (i, _, _), w, a in zip(items, _word_hashes([x[1] for x in items]), _word_hashes([x[2] for x in items])) if len(w) >= LEAST_WORDS]
    if not found:
        return
    ids, words, answers = map(list, zip(*found))
    vocabulary = np.unique(np.concatenate(words))
    counts, n_docs = _document_counts(docs, vocabulary, text)
    idf = np.log((n_docs + 1) / (counts + 1)) + 0.1
    for k, w in enumerate(words):
        if not len(answers[k]):
            kinds = np.unique(w)
            answers[k] = kinds[np.argsort(-idf[np.searchsorted(vocabulary, kinds)], kind="stable")[: max(1, len(kinds) // 3)]]
    parts = [(k, part) for k, w in enumerate(words) for part in _parts(w)]
    for start in range(0, len(parts), BLOCK_PARTS):
        numbers, block = zip(*parts[start : start + BLOCK_PARTS])
        own, owners = np.unique(numbers, return_inverse=True)
        known = np.unique(np.concatenate(block))
        weights = idf[np.searchsorted(vocabulary, known)]
        basis, vectors, norms = _latent_space(docs.sparkSession, block, known, weights)
        yield Passages([ids[k] for k in own], [words[k] for k in own], [answers[k] for k in own], known, weights, float(np.log(n_docs + 1)), basis, vectors, norms, owners)


def _latent_space(spark: SparkSession, parts: tuple[np.ndarray, ...], vocabulary: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Latent vector of every word, and the unit vector and former length of every part."""
    rows, norms = [], []
    for w in parts:
        at, n = np.unique(np.searchsorted(vocabulary, w), return_counts=True)
        norms.append(np.linalg.norm(n * idf[at]))
        rows.append((at.tolist(), (n * idf[at] / norms[-1]).tolist()))
    basis = _latent_basis(spark, rows, len(vocabulary))
    vectors = np.array([np.array(v) @ basis[at] for at, v in rows])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return basis.astype(np.float32), vectors.astype(np.float32), np.array(norms, np.float32)


def common_subsequence(passage: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, a bit per passage word."""
    places: dict[int, int] = {}
    for i, w in enumerate(passage.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row = full
    for w in words.tolist():
        if hit := row & places.get(w, 0):
            row = (row + hit | row - hit) & full
    return len(passage) - row.bit_count()


def _near_windows(model: Passages, words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(row, first word, passage) of windows that lie near a part of a passage or hold much of it."""
    at = np.minimum(np.searchsorted(model.vocabulary, words), len(model.vocabulary) - 1)
    known = model.vocabulary[at] == words
    weight = np.where(known, model.idf[at], model.strange)
    mass = np.concatenate([[0], np.cumsum(weight**2)])
    own = np.concatenate([[0], np.cumsum(np.where(known, weight**2, 0))])
    n_windows = np.maximum(1, -(-(np.diff(rows) - WINDOW) // STEP) + 1) * (np.diff(rows) > 0)
    row = np.repeat(np.arange(len(rows) - 1), n_windows)
    first = rows[row] + STEP * (np.arange(len(row)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows))
    last = np.minimum(first + WINDOW, rows[row + 1])
    # The weight of a window's known words bounds its product with any part.
    least = np.minimum(NEAR**2 * (mass[last] - mass[first]), (HELD * model.norms.min()) ** 2)
    able = np.flatnonzero((own[last] - own[first] >= least) & (own[last] > own[first]))
    for start in range(0, len(able), 4096):
        part = able[start : start + 4096]
        places = np.minimum(first[part][:, None] + np.arange(WINDOW), len(words) - 1)
        inside = (first[part][:, None] + np.arange(WINDOW) < last[part][:, None]) & known[places]
        folded = np.zeros((len(part), model.basis.shape[1]), np.float32)
        for k in range(WINDOW):
            folded += model.basis[at[places[:, k]]] * (weight[places[:, k]] * inside[:, k])[:, None].astype(np.float32)
        length = np.sqrt(mass[last[part]] - mass[first[part]]).astype(np.float32)
        w, p = np.nonzero(folded @ model.vectors.T >= np.minimum(NEAR * length[:, None], HELD * model.norms))
        for w, p in zip(*np.divmod(np.unique(w * len(model.words) + model.owners[p]), len(model.words))):
            yield int(row[part[w]]), int(first[part[w]]), int(p)


def _short_copies(docs: DataFrame, benchmark: DataFrame, key: str, text: str) -> DataFrame:
    """Documents that consist of a passage of fewer than ``LEAST_WORDS`` words."""
    gap, word = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]+"

    def short(table: DataFrame, name: str, own: str, to: str) -> DataFrame:
        few = table.where(~F.col(own).rlike(f"({word}{gap}){{{LEAST_WORDS - 1}}}{word}") & F.col(own).rlike(word))
        lower = F.translate(own, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        return few.select(F.col(name).alias(to), F.trim(F.regexp_replace(lower, gap, " ")).alias("words"))

    both = short(docs, key, text, "doc").join(short(benchmark.where("item_id IS NOT NULL"), "item_id", "text", "item_id"), "words")
    return both.select("doc", "item_id", F.lit(1.0).alias("share"), F.lit(0).cast("long").alias("first_word"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and passage found in it: ``key``, ``item_id``, ``share`` of the
    passage's words found in order, and ``first_word``, where in the document it was found."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = sorted(benchmark.where("item_id IS NOT NULL").select("item_id", "text", answer).collect(), key=lambda r: r.item_id)
    kind, item_kind = (t.select(c).schema[0].dataType.simpleString() for t, c in ((docs, key), (benchmark, "item_id")))
    schema, found = f"doc {kind}, item_id {item_kind}, share double, first_word long", _short_copies(docs, benchmark, key, text)
    for model in fit(docs, items, text):
        part = docs.select(key, text).mapInArrow(_searcher(model), schema)
        found = found.union(part)
    best = found.groupBy("doc", "item_id").agg(F.max(F.struct("share", "first_word")).alias("best"))
    return best.select(F.col("doc").alias(key), "item_id", "best.share", "best.first_word")


def _searcher(model: Passages):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, hits = batch.column(0), []
            for start, data, offsets in blocks(batch.column(1)):
                words, rows = hash_words(data, offsets)
                for row, first, p in _near_windows(model, words, rows) if len(words) else ():
                    passage = model.words[p]
                    low = max(rows[row], first - len(passage))
                    region = words[low : min(rows[row + 1], first + WINDOW + len(passage))]
                    share = common_subsequence(passage, region) / len(passage)
                    if share >= QUOTED or share >= PARAPHRASED and np.isin(model.answers[p], region).mean() >= ANSWERED:
                        hits.append((start + row, p, share, int(low - rows[row])))
            at, items, shares, places = zip(*hits) if hits else ((), (), (), ())
            ids = pa.array([model.ids[p] for p in items], pa.array(model.ids).type)
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(at, pa.int64())), ids, pa.array(shares, pa.float64()), pa.array(places, pa.int64())],
                ["doc", "item_id", "share", "first_word"],
            )

    return search


def find_document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
