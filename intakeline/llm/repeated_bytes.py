"""Removal of long byte strings that the corpus holds before.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier: in a
document with a smaller id, or earlier in the same one.  The result is exact and
doesn't depend on how documents are dealt to tasks:

1. Every string of that length is named after its anchor, the least hash among its
   ``GRAM``-byte pieces.  Equal strings have equal anchors at equal places, and
   neighbouring strings mostly share one, so a text becomes a short list of stretches.
2. Only stretches whose anchor occurs again are kept.  A stretch equal to an earlier one
   is repeated as a whole.
3. The first ones of stretches that share an anchor and differ, as at the edges of a
   quotation, are compared string by string: within a task for each anchor, or for
   anchors with very many different stretches by a join on the strings themselves.

No index of the whole text is built or gathered anywhere: each step is a join on
hashes.  Strings are compared by 64-bit hashes.  NULL texts are empty.  Rows that share
an id are one document to each other: none loses bytes because of the other.  Rows with
a NULL id keep their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.llm.bit_filter import bit_of, collect_bits, may_be_wanted
from intakeline.llm.textbytes import blocks, mix
from intakeline.session import run_folder

LENGTH = 100
GRAM = 24
#: Anchors with more different stretches than this aren't gathered in one task.
GATHERED = 4000
#: Bytes of text cut into stretches at once; each takes about 150 bytes of a task's memory.
BLOCK_BYTES = 1 << 18

_CODES = mix(np.arange(501, 757, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number, modulo 2^64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


class RollingHash:
    """Hash of any stretch of a block in constant time."""

    def __init__(self, data: np.ndarray):
        self.back = _power(pow(_BASE, -1, 1 << 64), len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * _power(_BASE, len(data)))])

    def __call__(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * self.back[start])


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first byte, number of strings, anchor and content hash of each stretch of strings with one anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none
    roll = RollingHash(data)
    grams = roll(np.arange(len(data) - GRAM + 1), GRAM)
    # The place in the low bits makes the leftmost of equal hashes the least.
    least = (grams >> np.uint64(31) << np.uint64(31)) | np.arange(len(grams), dtype=np.uint64)
    width, span = LENGTH - GRAM + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    anchor = (np.minimum(least[: len(least) - rest], least[rest:]) & np.uint64((1 << 31) - 1)).astype(np.int64)
    row = np.searchsorted(offsets, np.arange(len(anchor)), "right") - 1
    inside = np.arange(len(anchor)) + LENGTH <= offsets[row + 1]
    starts, row, anchor = np.flatnonzero(inside), row[inside], anchor[inside]
    if not len(starts):
        return none, none, none, none, none
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
    n = np.diff(first, append=len(starts))
    start, own = starts[first], anchor[first]
    content = mix(roll(start, n + LENGTH - 1) + (own - start).astype(np.uint64) * np.uint64(_BASE) + n.astype(np.uint64))
    return row[first], start - offsets[row[first]], n, grams[own].view(np.int64), content.view(np.int64)


def _all_stretches(docs: DataFrame, key: str, text: str) -> DataFrame:
    kind = docs.select(key).schema[0].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in blocks(batch.column(1), BLOCK_BYTES):
                row, start, n, anchor, content = _stretches(data, offsets)
                columns = [batch.column(0).take(pa.array(at + row)), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(anchor), pa.array(content)]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "start", "n", "anchor", "content"])

    return docs.where(F.col(key).isNotNull()).select(key, text).mapInArrow(read, f"doc {kind}, start int, n int, anchor long, content long")


def _filtered(docs: DataFrame, mask: np.ndarray, wanted: bool, key: str, text: str) -> DataFrame:
    """``doc`` and ``text`` of the rows that the bit filter lets by, or of the others."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = may_be_wanted(mask, batch.column(2).fill_null(0).to_numpy())
            yield batch.filter(pa.array(own == wanted)).select(["doc", "text"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).withColumn("bit", bit_of("doc"))
    return rows.mapInArrow(read, f"doc {kind}, text string")


def _pieces(docs: DataFrame, parts: DataFrame, single: bool, key: str, text: str) -> DataFrame:
    """Bytes of some stretches; or, if ``single``, a row with the hash of each string in them."""
    kind = docs.select(key).schema[0].dataType.simpleString()
    wanted = parts.groupBy("doc").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("parts"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                data = np.frombuffer((batch.column(1)[k].as_py() or "").encode(), np.uint8)
                start, n, anchor = (x.to_numpy() for x in batch.column(2)[k].values.flatten())
                fits = start + n + LENGTH - 1 <= len(data)  # a row may have the id of another one
                start, n, anchor, pieces = start[fits], n[fits], anchor[fits], None
                if single:
                    start = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                    anchor, n = RollingHash(data)(start, LENGTH).view(np.int64), np.ones(len(start))
                    pieces = pa.nulls(len(start), pa.binary())
                else:
                    pieces = pa.array([data[a:b].tobytes() for a, b in zip(start, start + n + LENGTH - 1)], pa.binary())
                columns = [pa.array(anchor), batch.column(0).take(pa.array(np.full(len(start), k))), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pieces]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc", "start", "n", "piece"])

    near = _filtered(docs, collect_bits(parts, "doc"), True, key, text)
    return near.join(wanted, "doc").mapInArrow(read, f"anchor long, doc {kind}, start int, n int, piece binary")


def _later_strings(pieces: DataFrame) -> DataFrame:
    """Runs of strings that an earlier stretch with the same anchor holds."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        n, start = rows["n"].to_numpy().astype(np.int64), rows["start"].to_numpy()
        at = np.repeat(np.cumsum(n + LENGTH - 1) - n - LENGTH + 1 - np.cumsum(n) + n, n) + np.arange(n.sum())
        codes = RollingHash(np.frombuffer(b"".join(rows["piece"].to_pylist()), np.uint8))(at, LENGTH)
        later = np.ones(len(codes), bool)
        later[np.unique(codes, return_index=True)[1]] = False
        places = np.flatnonzero(later)
        first = np.flatnonzero(np.diff(at[places], prepend=-2) != 1)
        own = np.repeat(np.arange(len(n)), n)[places[first]]
        starts = start[own] + places[first] - (np.cumsum(n) - n)[own]
        doc = rows["doc"].combine_chunks() if isinstance(rows["doc"], pa.ChunkedArray) else rows["doc"]
        columns = [doc.take(pa.array(own)), pa.array(starts.astype(np.int32)), pa.array(np.diff(first, append=len(places)).astype(np.int32))]
        return pa.RecordBatch.from_arrays([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns], ["doc", "start", "n"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            waiting = new if waiting is None else pa.concat_tables([waiting, new])
            if len(waiting) > 2 * GATHERED:
                anchors = waiting["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))
                if whole:
                    yield compare(waiting.slice(0, whole))
                    waiting = waiting.slice(whole)
        if waiting is not None and len(waiting):
            yield compare(waiting)

    kind = pieces.schema["doc"].dataType.simpleString()
    ordered = pieces.repartition("anchor").sortWithinPartitions("anchor", "doc", "start")
    return ordered.mapInArrow(read, f"doc {kind}, start int, n int")


def repeated_strings(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc``, ``start`` and ``n``: runs of strings that start earlier somewhere, one row per run."""
    spark = docs.sparkSession

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    found = _all_stretches(docs, key, text)
    again = found.groupBy("anchor").agg(F.count("*").alias("count")).where("count > 1").select("anchor")
    found = kept(found.join(again, "anchor"), "stretches")
    firsts = kept(found.groupBy("anchor", "content").agg(F.min(F.struct("doc", "start", "n")).alias("first")), "firsts")
    later = found.join(firsts, ["anchor", "content"]).where("doc <> first.doc OR start <> first.start").select("doc", "start", "n")
    kinds = firsts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    mixed = firsts.join(kinds, "anchor").select("anchor", "kinds", "first.*")
    edges = _later_strings(_pieces(docs, mixed.where(F.col("kinds") <= GATHERED), False, key, text))
    many = mixed.where(F.col("kinds") > GATHERED)
    if not many.isEmpty():
        single = kept(_pieces(docs, many, True, key, text).drop("piece"), "strings")
        first = single.groupBy("anchor").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("count")).where("count > 1")
        edges = edges.union(single.join(first, "anchor").where("doc <> first.doc OR start <> first.start").select("doc", "start", "n"))
    return kept(later.union(edges), "runs")


def cut_repeated_strings(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``spans`` (start and size of each removed run) and ``kept`` (binary) of every row."""
    runs = repeated_strings(docs, folder, key, text)
    mask = collect_bits(runs, "doc")
    runs = runs.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    kind = docs.select(key).schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                data = np.frombuffer((batch.column(1)[k].as_py() or "").encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if batch.column(2)[k].is_valid:
                    own = batch.column(2)[k].values
                    start, n = own.field(0).to_numpy(), own.field(1).to_numpy()
                    np.add.at(depth, np.minimum(start, len(data)), 1)
                    np.add.at(depth, np.minimum(start + n + LENGTH - 1, len(data)), -1)
                gone = np.cumsum(depth)[:-1] > 0
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                spans = [dict(start=int(a), size=int(b - a)) for a, b in edges]
                row = dict(key=batch.column(0)[k].as_py(), n_bytes=len(data), spans=spans, kept=data[~gone].tobytes())
                yield pa.RecordBatch.from_pylist([row], schema=pa.schema([("key", batch.column(0).type), *_CUT]))

    spans = "array<struct<start:long,size:long>>"
    touched = _filtered(docs, mask, True, key, text).join(runs, "doc", "left")
    touched = touched.mapInArrow(cut, f"key {kind}, n_bytes long, spans {spans}, kept binary")
    kept = F.coalesce("text", F.lit("")).cast("binary")
    whole = _filtered(docs, mask, False, key, text).select("doc", F.octet_length(kept).cast("long"), F.array().cast(spans), kept)
    return touched.union(whole).withColumnRenamed("key", key)


_CUT = [("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())]))), ("kept", pa.binary())]


def cut_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without repeated strings, as sizes and a digest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return cut_repeated_strings(docs, run_folder(spark, "repeated_bytes")).select(
        "doc_id",
        "n_bytes",
        F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["size"]), F.lit(0)).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
