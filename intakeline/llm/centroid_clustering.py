"""Centroid clustering of integer vectors that rescans only vectors whose bound expired.

Each cluster keeps its vectors in a heap, ordered by their gap: how much farther the second
nearest centroid is than their own.  When centroids move, a cluster's accumulated drift grows
by its own move and by the longest move of another centroid.  A vector can only change its
cluster once the drift has used up its gap, so a round pops the entries whose gap the drift has
passed and compares just those vectors with all centroids.

A heap is a table here.  Entries are written sorted by cluster and gap, together with their
vector, and a popped vector is written again with a new gap in a later part of the table.  An
entry counts while its gap is above its cluster's drift.  Drift never shrinks, so nothing written
is ever changed or marked, and each round reads one range of gaps per cluster, which Parquet's
statistics find without reading the rest.  Sums of clusters change by the moved vectors alone.

Results are exact.  All distances and sums are integers; a small margin on the gaps outweighs
the rounding of their square roots.  Ties go to the smaller cluster number.  Only the centroids
and their sums reach the session: ``clusters`` rows.

Vectors that are NULL, of another length, or with a NULL, NaN or infinite component are left
out.  Rows that repeat an id are clustered one by one, and so are rows with a NULL id, which
never start a cluster.  With fewer rows than clusters there are as many clusters as rows with an
id; without any, there is no result.  A component of ``LARGEST`` or more after scaling is an
error, since squared distances would no longer fit 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.session import run_folder

LARGEST = 1 << 26
#: Below this size, products of vectors are exact in floating point, where they are fastest.
_EXACT_FLOAT = 1 << 21
_ROWS = 4096


def whole_vectors(table: DataFrame, size: int, scale: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``v``, the components times ``scale`` rounded down, of every complete vector of ``size``."""
    complete = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = table.where((F.size(vector) == size) & complete)
    large = F.raise_error(F.concat(F.lit("a vector's component is too large: "), F.col(vector).cast("string")))
    fits = F.forall(vector, lambda x: F.abs(x.cast("double")) * scale < LARGEST)
    parts = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return rows.select(F.col(key).alias("id"), F.when(fits, parts).otherwise(large.cast("array<int>")).alias("v"))


def first_centroids(vectors: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors with the least SHA-256 of ``seed:id``, in that order."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.where("id IS NOT NULL").select(name.alias("name"), "v").orderBy("name", "v").limit(clusters).collect()
    return np.array([r.v for r in sorted(rows, key=lambda r: (r.name, r.v))], np.int64)


def _products(v: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    if max(np.abs(v).max(initial=0), np.abs(centroids).max(initial=0)) < _EXACT_FLOAT:
        return (v.astype(np.float64) @ centroids.T.astype(np.float64)).astype(np.int64)
    return v @ centroids.T


def squared_distances(v: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    return (v * v).sum(1)[:, None] - 2 * _products(v, centroids) + (centroids * centroids).sum(1)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            yield batch.slice(at, _ROWS)


def _scan(rows: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Heap entries of ``rows`` after comparing each vector with all centroids.

    ``before`` is the cluster that the vector had (-1: none).
    """
    size, kind = centroids.shape[1], rows.schema["id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            square = squared_distances(_matrix(batch.column(1), size), centroids)
            cluster, each = square.argmin(1), np.arange(len(square))
            own = np.sqrt(square[each, cluster].astype(float))
            square[each, cluster] = np.iinfo(np.int64).max
            other = np.sqrt(square.min(1).astype(float))
            now = drift[cluster]
            gap = np.maximum(now + other - own - 1e-9 * (1 + now + other + own), np.nextafter(now, np.inf))
            columns = [batch.column(0), batch.column(1), batch.column(2), pa.array(cluster.astype(np.int32)), pa.array(gap)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "v", "before", "cluster", "gap"])

    return rows.select("id", "v", "before").mapInArrow(read, f"id {kind}, v array<int>, before int, cluster int, gap double")


def _changes(entries: DataFrame, clusters: int, size: int) -> np.ndarray:
    """What the moved vectors of ``entries`` add to each cluster: their number, then their sum."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, size + 1), np.int64)
        for batch in _pieces(batches):
            v = np.column_stack([np.ones(len(batch), np.int64), _matrix(batch.column(0), size)])
            before, cluster = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            np.add.at(total, cluster, v)
            np.subtract.at(total, before[before >= 0], v[before >= 0])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    moved = entries.where("before <> cluster").select("v", "before", "cluster")
    total = np.zeros(clusters * (size + 1), np.int64)
    for cell, change in moved.mapInArrow(read, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        total[cell] = change
    return total.reshape(clusters, size + 1)


def _gap_between(low: np.ndarray, high: np.ndarray) -> Column:
    """Entries whose gap is above ``low`` and not above ``high`` of their cluster."""
    tests = [F.lit(False)]
    tests += [(F.col("cluster") == k) & (F.col("gap") > float(a)) & (F.col("gap") <= float(b)) for k, (a, b) in enumerate(zip(low, high)) if a < b]
    return reduce(or_, tests)


def cluster(vectors: DataFrame, starts: np.ndarray, rounds: int, folder: str) -> tuple[DataFrame, np.ndarray]:
    """Assign ``id`` and ``v`` of ``whole_vectors`` to the nearest of the centroids, which move ``rounds`` times.

    Returns ``id``, ``cluster`` and squared ``distance`` of every vector, and the last centroids.
    """
    spark = vectors.sparkSession
    if not len(starts):
        return vectors.selectExpr("id", "0 AS cluster", "0L AS distance").where("false"), starts
    clusters, size = starts.shape
    centroids, drift = starts, np.zeros(clusters)
    members = np.zeros((clusters, size + 1), np.int64)
    popped, parts = vectors.withColumn("before", F.lit(-1)), []
    for k in range(rounds + 1):
        _scan(popped, centroids, drift).sortWithinPartitions("cluster", "gap").write.parquet(f"{folder}/heap-{k}")
        parts.append(f"{folder}/heap-{k}")
        if k == rounds:
            break
        members += _changes(spark.read.parquet(parts[-1]), clusters, size)
        moved, full = centroids.copy(), members[:, 0] > 0
        moved[full] = members[full, 1:] // members[full, :1]
        steps = np.sqrt(((moved - centroids) ** 2).sum(1).astype(float))
        longest = np.array([np.delete(steps, c).max(initial=0.0) for c in range(clusters)])
        passed, drift = drift, drift + (steps + longest) * (1 + 1e-9)
        popped = spark.read.parquet(*parts).where(_gap_between(passed, drift)).select("id", "v", F.col("cluster").alias("before"))
        centroids = moved
    return _measure(spark.read.parquet(*parts), centroids, drift), centroids


def _measure(entries: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    size, kind = centroids.shape[1], entries.schema["id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            apart = _matrix(batch.column(1), size) - centroids[batch.column(2).to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array((apart * apart).sum(1))], ["id", "cluster", "distance"])

    live = entries.where(_gap_between(drift, np.full(len(drift), np.inf)))
    return live.select("id", "v", "cluster").mapInArrow(read, f"id {kind}, cluster int, distance long")


def cluster_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 40 clusters of all embeddings of 64 components, with their inertia."""
    folder = run_folder(spark, "centroid_clustering")
    vectors = whole_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), size=64, scale=256)
    found, centroids = cluster(vectors, first_centroids(vectors, clusters=40, seed="2"), 5, folder)
    found.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(k, inertia.get(k, 0), sum(inertia.values()), name) for k, name in enumerate(names)]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
