"""Whole-file reads and named-file writes on any Hadoop or Arrow file system.

Landing batches are single JSON documents named after their window, which
Spark's writers (directories of part files) cannot produce.  ``write_named_files``
writes one named file per row from inside the executors, through pyarrow's
file systems (local, HDFS, S3, GCS ...): each row's text goes to a hidden
temporary name and is then moved over the final name, so a rewrite replaces
the earlier file and a retried task writes the same bytes again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_RESULT_SCHEMA = "file_name string, path string, n_bytes bigint"


_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:")


def local_path(folder: str) -> str | None:
    """The local path of ``folder`` when it is on the local file system, else None."""
    if folder.startswith("file:"):
        rest = folder[len("file:"):]
        return "/" + rest.lstrip("/")
    return None if _SCHEME.match(folder) else folder


def _filesystem(folder: str):
    from pyarrow import fs

    path = local_path(folder)
    if path is not None:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(folder)


def _write_batches(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _filesystem(folder)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            names, paths, sizes = [], [], []
            for name, text in zip(batch["file_name"], batch["content"]):
                data = text.encode("utf-8")
                final = f"{base.rstrip('/')}/{name}"
                temporary = f"{base.rstrip('/')}/.{name}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(temporary) as out:
                    out.write(data)
                filesystem.move(temporary, final)
                names.append(name)
                paths.append(f"{folder.rstrip('/')}/{name}")
                sizes.append(len(data))
            yield pd.DataFrame({"file_name": names, "path": paths, "n_bytes": pd.Series(sizes, dtype="int64")})

    return write


def write_named_files(files: DataFrame, folder: str) -> DataFrame:
    """Lazily write each (file_name, content) row to ``folder/file_name``; yields one result row per file.

    Run it with exactly one action (for example by writing its result as a
    manifest table); every action writes the files again.
    """
    from intakeline.session import make_importable_on_workers

    make_importable_on_workers(files.sparkSession)
    return files.select("file_name", "content").mapInPandas(_write_batches(folder), WRITE_RESULT_SCHEMA)


def read_whole_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per file that isn't empty: file_name, path, written_at (modification time) and the whole text."""
    return as_texts(spark.read.format("binaryFile").load(paths))


def read_empty_files(spark: SparkSession, folder: str, ending: str) -> DataFrame:
    """The files of 0 bytes under ``folder``, which Spark's file sources leave out, in the form of ``read_whole_files``."""
    from intakeline.session import make_importable_on_workers

    make_importable_on_workers(spark)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = _filesystem(folder)
        for _ in batches:
            listed = filesystem.get_file_info(fs.FileSelector(base))
            found = [f for f in listed if f.is_file and f.size == 0 and f.base_name.endswith(ending) and f.base_name[0] not in "._"]
            rows = [(f.base_name, f"{folder.rstrip('/')}/{f.base_name}", pd.Timestamp(f.mtime), "") for f in found]
            yield pd.DataFrame(rows, columns=["file_name", "path", "written_at", "content"])

    return spark.range(1, numPartitions=1).mapInPandas(find, "file_name string, path string, written_at timestamp, content string")


def as_texts(files: DataFrame) -> DataFrame:
    """Rows of Spark's binary file source, batch or stream, as named texts."""
    return files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        "path",
        F.col("modificationTime").alias("written_at"),
        F.col("content").cast("string").alias("content"),
    )
