"""WARC archives with a two-level capture index.

``write_archives`` stores each page as a gzip member of a WARC file, one file per
task, and equal payloads once: the page with the largest id is the response, the
others are revisits that refer to it.  ``write_index`` sorts the captures by
reversed-host URL key into compressed blocks and keeps one directory row per block.
``find_captures`` binary-searches the directory, then the blocks it names, and
``read_records`` fetches exactly the byte ranges of the captures found.

NULL payloads are empty ones and NULL URLs have the empty key.  Repeated page ids
give repeated records; those of the response's id are all responses.  An empty
table gives an empty index and no archives.  A retried task writes files of its own,
and only those of the attempt that Spark kept are in the index.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.llm.common_keys import with_group_value
from intakeline.session import run_folder

BLOCK_LINES = 3000
#: Neighbouring records are read together up to this many bytes.
READ_BYTES = 4 << 20
#: Most bytes that a task is given to read back.
TASK_BYTES = 128 << 20

CAPTURES = "url_key string, page_id long, archive string, start long, size long"
DIRECTORY = "first_key string, last_key string, file string, start long, size long, n long"
RECORDS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def url_key(url: str | None) -> str:
    """Sort key of a URL: the host's labels reversed, then path and query; no scheme, port or fragment."""
    url = (url or "").strip()
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    if not host:
        return url
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".replace("\n", "%0A").replace("\t", "%09")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {captured}",
        f"WARC-Target-URI: {quote(url or '', safe='%/:?#[]@!$&()*+,;=~' + chr(39))}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    press = zlib.compressobj(1, zlib.DEFLATED, 31)
    return press.compress(data) + press.flush()


def with_responses(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``, NULL for pages whose payload is to be stored."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns({"_sha": F.sha1("payload"), "_size": F.length("payload")})
    kept = rows.where(F.col("_size") >= least_bytes).groupBy("_sha").agg(F.max("page_id").alias("_kept"), F.count("*").alias("n"))
    joined = with_group_value(rows, kept.where("n > 1 AND _kept IS NOT NULL"), ["_sha"], "_kept", F.xxhash64("page_id", "url").cast("string"))
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("_kept")), None).otherwise(F.col("_kept"))
    return joined.select("page_id", "url", "payload", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for every page under ``folder``; returns the captures, one row per record."""
    captured = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, out, at, name = None, None, 0, f"{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            rows = []
            for page, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store, root = pafs.FileSystem.from_uri(folder)
                    store.create_dir(f"{root}/archives", recursive=True)
                    out = store.open_output_stream(f"{root}/archives/{name}", compression=None)
                record = _gzip(_record(page, url, payload, refers_to, captured))
                out.write(record)
                rows.append((url_key(url), page, name, at, len(record)))
                at += len(record)
            yield pa.RecordBatch.from_pylist([dict(zip(_CAPTURES.names, r)) for r in rows], schema=_CAPTURES)
        if out is not None:
            out.close()

    spark = pages.sparkSession
    with_responses(pages, least_bytes).mapInArrow(write, CAPTURES).write.parquet(f"{folder}/captures")
    return spark.read.parquet(f"{folder}/captures")


def write_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Sort captures by key into compressed blocks; returns the directory, one row per block."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at, name, lines = None, 0, f"{uuid.uuid4().hex}.cdx.gz", []

        def flush():
            nonlocal at
            block = _gzip("\n".join("\t".join(x) for x in lines).encode())
            out.write(block)
            at += len(block)
            row = dict(first_key=lines[0][0], last_key=lines[-1][0], file=name, start=at - len(block), size=len(block), n=len(lines))
            lines.clear()
            return pa.RecordBatch.from_pylist([row], schema=_DIRECTORY)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store, root = pafs.FileSystem.from_uri(folder)
                    store.create_dir(f"{root}/index", recursive=True)
                    out = store.open_output_stream(f"{root}/index/{name}", compression=None)
                lines.append(["" if x is None else str(x) for x in row])
                if len(lines) == block_lines:
                    yield flush()
        if lines:
            yield flush()
        if out is not None:
            out.close()

    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    ordered.mapInArrow(write, DIRECTORY).write.parquet(f"{folder}/directory")
    return captures.sparkSession.read.parquet(f"{folder}/directory")


def _tasks(rows: DataFrame) -> int:
    """Tasks for reading the ranges of ``rows``: by their bytes, not by those of the rows that name them."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = min(TASK_BYTES, max(READ_BYTES, total // rows.sparkSession.sparkContext.defaultParallelism))
    return max(1, -(-total // share))


def _read_range(store: pafs.FileSystem, path: str, start: int, size: int) -> bytes:
    with store.open_input_file(path) as file:
        return file.read_at(size, start)


def _block_lines(store: pafs.FileSystem, root: str, row: dict) -> list[list[str]]:
    raw = zlib.decompress(_read_range(store, f"{root}/index/{row['file']}", row["start"], row["size"]), 31)
    return [line.split("\t") for line in raw.decode().split("\n")]


def _as_captures(lines: list[list[str]]) -> pa.RecordBatch:
    rows = [dict(url_key=k, page_id=int(p) if p else None, archive=a, start=int(s), size=int(n)) for k, p, a, s, n in lines]
    return pa.RecordBatch.from_pylist(rows, schema=_CAPTURES)


def all_captures(directory: DataFrame, folder: str) -> DataFrame:
    """Every capture that the index holds, read block by block."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                yield _as_captures(_block_lines(store, root, row))

    return directory.repartition(_tasks(directory), "file", "start").mapInArrow(read, CAPTURES)


def find_captures(directory: DataFrame, folder: str, urls: list[str]) -> DataFrame:
    """Captures of some URLs: only blocks whose key range holds one of them are read."""
    keys = sorted({url_key(u) for u in urls})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                wanted = keys[bisect.bisect_left(keys, row["first_key"]) : bisect.bisect_right(keys, row["last_key"])]
                if wanted:
                    lines = _block_lines(store, root, row)
                    for key in wanted:
                        a = bisect.bisect_left(lines, key, key=lambda x: x[0])
                        b = bisect.bisect_right(lines, key, key=lambda x: x[0])
                        yield _as_captures(lines[a:b])

    near = directory.where((F.col("first_key") <= keys[-1]) & (F.col("last_key") >= keys[0])) if keys else directory.limit(0)
    return near.mapInArrow(read, CAPTURES)


def _parse(record: bytes) -> dict:
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    page = lambda name: int(x) if (x := fields.get(name, "<urn:page:>")[10:-1]) else None
    return dict(
        page_id=page("WARC-Record-ID"), url=fields["WARC-Target-URI"], record_type=fields["WARC-Type"],
        payload_digest=fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload_bytes=int(http.rsplit(b": ", 1)[1]),
        refers_to=page("WARC-Refers-To"), payload=payload if fields["WARC-Type"] == "response" else None,
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records of some captures, by byte range; a response whose payload doesn't fit its digest fails the job."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            rows, k = list(zip(*(batch.column(i).to_pylist() for i in range(3)))), 0
            while k < len(rows):
                archive, start, size = rows[k]
                end, stop = start + size, k + 1
                while stop < len(rows) and rows[stop][:2] == (archive, end) and end - start < READ_BYTES:
                    end += rows[stop][2]
                    stop += 1
                raw, found = _read_range(store, f"{root}/archives/{archive}", start, end - start), []
                for _, at, n in rows[k:stop]:
                    found.append(_parse(zlib.decompress(raw[at - start : at - start + n], 31)))
                    if found[-1]["payload"] is not None and _digest(found[-1]["payload"]) != found[-1]["payload_digest"]:
                        raise ValueError(f"{archive}: the record at {at} is damaged")
                yield pa.RecordBatch.from_pylist(found, schema=_RECORDS)
                k = stop

    # Neighbouring records stay together and in order, and a large file is shared among tasks.
    near = captures.repartition(_tasks(captures), "archive", F.floor(F.col("start") / READ_BYTES)).sortWithinPartitions("archive", "start")
    return near.select("archive", "start", "size").mapInArrow(read, RECORDS)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))])


_CAPTURES, _DIRECTORY, _RECORDS = _arrow(CAPTURES), _arrow(DIRECTORY), _arrow(RECORDS)


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, index the archives, and read every record back through the index."""
    folder = run_folder(spark, "web_archive")
    captures = write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    directory = write_index(captures, folder)
    return read_records(all_captures(directory, folder), folder).drop("payload", "url").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
