"""Fetching windows from the complaint API on the executors.

Each task row (window_start, window_end, url, batch_name) is fetched inside a
``mapInPandas`` task, so the number of partitions bounds the number of
concurrent requests.  A bad answer (transport error, non-2xx status, or a body
that is not a JSON array of objects) is retried until the attempt limit; every
attempt is kept as one answer row.  The wait before a retry is the server's
Retry-After header, else the first number in the body plus two seconds, and is
capped.  A server that asks for a longer wait in its Retry-After header ends the
window's attempts: a later run fetches it.

Fetching is a side effect: write the answers once and read the stored copy.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANSWER_SCHEMA = (
    "run_id string, window_start date, window_end date, url string, batch_name string, "
    "attempt int, status int, fetched_at timestamp, body string"
)
DEFAULT_ATTEMPTS = 6
DEFAULT_TIMEOUT_S = 60.0
DEFAULT_MAX_WAIT_S = 60.0
DEFAULT_HEADERS = {"User-Agent": "intakeline/0.1", "Accept": "application/json"}

_DIGITS = re.compile(r"[0-9]+")


def http_get(url: str, timeout_s: float, headers: dict) -> tuple[int | None, str | None, float | None]:
    """(status, body, retry-after seconds) of one GET; status and body are None when no answer came."""
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            body = response.read().decode("utf-8", errors="replace")
            status = getattr(response, "status", None)
            return (200 if status is None else int(status)), body, None
    except urllib.error.HTTPError as err:
        try:
            body = err.read().decode("utf-8", errors="replace") if err.fp is not None else None
        except (http.client.HTTPException, OSError):
            body = None
        retry = err.headers.get("Retry-After") if err.headers is not None else None
        return err.code, body, float(retry) if retry and retry.isdigit() else None
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError):
        return None, None, None


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def is_good_answer(status: int | None, body: str | None) -> bool:
    if status is None or not 200 <= status <= 299 or body is None:
        return False
    try:
        parsed = json.loads(body, parse_constant=_not_json)
    except ValueError:
        return False
    return isinstance(parsed, list) and all(isinstance(e, dict) for e in parsed)


def wait_hint(body: str | None) -> float | None:
    """First run of digits in the body plus two seconds: the wait a throttling body asks for."""
    if not body:
        return None
    match = _DIGITS.search(body)
    return float(int(match.group(0)) + 2) if match else None


def _fetcher(run_id: str, attempts: int, timeout_s: float, max_wait_s: float, headers: dict, get: Callable, sleep: Callable):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tasks in batches:
            for task in tasks.itertuples(index=False):
                rows = []
                for attempt in range(1, attempts + 1):
                    status, body, retry_after = get(task.url, timeout_s, headers)
                    rows.append(
                        (run_id, task.window_start, task.window_end, task.url, task.batch_name, attempt, status,
                         dt.datetime.now(dt.timezone.utc), body)
                    )
                    if is_good_answer(status, body):
                        break
                    if retry_after is not None and retry_after > max_wait_s:
                        break
                    if attempt < attempts:
                        wait = retry_after if retry_after is not None else wait_hint(body)
                        if wait:
                            sleep(min(wait, max_wait_s))
                frame = pd.DataFrame(rows, columns=[c.split()[0] for c in ANSWER_SCHEMA.split(", ")])
                frame["attempt"] = frame["attempt"].astype("int32")
                frame["status"] = frame["status"].astype("Int32")
                yield frame

    return fetch


def fetch_windows(
    tasks: DataFrame,
    run_id: str,
    partitions: int = 8,
    attempts: int = DEFAULT_ATTEMPTS,
    timeout_s: float = DEFAULT_TIMEOUT_S,
    max_wait_s: float = DEFAULT_MAX_WAIT_S,
    headers: dict | None = None,
    get: Callable = http_get,
    sleep: Callable = time.sleep,
) -> DataFrame:
    """Lazily fetch every task; one answer row per attempt.

    ``partitions`` is the number of concurrent fetch tasks.  Distinct windows
    are fetched once even if several requests share them.
    """
    from intakeline.session import make_importable_on_workers

    make_importable_on_workers(tasks.sparkSession)
    distinct = tasks.select("window_start", "window_end", "url", "batch_name").dropDuplicates(["url"])
    fetch = _fetcher(run_id, attempts, timeout_s, max_wait_s, dict(headers or DEFAULT_HEADERS), get, sleep)
    return distinct.repartition(partitions).mapInPandas(fetch, ANSWER_SCHEMA)


def fetch_and_store(tasks: DataFrame, answers_path: str, run_id: str, **options) -> DataFrame:
    """Fetch every task once, append the answers with ids to ``answers_path`` and read them back."""
    answers = fetch_windows(tasks, run_id, **options)
    with_id = answers.withColumn("response_id", F.xxhash64("run_id", "url", "attempt"))
    with_id.write.mode("append").parquet(answers_path)
    return answers.sparkSession.read.parquet(answers_path).where(F.col("run_id") == run_id)
