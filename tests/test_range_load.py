"""Loads from date ranges and from a folder of landing files, over made-up answers and files."""

import json
import os
from functools import partial

from intakeline.contract import RECORD_FIELDS
from intakeline.plans import range_load
from intakeline.sources import api

URL = "https://example.invalid/?from=[from_date]&to=[to_date]"


def _service():
    """A made-up service: cuts its first answer for the first week off, and never answers for the second."""
    asked = {}

    def get(url, timeout_s, headers):
        start = url.split("from=")[1][:10]
        asked[start] = asked.get(start, 0) + 1
        if start == "2023-01-08":
            return 503, "busy", None
        body = json.dumps([{"_source": {"complaint_id": "c" + start, "date_received": start}}, {"_source": {"complaint_id": "old", "date_received": start}}])
        return (200, body[:-9], None) if start == "2023-01-01" and asked[start] == 1 else (200, body, None)

    return partial(api.fetch_and_store, get=get, sleep=lambda seconds: None)


def _stored(spark, *ids):
    return spark.createDataFrame([(i,) + (None,) * (len(RECORD_FIELDS) - 1) for i in ids], ", ".join(f"{c} string" for c in RECORD_FIELDS))


def test_ranges_fill_store_and_ledger_once(spark, scratch):
    requests = spark.createDataFrame(
        [(1, "2023-01-01", "2023-01-22"), (2, "2023-1-5", "2023-01-09"), (3, "2023-02-01", "2023-02-03")],
        "request_id long, from_date string, to_date string",
    )
    load = partial(range_load.load_ranges, requests, _stored(spark, "old"), scratch, f"{scratch}/store", URL, fetch=_service())
    assert sorted(r.complaint_id for r in load().collect()) == ["c2023-01-01", "c2023-01-15", "c2023-02-01"]
    ledger = {r.request_id: (r.from_date, r.to_date, r.n_rows, r.n_failed_windows) for r in spark.read.parquet(f"{scratch}/ledger").collect()}
    assert ledger == {1: ("2023-01-01", "2023-01-08", 2, 1), 3: ("2023-01-08", "2023-01-08", 1, 0)}
    assert [r.request_id for r in spark.read.parquet(f"{scratch}/refused_requests").collect()] == [2]
    # One answer was cut off and asked for again; six attempts failed.
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 7
    assert load().count() == 0
    # The second run begins at the day that was never answered.
    assert {str(r.window_start) for r in spark.read.parquet(f"{scratch}/answers").where("window_start < '2023-01-08'").collect()} == {"2023-01-01"}
    assert spark.read.parquet(f"{scratch}/answers").where("window_start = '2023-01-01'").count() == 2


def test_folder_load_reports_each_file_and_repeats_nothing(spark, scratch):
    folder = f"{scratch}/landing"
    os.mkdir(folder)
    contents = {
        "b.json": '[{"complaint_id": "1"}, {"complaint_id": "2"}, {"company": "no id"}]',
        "a.json": '[{"complaint_id": "1"}, {"complaint_id": "old"}]',
        "c.json": "[]",
        "d.json": '[{"complaint_id": "3"}',
        "e f%20.json": '[{"complaint_id": "4"}]',
        "g.json": "",
    }
    for name, content in contents.items():
        with open(f"{folder}/{name}", "w") as out:
            out.write(content)
    load = partial(range_load.load_folder, spark, folder, _stored(spark, "old"), scratch, f"{scratch}/store")
    assert sorted(tuple(r) for r in load().collect()) == [
        ("a.json", "loaded", 2, 1), ("b.json", "loaded", 3, 1), ("c.json", "empty", 0, 0), ("d.json", "corrupt", 0, 0),
        ("e f%20.json", "loaded", 1, 1), ("g.json", "corrupt", 0, 0),
    ]
    assert load().selectExpr("sum(n_appended)").first()[0] == 0
    assert sorted(os.listdir(f"{scratch}/corrupt")) == ["d.json", "g.json"] and len(os.listdir(folder)) == 6
