"""A whole ingestion run over made-up fetch answers."""

import datetime as dt
import json

from intakeline.contract import RECORD_FIELDS
from intakeline.plans import landing_store

D = dt.date
SCHEMA = (
    "response_id bigint, run_id string, window_start date, window_end date, url string, batch_name string, "
    "attempt int, status int, fetched_at timestamp, body string"
)


def body(*records):
    return json.dumps([{"_source": r} for r in records])


def answer(rid, run, start, end, attempt, status, text, minute):
    name = f"complaints_{start}_{end}"
    return (rid, run, start, end, f"https://example.invalid/{name}", name, attempt, status, dt.datetime(2023, 2, 1, 0, minute), text)


def empty_store(spark):
    return spark.createDataFrame([], ", ".join(f"{n} string" for n in RECORD_FIELDS))


def test_failed_window_holds_the_checkpoint_and_rerun_stores_each_id_once(spark, scratch):
    w1, w2, w3 = (D(2023, 1, 1), D(2023, 1, 8)), (D(2023, 1, 8), D(2023, 1, 15)), (D(2023, 1, 15), D(2023, 1, 22))
    # Made-up answers: the second window is throttled on all six attempts.
    first_run = [answer(1, "r1", *w1, 1, 200, body({"complaint_id": "1", "date_received": "2023-01-02"},
                                                  {"complaint_id": "2", "date_received": "2023-01-08T12:00:00-05:00"}), 1)]
    first_run += [answer(10 + a, "r1", *w2, a, 429, '{"detail": "Throttled, retry in 17 seconds"}', 2 + a) for a in range(1, 7)]
    first_run += [answer(20, "r1", *w3, 1, 200, body({"complaint_id": "3", "date_received": "2023-01-16", "zip_code": 12345}), 9)]
    answers = spark.createDataFrame(first_run, SCHEMA)
    store_path = f"{scratch}/store"
    out = landing_store.ingest(answers, empty_store(spark), D(2023, 1, 1), D(2023, 1, 22), f"{scratch}/run1", store_path, run_id="r1", resume=False)
    rows = {r["complaint_id"]: r for r in out.collect()}
    assert sorted(rows) == ["1", "2", "3"]
    assert rows["3"]["zip_code"] == "12345"
    ledger = spark.read.parquet(f"{scratch}/run1/ledger").first()
    assert (ledger["from_date"], ledger["to_date"], ledger["n_failed_windows"], ledger["n_rows"]) == ("2023-01-01", "2023-01-08", 1, 3)
    dead = spark.read.parquet(f"{scratch}/run1/quarantine")
    assert dead.count() == 6 and {r["wait_hint_s"] for r in dead.collect()} == {19}
    landed = sorted(p.name for p in __import__("pathlib").Path(f"{scratch}/run1/landing").glob("*.json"))
    assert landed == ["complaints_2023-01-01_2023-01-08.json", "complaints_2023-01-15_2023-01-22.json"]

    # The window recovers on the next run; it repeats complaint 2 and adds complaint 4.
    second_run = [answer(30, "r2", *w2, 1, 200, body({"complaint_id": "2", "date_received": "2023-01-08"},
                                                    {"complaint_id": "4", "date_received": "2023-01-09"}), 20)]
    stored = spark.read.parquet(store_path).select(*RECORD_FIELDS)
    out2 = landing_store.ingest(
        spark.createDataFrame(second_run, SCHEMA), stored, D(2023, 1, 8), D(2023, 1, 15), f"{scratch}/run2", store_path, run_id="r2", resume=False
    )
    assert [r["complaint_id"] for r in out2.collect()] == ["4"]
    ids = spark.read.parquet(store_path).groupBy("complaint_id").count()
    assert ids.count() == 4 and ids.where("count > 1").count() == 0


def test_resume_starts_at_the_ledger_checkpoint(spark, scratch):
    ledger = spark.createDataFrame(
        [("a", "2023-01-01", "2023-01-08", f"{scratch}/store", 1, 0, dt.datetime(2023, 1, 9))],
        "run_id string, from_date string, to_date string, data_file_path string, n_rows bigint, n_failed_windows bigint, written_at timestamp",
    )
    rows = [answer(1, "r", D(2023, 1, 1), D(2023, 1, 8), 1, 200, body({"complaint_id": "1", "date_received": "2023-01-02"}), 1),
            answer(2, "r", D(2023, 1, 8), D(2023, 1, 15), 1, 200, body({"complaint_id": "2", "date_received": "2023-01-09"}), 2)]
    out = landing_store.ingest(
        spark.createDataFrame(rows, SCHEMA), empty_store(spark), D(2023, 1, 1), D(2023, 1, 15), f"{scratch}/w", f"{scratch}/store", ledger=ledger, resume=True
    )
    assert [r["complaint_id"] for r in out.collect()] == ["2"]
    assert spark.read.parquet(f"{scratch}/w/ledger").first()["from_date"] == "2023-01-08"


def test_equal_dates_do_nothing(spark, scratch):
    answers = spark.createDataFrame([], SCHEMA)
    out = landing_store.ingest(answers, empty_store(spark), D(2023, 1, 5), D(2023, 1, 5), f"{scratch}/w", f"{scratch}/s", resume=False)
    assert out.count() == 0
    assert not __import__("os").path.exists(f"{scratch}/w")


def test_latest_batch_file_keeps_nulls_and_order(spark):
    from intakeline.operators import appending

    rows = [answer(1, "r", D(2023, 1, 1), D(2023, 1, 8), 1, 200, body({"complaint_id": "b"}, {"complaint_id": "a", "state": None}), 1),
            answer(2, "r", D(2023, 1, 1), D(2023, 1, 8), 2, 200, "[]", 0)]
    files = appending.latest_batch_files(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(files) == 1 and files[0]["file_name"] == "complaints_2023-01-01_2023-01-08.json"
    records = json.loads(files[0]["content"])
    assert [r["complaint_id"] for r in records] == ["b", "a"]
    assert all(list(r) == list(RECORD_FIELDS) for r in records) and records[1]["state"] is None


def test_rerunning_a_run_id_repeats_nothing(spark, scratch):
    w1, w2 = (D(2023, 1, 1), D(2023, 1, 8)), (D(2023, 1, 8), D(2023, 1, 15))
    # Made-up answers: one good window, one that fails twice.
    rows = [answer(1, "f", *w1, 1, 200, body({"complaint_id": "1", "date_received": "2023-01-02"}), 1),
            answer(2, "f", *w2, 1, 503, "<html>503</html>", 2), answer(3, "f", *w2, 2, 503, "<html>503</html>", 3)]
    answers = spark.createDataFrame(rows, SCHEMA)
    store_path, work = f"{scratch}/store", f"{scratch}/work"
    landing_store.ingest(answers, empty_store(spark), D(2023, 1, 1), D(2023, 1, 15), work, store_path, run_id="same", resume=False).count()
    stored = spark.read.parquet(store_path).select(*RECORD_FIELDS)
    landing_store.ingest(answers, stored, D(2023, 1, 1), D(2023, 1, 15), work, store_path, run_id="same", resume=False).count()
    assert spark.read.parquet(store_path).count() == 1
    assert spark.read.parquet(f"{work}/quarantine").count() == 2
    ledger = spark.read.parquet(f"{work}/ledger").collect()
    assert len(ledger) == 1 and ledger[0]["to_date"] == "2023-01-08" and ledger[0]["n_failed_windows"] == 1


def test_checkpoint_overrides_a_later_start_unless_backfilling(spark, scratch):
    ledger = spark.createDataFrame(
        [("a", "2023-01-01", "2023-01-08", f"{scratch}/store", 1, 0, dt.datetime(2023, 1, 9))],
        "run_id string, from_date string, to_date string, data_file_path string, n_rows bigint, n_failed_windows bigint, written_at timestamp",
    )
    rows = [answer(1, "r", D(2023, 1, 8), D(2023, 1, 15), 1, 200, body({"complaint_id": "1", "date_received": "2023-01-09"}), 1),
            answer(2, "r", D(2023, 1, 15), D(2023, 1, 22), 1, 200, body({"complaint_id": "2", "date_received": "2023-01-16"}), 2)]
    answers = spark.createDataFrame(rows, SCHEMA)
    resumed = landing_store.ingest(answers, empty_store(spark), D(2023, 1, 15), D(2023, 1, 22), f"{scratch}/a", f"{scratch}/store", ledger=ledger)
    assert sorted(r["complaint_id"] for r in resumed.collect()) == ["1", "2"]
    assert spark.read.parquet(f"{scratch}/a/ledger").first()["from_date"] == "2023-01-08"
    backfill = landing_store.ingest(
        answers, empty_store(spark), D(2023, 1, 15), D(2023, 1, 22), f"{scratch}/b", f"{scratch}/store2", ledger=ledger, resume=False
    )
    assert [r["complaint_id"] for r in backfill.collect()] == ["2"]


def test_checkpoint_stops_at_a_day_never_asked_for(spark, scratch):
    # Made-up answers: nothing was fetched for 8 to 15 January.
    rows = [answer(1, "g", D(2023, 1, 1), D(2023, 1, 8), 1, 200, body({"complaint_id": "1", "date_received": "2023-01-02"}), 1),
            answer(2, "g", D(2023, 1, 15), D(2023, 1, 22), 1, 200, body({"complaint_id": "2", "date_received": "2023-01-16"}), 2)]
    answers, store_path = spark.createDataFrame(rows, SCHEMA), f"{scratch}/store"
    landing_store.ingest(answers, empty_store(spark), D(2023, 1, 1), D(2023, 1, 22), f"{scratch}/w", store_path, run_id="one")
    assert spark.read.parquet(f"{scratch}/w/ledger").first()["to_date"] == "2023-01-08"
    # The next run starts at the checkpoint that the first one left and stores nothing twice.
    again = landing_store.ingest(answers, empty_store(spark), D(2023, 1, 1), D(2023, 1, 22), f"{scratch}/w", store_path, run_id="two")
    assert again.count() == 0
    assert spark.read.parquet(store_path).count() == 2
    assert {r["from_date"] for r in spark.read.parquet(f"{scratch}/w/ledger").collect()} == {"2023-01-01", "2023-01-08"}


def test_replayed_append_adds_nothing(spark, sf0001, scratch):
    first = landing_store.append_store(spark, sf0001, f"{scratch}/store").count()
    assert first > 0
    assert landing_store.append_store(spark, sf0001, f"{scratch}/store").count() == 0
    assert spark.read.parquet(f"{scratch}/store").count() == first
