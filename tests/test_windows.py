import datetime as dt

import pytest
from pyspark.sql import functions as F

from intakeline.operators import windows
from intakeline.plans.loading import assign_windows

D = dt.date

RANGES = [
    (1, "2023-01-01", "2023-01-08"),
    (2, "2023-01-02", "2023-01-10"),
    (3, "2023-01-01", "2023-01-31"),
    (4, "2023-01-01", "2023-02-01"),
    (5, "2024-01-31", "2024-03-31"),
    (6, "2023-01-01", "2024-01-01"),
    (7, "2023-01-01", "2024-01-02"),
    (8, "2023-01-05", "2023-01-05"),
    (9, "2023-02-01", "2023-01-01"),
    (10, "2023-1-5", "2023-02-01"),
    (11, "2023-02-30", "2023-03-01"),
    (12, "2023-01-05T00:00", "2023-02-01"),
    (13, "2023-01-05 ", "2023-02-01"),
    (14, None, "2023-02-01"),
    (15, "2024-02-29", "2024-03-02"),
]


@pytest.fixture()
def checked(spark):
    df = spark.createDataFrame(RANGES, "request_id bigint, from_date string, to_date string")
    return windows.check_dates(df)


def _bounds(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["request_id"], r["window_index"])):
        out.setdefault(r["request_id"], [r["window_start"]]).append(r["window_end"])
    return out


def test_status(checked):
    status = {r["request_id"]: r["status"] for r in checked.collect()}
    assert status[8] == "empty"
    assert status[9] == "reversed"
    for bad in (10, 11, 12, 13, 14):
        assert status[bad] == "invalid"
    assert status[15] == "ok"


def test_windows_start_at_from_date(checked):
    b = _bounds(windows.calendar_windows(checked).collect())
    assert b[1] == [D(2023, 1, 1), D(2023, 1, 8)]
    assert b[2] == [D(2023, 1, 2), D(2023, 1, 8), D(2023, 1, 10)]
    assert b[3] == [D(2023, 1, 1), D(2023, 1, 8), D(2023, 1, 15), D(2023, 1, 22), D(2023, 1, 29), D(2023, 1, 31)]
    assert b[4] == [D(2023, 1, 1), D(2023, 1, 31), D(2023, 2, 1)]
    assert b[5] == [D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31)]
    assert b[6][0] == D(2023, 1, 1) and b[6][-1] == D(2024, 1, 1) and len(b[6]) == 14
    assert b[7] == [D(2023, 1, 1), D(2023, 12, 31), D(2024, 1, 2)]
    assert 8 not in b and 9 not in b and 10 not in b


def test_period_end_windows_skip_leading_days(checked):
    rows = windows.period_end_windows(checked).collect()
    b = _bounds(rows)
    skipped = {r["request_id"]: r["skipped_days"] for r in rows}
    assert b[2] == [D(2023, 1, 8), D(2023, 1, 10)] and skipped[2] == 6
    assert b[4] == [D(2023, 1, 31), D(2023, 2, 1)] and skipped[4] == 30
    assert b[7] == [D(2023, 12, 31), D(2024, 1, 2)] and skipped[7] == 364
    assert b[3][0] == D(2023, 1, 1) and skipped[3] == 0
    assert len(b[6]) == 13 and b[6][0] == D(2023, 1, 31) and skipped[6] == 30


def test_every_day_in_exactly_one_window(spark, checked):
    w = windows.calendar_windows(checked)
    ok = checked.where("status = 'ok'")
    days = ok.select("request_id", F.explode(F.sequence("from_value", F.date_sub("to_value", 1))).alias("day"))
    hits = days.join(w, "request_id").where("day >= window_start AND day < window_end").groupBy("request_id", "day").count()
    assert hits.where("count <> 1").count() == 0
    assert hits.count() == days.count()


def test_window_of_agrees_with_cut_windows(spark, checked):
    w = windows.calendar_windows(checked)
    ok = checked.where("status = 'ok'")
    days = ok.select("request_id", "from_value", "to_value", F.explode(F.sequence("from_value", F.date_sub("to_value", 1))).alias("day"))
    ws, we = windows.window_of(F.col("day"), F.col("from_value"), F.col("to_value"))
    derived = days.select("request_id", "day", ws.alias("window_start"), we.alias("window_end"))
    joined = derived.join(w, ["request_id", "window_start", "window_end"], "left_anti")
    assert joined.count() == 0


def test_boundary_record_belongs_to_later_window(spark):
    recs = spark.createDataFrame(
        [
            ("1", "2023-01-08T12:00:00-05:00", "complaints_2023-01-08_2023-01-10.json"),
            ("1", "2023-01-08T12:00:00-05:00", "complaints_2023-01-02_2023-01-08.json"),
            ("2", "2023-01-10", "x.json"),
            ("3", "N/A", "x.json"),
        ],
        "complaint_id string, date_received string, source_file string",
    ).withColumn("loaded_at", F.current_timestamp())
    rows = {(r["complaint_id"], r["source_file"]): r for r in assign_windows(recs, D(2023, 1, 2), D(2023, 1, 10)).collect()}
    assert len(rows) == 2
    for r in rows.values():
        assert (r["window_start"], r["window_end"]) == (D(2023, 1, 8), D(2023, 1, 10))
    assert rows[("1", "complaints_2023-01-08_2023-01-10.json")]["in_own_batch"] is True
    assert rows[("1", "complaints_2023-01-02_2023-01-08.json")]["in_own_batch"] is False


def test_fetch_tasks_fill_url_and_batch(spark, checked):
    t = windows.fetch_tasks(windows.calendar_windows(checked), "http://x/?a=[from_date]&b=[to_date]&c=[from_date]")
    r = t.where("request_id = 2").orderBy("window_start").first()
    assert r["url"] == "http://x/?a=2023-01-02&b=2023-01-08&c=2023-01-02"
    assert r["batch_name"] == "complaints_2023-01-02_2023-01-08"
