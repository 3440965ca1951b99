import datetime as dt

from intakeline.operators import ledger

SCHEMA = "run_id string, from_date string, to_date string, data_file_path string"
# Made-up ledger rows for two stores.
ROWS = [
    ("a1", "2023-01-01", "2023-01-10", "s1"),
    ("a2", "2023-01-10", "2023-01-20", "s1"),
    ("a3", "2023-01-25", "2023-02-01", "s1"),
    ("a4", "2023-01-18", "2023-01-22", "s1"),
    ("b1", "2023-02-30", "2023-03-01", "s2"),
    ("b2", "2023-03-05", "2023-03-01", "s2"),
]


def slice_rows(spark, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r["data_file_path"]: r.asDict() for r in ledger.incremental_slice(df, dt.date(2023, 3, 1), **kw).collect()}


def test_checkpoint_floor_and_ignored_rows(spark):
    out = slice_rows(spark, ROWS)
    assert out["s1"]["checkpoint"] == dt.date(2023, 2, 1) and out["s1"]["start_date"] == dt.date(2023, 2, 1)
    assert out["s1"]["status"] == "load" and out["s1"]["ignored_rows"] == 0
    assert out["s2"]["checkpoint"] is None and out["s2"]["start_date"] == dt.date(2023, 1, 1) and out["s2"]["ignored_rows"] == 2
    backfill = slice_rows(spark, ROWS, resume=False, start=dt.date(2022, 6, 1))
    assert backfill["s1"]["start_date"] == dt.date(2023, 1, 1)


def test_a_run_written_twice_changes_nothing(spark):
    once = slice_rows(spark, ROWS)
    twice = slice_rows(spark, ROWS + ROWS[:3])
    assert once == twice
    gaps_once = sorted(tuple(r) for r in ledger.ledger_gaps(spark.createDataFrame(ROWS, SCHEMA)).collect())
    gaps_twice = sorted(tuple(r) for r in ledger.ledger_gaps(spark.createDataFrame(ROWS + ROWS[:3], SCHEMA)).collect())
    assert gaps_once == gaps_twice
    kinds = {(r["day"], r["kind"], r["n_runs"]) for r in ledger.ledger_gaps(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert (dt.date(2023, 1, 18), "overlap", 2) in kinds and (dt.date(2023, 1, 22), "gap", 0) in kinds
    assert (dt.date(2023, 1, 21), "gap", 0) not in kinds
