"""Cleaning rules, weekly volume and reconciliation, with expected rows written by hand."""

import datetime as dt

from intakeline.contract import RECORD_FIELDS
from intakeline.operators import quality, store

LOADED = dt.datetime(2024, 1, 1)


def _records(spark, rows, extra, *names):
    schema = ", ".join(f"{c} string" for c in RECORD_FIELDS) + ", " + extra
    return spark.createDataFrame([tuple(r.get(c) for c in [*RECORD_FIELDS, *names]) for r in rows], schema)


def _store(spark, *rows):
    return _records(spark, [{"loaded_at": LOADED, **r} for r in rows], "source_file string, loaded_at timestamp", "source_file", "loaded_at")


def test_cleaning_rules_are_applied_once_and_for_all(spark, scratch):
    stored = spark.createDataFrame([("Bank’s",), ("bank's",), ("bank's",), ("N/A",), (None,), ("Tie",), ("TIE",)], "company string")
    pending = spark.createDataFrame([("BANK'S ",), ("new  one",), ("New one",), ("New one",)], "company string")
    quality.cleaning_rules(stored, pending, ["company", "consumer_disputed"]).write.parquet(f"{scratch}/rules")
    rules = spark.read.parquet(f"{scratch}/rules")
    assert {tuple(r) for r in rules.collect()} == {
        ("company", "Bank’s", "bank's", 1), ("company", "BANK'S ", "bank's", 1), ("company", "Tie", "TIE", 1), ("company", "new  one", "New one", 1),
    }
    cleaned = quality.apply_cleaning_rules(stored, rules, ["company"])
    assert sorted(r.company or "" for r in cleaned.collect()) == ["", "N/A", "TIE", "TIE", "bank's", "bank's", "bank's"]
    assert quality.cleaning_rules(cleaned, cleaned, ["company"]).count() == 0


def test_weekly_volume_counts_late_complaints_once(spark):
    late, timely = "complaints_2023-02-01_2023-02-08.json", "complaints_2022-12-31_2023-01-31.json"
    rows = [("1", "2023-01-01", late), ("2", "2023-01-01T12:00:00", late), ("2", "2023-01-01", timely), ("3", "2023-01-02", "my_" + late), ("4", "soon", late), ("4", None, late)]
    found = store.weekly_volume(_store(spark, *[dict(complaint_id=i, date_received=d, source_file=f) for i, d, f in rows]))
    assert {tuple(r) for r in found.collect()} == {(2022, 52, 7, 3, 2, 0.5), (2023, 1, 1, 1, 1, 1.0), (None, None, None, 2, 1, None)}


def test_reconcile_names_lost_and_changed_complaints(spark):
    held = _store(spark, {"complaint_id": "1", "state": "OH"}, {"complaint_id": "2", "state": "", "company": "A"}, {"complaint_id": "4"})
    answers = [("1", "TX", 1, 0), ("1", "OH", 2, 0), ("2", None, 2, 1), ("3", "NY", 2, 2), (None, "NY", 2, 3)]
    answered = _records(
        spark, [dict(complaint_id=i, state=s, response_id=r, position=p, fetched_at=LOADED) for i, s, r, p in answers],
        "response_id long, position int, fetched_at timestamp", "response_id", "position", "fetched_at",
    )
    found = {r.complaint_id: (r.response_id, r.status, sorted(r.changed_fields)) for r in store.reconcile(answered, held).collect()}
    assert found == {"1": (2, "same", []), "2": (2, "changed", ["company", "state"]), "3": (2, "missing", [])}


def test_every_pair_of_files_sharing_a_boundary_is_reported(spark):
    """Made-up rows: a week's and a month's window end on the day that the next one starts."""
    month, week, later = (f"complaints_{w}.json" for w in ("2023-01-01_2023-02-01", "2023-01-25_2023-02-01", "2023-02-01_2023-02-08"))
    row = {"complaint_id": "1", "date_received": "2023-02-01"}
    stored = _store(spark, {**row, "source_file": month, "state": "TX"}, {**row, "source_file": week}, {**row, "source_file": later})
    found = store.boundary_duplicates(stored).select("earlier_file", "later_file", "identical").collect()
    assert sorted(map(tuple, found)) == [(month, later, False), (week, later, True)]
