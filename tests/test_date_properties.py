import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from intakeline.functions.dates import iso_instant, strict_date

parts = st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", " ", "T00:00", "Z"]))


def python_date(text: str):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(parts, min_size=20, max_size=60))
def test_strict_dates_match_the_calendar(spark, values):
    texts = [f"{y:04d}-{m:02d}-{d:02d}{suffix}" for y, m, d, suffix in values] + ["2023-1-5", "", "2024-02-29", "2023-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", strict_date("t").alias("d")).collect()}
    assert got == {t: python_date(t) for t in texts}


def test_timestamps_read_offsets_as_instants(spark):
    texts = ["2023-01-05T12:00:00-05:00", "2023-01-05", "2023-01-05T12:00:00Z", "2023-01-05T12:00:00", "01/05/2023", "", "2023-01-05 12:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["u"] for r in df.select("t", iso_instant("t").cast("long").alias("u")).collect()}
    utc = dt.timezone.utc
    assert got["2023-01-05T12:00:00-05:00"] == int(dt.datetime(2023, 1, 5, 17, tzinfo=utc).timestamp())
    assert got["2023-01-05"] == int(dt.datetime(2023, 1, 5, tzinfo=utc).timestamp())
    assert got["2023-01-05T12:00:00Z"] == got["2023-01-05T12:00:00"] == int(dt.datetime(2023, 1, 5, 12, tzinfo=utc).timestamp())
    assert got["01/05/2023"] is None and got[""] is None and got["2023-01-05 12:00:00"] is None
