import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from intakeline.operators import windows

ranges = st.lists(
    st.tuples(st.dates(min_value=dt.date(1999, 1, 1), max_value=dt.date(2030, 12, 31)), st.integers(min_value=1, max_value=1500)),
    min_size=1,
    max_size=25,
)


@settings(max_examples=8, deadline=None)
@given(ranges)
def test_windows_cover_every_day_once_and_agree_with_window_of(spark, rows):
    data = [(i, start.isoformat(), (start + dt.timedelta(days=n)).isoformat()) for i, (start, n) in enumerate(rows)]
    checked = windows.check_dates(spark.createDataFrame(data, "request_id bigint, from_date string, to_date string"))
    cut = windows.calendar_windows(checked)
    days = checked.select("request_id", "from_value", "to_value", F.explode(F.sequence("from_value", F.date_sub("to_value", 1))).alias("day"))
    hits = days.join(cut, "request_id").where("day >= window_start AND day < window_end").groupBy("request_id", "day").count()
    assert hits.where("count <> 1").count() == 0
    assert hits.count() == days.count() == sum(n for _, n in rows)
    ws, we = windows.window_of(F.col("day"), F.col("from_value"), F.col("to_value"))
    owned = days.select("request_id", ws.alias("window_start"), we.alias("window_end"))
    assert owned.join(cut, ["request_id", "window_start", "window_end"], "left_anti").count() == 0
    assert cut.where("window_start >= window_end").count() == 0
