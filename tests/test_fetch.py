import json
import os

from intakeline.operators import responses
from intakeline.sources import api


def tasks(spark, rows):
    return spark.createDataFrame(rows, "window_start date, window_end date, url string, batch_name string")


def test_good_answer_stops_retries_and_bad_ones_repeat(spark):
    import datetime as dt

    d = dt.date
    # Made-up answers keyed by URL: one good, one throttled forever, one good on the third try.
    def get(url, timeout_s, headers):
        import os as _os

        if url.endswith("good"):
            return 200, '[{"_source": {"complaint_id": "1"}}]', None
        if url.endswith("throttled"):
            return 429, '{"detail": "Throttled, retry in 17 seconds"}', None
        marker = f"{url.rsplit('/', 1)[-1]}.count"
        folder = headers["X-Test-Folder"]
        path = _os.path.join(folder, marker)
        n = int(open(path).read()) + 1 if _os.path.exists(path) else 1
        open(path, "w").write(str(n))
        return (200, "[]", None) if n >= 3 else (None, None, None)

    folder = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"fetch-{os.getpid()}")
    os.makedirs(folder, exist_ok=True)
    t = tasks(
        spark,
        [
            (d(2023, 1, 1), d(2023, 1, 8), "x://good", "complaints_2023-01-01_2023-01-08"),
            (d(2023, 1, 8), d(2023, 1, 15), "x://throttled", "complaints_2023-01-08_2023-01-15"),
            (d(2023, 1, 15), d(2023, 1, 22), "x://flaky", "complaints_2023-01-15_2023-01-22"),
        ],
    )
    out = api.fetch_windows(
        t, "run-1", partitions=2, max_wait_s=5.0, headers={"X-Test-Folder": folder}, get=get, sleep=lambda s: None
    ).collect()
    by_batch = {}
    for r in out:
        by_batch.setdefault(r["batch_name"], []).append(r)
    assert len(by_batch["complaints_2023-01-01_2023-01-08"]) == 1
    assert len(by_batch["complaints_2023-01-08_2023-01-15"]) == 6
    assert [r["attempt"] for r in sorted(by_batch["complaints_2023-01-15_2023-01-22"], key=lambda r: r["attempt"])] == [1, 2, 3]
    assert all(r["status"] == 429 for r in by_batch["complaints_2023-01-08_2023-01-15"])


def test_answers_classify_like_the_table_rules(spark):
    bodies = ['[{"_source": {"complaint_id": "1"}}, {"x": 1}]', "[]", "{}", '[{"_source": {}}, 5]', "<html>503</html>", None]
    for body in bodies:
        assert api.is_good_answer(200, body) == (body in bodies[:2])
    assert not api.is_good_answer(503, "[]")
    assert api.wait_hint('{"detail": "Throttled, retry in 17 seconds"}') == 19
    assert api.wait_hint("<html>503 Service Unavailable</html>") == 505
    assert api.wait_hint("no digits") is None
    df = spark.createDataFrame([(1, 200, b) for b in bodies], "response_id bigint, status int, body string")
    good = {r["body"]: r["good"] for r in responses.classified(df).collect()}
    assert good == {b: api.is_good_answer(200, b) for b in bodies}


def test_file_urls_are_fetched(spark, scratch):
    import datetime as dt

    # A made-up answer file standing in for the remote service.
    with open(f"{scratch}/complaints_2023-01-01_2023-01-08.json", "w", encoding="utf-8") as f:
        json.dump([{"_source": {"complaint_id": "9"}}], f)
    t = tasks(
        spark,
        [
            (dt.date(2023, 1, 1), dt.date(2023, 1, 8), f"file://{scratch}/complaints_2023-01-01_2023-01-08.json", "a"),
            (dt.date(2023, 1, 8), dt.date(2023, 1, 15), f"file://{scratch}/missing.json", "b"),
        ],
    )
    stored = api.fetch_and_store(t, f"{scratch}/answers", "run-2", max_wait_s=0.0)
    rows = stored.collect()
    assert sorted((r["batch_name"], r["status"]) for r in rows if r["status"] is not None) == [("a", 200)]
    assert sum(1 for r in rows if r["batch_name"] == "b") == 6
    assert stored.select("response_id").distinct().count() == len(rows)


def test_waits_follow_hints_and_are_capped():
    import datetime as dt

    import pandas as pd

    waits = []
    # Made-up throttling answer with a large hint.
    fetch = api._fetcher("r", 6, 1.0, 5.0, {}, lambda url, t, h: (429, "retry in 17 seconds", None), waits.append)
    frame = pd.DataFrame({"window_start": [dt.date(2023, 1, 1)], "window_end": [dt.date(2023, 1, 8)], "url": ["u"], "batch_name": ["b"]})
    out = next(fetch(iter([frame])))
    assert list(out["attempt"]) == [1, 2, 3, 4, 5, 6]
    assert waits == [5.0] * 5
    waits.clear()
    fetch = api._fetcher("r", 2, 1.0, 60.0, {}, lambda url, t, h: (503, "busy", 3.0), waits.append)
    next(fetch(iter([frame])))
    assert waits == [3.0]


def test_lenient_json_is_not_a_good_answer(spark):
    from intakeline.operators import landing

    # Made-up bodies that Spark's default JSON reader would accept.
    bodies = ["[{'a': 1}]", '[{"a": NaN}]', '[{"a": 1}] trailing', '[{"a": 1}]\n', " \n [ ] \n"]
    df = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id bigint, status int, body string")
    good = {r["body"]: r["good"] for r in responses.classified(df).collect()}
    assert good == {bodies[0]: False, bodies[1]: False, bodies[2]: False, bodies[3]: True, bodies[4]: True}
    files = spark.createDataFrame([(i, f"f{i}", None, b) for i, b in enumerate(bodies)], "file_id bigint, file_name string, written_at timestamp, content string")
    reasons = {r["file_id"]: r["reason"] for r in landing.corrupt_files(files).collect()}
    assert reasons == {0: "unparseable", 1: "unparseable", 2: "unparseable"}


def test_long_wait_leaves_the_window_and_a_cut_off_answer_is_retried():
    import http.client
    from unittest import mock

    import pandas as pd

    asked = []
    task = pd.DataFrame([(None, None, "u", "b")], columns=["window_start", "window_end", "url", "batch_name"])
    refusing = api._fetcher("r", 6, 1.0, 60.0, {}, lambda *a: asked.append(a) or (429, "{}", 600.0), lambda s: None)
    assert len(next(refusing(iter([task])))) == 1 and len(asked) == 1
    with mock.patch("urllib.request.urlopen", side_effect=http.client.IncompleteRead(b"[")):
        assert api.http_get("http://example.invalid", 1.0, {}) == (None, None, None)
    assert not api.is_good_answer(200, '[{"a": NaN}]')
