"""Each quarter's model knows only what was stored before the quarter."""

import datetime as dt

import duckdb

from intakeline.operators import model as mx
from intakeline.plans import backtest

UTC = dt.timezone.utc


def _row(key, label, received, loaded, issue="a b"):
    return (key, received, None, "Closed", None, "Web", issue, label, dt.datetime.fromisoformat(loaded).replace(tzinfo=UTC))


SCHEMA = (
    "complaint_id string, date_received string, date_sent_to_company string, company_response string, "
    "consumer_consent_provided string, submitted_via string, issue string, consumer_disputed string, loaded_at timestamp"
)


def test_rows_stored_before_a_quarter_train_and_new_complaints_test(spark, scratch, monkeypatch):
    # Made-up complaints around the second quarter of 2023.
    rows = [
        _row("1", "Yes", "2023-02-01", "2023-02-02", "late fee"), _row("2", "No", "2023-02-01", "2023-03-31T23:59:59", "card"),
        _row("3", "Yes", "2023-04-01", "2023-04-01", "late fee"), _row("4", "No", "2023-06-30T12:00:00-05:00", "2023-07-09", "card"),
        _row("1", "No", "2023-04-05", "2023-04-06"),  # its answer was stored in the first quarter
        _row("5", "N/A", "2023-04-05", "2023-04-06"), _row("6", "Yes", "04/05/2023", "2023-04-06"),
        _row("7", "No", "2023-07-01", "2023-07-02"), _row("7", "No", "2023-07-01", "2023-07-02"),
    ]
    trained = []
    fit = mx.fit_labelled
    monkeypatch.setattr(mx, "fit_labelled", lambda df: trained.append(sorted(r.issue for r in df.select("issue").collect())) or fit(df))
    found = backtest.backtest(spark.createDataFrame(rows, SCHEMA), f"{scratch}/rows").collect()
    second, third = dt.date(2023, 4, 1), dt.date(2023, 7, 1)
    assert [tuple(r)[:4] for r in found] == [(second, 2, 2, 1), (third, 5, 2, 0)]
    assert trained == [["card", "late fee"]]
    assert found[0].auc == 1.0 and found[1].auc is None


def test_counts_match_the_store(spark, sf001):
    found = backtest.backtest_classifier(spark, sf001).collect()
    counts = duckdb.sql(f"""
        WITH labelled AS (
          SELECT *, try_cast(left(date_received, 10) AS DATE) AS day FROM '{sf001}/complaint_records.parquet'
          WHERE consumer_disputed IN ('Yes', 'No')
        ), quarters AS (SELECT DISTINCT CAST(date_trunc('quarter', day) AS DATE) AS q FROM labelled WHERE regexp_full_match(left(date_received, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND day IS NOT NULL)
        SELECT q, (SELECT count(*) FROM labelled WHERE loaded_at < q) AS n_train,
               (SELECT count(*) FROM labelled t WHERE date_trunc('quarter', day) = q AND complaint_id NOT IN (SELECT complaint_id FROM labelled WHERE loaded_at < q)) AS n_test
        FROM quarters ORDER BY q""").fetchall()
    assert [(r.quarter_start, r.n_train, r.n_test) for r in found] == [c for c in counts if c[1] and c[2]]
    assert all(r.auc is None or 0 <= r.auc <= 1 for r in found)


def test_store_without_labels_has_no_quarters(spark, scratch):
    assert backtest.backtest(spark.createDataFrame([], SCHEMA), f"{scratch}/rows").count() == 0
