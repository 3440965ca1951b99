import pytest
from pyspark.errors import AnalysisException

from intakeline.plans import validation

QUERIES = [
    "column_verdicts",
    "missing_report",
    "cardinality_profile",
    "table_shape",
    "require_columns",
    "rejected_columns",
    "accepted_columns",
    "missing_rows",
    "sample_rows",
    "sample_missing_report",
    "missing_report_by_month",
    "missing_report_by_batch",
    "verdict_drift_by_month",
    "type_conformance",
    "unparseable_dates",
    "category_frequencies",
    "label_balance",
    "category_variants",
    "dispute_rate_by_company",
]


def test_approx_cardinality_within_five_percent(spark, tables):
    exact = {r["column_name"]: r["n_distinct"] for r in validation.cardinality_profile(spark, tables).collect()}
    approx = {r["column_name"]: r["n_distinct_approx"] for r in validation.approx_cardinality_profile(spark, tables).collect()}
    assert set(exact) == set(approx)
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n, (name, n, approx[name])


def test_verdicts_keep_exactly_thirty_percent(spark):
    from intakeline.contract import default_contract
    from intakeline.operators import profiling

    rows = [("a" if i < 7 else None, None if i < 3 else "x", None) for i in range(10)]
    df = spark.createDataFrame(rows, "state string, tags string, `a.b` string")
    v = {r["column_name"]: r for r in profiling.column_verdicts(df, default_contract(), df.columns).collect()}
    assert v["state"]["verdict"] == "keep" and v["state"]["missing_percentage"] == 30.0
    assert v["tags"]["verdict"] == "keep"
    assert v["a.b"]["verdict"] == "too_sparse" and v["a.b"]["missing_row"] == 10


def test_empty_table_has_null_percentages(spark):
    from intakeline.contract import default_contract
    from intakeline.operators import profiling

    df = spark.createDataFrame([], "state string, issue string")
    rows = profiling.column_verdicts(df, default_contract(), df.columns).collect()
    assert all(r["missing_percentage"] is None and r["verdict"] == "keep" and r["total_row"] == 0 for r in rows)


def test_run_validation_refuses_before_writing(spark, scratch):
    import os

    from intakeline.contract import default_contract

    # Made-up rows: the required issue column is mostly NULL.
    df = spark.createDataFrame([(str(i), None if i < 4 else "x") for i in range(10)], "complaint_id string, issue string")
    with pytest.raises(validation.ValidationError):
        validation.validate_store(df, default_contract(), scratch)
    assert not os.path.exists(f"{scratch}/rejected_data") and not os.path.exists(f"{scratch}/accepted_data")


def _ten_rows(spark, drop=(), rename=None):
    from intakeline.contract import RECORD_FIELDS

    # Made-up complaint rows for validation edge cases.
    rows = [tuple(f"{name}-{i}" for name in RECORD_FIELDS) for i in range(10)]
    df = spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in RECORD_FIELDS))
    for name in drop:
        df = df.drop(name)
    if rename:
        df = df.withColumnRenamed(*rename)
    return df


def test_absent_unwanted_column_is_skipped(spark, scratch):
    from intakeline.contract import default_contract

    df = _ten_rows(spark, drop=["sub_product"])
    report = validation.validate_store(df, default_contract(), scratch).collect()
    assert "sub_product" not in {r["column_name"] for r in report}
    assert spark.read.parquet(f"{scratch}/rejected_data").count() == 10
    assert "sub_product" not in spark.read.parquet(f"{scratch}/rejected_data").columns


def test_required_names_match_case_sensitively(spark, scratch):
    import os

    from intakeline.contract import default_contract

    df = _ten_rows(spark, rename=("issue", "Issue"))
    with pytest.raises(validation.ValidationError, match="issue: absent"):
        validation.validate_store(df, default_contract(), scratch)
    assert not os.listdir(scratch)


def test_empty_text_and_na_are_values_and_all_null_is_one_value(spark):
    from intakeline.operators import profiling

    # Made-up values: '' and 'N/A' are present values; an all-NULL column has one distinct value.
    df = spark.createDataFrame([("", None, "x"), ("N/A", None, "y")], "a string, b string, `two words` string")
    missing = {r["column_name"]: r for r in profiling.missing_report(df).collect()}
    assert missing["a"]["missing_row"] == 0 and missing["b"]["missing_percentage"] == 100.0
    card = {r["column_name"]: r["n_distinct"] for r in profiling.cardinality_profile(df).collect()}
    assert card == {"a": 2, "b": 1, "two words": 2}
    approx = {r["column_name"]: r["n_distinct_approx"] for r in profiling.approx_cardinality_profile(df).collect()}
    assert approx == {"a": 2.0, "b": 1.0, "two words": 2.0}


def test_require_columns_reports_each_status(spark):
    from intakeline.contract import default_contract
    from intakeline.operators import profiling, quality

    rows = [(None if i < 4 else "x", "y") for i in range(10)]
    df = spark.createDataFrame(rows, "issue string, company_response string")
    c = default_contract()
    verdicts = profiling.column_verdicts(df, c, df.columns)
    status = {r["column_name"]: (r["status"], r["ok"]) for r in quality.require_columns(df, verdicts, c).collect()}
    assert status["issue"] == ("too_sparse", False)
    assert status["company_response"] == ("present", False)
    assert status["submitted_via"] == ("absent", False)
    predict = {r["column_name"] for r in quality.require_columns(df, verdicts, c, mode="predict").collect()}
    assert "consumer_disputed" not in predict


def test_profiles_of_a_month_partitioned_store_leave_the_month_out(spark, sf0001, scratch):
    from intakeline.plans import store

    store.partition_store_by_month(spark, sf0001, output=f"{scratch}/t/complaint_records.parquet").collect()
    spark.read.parquet(f"{sf0001}/column_roles.parquet").write.parquet(f"{scratch}/t/column_roles.parquet")
    names = [r["column_name"] for r in validation.missing_report(spark, f"{scratch}/t").collect()]
    assert len(names) == 21 and "received_month" not in names
    assert validation.table_shape(spark, f"{scratch}/t").first()["n_columns"] == 21
    verdicts = [r["column_name"] for r in validation.column_verdicts(spark, f"{scratch}/t").collect()]
    assert len(verdicts) == 19


def test_dispute_rates_and_variants_hold_their_laws(spark, tables):
    rates = validation.dispute_rate_by_company(spark, tables).collect()
    assert abs(sum(r["share_of_labelled"] for r in rates) - 1.0) < 1e-9
    assert all(0 <= r["n_disputed"] <= r["n_labelled"] and 0.0 <= r["dispute_rate"] <= 1.0 for r in rates)
    variants = validation.category_variants(spark, tables).collect()
    groups = {}
    for r in variants:
        groups.setdefault((r["column_name"], r["normalised_value"]), []).append(r)
    for rows in groups.values():
        assert len(rows) == rows[0]["n_variants"] >= 2
        assert len({r["value"] for r in rows}) == len(rows)
        assert {" ".join(r["value"].replace(" ", " ").split()).lower().replace("’", "'").replace("‘", "'") for r in rows} == {rows[0]["normalised_value"]}


def test_repeated_run_fails_before_it_writes(spark, sf0001, scratch):
    validation.run_validation(spark, sf0001, scratch)
    rejected = spark.read.parquet(f"{scratch}/rejected_data").count()
    with pytest.raises(AnalysisException):
        validation.run_validation(spark, sf0001, scratch)
    assert spark.read.parquet(f"{scratch}/rejected_data").count() == rejected
