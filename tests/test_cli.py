from intakeline import cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = set(capsys.readouterr().out.split())
    for expected in ("column_verdicts", "run_ingestion", "run_validation", "train_classifier", "stream_missing_report", "period_end_windows"):
        assert expected in names


def test_runs_a_job_to_parquet(spark, sf0001, scratch):
    assert cli.main(["table_shape", sf0001, "--output", f"{scratch}/shape"]) == 0
    row = spark.read.parquet(f"{scratch}/shape").first()
    assert row["n_columns"] == 21 and row["n_rows"] > 0
