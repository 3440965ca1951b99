import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from intakeline.plans import model
from tests.oracle import assert_same, sql_text


def brute_force_auc(labels, scores) -> float:
    """Share of (positive, negative) pairs ranked correctly, ties counting half."""
    frame = pd.DataFrame({"y": labels, "s": scores})
    ranks = frame["s"].rank(method="average")
    pos = frame["y"] == 1.0
    n_pos, n_neg = int(pos.sum()), int((~pos).sum())
    return float((ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg))


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    scored = model.train_classifier(spark, sf001, model_dir=f"{folder}/m").toPandas()
    return folder, scored


def test_train_scores_held_out_rows(spark, sf001, trained):
    _, scored = trained
    expected = spark.sql(
        f"SELECT count(*) FROM parquet.`{sf001}/complaint_records.parquet` "
        "WHERE consumer_disputed IN ('Yes', 'No') AND substr(md5(concat('42:', complaint_id)), 1, 8) < '33333333'"
    ).first()[0]
    assert len(scored) == expected
    assert scored["probability"].between(0, 1).all()
    assert set(scored["label"]) <= {0.0, 1.0}
    floor = 0.65 if len(scored) >= 5000 else 0.60
    assert brute_force_auc(scored["label"], scored["probability"]) >= floor


def test_evaluation_auc_is_exact(spark, sf001, trained):
    folder, scored = trained
    sdf = spark.createDataFrame(scored[["label", "probability"]])
    row = model.evaluate(sdf).first()
    assert row["auc"] == pytest.approx(brute_force_auc(scored["label"], scored["probability"]), abs=1e-9)
    assert row["n_test"] == len(scored)
    assert row["n_positive"] == int((scored["label"] == 1.0).sum())
    assert row["accuracy"] == pytest.approx(((scored["probability"] > 0.5).astype(float) == scored["label"]).mean())


def test_saved_model_reloads_with_same_scores(spark, sf001, trained):
    folder, scored = trained
    reloaded = PipelineModel.load(f"{folder}/m")
    again = model.scored_test_rows(reloaded, spark.read.parquet(f"{sf001}/complaint_records.parquet")).toPandas()
    assert sorted(again["probability"].round(12)) == sorted(scored["probability"].round(12))


def test_predict_labels_scores_each_pending_complaint_once(spark, sf001, trained, scratch):
    folder, _ = trained
    out = model.predict_labels(spark, sf001, output=scratch, model_dir=f"{folder}/m")
    rows = out.toPandas()
    pending = spark.read.parquet(f"{sf001}/pending_complaints.parquet").count()
    assert len(rows) == pending and rows["complaint_id"].is_unique
    assert ((rows["probability"] > 0.5) == (rows["prediction"] == 1.0)).all()
    assert (rows["prediction_consumer_disputed"] == rows["prediction"].map({1.0: "Yes", 0.0: "No"})).all()


def test_scoring_needs_no_target_but_refuses_missing_inputs(spark, sf001, trained):
    folder, _ = trained
    pending = spark.read.parquet(f"{sf001}/pending_complaints.parquet")
    assert "consumer_disputed" not in pending.columns
    with pytest.raises(model.MissingColumnsError):
        model.check_prediction_columns(pending.drop("issue"), ["issue", "company_response"])
    with pytest.raises(model.MissingColumnsError):
        model.check_prediction_columns(pending.withColumnRenamed("issue", "Issue"), ["issue"])


def test_build_feature_table_matches_sql(spark, tables, scratch):
    out = model.build_feature_table(spark, tables, output=scratch)
    assert_same(out, tables, sql_text("build_feature_table"))
    assert PipelineModel.load(f"{scratch}/feature_stages") is not None


def test_assembled_vector_size(spark, sf0001):
    out = model.assemble_features(spark, sf0001)
    sizes = {r["n_features"] for r in out.select("n_features").distinct().collect()}
    assert len(sizes) == 1
    assert out.where(F.col("features").isNull()).count() == 0


def test_pipeline_vectors_equal_long_form_features(spark, sf001):
    """The classifier's assembled and scaled vectors hold exactly the long-form feature values."""
    from pyspark.ml.functions import vector_to_array

    from intakeline.contract import CATEGORY_FEATURES
    from intakeline.operators import model as mx
    from intakeline.plans import features

    df = spark.read.parquet(f"{sf001}/complaint_records.parquet")
    fitted = mx.fit_features(df)
    vocabulary = fitted.stages[5].vocabulary
    key = ["complaint_id", "source_file", "loaded_at"]
    vectors = fitted.transform(df).select(
        *key, vector_to_array(mx.FEATURES).alias("v"), vector_to_array(mx.SCALED).alias("s")
    ).dropDuplicates(key)
    index = features.index_categories(spark, sf001).where("value IS NOT NULL").collect()
    sizes = {c: sum(1 for r in index if r["column_name"] == c) for c in CATEGORY_FEATURES}
    names = []
    for c in CATEGORY_FEATURES:
        by_slot = {r["category_index"]: r["value"] for r in index if r["column_name"] == c}
        names += [f"{c}={by_slot[i]}" for i in range(sizes[c])]
    names += ["im_diff_in_days"] + [f"issue:{t}" for t in vocabulary]
    long = {}
    for r in features.scale_features(spark, sf001).collect():
        long.setdefault((r["complaint_id"], r["source_file"], r["loaded_at"]), {})[r["feature"]] = (r["value"], r["scaled"])
    checked = 0
    for row in vectors.collect():
        want = long.get((row["complaint_id"], row["source_file"], row["loaded_at"]), {})
        assert len(row["v"]) == len(names)
        got = {names[i]: (x, row["s"][i]) for i, x in enumerate(row["v"]) if x != 0.0}
        assert set(got) == set(want)
        for name, (value, scaled) in want.items():
            assert got[name][0] == pytest.approx(value, rel=1e-9, abs=1e-12)
            assert got[name][1] == pytest.approx(scaled, rel=1e-6, abs=1e-9)
        checked += 1
    assert checked > 0


def test_scoring_odd_complaints_with_nulls(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    out = model.predict_labels(spark, odd, output=scratch).toPandas()
    pending = spark.read.parquet(f"{odd}/pending_complaints.parquet")
    assert len(out) == pending.count() and out["complaint_id"].is_unique
    assert out["probability"].between(0, 1).all() and out["probability"].notna().all()
    assert set(out["prediction_consumer_disputed"]) <= {"Yes", "No"}
