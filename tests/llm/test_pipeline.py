"""The corpus pipeline on whole small tables."""

import random

import corpus_pipeline


def test_stages_run_over_all_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    found = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert 0 < found.count() < docs.count()
    assert found.join(docs, "doc_id", "left_anti").count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, f"{data_root}/sf0.001").columns == docs.columns


def test_further_columns_keep_their_values(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet").selectExpr(
        "doc_id", "doc_id AS kept", "text", "doc_id AS n_words", "doc_id AS n_removed_lines", "doc_id AS _cuts", "doc_id AS doc", "doc_id AS component_id"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, tables)
        assert found.columns == docs.columns, name
        changed = " OR ".join(f"{c} IS DISTINCT FROM doc_id" for c in docs.columns if c != "text")
        assert found.count() > 0 and found.where(changed).count() == 0, name


def test_near_copies_and_leaks_go_and_clean_documents_stay(spark, scratch):
    """Each stage on texts made up for it."""
    rng = random.Random(3)
    words = [f"word{k}" for k in range(3000)]
    clean = [" ".join(rng.choices(words, k=80)) for _ in range(20)]
    near = [" ".join(["other", *t.split()[1:]]) for t in clean[:5]]
    passage = " ".join(rng.choices(words, k=30))
    rows = [*enumerate(clean), *((100 + i, t) for i, t in enumerate(near)), (200, f"{clean[9]} {passage}"[300:]), (None, clean[0]), (7, clean[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = [r.doc_id for r in stages["n-gram Jaccard join"](spark, docs, scratch).collect()]
    assert set(kept) == {None, 200, *range(20)} and len(kept) == 23
    left = [r.doc_id for r in stages["benchmark decontamination"](spark, docs, scratch).collect()]
    assert set(left) == {None, *range(20), *range(100, 105)} and len(left) == len(rows) - 1
