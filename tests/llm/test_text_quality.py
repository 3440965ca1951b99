"""Quality rules against plain counting; classifiers against held-out rows."""

import re
from collections import Counter

import pytest

from intakeline.llm import language_id, quality_classifier, quality_rules
from tests.llm.texts import ODD, made_up_texts

SCHEMA = "doc_id long, text string, kept string, n_words string, lang string"


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered), failed


def test_counts_equal_plain_counting(spark):
    texts = ODD + made_up_texts(1, 80, vocabulary=12) + made_up_texts(2, 60)
    rows = [(i, t, "clash", "clash", None) for i, t in enumerate(texts)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = {r[0]: r[1:] for r in quality_rules.apply_rules(spark.createDataFrame(rows, SCHEMA)).select("doc_id", *names, "kept").collect()}
    assert {i: x[:-1] for i, x in found.items()} == {i: _counts(t) for i, t in enumerate(texts)}
    assert not any(kept for *_, failed, kept in found.values() if failed)


def test_rules_keep_prose_and_reject_junk(spark):
    prose = " ".join(f"The {a} of {b} is in the {b}{a} and {a}s go to {b} with it." for a, b in zip(("road", "river", "bridge", "garden", "market"), ("Arlen", "Borke", "Celm", "Dorn", "Elst")))
    junk = " ".join(f"| {k} | $$ {k * 7} %% ## {k * 3} **" for k in range(40))
    found = quality_rules.apply_rules(spark.createDataFrame([(1, prose), (2, junk)], "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in found.collect()} == {1: True, 2: False}


def test_filter_works_out_the_verdict_once(spark):
    docs = spark.createDataFrame([(1, "x " * 60_000), (2, None)], "doc_id long, text string")
    kept = quality_rules.apply_rules(docs).where("kept").select("doc_id")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("#*$%") == 1
    assert kept.count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality_rules.apply_rules(none).count() == 0
    assert language_id.predict(none, language_id.fit(none)).count() == 0
    statistics = quality_classifier.with_statistics(none)
    assert quality_classifier.score(statistics, quality_classifier.fit(statistics.selectExpr("*", "1 AS label"))).count() == 0


def test_scores_of_odd_texts_are_probabilities(spark):
    texts = ODD + made_up_texts(3, 40)
    docs = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)] + [(None, "no id", None)], "doc_id long, text string, label int")
    statistics = quality_classifier.with_statistics(docs)
    model = quality_classifier.fit(statistics.join(docs.select("doc_id", "label"), "doc_id"))
    scores = [r.score for r in quality_classifier.score(statistics, model).collect()]
    assert len(scores) == len(texts) + 1 and all(0 <= s <= 1 for s in scores)
    one_class = quality_classifier.fit(statistics.selectExpr("*", "1 AS label"))
    assert {r.score for r in quality_classifier.score(statistics, one_class).collect()} == {1.0}


def test_quality_ranks_held_out_rows(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = quality_classifier.score_documents(spark, tables).where("held_out")
    rows = scored.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").select("score", "quality", "predicted").toPandas()
    good, n = rows["quality"] == 1, len(rows)
    ranks = rows["score"].rank()
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (n - good.sum()))
    assert area > 0.9
    assert (rows["predicted"] == rows["quality"]).mean() > 0.85


def test_language_of_held_out_rows(spark, data_root):
    tables = f"{data_root}/sf0.01"
    found = language_id.identify_documents(spark, tables).where("held_out AND lang_pred <> 'und'")
    rows = found.join(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL").toPandas()
    assert (rows["lang_pred"] == rows["lang"]).mean() > 0.93


@pytest.mark.parametrize("text", [None, "", "12 34 !? \n", "🙂 ___ 7", "½ ² ⅷ"])
def test_texts_without_letters_have_no_language(spark, text):
    learned = language_id.fit(spark.createDataFrame([("the cat", "en"), ("die katze", "de"), (None, "en"), ("le chat", None)], "text string, lang string"))
    assert learned.names == ["de", "en"]
    row = language_id.predict(spark.createDataFrame([(1, text)], "doc_id long, text string"), learned).first()
    assert (row.lang_pred, row.score) == ("und", 0.0)
