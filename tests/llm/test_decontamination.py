"""Benchmark passages found in documents that quote, bury or reword them; clean ones left alone."""

import random

from intakeline.llm import decontamination
from tests.llm.texts import ODD, made_up_texts


def test_quotes_are_found_and_clean_texts_are_not(spark):
    items = [" ".join(t.split()[:40]) for t in made_up_texts(9, 60, 3000) if len(t.split()) >= 12][:20]
    clean = made_up_texts(10, 60, 3000)
    rows, want = [(1000 + i, t) for i, t in enumerate(ODD + clean)], set()
    for k, item in enumerate(items):
        words = item.split()
        changed = [w if j % 9 else "changed" for j, w in enumerate(words)]
        around = clean[k % len(clean)].split()
        for variant, text in enumerate([item, item.upper(), " ".join([*around, *words, *around]), " ".join([*around, *changed])]):
            rows.append((k * 10 + variant, text))
            want.add(k * 10 + variant)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short"), (None, "no id here at all today")], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {r.doc_id for r in found} == want
    assert {(r.doc_id, r.item_id) for r in found} >= {(i, i // 10) for i in want}


def test_every_passage_of_a_large_benchmark_is_found(spark):
    rng = random.Random(11)
    words = [f"word{k}" for k in range(5000)]
    rows, items = [], []
    for i in range(1100):
        item = rng.choices(words, k=30)
        items.append((i, " ".join(item), " ".join(item[:2])))
        reworded = [w if j % 3 < 2 else rng.choice(words) for j, w in enumerate(item)]
        rows.append((i, " ".join(rng.choices(words, k=i % 40) + reworded + rng.choices(words, k=40))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(1100)}


def test_long_passages_are_found(spark):
    rng = random.Random(12)
    words = [f"word{k}" for k in range(5000)]
    items = [rng.choices(words, k=n) for n in (64, 65, 96, 97, 500, 800, 1500, 9000)]
    rows = [(i, " ".join(rng.choices(words, k=50 + i) + item + rng.choices(words, k=40))) for i, item in enumerate(items)]
    docs = spark.createDataFrame([*rows, (99, " ".join(rng.choices(words, k=3000)))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).where("share = 1").collect()}
    assert found == {(i, i) for i in range(len(items))}


def test_quotes_of_frequent_words_are_found_among_rare_ones(spark):
    rng = random.Random(13)
    frequent, rare = [f"the{k}" for k in range(60)], [f"rare{k}" for k in range(60_000)]
    items = [rng.choices(frequent, k=n) for n in range(6, 21) for _ in range(2)]
    ordinary = [(1000 + i, " ".join(rng.choices(frequent, k=80))) for i in range(300)]
    quotes = [(i, " ".join(rng.sample(rare, 37 + i) + item + rng.sample(rare, 50))) for i, item in enumerate(items)]
    docs = spark.createDataFrame(quotes + ordinary, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).where("share = 1").collect()}
    assert found >= {(i, i) for i in range(len(items))}


def test_short_passages_match_whole_documents_only(spark):
    docs = spark.createDataFrame([(1, " Two\nWORDS "), (2, "two words more"), (3, None), (4, ""), (5, "two words and then some more words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "two words"), (7, None), (8, ""), (7, "other things that stand in no text")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_leaks(docs, benchmark).collect()] == [(1, 7, 1.0, 0)]


def test_empty_sides(spark):
    docs = spark.createDataFrame([(1, "some words that stand here")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "some words that stand here")], "item_id long, text string")
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark).count() == 1


def test_common_subsequence():
    import numpy as np

    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = rng.integers(0, 6, 30), rng.integers(0, 6, 70)
        table = np.zeros((31, 71), int)
        for i in range(30):
            for j in range(70):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_subsequence(a, b) == table[-1, -1]
