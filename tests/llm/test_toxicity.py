"""Toxicity features and ratios against plain counting; scores against held-out rows."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from intakeline.llm import toxicity
from intakeline.llm.textbytes import blocks
from tests.llm.texts import ODD, made_up_texts


def _ngrams(text: str | None) -> set[str]:
    """Pieces of words with a mark at both ends, one word at a time."""
    letters = "".join(c.lower()[0] if c.isalpha() else " " for c in text or "")
    words = [f" {w} " for w in letters.split()]
    return {w[i : i + n] for w in words for n in toxicity.ORDERS for i in range(len(w) - n + 1)}


def test_ngrams_equal_plain_ones():
    """Each n-gram has the place that it has in any other text, and no text has further ones."""
    texts, place_of = ODD + made_up_texts(6, 40), {}
    found = {}
    for at, data, offsets in blocks(pa.array(texts)):
        rows, places = toxicity.ngram_places(data, offsets)
        found |= {at + k: set(places[rows == k].tolist()) for k in range(len(offsets) - 1)}
    for text in {w for t in texts for w in "".join(c if c.isalpha() else " " for c in t or "").split()}:
        for _, data, offsets in blocks(pa.array([text])):
            place_of[text] = set(toxicity.ngram_places(data, offsets)[1].tolist())
            assert len(place_of[text]) <= len(_ngrams(text)) <= len(place_of[text]) + 2  # few share a place
    for k, text in enumerate(texts):
        words = "".join(c if c.isalpha() else " " for c in text or "").split()
        assert found[k] == set().union(*(place_of[w] for w in words))


def test_ratios_of_a_small_case():
    counts = np.zeros((2, 3), np.int64)
    counts[:, 0], counts[:, 1] = (1, 40), (20, 21)
    ratios = toxicity.log_ratios(np.array([100, 50]), counts)
    assert ratios[0] == pytest.approx(math.log((40.5 / 51) / (1.5 / 101)))
    assert ratios[2] == 0  # never seen
    assert toxicity.log_ratios(np.array([40, 40]), counts)[1] == 0  # as common in both


def test_odd_texts_and_labels(spark, scratch):
    rng = random.Random(2)
    texts = ODD + made_up_texts(3, 120)
    rows = [(i, f"{t or ''} grumbleflix" if i % 3 == 0 else t, "clash", int(i % 3 == 0)) for i, t in enumerate(texts)]
    rows += [(None, "no id", None, 1), (3, "the same id again", None, 0), (500, "other label", None, 7)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string, label int")
    labels = docs.select("doc_id", "label", "_key").distinct()
    model = toxicity.fit(toxicity.training_rows(docs.select("doc_id", "text", "_key"), labels), f"{scratch}/a")
    scores = [(r.doc_id, r.score) for r in toxicity.score(docs.select("doc_id", "text"), model).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for _, s in scores)
    by_id = dict(scores)
    assert min(by_id[i] for i in range(30, len(texts)) if i % 3 == 0) > 0.5 > max(by_id[i] for i in range(30, len(texts)) if i % 3)


def test_single_label_and_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string, label int")
    model = toxicity.fit(none.select("text", "label"), f"{scratch}/none")
    assert toxicity.score(none, model).count() == 0 and model.share == 0.0
    one = spark.createDataFrame([(1, "a text", 1), (2, None, 1)], none.schema)
    assert [r.score for r in toxicity.score(one, toxicity.fit(one.select("text", "label"), f"{scratch}/one")).collect()] == [1.0, 1.0]


def test_held_out_rows(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = toxicity.score_documents(spark, tables).where("held_out")
    rows = scored.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").select("score", "toxic", "predicted").toPandas()
    toxic, ranks = rows["toxic"] == 1, rows["score"].rank()
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.97
    assert rows["predicted"][toxic].mean() > 0.85 and rows["predicted"][~toxic].mean() < 0.03
