"""Divergence of sources against a plain version that compares every term."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from intakeline.llm import source_divergence
from tests.llm.texts import ODD, made_up_texts

SCHEMA = "doc_id long, text string, lang string, source string, n string, word string, block int, value string"


def _plain(rows: list[tuple], least: int, top: int) -> set:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        raw = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in raw]
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    result = set()
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= least]
        own = {s: c for (x, s), c in counts.items() if x == lang}
        own[None] = sum(own.values(), Counter())
        n = {s: sum(c[w] for w in kept) for s, c in own.items()}
        share = {s: {w: 1 + 10**9 * (c[w] + 5) // (n[s] + 5 * len(kept)) for w in kept} for s, c in own.items()}
        for s in own.keys() - {None}:
            pairs = [(-sum(abs(share[s][w] - share[o][w]) for w in kept), o.encode(), o) for o in own if o not in (None, s)]
            terms = [(share[None][w] - share[s][w], w.encode(), w) for w in kept if own[s][w] and share[s][w] > share[None][w]]
            result |= {(lang, s, "pair", item, -value, k + 1) for k, (value, _, item) in enumerate(sorted(pairs))}
            result |= {(lang, s, "term", item, -value, k + 1) for k, (value, _, item) in enumerate(sorted(terms)[:top])}
    return result


def _check(spark, scratch, rows, least=3, top=9):
    docs = spark.createDataFrame([(i % 7, *row, "clash", "clash", 1, "clash") for i, row in enumerate(rows)], SCHEMA)
    found = [tuple(r) for r in source_divergence.divergence(docs, f"{scratch}/out", least, top).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _plain(rows, least, top)


@pytest.mark.parametrize("cells", [1 << 17, 150])
def test_equals_plain_comparison(spark, scratch, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", cells)
    rng = random.Random(4)
    rows = [(t, rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "é", "\U0001f600", None, ""])) for t in made_up_texts(8, 300, vocabulary=150)]
    rows += [(t, "en", "a") for t in ODD] * 4 + [(None, "en", "only empty texts"), ("rare words alone", "fr", "x"), ("other ones", "fr", "y"), ("single", "it", "z")]
    _check(spark, scratch, rows)


def test_steps_of_the_comparison_do_not_change_it(monkeypatch):
    rng = np.random.default_rng(1)
    rows = []
    for word in range(4):
        for source in range(9):
            rows.append((source, word, 0, 50, (1 << 40) - 1))
            counts = rng.integers(0, 5, 40)
            rows += [(source, word, n, 50 + 9 * n + source, sum(1 << int(b) for b in np.flatnonzero(counts == n))) for n in range(1, 5) if (counts == n).any()]
    group = pa.table({name: np.array(x, np.int64) for name, x in zip(("source", "word", "n", "share", "bits"), zip(*rows))})

    def sums():
        return {(a, b): v for x in source_divergence._apart(group) for a, b, v in zip(*(y.tolist() for y in x))}

    whole = sums()
    monkeypatch.setattr(source_divergence, "SOURCES", 2)
    monkeypatch.setattr(source_divergence, "PAIRS", 7)
    assert sums() == whole and len(whole) == 81


def test_empty_table_and_single_texts(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert source_divergence.divergence(none, f"{scratch}/none").count() == 0
    _check(spark, scratch, [("a a b", "en", "x"), (None, None, None)], least=1)
