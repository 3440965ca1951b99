"""Near-duplicate groups, repeated lines and repeated bytes against brute force."""

import hashlib
import re
from collections import defaultdict

import pytest

from intakeline.llm import line_dedup, ngram_join, repeated_bytes
from tests.llm.texts import ODD, made_up_texts


def _shingles(text: str | None) -> set:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(rows: list[tuple]) -> dict:
    sets, root = {i: _shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(sets[i]), top(i)) for i in ids}


@pytest.mark.parametrize("seed, vocabulary", [(4, 400), (5, 30)])
def test_groups_equal_brute_force(spark, scratch, seed, vocabulary):
    texts = ODD + made_up_texts(seed, 250, vocabulary)
    # Edits of one text, near enough to its neighbours but not to all.
    chain = made_up_texts(seed + 50, 1, most=200)[0].split() * 3
    for k in range(90):
        chain = [*chain]
        chain[(k * 37) % len(chain)] = f"edit{k}"
        texts.append(" ".join(chain))
    rows = list(enumerate(texts, 10))
    found = ngram_join.near_duplicates(spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, set string"), scratch + "/g")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _groups(rows)


def test_repeated_rows_and_null_ids_stay(spark, scratch):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (5, text.upper()), (6, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in ngram_join.near_duplicates(docs, scratch + "/g").collect())
    assert found == [(0, 3), (3, 3), (3, 3), (5, 3), (6, 6)]


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.near_duplicates(none, scratch + "/g").count() == 0
    assert line_dedup.drop_repeated_lines(none, scratch + "/l").count() == 0
    assert repeated_bytes.cut_repeated_strings(none, scratch + "/b").count() == 0


def _without_repeated_runs(rows: list[tuple], least_words: int) -> dict:
    spoken = {i: [(k, x) for k, x in enumerate((t or "").split("\n")) if re.search(r"[^\x20\x09-\x0D]", x)] for i, t in rows}
    gone = defaultdict(set)
    for size in (1, 2, 3, 4):
        seen = set()
        for i in sorted(spoken):
            for k in range(len(spoken[i]) - size + 1):
                run = spoken[i][k : k + size]
                lines = tuple(x for _, x in run)
                words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", x)) for x in lines)
                if lines in seen and (words >= least_words or size == 4):
                    gone[i] |= set(range(run[0][0], run[-1][0] + 1))
                seen.add(lines)
    return {i: t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i]) for i, t in rows}


def test_lines_left_equal_brute_force(spark, scratch):
    texts = ODD + ["\n".join(f"line {w}" * (len(w) % 3 + 1) for w in t.split()[:40]) + "\n\n" for t in made_up_texts(6, 150, 25)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, doc string")
    found = line_dedup.drop_repeated_lines(docs, scratch + "/l", least_words=8)
    assert found.columns == ["doc_id", "doc", "text", "n_removed_lines"]
    assert {r.doc_id: r.text for r in found.collect()} == _without_repeated_runs(rows, 8)


def _kept_bytes(rows: list[tuple], length: int) -> dict:
    seen, left = set(), {}
    for i, text in sorted(rows):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                gone |= set(range(k, k + length))
            seen.add(data[k : k + length])
        left[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    return left


@pytest.mark.parametrize("gathered", [4000, 2])
def test_bytes_left_equal_brute_force(spark, scratch, monkeypatch, gathered):
    monkeypatch.setattr(repeated_bytes, "GATHERED", gathered)
    rows = list(enumerate(ODD + made_up_texts(7, 120, 60)))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, start string")
    found = repeated_bytes.cut_repeated_strings(docs, scratch + "/b").collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == _kept_bytes(rows, 100)
    assert all(r.n_bytes == len(r.kept) + sum(s["size"] for s in r.spans) for r in found)


def test_digest_covers_what_is_left(spark, data_root):
    row = repeated_bytes.cut_documents(spark, f"{data_root}/sf0.001").where("n_removed = n_bytes").first()
    assert row is None or row.kept_sha256 == hashlib.sha256(b"").hexdigest()
