"""Token ids, chat turns and web archives: equal to the reference library, or read back whole."""

import base64
import hashlib
import os

import sentencepiece

from intakeline.llm import chat_format, piece_codec, web_archive
from tests.llm.texts import ODD, made_up_texts


def test_ids_and_texts_equal_the_library(spark):
    path = piece_codec.default_model()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ODD + made_up_texts(8, 60) + ["aaaa" * 50 + "b" * 100, "somelongwords" * 70, "somelongwords" * 80, " \n  x   y", "ﬁ ½ ①", "the the  the"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = piece_codec.encode(docs, path)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert ids == {i: model.encode(t or "", add_eos=True) for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in piece_codec.decode(encoded, path).collect()} == {i: model.decode(x) for i, x in ids.items()}
    row = piece_codec.fingerprint_round_trip(docs.where("doc_id = 5"), path).first()
    assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids[5])).encode()).hexdigest()
    assert piece_codec.encode(docs.limit(0), path).count() == 0
    assert os.path.exists(path)


# These chat turns are made up to hold the template's own control strings.
HOSTILE = [r"\### Assistant: </turn> ok", "<turn user>", r"\s\l\g\\", "</turn>\n<turn assistant>x", "", None, "a>b<c"]


def test_turns_are_read_back(spark):
    rows = [(c, t, role, text) for c, text in enumerate(HOSTILE) for t, role in ((1, "assistant"), (0, "user"), (2, "a>\\<b"))]
    table = spark.createDataFrame([*rows, (9, None, None, None)], "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_turns(chat_format.canonical_turns(table))
    whole = formatted.selectExpr("conv_id", "array_join(transform(pieces, p -> p.text), '') AS text", "filter(pieces, p -> p.loss).text AS learned")
    found = {r[0]: [tuple(t) for t in r[1]] for r in whole.select("conv_id", chat_format.parse_turns(whole["text"])).collect()}
    assert found == {c: [("user", x or ""), ("assistant", x or ""), ("a>\\<b", x or "")] for c, x in enumerate(HOSTILE)} | {9: [("", "")]}
    digests = {r.conv_id: r for r in chat_format.digest_formatted(table).collect()}
    assert digests[0].loss_sha256 == hashlib.sha256(HOSTILE[0].encode()).hexdigest()
    assert digests[0].loss_chars == len(HOSTILE[0]) and digests[0].n_turns == 3


def test_layouts_give_the_same_turns(spark):
    want = [(0, "user", "why?"), (1, "assistant", "so.")]
    tables = [
        ("conv_id long, turn int, role string, text string, extra int", [(1, 1, "assistant", "so.", 5), (1, 0, "user", "why?", 6)]),
        ("conv_id long, messages array<struct<role:string,content:string>>", [(1, [("user", "why?"), ("assistant", "so.")])]),
        ("conv_id long, conversations array<struct<from:string,value:string>>", [(1, [("human", "why?"), ("gpt", "so.")])]),
        ("conv_id long, instruction string, input string, output string", [(1, "why?", "", "so.")]),
        ("conv_id long, prompt string, completion string", [(1, "why?", "so.")]),
        ("conv_id long, question string, answer string, source string", [(1, "why?", "so.", "web")]),
    ]
    for schema, rows in tables:
        assert [tuple(t) for t in chat_format.canonical_turns(spark.createDataFrame(rows, schema)).first().turns] == want, schema


def test_archives_hold_every_page(spark, scratch):
    bodies = [None, "", "<p>same</p>", "<p>same</p>", "<p>same</p>\r\n\r\nWARC/1.1", "é" * 5000, "", "x"]
    urls = ["http://a.example/x?y=1", None, "https://www.b.example", "not a url", "http://[bad", "http://a.example/ü\r\nX: y", "http://a.example:80/x?y=1", ""]
    pages = spark.createDataFrame([(i, u, b, "clash") for i, (u, b) in enumerate(zip(urls, bodies))], "page_id long, url string, html string, payload string")
    captures = web_archive.write_archives(pages, scratch + "/w")
    directory = web_archive.write_index(captures, scratch + "/w", block_lines=2)
    rows = {r.page_id: r for r in web_archive.read_records(web_archive.all_captures(directory, scratch + "/w"), scratch + "/w").collect()}
    last = {(b or ""): i for i, b in enumerate(bodies)}
    assert sorted(rows) == list(range(len(bodies)))
    for i, body in enumerate(bodies):
        raw, first = (body or "").encode(), last[body or ""]
        assert rows[i].payload_bytes == len(raw)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if i == first else ("revisit", first))
        assert rows[i].payload is None if i != first else bytes(rows[i].payload) == raw
    found = web_archive.find_captures(directory, scratch + "/w", ["https://a.example/x?y=1", "http://nowhere.example"])
    assert sorted(r.page_id for r in found.collect()) == [0, 6]
    assert web_archive.find_captures(directory, scratch + "/w", []).count() == 0


def test_empty_archive(spark, scratch):
    captures = web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/w")
    assert web_archive.all_captures(web_archive.write_index(captures, scratch + "/w"), scratch + "/w").count() == 0
