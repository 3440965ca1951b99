"""Which texts count as a JSON array of objects."""

import pytest

from intakeline.functions.json_records import json_elements, source_record_of
from intakeline.operators import landing

OBJECT = '{"complaint_id":"1"}'


@pytest.fixture(scope="module")
def verdict(spark):
    # Deliberately damaged contents, made up for the test.
    texts = {
        f"[{OBJECT}]": None,
        f" \n[{OBJECT},{OBJECT}]\t ": None,
        "[]": None,
        f"[{OBJECT}][{OBJECT}]": "unparseable",
        f"[{OBJECT}]garbage]": "unparseable",
        f"[{OBJECT}],1]": "unparseable",
        f'[{OBJECT}],"end":1}} ]': "unparseable",
        f'[{OBJECT}],"x":[1]': "unparseable",
        f"[{OBJECT}": "unparseable",
        "": "unparseable",
        "  ": "unparseable",
        '{"a":1},{"b":2}': "unparseable",
        "<html>": "unparseable",
        "{}": "not_array",
        '"[]"': "not_array",
        "null": "not_array",
        "12": "not_array",
        "[1]": "bad_element",
        f"[{OBJECT},null]": "bad_element",
        "[[]]": "bad_element",
        "[{1:2}]": "unparseable",
        "[{\"a\":01}]": "unparseable",
        '["{}"]': "bad_element",
        '[{"complaint_id":"1","complaint_id":"2"}]': None,
    }
    rows = [(i, "f.json", None, text) for i, text in enumerate(texts)]
    files = spark.createDataFrame(rows, "file_id bigint, file_name string, written_at timestamp, content string")
    found = {r.file_id: r.reason for r in landing.corrupt_files(files).collect()}
    return {text: (found.get(i), want) for i, (text, want) in enumerate(texts.items())}


def test_only_whole_valid_texts_are_read(verdict):
    assert {t: x for t, x in verdict.items() if x[0] != x[1]} == {}


def test_values_keep_their_json_text(spark):
    # Made up for the test: numbers in odd spellings, nested values and repeated keys.
    text = """[{"complaint_id": 2134.50, "issue": "costs 12.50, \\"3\\" times", "state": 1e3, "zip_code": -0, "tags": true},
               {"complaint_id": "a", "complaint_id": "b", "issue": {"z": 1.10, "a": [2, "3"]}, "state": null, "zip_code": "007"}]"""
    files = spark.createDataFrame([(1, "f.json", None, text)], "file_id bigint, file_name string, written_at timestamp, content string")
    names = ("complaint_id", "issue", "state", "zip_code", "tags")
    found = [tuple(r) for r in landing.read_records(files).orderBy("position").select(*names).collect()]
    assert found == [("2134.50", 'costs 12.50, "3" times', "1e3", "-0", "true"), ("b", '{"z":1.10,"a":[2,"3"]}', None, "007", None)]
    answer = spark.createDataFrame([(f'[{{"_source": {text[1:-1].split("},")[0]}}}}}]',)], "body string")
    source = answer.select(source_record_of(json_elements("body")[0]).alias("r")).select("r.complaint_id", "r.state").first()
    assert tuple(source) == ("2134.50", "1e3")
    types = {(r.field, r.json_type) for r in landing.schema_drift(files).collect()}
    assert types == {("complaint_id", "number"), ("state", "number"), ("zip_code", "number"), ("tags", "boolean"), ("issue", "object")}
