"""Batches that differ in columns and types read back as one table, in any order."""

import itertools
import json
from intakeline.sources.batches import read_batches, write_batches

# Made up for the test: a late field, a numeric zip code, an odd number and an absent field.
BATCHES = {
    1: [{"complaint_id": "1", "zip_code": "00123", "state": "NY"}],
    2: [{"complaint_id": "2", "zip_code": 12345, "age": "62"}, {"complaint_id": "3", "zip_code": None}],
    3: [{"complaint_id": "4", "zip_code": 7, "state": None}, {"complaint_id": "5", "zip_code": "7A"}],
    4: [],
    5: [{"other": 1}],
}
WANT = [(1, 0, "1", "00123", "NY", None), (2, 0, "2", "12345", None, "62"), (2, 1, "3", None, None, None),
        (3, 0, "4", "7", None, None), (3, 1, "5", "7A", None, None), (5, 0, None, None, None, None)]


def _files(spark, ids):
    rows = [(i, "f.json", json.dumps(BATCHES[i])) for i in ids] + [(9, "bad.json", "[1")]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, content string")


def test_order_of_batches_does_not_matter(spark, scratch):
    for k, order in enumerate([[1, 2, 3, 4, 5], [5, 4, 3, 2, 1]]):
        for i, part in enumerate(itertools.batched(order, 2)):
            write_batches(_files(spark, part), f"{scratch}/{k}", f"{scratch}/{k}-staging-{i}", ("age",))
        found = read_batches(spark, f"{scratch}/{k}").select("file_id", "position", "complaint_id", "zip_code", "state", "age")
        assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == WANT


def test_store_without_batches_is_empty(spark, scratch):
    empty = read_batches(spark, f"{scratch}/none")
    assert empty.count() == 0 and "zip_code" in empty.columns
