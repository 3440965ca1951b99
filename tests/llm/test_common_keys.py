from pyspark.sql import functions as F

from intakeline.llm import common_keys


def test_rows_get_their_groups_value_whatever_its_size(spark, monkeypatch):
    """Two of four repeated keys are broadcast; NULL keys and keys without a group have no value."""
    monkeypatch.setattr(common_keys, "COMMON_KEYS", 2)
    sizes = {"a": 40, "b": 30, "c": 3, "d": 2, "alone": 1, None: 5}
    rows = spark.createDataFrame([(i, k) for k, n in sizes.items() for i in range(n)], "at long, key string")
    groups = rows.where("key IS NOT NULL").groupBy("key").agg(F.max("at").alias("last"), F.count("*").alias("n")).where("n > 1")
    found = common_keys.with_group_value(rows.withColumn("was", F.col("key")), groups, ["key"], "last", F.col("at").cast("string"))
    assert found.columns == ["at", "was", "last"]
    expected = [(i, k, n - 1 if k and n > 1 else None) for k, n in sizes.items() for i in range(n)]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
