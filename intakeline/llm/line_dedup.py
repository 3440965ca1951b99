"""Line dedup: later copies of repeated line runs are deleted from all documents.

The corpus is read as sequences of line identities.  Prefix doubling names every run
of 1, 2 and 4 lines by its first occurrence: two runs get the same name exactly when
their halves have the same names, so each step joins names instead of texts, and
runs that occur once drop out at once.  Runs of 3 lines are named by the two
overlapping runs of 2 in them.  Equal names are the intervals of the suffix
array whose common prefix has at least that many lines.  A run with at least
``least_words`` words, or of 4 lines, is deleted wherever it isn't the first; longer
runs are covered by overlapping ones, which gives the maximal repeated runs.

Lines without a word don't count and neither break nor extend a run; those inside a
deleted run go with it.  The first copy is the one with the least document id, then
the least line number.  NULL texts stay NULL.  Rows that share an id are taken for
copies of one document: they lose the same lines and none because of each other.
Rows with a NULL id are returned as they are.  Only Spark expressions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeline.llm.common_keys import with_group_value
from intakeline.llm.quality_rules import BLANKS
from intakeline.session import run_folder

LEAST_WORDS = 30
#: Lines of a run, lines of the runs that it is made of, and how far apart these start.
STEPS = ((2, 1, 1), (3, 2, 1), (4, 2, 2))


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per line with a word: document, place among such lines, line number, identity, words."""
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.struct(x.alias("line"), i.alias("at")))
    spoken = F.filter(lines, lambda x: F.btrim(x["line"], F.lit(BLANKS)) != "")
    exploded = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.posexplode(spoken).alias("place", "x"))
    return exploded.select(
        "doc",
        "place",
        F.col("x.at").alias("at"),
        F.xxhash64("x.line").alias("code"),
        F.hash("x.line").alias("code2"),
        F.size(F.split(F.btrim("x.line", F.lit(BLANKS)), r"[\x20\x09-\x0D]+")).alias("words"),
    )


def _name(rows: DataFrame, by: list[str]) -> DataFrame:
    """Name each run after the first one equal to it in ``by``; runs that occur once are left out."""
    first = rows.groupBy(by).agg(F.min(F.struct("doc", "place")).alias("name"), F.count("*").alias("n")).where("n > 1")
    own = F.struct("doc", "place") if by[0] == "left" else F.xxhash64("doc", "place")
    return with_group_value(rows, first, by, "name", own).where("name IS NOT NULL")


def repeated_runs(docs: DataFrame, folder: str, least_words: int = LEAST_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Later copies of repeated runs: ``doc``, first and last line number.

    The names of each length are written under ``folder``, on shared storage, so
    that a lost executor costs one step and not all of them.
    """
    spark = docs.sparkSession

    def kept(runs: DataFrame, size: int) -> DataFrame:
        runs.dropDuplicates(["doc", "place"]).write.parquet(f"{folder}/names-{size}")
        return spark.read.parquet(f"{folder}/names-{size}")

    lines = _name(_lines(docs, key, text), ["code", "code2"]).withColumns({"last": F.col("at"), "last_words": F.col("words")})
    named = {1: kept(lines, 1)}
    for size, part, apart in STEPS:
        order = Window.partitionBy("doc").orderBy("place").rangeBetween(apart, apart)
        joined = named[part].withColumn("next", F.first(F.struct("name", "last", "words", "last_words")).over(order)).where("next IS NOT NULL")
        added = "next.words" if apart == part else "next.last_words"
        runs = joined.select(
            "doc", "place", "at", F.col("next.last").alias("last"), (F.col("words") + F.col(added)).alias("words"),
            F.col("next.last_words").alias("last_words"), F.col("name").alias("left"), F.col("next.name").alias("right"),
        )
        named[size] = kept(_name(runs, ["left", "right"]), size)
    later = [
        runs.where((F.lit(size == max(named)) | (F.col("words") >= least_words)) & (F.col("name") != F.struct("doc", "place"))).select("doc", "at", "last")
        for size, runs in named.items()
    ]
    return reduce(DataFrame.union, later)


def drop_repeated_lines(docs: DataFrame, folder: str, least_words: int = LEAST_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated line runs cut out of ``text``, and ``n_removed_lines``."""
    runs = repeated_runs(docs, folder, least_words, key, text)
    # Overlapping and touching runs of a document become one.
    order = Window.partitionBy("doc").orderBy("at", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = runs.withColumn("opens", F.coalesce(F.col("at") > reach + 1, F.lit(True)).cast("int"))
    parts = parts.withColumn("part", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = parts.groupBy("doc", "part").agg(F.min("at").alias("first"), F.max("last").alias("last"))
    cuts = spans.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("_cuts"), F.sum(F.col("last") - F.col("first") + 1).alias("_n"))
    columns = [c for c in docs.columns if c not in (text, "n_removed_lines")]
    joined = docs.join(cuts, docs[key] == cuts["doc"], "left")
    left = F.filter(F.split(docs[text], "\n"), lambda x, i: ~F.exists("_cuts", lambda c: i.between(c["first"], c["last"])))
    return joined.select(
        *[docs[c] for c in columns],
        F.when(F.col("_cuts").isNull(), docs[text]).otherwise(F.array_join(left, "\n")).alias(text),
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_removed_lines"),
    )


def dedup_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the repeated line runs that an earlier one holds."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs, run_folder(spark, "line_dedup"))
