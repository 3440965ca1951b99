"""Cleaning pipeline for a text corpus.

``STAGES`` holds the steps in order.  Each takes the session, the documents that the
step before it kept, and the folder of input tables, and returns a DataFrame; every
result is written as Parquet and read again as the next step's documents.

Documents may have any further columns, whatever their names; only ``n_chars`` is kept in
step with the text.  Rows that share an id are one document: they stay or go together, and none
is a duplicate of another.  Rows with a NULL id can't be told apart, so only the quality rules
remove them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from intakeline.llm import decontamination, line_dedup, ngram_join, piece_codec, quality_rules
from intakeline.session import run_folder


def _apart(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change`` applied to the documents while their further columns have names that no operator uses."""
    plain = [c if c in ("doc_id", "text", "n_chars") else f"further_column_{k}" for k, c in enumerate(docs.columns)]
    return change(docs.toDF(*plain)).select(plain).toDF(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _apart(docs, lambda plain: quality_rules.apply_rules(plain).where("kept"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without line runs that an earlier one holds; one left without a word goes."""

    def cut(plain: DataFrame) -> DataFrame:
        cleaned = line_dedup.drop_repeated_lines(plain, run_folder(spark, "line_dedup"))
        changed = cleaned.where("n_removed_lines = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
        if "n_chars" in plain.columns:
            changed = changed.selectExpr("* EXCEPT (n_chars)", "IF(n_removed_lines = 0, n_chars, CAST(length(text) AS BIGINT)) AS n_chars")
        return changed

    return _apart(docs, cut)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the least id of each near-duplicate group."""
    groups = ngram_join.near_duplicates(docs.select("doc_id", "text"), run_folder(spark, "ngram_join"))
    later = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    leaks = decontamination.find_leaks(docs.select("doc_id", "text"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document that is left."""
    return piece_codec.encode(docs, piece_codec.default_model())


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; the last one's result."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = run_folder(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
