"""Source divergence: how far the sources of one language differ in their use of words.

Each source of a language gives each of the language's common terms a share, and two sources
are as far apart as the sum of the differences of their shares.  Most terms have one of few
counts in a source, so shares are compared by count, not by term:

1. Terms are counted by source inside the tasks, before anything is shuffled.
2. Common terms are dealt to blocks and numbered there, frequent ones first, so that terms with
   like counts are neighbours.
3. For each source and count, the terms with that count become a set of bits, 64 terms a word.
   Terms that a source lacks are the complement of all its sets.
4. For two sources, the bits that two sets share say how many terms have this count here and
   that count there: their number times the difference of the two shares is what they add.

A term is a run of letters A to Z, in either case, and characters beyond ASCII; only A to Z are
lower-cased.  It is common when at least ``least_docs`` documents of its language hold it.  All
arithmetic is in whole numbers: a share is ``1 + floor(10^9 * (count + 5) / (N + 5 * V))`` with
the source's or language's count, its total ``N`` over the ``V`` common terms.

NULL text, language and source are read as empty strings.  Every row is a document of its own,
rows that repeat an id included.  A source without a common term still has its pairs, and in a
language without common terms all sources are 0 apart.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeline.llm.textbytes import blocks, letter_runs
from intakeline.session import run_folder

TEXT_BLOCK = 8 << 20
#: Counts of terms by source that one block of terms has on average.
BLOCK_CELLS = 1 << 17
#: Sources compared at a time with all others, and pairs of sets compared at once.
SOURCES, PAIRS = 256, 1 << 20


def count_terms(docs: DataFrame) -> DataFrame:
    """``n`` occurrences in ``docs`` documents of each term, by ``lang`` and ``source``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = (batch.column(k).dictionary_encode() for k in (0, 1))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            for at, data, offsets in blocks(batch.column(2), TEXT_BLOCK):
                rows, terms = letter_runs(data, offsets)
                kinds = max(1, len(terms.dictionary))
                seen, n = np.unique(rows * kinds + terms.indices.to_numpy(), return_counts=True)
                cells, where = np.unique(group[at + seen // kinds] * kinds + seen % kinds, return_inverse=True)
                own = cells // kinds
                columns = [
                    langs.dictionary.take(pa.array(own // len(sources.dictionary))),
                    sources.dictionary.take(pa.array(own % len(sources.dictionary))),
                    terms.dictionary.take(pa.array(cells % kinds)).cast(pa.large_string()).cast(pa.string()),
                    pa.array(np.bincount(where, n, len(cells)).astype(np.int64)),
                    pa.array(np.bincount(where, minlength=len(cells))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> str:
    """SQL for a share in billionths; a language without common terms has none."""
    above = f"CAST(1000000000 AS DECIMAL(10, 0)) * CAST({count} + 5 AS DECIMAL(20, 0))"
    return f"IF(kinds = 0, 0, 1 + {above} div CAST({total} + 5 * kinds AS DECIMAL(20, 0)))"


def _apart(group: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Index of two sources and what the terms of one block add to their distance.

    ``bits`` of the rows with ``n`` = 0 are all terms of the word; each source has one such row
    for each word.
    """
    source = group["source"].to_numpy()
    order = np.lexsort((group["n"].to_numpy(), source, group["word"].to_numpy()))
    source, word, n, share, bits = (group[name].to_numpy()[order] for name in ("source", "word", "n", "share", "bits"))
    zero = np.flatnonzero(n == 0)
    present = np.where(n == 0, 0, bits)
    bits = bits.copy()
    bits[zero] &= ~np.bitwise_or.reduceat(present, zero)
    used = bits != 0
    source, word, share, bits = source[used], word[used], share[used], bits[used].view(np.uint64)
    edges = np.append(np.flatnonzero(np.diff(word, prepend=-1)), len(word))
    names = np.unique(group["source"].to_numpy())
    for low in range(0, len(names), SOURCES):
        own = names[low : low + SOURCES]
        total = np.zeros((len(own), len(names)), np.int64)
        for a, b in zip(edges[:-1], edges[1:]):
            firsts = np.flatnonzero(np.diff(source[a:b], prepend=-1))
            columns = np.searchsorted(names, source[a:b][firsts])
            start, stop = np.searchsorted(source[a:b], [own[0], own[-1] + 1]) + a
            step = max(1, PAIRS // (b - a))
            for i in range(start, stop, step):
                part = slice(i, min(i + step, stop))
                joint = np.bitwise_count(bits[part, None] & bits[None, a:b])
                added = np.add.reduceat(joint * np.abs(share[part, None] - share[None, a:b]), firsts, axis=1)
                np.add.at(total, (np.searchsorted(own, source[part])[:, None], columns[None]), added)
        left, right = np.indices(total.shape)
        yield own[left.ravel()], names[right.ravel()], total.ravel()


def _pair_sums(sets: DataFrame) -> DataFrame:
    """``lang``, two sources and the sum of their differences over all blocks."""

    def compare(group: pa.Table) -> pa.Table:
        names = pc.unique(group["source"].combine_chunks())
        coded = group.set_column(group.schema.get_field_index("source"), "source", pc.index_in(group["source"], names).cast(pa.int64()))
        parts = [
            pa.table({"lang": pa.repeat(group["lang"][0], len(value)), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": value})
            for a, b, value in _apart(coded)
        ]
        return pa.concat_tables(parts)

    parts = sets.groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value long")
    return parts.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, folder: str, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Per ``lang`` and ``source``: its distance to each other source (part ``pair``), and the ``top`` terms it
    uses more than its language does (part ``term``).

    ``rank`` counts from 1 in each part, largest ``value`` first, then by ``item``.
    """
    spark = docs.sparkSession

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = kept(count_terms(docs), "counts")
    common = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n_lang"), F.count("*").alias("cells"))
    common = kept(common.where(F.col("docs") >= least_docs), "common")
    n_blocks = 1 + (common.agg(F.sum("cells")).first()[0] or 0) // BLOCK_CELLS
    common = common.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(n_blocks)))
    order = Window.partitionBy("lang", "block").orderBy(F.desc("n_lang"), "term")
    common = common.withColumn("place", F.row_number().over(order) - 1).selectExpr("lang", "term", "n_lang", "block", "place div 64 AS word", "place % 64 AS bit")
    cells = kept(counts.select("lang", "source", "term", "n").join(common, ["lang", "term"]), "cells")

    langs = common.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("n_lang").alias("total_lang"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = kept(sources.na.fill(0, ["total", "kinds", "total_lang"]), "sources")

    bit = F.expr("shiftleft(1L, CAST(bit AS INT))")
    sets = cells.groupBy("lang", "source", "block", "word", "n").agg(F.bit_or(bit).alias("bits"))
    words = cells.groupBy("lang", "block", "word").agg(F.bit_or(bit).alias("bits"))
    every = sources.join(words, "lang", "left").selectExpr(
        "lang", "source", "coalesce(block, 0) AS block", "coalesce(word, 0) AS word", "0L AS n", "coalesce(bits, 0) AS bits"
    )
    sets = sets.unionByName(every).join(sources, ["lang", "source"])
    pairs = _pair_sums(sets.selectExpr("lang", "source", "block", "word", "n", "bits", f"{_share('n', 'total')} AS share"))

    shares = cells.join(sources, ["lang", "source"]).selectExpr(
        "lang", "source", "term AS item", f"{_share('n', 'total')} - {_share('n_lang', 'total_lang')} AS value"
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = shares.where("value > 0").withColumn("rank", rank).where(F.col("rank") <= top)
    pairs = pairs.withColumn("rank", rank)
    columns = ("lang", "source", "part", "item", "value", "rank")
    return pairs.withColumn("part", F.lit("pair")).select(*columns).union(terms.withColumn("part", F.lit("term")).select(*columns))


def audit_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Divergence of all sources of ``documents``."""
    return divergence(spark.read.parquet(f"{tables}/documents.parquet"), run_folder(spark, "source_divergence"))
