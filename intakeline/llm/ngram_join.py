"""N-gram Jaccard join: documents whose sets of five-word shingles are alike.

Two documents link when their sets have a Jaccard similarity of 0.8 or more; a
document's component is everything it can reach by links.  No link is lost:

1. Equal sets are one set from here on, whatever the number of copies.
2. A set's shingles, ordered by hash, have a prefix long enough that two similar sets
   share at least n/16 shingles of their prefixes.  Prefixes alone are counted over the
   corpus, and sets that share fewer with any others drop out.
3. The remaining sets are read whole and ordered by frequency, rare shingles first; so
   passages that many documents quote come last.  Of the start that similar sets can't
   differ in altogether, rare shingles are indexed one by one.  Frequent ones are dealt
   into classes by hash and indexed as pairs within a class; each class in use makes the
   start one shingle longer, so two similar sets always share an indexed shingle or pair.
4. Sets that share one are compared.  In a long index list every set is compared with
   some fixed pivots first; then only those outside the list's largest component are
   compared with the others.  So a list costs little more than its length when its
   sets are alike, and lists of sets that aren't alike stay short, because their
   frequent shingles come last.

Words are runs of bytes other than white space, with A-Z in lower case; shingles are
64-bit hashes.  A shorter text is one shingle.  A NULL text or one without words has no shingles and
is its own component.  Repeated rows stay repeated, in one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeline.llm.bit_filter import bit_of, collect_bits, may_be_wanted
from intakeline.llm.components import components
from intakeline.llm.textbytes import blocks, mix, shingle_sets
from intakeline.session import run_folder

#: Shingles in more prefixes than this are indexed in pairs.
FREQUENT = 64
#: Pivots of a long list are the least sets of so many hash buckets.
PIVOTS = 32
#: Sets in a block that is compared whole with another.
BLOCK_SETS = 256


def _shared_least(n):
    """Shingles that the prefixes of two similar sets share at least, if the smaller one has ``n``."""
    return np.maximum(1, n // 16)


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    marks = np.array([[s.sum(dtype=np.uint64), np.bitwise_xor.reduce(s), len(s)] for s in sets], np.uint64)
    return mix(marks[:, 0] + mix(marks[:, 1]) + marks[:, 2]).view(np.int64)


def _write_profiles(docs: DataFrame, key: str, text: str, path: str) -> DataFrame:
    """Per document: set size, set id (NULL without shingles) and the prefix in hash order.

    Prefixes keep 48 bits of each hash; shingles that fall together only make a set stay.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch.column(1)):
                sets = shingle_sets(data, offsets)
                sizes = np.array([len(s) for s in sets])
                ids = _set_ids(sets)
                lengths = np.minimum(sizes, sizes // 5 + _shared_least(sizes))
                ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                prefixes = (np.concatenate([s[:n] for s, n in zip(sets, lengths)]) >> np.uint64(16)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(sizes, pa.int64()), pa.array(ids, mask=sizes == 0), pa.ListArray.from_arrays(ends, prefixes)],
                    ["doc", "n", "set", "prefix"],
                )

    kind = docs.select(key).schema[0].dataType.simpleString()
    docs.select(key, text).mapInArrow(read, f"doc {kind}, n long, set long, prefix array<long>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def signatures(n: int, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What a set of ``n`` shingles is indexed by, from those that other sets have too.

    Two sets with a similarity of 0.8 or more always have a signature in common.
    """
    need = len(shingles) + 4 * -n // 5 + 1  # a similar set has at least 4n/5 of them
    if need <= 0:
        return np.zeros(0, np.uint64)
    order = np.lexsort((shingles, counts))
    shingles, rare = shingles[order], int((counts <= FREQUENT).sum())
    if rare >= need:
        return shingles[:need]
    found = [shingles[:rare]]
    # The number of classes follows the smaller set of a pair, which has 4n/5 to n shingles.
    for classes in {_classes(-(4 * -n // 5)), _classes(n)}:
        if not classes:
            found.append(shingles[rare:need])
            continue
        often = shingles[rare:]
        seen: dict[int, list[np.uint64]] = {}
        have, pairs = rare, []
        for shingle, own in zip(often, (mix(often) % np.uint64(classes)).tolist()):
            mates = seen.setdefault(own, [])
            pairs += [(mate, shingle) for mate in mates]
            have += bool(mates)
            mates.append(shingle)
            if have >= need:
                break
        a, b = np.array(pairs, np.uint64).reshape(-1, 2).T
        found.append(mix(a + mix(b) + np.uint64(classes)))
    return np.unique(np.concatenate(found))


def _classes(n: int) -> int:
    """Classes of frequent shingles for sets of ``n``: about n/8, a power of two; 0 (no pairs) for small sets."""
    return 0 if n < 32 else 1 << (n // 8).bit_length() - 1


def _index(shared: DataFrame) -> DataFrame:
    """``set`` and ``sigs`` for rows of ``set``, ``n`` and ``shared``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, sigs = [], []
            for one, n, shared_ in zip(*(c.to_pylist() if i < 2 else c for i, c in enumerate(batch.columns))):
                values = shared_.values
                found = signatures(n, values.field(1).to_numpy().view(np.uint64), values.field(0).to_numpy())
                if len(found):
                    sets.append(one)
                    sigs.append(found.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.int64()), pa.array(sigs, pa.list_(pa.int64()))], ["set", "sigs"])

    return shared.select("set", "n", "shared").mapInArrow(read, "set long, sigs array<long>")


def _write_sets(docs: DataFrame, wanted: DataFrame, key: str, text: str, path: str) -> DataFrame:
    """All shingles of the ``wanted`` sets, read again from one document each.

    A bit filter of fixed size (1 MB) keeps most other documents from being hashed;
    the join after it is exact.
    """
    mask = collect_bits(wanted, "doc")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_be_wanted(mask, batch.column(2).to_numpy())))
            for row, data, offsets in blocks(batch.column(1)):
                sets = shingle_sets(data, offsets)
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                shingles = pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), pa.array(_set_ids(sets)), shingles], ["doc", "set", "shingles"])

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), text).withColumn("bit", bit_of("doc"))
    kind = docs.select(key).schema[0].dataType.simpleString()
    found = rows.mapInArrow(read, f"doc {kind}, set long, shingles array<long>").join(wanted, ["doc", "set"])
    found.dropDuplicates(["set"]).select("set", "shingles").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets have a Jaccard similarity of 0.8 or more."""
    one = sets.select(F.col("set").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("set").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(one, "a").join(other, "b").withColumn("common", F.size(F.array_intersect("x", "y")))
    return both.where("100 * common >= 80 * (size(x) + size(y) - common)").select("a", "b")


def _first_pairs(postings: DataFrame, lists: DataFrame) -> DataFrame:
    """Pairs from short lists, and each set with the pivots of its long lists."""
    near = postings.join(lists.where("total > 1"), "sig").select(
        "set", F.expr("filter(pivots, p -> p < set OR (p > set AND NOT complete))").alias("near")
    )
    near = near.groupBy("set").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    pairs = near.select("set", F.explode("near").alias("other"))
    return pairs.select(F.greatest("set", "other").alias("a"), F.least("set", "other").alias("b")).distinct()


def _stray_links(postings: DataFrame, lists: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Links, in long lists, between sets outside the largest component and sets of other components.

    Lists with the same first pivot hold much the same sets and are taken together.
    Their sets are dealt into blocks of bounded size, and blocks are compared whole,
    so pairs never become rows.
    """
    rows = postings.join(lists.where("NOT complete").select("sig", F.col("pivots")[0].alias("family")), "sig")
    rows = rows.groupBy("family", "set").agg(F.count("*").alias("n_lists")).drop("n_lists")
    rows = rows.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    parts = rows.groupBy("family", "root").agg(F.count("*").alias("n"))
    main = parts.groupBy("family").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("alike"))
    rows = rows.join(main.where("n > alike"), "family").join(sets.select("set", "shingles"), "set")
    dealt = rows.withColumns({"stray": F.col("root") != F.col("main"), "blocks": F.ceil(F.col("n") / BLOCK_SETS), "stray_blocks": F.ceil((F.col("n") - F.col("alike")) / BLOCK_SETS)})
    own = lambda blocks: F.pmod(F.xxhash64("set"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    members = dealt.select("family", "set", "root", "shingles", F.lit(False).alias("stray"), own("blocks").alias("i"), every("stray_blocks").alias("j"))
    strays = dealt.where("stray").select("family", "set", "root", "shingles", "stray", every("blocks").alias("i"), own("stray_blocks").alias("j"))
    return members.unionByName(strays).groupBy("family", "i", "j").applyInArrow(_compare_blocks, "a long, b long")


def _compare_blocks(rows: pa.Table) -> pa.Table:
    """Similar pairs of a stray and a member that belong to different components."""
    stray = rows["stray"].to_numpy()
    sets, roots = rows["set"].to_numpy(), rows["root"].to_numpy()
    shingles = rows["shingles"].combine_chunks()
    sizes = np.diff(shingles.offsets.to_numpy())
    values, owner = shingles.flatten().to_numpy(), np.repeat(np.arange(len(sets)), sizes)
    kinds, which = np.unique(values, return_inverse=True)
    both = (np.bincount(which[stray[owner]], minlength=len(kinds)) > 0) & (np.bincount(which[~stray[owner]], minlength=len(kinds)) > 0)
    column = np.cumsum(both) - 1
    owner, column = owner[both[which]], column[which[both[which]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((int(stray.sum()), int((~stray).sum())), np.float32)
    place = np.where(stray, np.cumsum(stray), np.cumsum(~stray)) - 1
    for first in range(0, int(both.sum()), 4096):
        part = slice(*np.searchsorted(column, [first, first + 4096]))
        left, right = np.zeros((common.shape[0], 4096), np.float32), np.zeros((common.shape[1], 4096), np.float32)
        mine = stray[owner[part]]
        left[place[owner[part][mine]], column[part][mine] - first] = 1
        right[place[owner[part][~mine]], column[part][~mine] - first] = 1
        common += left @ right.T
    total = sizes[stray][:, None] + sizes[~stray][None, :]
    a, b = np.nonzero((100 * common >= 80 * (total - common)) & (roots[stray][:, None] != roots[~stray][None, :]))
    return pa.table({"a": sets[stray][a], "b": sets[~stray][b]})


def near_duplicates(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the least ``key`` of the component, of every row.

    Intermediate tables are written under ``folder``, on shared storage.
    """
    spark = docs.sparkSession

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    profiles = _write_profiles(docs, key, text, f"{folder}/profiles")
    sets = kept(profiles.where("set IS NOT NULL").groupBy("set").agg(F.min("doc").alias("doc"), F.min("n").alias("n")), "sets")
    prefixes = profiles.select("doc", "set", F.explode("prefix").alias("shingle"))
    met = prefixes.groupBy("shingle").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low <> high").select("shingle")
    met = prefixes.select("doc", "shingle").join(met, "shingle").groupBy("doc").agg(F.count("*").alias("n_met"))
    able = sets.join(met, "doc").where(F.col("n_met") >= F.greatest(F.lit(1), F.expr("ceil(n * 0.8) div 16"))).select("doc", "set")
    whole = _write_sets(docs, kept(able, "able"), key, text, f"{folder}/shingles")

    shingles = whole.select("set", F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("count")).where("count > 1")
    shared = shingles.join(counts, "shingle").groupBy("set").agg(F.collect_list(F.struct("count", "shingle")).alias("shared"))
    index = kept(_index(shared.join(sets, "set")), "index")
    postings = index.select("set", F.explode("sigs").alias("sig"))
    buckets = postings.groupBy("sig", F.pmod("set", F.lit(PIVOTS)).alias("bucket")).agg(F.min("set").alias("pivot"), F.count("*").alias("n"))
    lists = buckets.groupBy("sig").agg(F.sort_array(F.collect_list("pivot")).alias("pivots"), F.sum("n").alias("total")).where("total > 1")
    lists = lists.withColumn("complete", F.expr("total = size(pivots)"))
    few = F.expr("IF(complete, pivots, slice(pivots, 1, 4 + 2 * CAST(log2(total) AS INT)))")
    lists = kept(lists.withColumn("pivots", few), "lists")

    pairs = kept(_first_pairs(postings, lists), "pairs")
    links = kept(_similar(pairs, whole), "links")
    roots = components(links, f"{folder}/first")
    more = kept(_stray_links(postings, lists, roots, whole), "more_links")
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more.select("a", "b")), f"{folder}/roots")

    named = profiles.select("doc", "n", "set").join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    first = named.where("root IS NOT NULL").groupBy("root").agg(F.min("doc").alias("first"))
    return named.join(first, "root", "left").select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("first", "doc").alias("component_id"))


def group_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), run_folder(spark, "ngram_join"))
