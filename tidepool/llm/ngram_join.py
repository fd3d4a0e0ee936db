"""Joining documents whose sets of five-word shingles are at least 80 % alike.

Similarity is Jaccard's: common shingles over all shingles of both.  Every link between
different texts counts, yet most texts are ruled out early, by bounds that follow from
set sizes alone:

1. Equal sets link always, so one document stands for all that share a set.
2. A document with a link shares at least four fifths of its shingles.  Looking only at
   the shingles in a fixed third of the hash range, a document with more unshared ones
   than a fifth of its whole set can have no link.
3. Of the documents left, two that link have in common one of the rarest shingles of
   each (a fifth of the set and one more).  Documents that share such a shingle meet in a block.
4. A block's overlaps are the product of its document-by-shingle matrix with its
   transpose, summed over column slabs.  Pairs below the overlap that their sizes ask for
   are discarded, and only each document's smallest partner by links leaves the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import documents, in_batches, stored
from tidepool.llm.words import hashed_words, mix, windows

SHINGLE_WORDS = 5
PERCENT = 80
#: Documents that meet in one matrix product, about.  Larger groups are dealt over pairs of blocks.
BLOCK_DOCUMENTS = 1000
_THIRD = np.uint64((1 << 64) // 3)
_SLAB_CELLS = 1 << 23


def shingle_sets(docs: DataFrame, whole: bool, words: int = SHINGLE_WORDS) -> DataFrame:
    """Each text's set of distinct shingles, A-Z counting as a-z.

    Gives doc_id, n_shingles, low and high (128 bits that name the set) and shingles: the
    64-bit hashes, all with ``whole``, else those in the lowest third of the hash range.
    A text with fewer words is one shingle; a text without words, or null, has none.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashed_words(batch["text"], lower=True):
                runs, found = windows(part.hashes, words), []
                for a, b in zip(part.word_bounds[:-1].tolist(), part.word_bounds[1:].tolist()):
                    own = runs[a:b - words + 1] if b - a >= words else windows(part.hashes[a:b], b - a)[:b > a]
                    found.append(np.unique(own))
                sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
                every = np.concatenate(found)
                sums = []
                for salt in (1, 2):  # an order-free sum over each set
                    total = np.r_[np.uint64(0), np.cumsum(mix(every + np.uint64(salt)), dtype=np.uint64)]
                    ends = np.r_[0, np.cumsum(sizes)]
                    sums.append((total[ends[1:]] - total[ends[:-1]]).view(np.int64))
                kept = np.ones(len(every), dtype=bool) if whole else every < _THIRD
                ends = np.r_[0, np.cumsum(kept)][np.r_[0, np.cumsum(sizes)]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(part.first, len(sizes)), "n_shingles": pa.array(sizes),
                    "low": pa.array(sums[0]), "high": pa.array(sums[1]),
                    "shingles": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(every[kept].view(np.int64)))})

    return in_batches(docs.select(F.col("doc_id").cast("long"), "text"), sets,
                      "doc_id long, n_shingles long, low long, high long, shingles array<long>")


def _block_links(table: pa.Table) -> pa.Table:
    """Links within a block: each document with the smallest document it reaches."""
    ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
    lists = table["shingles"].combine_chunks()
    rows = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
    _, columns, counts = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    _, columns = np.unique(columns[shared], return_inverse=True)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[shared][order], columns[order]
    overlap = np.zeros((len(ids), len(ids)), dtype=np.float32)
    width = max(1, _SLAB_CELLS // len(ids))
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, [first, first + width])
        slab = np.zeros((len(ids), min(width, int(columns[-1]) + 1 - first)), dtype=np.float32)
        slab[rows[a:b], columns[a:b] - first] = 1
        overlap += slab @ slab.T
    linked = (100 + PERCENT) * overlap.astype(np.int64) >= PERCENT * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(linked, True)
    smallest, before = ids, None
    while before is None or (smallest != before).any():
        before = smallest
        smallest = np.where(linked, before[None, :], np.iinfo(np.int64).max).min(axis=1)
    far = smallest != ids
    return pa.table({"a": ids[far], "b": smallest[far]})


def links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that join the same documents as all links do, at most one a document and block.

    ``sets`` has one row for each distinct set: doc_id, n_shingles and all shingles.
    """
    single = sets.select("doc_id", "n_shingles", F.explode("shingles").alias("shingle"))
    shared = single.groupBy("shingle").agg(F.count("*").alias("documents")).filter("documents > 1")
    rarest = Window.partitionBy("doc_id").orderBy("documents", "shingle")
    # Unshared shingles come first among the rarest; those that are left over are looked up.
    prefix = (single.join(shared, "shingle")
              .withColumn("n_shared", F.count("*").over(Window.partitionBy("doc_id")))
              .withColumn("place", F.row_number().over(rarest))
              .filter(F.expr(f"place <= n_shingles * {100 - PERCENT} div 100 + 1 - (n_shingles - n_shared)"))
              .select("doc_id", "shingle"))
    prefix = stored(prefix, "rarest-shingles")
    # The smallest document of a shingle names the block, so that shingles with much the same documents share one.
    heads = prefix.groupBy("shingle").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).filter("n > 1")
    members = stored(prefix.join(heads, "shingle").select("head", "doc_id").distinct(), "block-members")
    blocks = members.groupBy("head").agg(F.ceil(F.count("*") / F.lit(BLOCK_DOCUMENTS)).alias("blocks"))
    own = F.expr("pmod(xxhash64(doc_id), blocks)")
    other = F.explode(F.expr("sequence(0, blocks - 1)"))
    dealt = (members.join(blocks, "head").select("head", "doc_id", "blocks", own.alias("own"), other.alias("other"))
             .filter("own != other or blocks = 1")
             .select("head", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id"))
    return dealt.join(sets, "doc_id").groupBy("head", "i", "j").applyInArrow(_block_links, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: id, component."""
    edges = stored(edges.distinct(), "links")
    both = edges.union(edges.select("b", "a")).toDF("id", "near")
    found = stored(both.groupBy("id").agg(F.min("near").alias("near")).select("id", F.least("id", "near").alias("component")), "components")
    while True:
        near = both.join(found.withColumnRenamed("id", "near"), "near").groupBy("id").agg(F.min("component").alias("offer"))
        lower = found.join(near, "id").select("id", F.least("component", "offer").alias("component"), F.col("component").alias("before"))
        jump = found.select(F.col("id").alias("component"), F.col("component").alias("further"))
        step = stored(lower.join(jump, "component", "left")
                      .select("id", F.least("component", "further").alias("component"), "before"), "components")
        if step.filter("component != before").isEmpty():
            return step.select("id", "component")
        found = step.select("id", "component")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document's component under links: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links lead to, the document's own if it
    has none.  Documents without words link with nothing.  Repeated doc_ids give repeated
    rows.  Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = stored(shingle_sets(docs, whole=False), "shingle-sets")
    named = ["low", "high", "n_shingles"]
    heads = sets.filter("n_shingles > 0").groupBy(*named).agg(F.min("doc_id").alias("head"))
    holders = (sets.select("low", F.explode("shingles").alias("shingle")).groupBy("shingle")
               .agg(F.min("low").alias("low"), F.max("low").alias("last")).filter("low = last"))
    unshared = holders.groupBy("low").agg(F.count("*").alias("unshared"))
    left = (heads.join(unshared, "low", "left")
            .filter(F.expr(f"coalesce(unshared, 0) <= n_shingles * {100 - PERCENT} div 100"))
            .select(F.col("head").alias("doc_id")))
    candidates = shingle_sets(docs.join(stored(left, "candidates"), "doc_id", "left_semi"), whole=True)
    joined = components(links(stored(candidates.select("doc_id", "n_shingles", "shingles"), "candidate-sets")))
    rows = sets.select("doc_id", *named).join(heads, named, "left").join(joined.withColumnRenamed("id", "head"), "head", "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component", "head", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the near-duplicates among all documents."""
    return near_duplicates(documents(spark, folder))
