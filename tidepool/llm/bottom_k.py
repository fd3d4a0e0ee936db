"""Document fingerprints: the smallest hashes of a text's word shingles.

Such a sketch has a fixed size, and the sketch of a text's parts together comes from
the parts' sketches.  Two sketches tell how alike two texts are, how much of one is in
the other, and how many distinct shingles a text has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import documents, in_order, total_before

SHINGLE_WORDS = 5
SKETCH_SIZE = 64


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def sketch(text: str | Column, k: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest distinct 64-bit hashes of a text's word shingles, ascending.

    Case does not count.  A text with fewer words is one shingle; a text without words,
    or null, has an empty sketch.
    """
    def smallest(hashed: Column) -> Column:
        last = F.greatest(F.size(hashed) - words, F.lit(0))
        shingles = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(hashed, i + j) for j in range(words))))
        return F.when(F.size(hashed) > 0, F.slice(F.sort_array(F.array_distinct(shingles)), 1, k))

    split = F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda w: w != "")
    return F.coalesce(_with(F.transform(split, lambda w: F.xxhash64(w)), smallest), F.array().cast("array<long>"))


def merged(a: str | Column, b: str | Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: str | Column, b: str | Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 if neither has any."""
    def share(both: Column) -> Column:
        common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
        return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))

    return _with(merged(a, b, k), share)


def distinct_shingles(a: str | Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    a = F.col(a) if isinstance(a, str) else a
    share = F.element_at(a, -1).cast("double") / F.lit(2.0 ** 64) + 0.5
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: str | Column, b: str | Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def fingerprint(a: str | Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare it with the copy and the next document.

    The next document is the one with the next smaller doc_id, and after the smallest the
    largest.  The copy has its last third replaced by the start of the next document.  Rows are told
    apart by their place in the files: each gives one row, also without a doc_id (these come
    last in the order) or with a repeated one.
    """
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                                           F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    order = [F.desc_nulls_last("doc_id"), "file", "row"]
    ids = in_order(docs.select("doc_id", "file", "row", F.length("text").cast("long").alias("n_chars")), *order)
    total = ids.count()
    ranked = total_before(ids, [], order, F.lit(1), "rank").drop("part", "doc_id")
    following = ranked.select("file", "row", F.pmod(F.col("rank") - 1, F.lit(max(total, 1))).alias("rank"))
    pairs = (ranked.select(F.col("file").alias("edited_file"), F.col("row").alias("edited_row"), "n_chars",
                           F.expr("int(n_chars div 3)").alias("replaced"), "rank").join(following, "rank").drop("rank"))
    heads = (docs.join(pairs, ["file", "row"])  # both joins read the same shuffled documents
             .select(F.col("edited_file").alias("file"), F.col("edited_row").alias("row"), "n_chars", "replaced",
                     F.col("doc_id").alias("next_id"), F.left("text", "replaced").alias("head"), sketch("text").alias("next_sketch")))
    edited = F.concat(F.left("text", (F.col("n_chars") - F.col("replaced")).cast("int")), "head")
    rows = (docs.join(heads, ["file", "row"])
            .select("doc_id", "n_chars", F.sha2(edited, 256).alias("edited_sha256"), "next_id", "next_sketch",
                    sketch("text").alias("own"), sketch(edited).alias("changed")))
    return rows.select("doc_id", "n_chars", "edited_sha256", fingerprint("own").alias("fingerprint"),
                       fingerprint("changed").alias("edited_fingerprint"), resemblance("own", "changed").alias("near_edited"),
                       resemblance("own", "next_sketch").alias("near_next"), "next_id")
