"""Corrections for searched terms that occur in no document."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
_HEAD = 10


def shared_keys(term: Column) -> Column:
    """Keys of which two terms have one in common if they are at most two edits apart.

    Such terms become equal when at most two characters are deleted from each.  So do their
    heads of fixed length (short terms are padded) with two deleted, which gives every term,
    however long, the same number of keys.
    """
    head = F.rpad(term, _HEAD, "\0")
    return F.array_distinct(F.array(*(
        F.concat(F.substring(head, 1, i), F.substring(head, i + 2, j - i - 1), F.substring(head, j + 2, _HEAD))
        for i, j in combinations(range(_HEAD), MAX_EDITS))))


def suggest_terms(searched: DataFrame, indexed: DataFrame) -> DataFrame:
    """For each searched term without documents: term, searches, suggestion, edit_distance, document_count.

    ``searched`` has one row per searched ``term`` occurrence, ``indexed`` one row per document
    and ``term``.  The suggestion is the indexed term with the fewest edits, then in the
    most documents, then first in binary order.  It is at most two edits away, and fewer than half
    the searched term's length; otherwise the three columns are null.
    """
    # Both sides are counted in one grouping, which Spark shuffles once and reads for either use.
    terms = (searched.select("term", F.lit(1).alias("s"), F.lit(0).alias("d"))
             .unionByName(indexed.select("term", F.lit(0).alias("s"), F.lit(1).alias("d")))
             .groupBy("term").agg(F.sum("s").alias("searches"), F.sum("d").alias("document_count")))
    unknown = terms.where("document_count = 0").select("term", "searches")
    known = terms.where("document_count > 0").select(F.col("term").alias("suggestion"), "document_count")
    distance = F.levenshtein("term", "suggestion", MAX_EDITS)
    near = (unknown.where(F.char_length("term") > 2).select("term", F.explode(shared_keys(F.col("term"))).alias("key"))
            .join(known.select("*", F.explode(shared_keys(F.col("suggestion"))).alias("key")), "key")
            .where(F.abs(F.char_length("term") - F.char_length("suggestion")) <= MAX_EDITS)
            .withColumn("edit_distance", distance)
            .where((F.col("edit_distance") >= 0) & (F.col("edit_distance") * 2 < F.char_length("term"))))
    best = near.groupBy("term").agg(F.min(F.struct("edit_distance", (-F.col("document_count")).alias("rank"), "suggestion")).alias("b"))
    return (unknown.join(best, "term", "left")
            .select("term", "searches", "b.suggestion", "b.edit_distance", (-F.col("b.rank")).alias("document_count")))
