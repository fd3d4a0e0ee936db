"""Text search over DataFrames: postings, filters, BM25 ranking and highlights.

Tokens are maximal runs of Unicode letters and digits, lower-cased, with every
Han character a token of its own (:func:`tidepool.functions.tokens`).  Scores
are BM25 with ``k1 = 1.2`` and ``b = 0.75`` (Robertson and Zaragoza, 2009).
"""

from __future__ import annotations

import math
import re
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import tokens
from tidepool.operators.relational import offset_rows, top_k

K1 = 1.2
B = 0.75


# A term and its repeats in sorted tokens that are joined by line feeds.
TERM_RUN = r"([^\n]++)(?:\n\1(?![^\n]))*+"


def _term_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, term, tf, doc_length`` per document and distinct term, and a row without a term for each document.

    A document's tokens are sorted within its row, so equal ones are runs and nothing is
    shuffled.  The outer generator matters: for an inner one Spark would test the number of
    runs first, and tokenise every text again for it.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), F.sort_array(tokens(F.col(text_col))).alias("tokens"))
    runs = F.regexp_extract_all(F.array_join("tokens", "\n"), F.lit(TERM_RUN), 0)
    rows = found.select("doc_id", F.size("tokens").cast("long").alias("doc_length"),
                        F.explode_outer(F.concat(F.array(F.lit("")), runs)).alias("run"))
    term = F.substring_index("run", "\n", 1)
    repeats = F.expr("(octet_length(run) + 1) div (octet_length(term) + 1)")
    return (rows.withColumn("term", F.when(F.col("run") != "", term)).withColumn("tf", F.coalesce(repeats, F.lit(0)))
            .select("doc_id", "term", "tf", "doc_length"))


def build_postings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document and term the term frequency, plus the document's length in tokens."""
    return _term_rows(docs, id_col, text_col).where("term is not null")


def _write_segment(rows: DataFrame, path: str, segment: int) -> None:
    rows.hint("rebalance", "term").sortWithinPartitions("term").write.parquet(f"{path}/segment={segment}")


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise once, write the postings under ``path`` and return them read back.

    Each document adds one row without a term, so that documents and their lengths can be
    counted.  A term's rows lie together in one file, or in a few if there are very many, and
    in order: a search for a few terms skips all other rows by the files' statistics.
    """
    _write_segment(_term_rows(docs, id_col, text_col), path, 0)
    return read_index(docs.sparkSession, path)


def update_index(upserts: DataFrame, deletes: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply upserted documents (replaced whole) and then deleted ids to an index, and return it.

    Only the changed documents are tokenised and written, as a new segment that replaces
    their rows in older ones; a deleted document leaves a row without a length.  An update that
    failed half-way can be run again.  :func:`merge_index` joins many segments.
    """
    deleted = deletes.select(id_col).distinct()
    fresh = _term_rows(upserts.join(deleted, id_col, "left_anti"), id_col, text_col)
    gone = deleted.select(F.col(id_col).alias("doc_id"), *(F.lit(None).cast(fresh.schema[c].dataType).alias(c) for c in fresh.columns[1:]))
    _write_segment(fresh.unionByName(gone), path, time.time_ns())
    return read_index(upserts.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of an index: those of the last segment that has the document, unless it was deleted there."""
    rows = spark.read.parquet(path)
    changed = rows.where("term is null and segment > 0").groupBy("doc_id").agg(F.max("segment").alias("newest"))
    return (rows.join(changed, "doc_id", "left").where("segment >= coalesce(newest, 0) and doc_length is not null")
            .select("doc_id", "term", "tf", "doc_length"))


def merge_index(spark: SparkSession, path: str, merged: str) -> DataFrame:
    """Write the current rows of an index as one segment to the new folder ``merged``."""
    _write_segment(read_index(spark, path), merged, 0)
    return read_index(spark, merged)


def term_filter(col: str | Column, term: str) -> Column:
    """The field holds ``term`` as one of its tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_contains(tokens(c.cast("string")), term.lower())


def wildcard_filter(col: str | Column, pattern: str) -> Column:
    """The field's text matches a ``*`` wildcard pattern (``*567`` ends in 567)."""
    c = F.col(col) if isinstance(col, str) else col
    like = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_").replace("*", "%")
    return c.cast("string").like(like)


def filtered_search(docs: DataFrame, filters: Sequence[Column], order: str, rows: int = 10,
                    total_col: str = "total_hits") -> DataFrame:
    """Match-all narrowed by ANDed filters: the first ``rows`` matches by ``order`` and the hit count."""
    cond = F.lit(True)
    for f in filters:
        cond = cond & F.coalesce(f, F.lit(False))
    matches = docs.where(cond)
    total = matches.agg(F.count(F.lit(1))).scalar()
    return matches.orderBy(F.col(order).asc()).limit(rows).withColumn(total_col, total)


def search_by_example(docs: DataFrame, example: dict, order: str, rows: int = 10) -> DataFrame:
    """AND equality filters from every non-null field of an example record.

    An example whose fields are all null returns nothing.
    """
    filters = [F.col(k) == F.lit(v) for k, v in example.items() if v is not None]
    if not filters:
        return docs.where(F.lit(False)).limit(0)
    cond = filters[0]
    for f in filters[1:]:
        cond = cond & f
    return docs.where(cond).orderBy(F.col(order).asc()).limit(rows)


def common_terms(index: DataFrame, k: int) -> list[str]:
    """The ``k`` terms found in the most documents, ties by term."""
    counts = index.where("term is not null").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return [r["term"] for r in top_k(counts, [F.col("n").desc(), F.col("term").asc()], k).collect()]


def bm25_search(index: DataFrame, terms: Sequence[str], start: int = 0, rows: int = 10) -> DataFrame:
    """Rank documents holding every query term by BM25; rows ``start+1 .. start+rows``.

    ``index`` comes from :func:`read_index`; ``terms`` are lower-cased tokens.  Returns
    ``position, doc_id, score`` ordered by score descending, then doc_id.  Only the rows of
    the query's terms are read, and one count per term reaches the driver.
    """
    wanted = sorted(set(terms))
    found = index.where(F.col("term").isin(wanted) | F.col("term").isNull())
    counts = {r["term"]: r for r in found.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.avg("doc_length").alias("length")).collect()}
    n_docs, mean_length = (counts[None]["n"], counts[None]["length"]) if None in counts else (0, None)
    idf = F.lit(0.0)
    for term in wanted:
        n = counts[term]["n"] if term in counts else 0
        idf = F.when(F.col("term") == term, math.log(1 + (n_docs - n + 0.5) / (n + 0.5))).otherwise(idf)
    norm = F.col("tf") + K1 * (1 - B + B * F.col("doc_length") / F.lit(mean_length))
    scored = (index.where(F.col("term").isin(wanted)).withColumn("part", idf * F.col("tf") * (K1 + 1) / norm)
              .groupBy("doc_id").agg(F.sum("part").alias("score"), F.count(F.lit(1)).alias("n_terms"))
              .where(F.col("n_terms") == len(wanted)))
    return offset_rows(scored.select("doc_id", "score"),
                       [F.col("score").desc(), F.col("doc_id").asc()], start, rows)


HIGHLIGHT_OPEN = '<span style="color:red">'
HIGHLIGHT_CLOSE = "</span>"


def highlight_hits(col: str | Column, terms: Sequence[str]) -> Column:
    """Wrap every whole token equal to a term (ignoring case) in red span markup.

    Token boundaries follow :func:`tidepool.functions.tokens`: a match may not
    touch another non-Han letter or digit.  The original case is kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    alts = "|".join(re.escape(t) for t in sorted(set(terms), key=len, reverse=True))
    edge = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]"
    pattern = f"(?<!{edge})(?iu:{alts})(?!{edge})"
    return F.regexp_replace(c, F.lit(pattern), F.lit(HIGHLIGHT_OPEN + "$0" + HIGHLIGHT_CLOSE))


def has_hit(col: str | Column, terms: Sequence[str]) -> Column:
    """The field holds at least one of ``terms`` as a token, ignoring case."""
    c = F.col(col) if isinstance(col, str) else col
    wanted = F.array(*[F.lit(t.lower()) for t in terms])
    return F.arrays_overlap(tokens(c), wanted)
