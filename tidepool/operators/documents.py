"""Document collections as DataFrames: find, look up, update, delete and page.

Documents carry a 24-hex-digit ``_id`` text and nullable, possibly nested
fields.  Id lists arrive as DataFrames (column ``id``), so lookups are semi and
anti joins that scale with the collection and the list alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.relational import paginate

ID_PATTERN = r"^[0-9a-fA-F]{24}$"


def find_documents(docs: DataFrame, predicate: Column) -> DataFrame:
    """Documents matching a filter; dotted names reach nested fields, null never matches."""
    return docs.where(F.coalesce(predicate, F.lit(False)))


def normalized_ids(ids: DataFrame, col: str = "id") -> DataFrame:
    """Well-formed ids (24 hex digits) lower-cased, each once; malformed ids are dropped."""
    return (ids.where(F.col(col).rlike(ID_PATTERN))
            .select(F.lower(F.col(col)).alias("_match_id")).distinct())


def _with_match_id(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_match_id", F.lower(F.col("_id")))


def find_by_ids(docs: DataFrame, ids: DataFrame, col: str = "id") -> DataFrame:
    """Documents whose ``_id`` equals a listed id ignoring case; each document once."""
    return (_with_match_id(docs).join(normalized_ids(ids, col), "_match_id", "left_semi")
            .drop("_match_id"))


def delete_by_ids(docs: DataFrame, ids: DataFrame, col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Remove listed documents; returns (remaining documents, one-row ``deleted`` count)."""
    keyed = _with_match_id(docs)
    wanted = normalized_ids(ids, col)
    remaining = keyed.join(wanted, "_match_id", "left_anti").drop("_match_id")
    deleted = keyed.join(wanted, "_match_id", "left_semi").agg(F.count(F.lit(1)).alias("deleted"))
    return remaining, deleted


def update_by_ids(docs: DataFrame, patches: DataFrame, fields: Sequence[str], col: str = "id") -> DataFrame:
    """Set ``fields`` (null included) on documents whose id is patched; never insert.

    ``patches`` has the id column and one column per field.  Each id should be
    patched once; other fields of a patched document stay as they were.
    """
    p = (patches.where(F.col(col).rlike(ID_PATTERN))
         .select(F.lower(F.col(col)).alias("_match_id"), *[F.col(f).alias(f"_set_{f}") for f in fields])
         .dropDuplicates(["_match_id"])
         .withColumn("_patched", F.lit(True)))
    joined = _with_match_id(docs).join(p, "_match_id", "left")
    out = []
    for c in docs.columns:
        if c in fields:
            out.append(F.when(F.col("_patched"), F.col(f"_set_{c}").cast(docs.schema[c].dataType))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def paginate_documents(docs: DataFrame, predicate: Column, page_no: int, page_size: int,
                       order: str = "_id") -> DataFrame:
    """One 1-based page of matching documents sorted by ``order`` ascending, with ``position``."""
    return paginate(find_documents(docs, predicate), [F.col(order).asc()], page_no, page_size)
