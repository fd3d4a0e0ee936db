"""Filters, joins, rankings, sorts and pages over DataFrames.

Every operator returns a lazy DataFrame; Catalyst pushes the filters into the
scan and chooses the join algorithm by the sizes in bytes that it finds.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import split_fields


def project(df: DataFrame, *exprs: str | Column) -> DataFrame:
    """Columns and computed columns (such as ``F.col("age") + 1``)."""
    return df.select(*exprs)


def filter_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows satisfying a predicate; Spark pushes comparisons into the scan."""
    return df.where(predicate)


def filter_log_field(df: DataFrame, col: str, index: int, value: str, sep: str = " ") -> DataFrame:
    """Log lines whose positional field (0-based) equals ``value`` exactly."""
    return df.where(F.get(split_fields(F.col(col), sep), index) == value)


def sort_by_measure(df: DataFrame, measure: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Total order by descending measure, then ascending tie-break columns."""
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tiebreak])


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose value equals a list entry exactly; an empty list keeps nothing."""
    vals = list(values)
    if not vals:
        return df.where(F.lit(False))
    return df.where(F.col(col).isin(vals))


def require_fields(df: DataFrame, cols: Sequence[str], empty_is_missing: bool = False
                   ) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with every field present and the rejected rest.

    The rejected rows carry ``reject_reason`` naming the first missing field.
    """
    reason = F.lit(None).cast("string")
    for c in reversed(cols):
        missing = F.col(c).isNull()
        if empty_is_missing:
            missing = missing | (F.col(c).cast("string") == "")
        reason = F.when(missing, F.lit(f"missing {c}")).otherwise(reason)
    tagged = df.withColumn("reject_reason", reason)
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    return valid, rejected


def require_arity(df: DataFrame, col: str, n: int, sep: str) -> tuple[DataFrame, DataFrame]:
    """Split lines into those with exactly ``n`` fields (trailing empties dropped) and the rest.

    Valid rows get a ``fields`` array column; rejected rows a ``reject_reason``.
    """
    tagged = df.withColumn("fields", split_fields(F.col(col), sep))
    ok = F.coalesce(F.size("fields") == n, F.lit(False))
    valid = tagged.where(ok)
    rejected = tagged.where(~ok).withColumn(
        "reject_reason", F.concat(F.lit(f"expected {n} fields, found "),
                                  F.coalesce(F.size("fields"), F.lit(0)).cast("string"))
    ).drop("fields")
    return valid, rejected


def semi_join(left: DataFrame, right: DataFrame, on: str | Column | list) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right``; never repeats a left row."""
    return left.join(right, on, "left_semi")


def flag_per_key(listing: DataFrame, key: str, flag: str) -> DataFrame:
    """One row per listed key: true if any entry is true, else false if any is false, else null."""
    return listing.groupBy(key).agg(F.max(F.col(flag)).alias(flag))


def attach_flag(df: DataFrame, user: Column, listing: DataFrame, key: str, flag: str) -> DataFrame:
    """Add the listing's flag for each row's key without ever multiplying rows."""
    flags = flag_per_key(listing, key, flag).withColumnRenamed(key, "_flag_key")
    return (df.withColumn("_flag_user", user)
            .join(flags, F.col("_flag_user") == F.col("_flag_key"), "left")
            .drop("_flag_key", "_flag_user"))


def exclude_flagged(df: DataFrame, user: Column, listing: DataFrame, key: str, flag: str) -> DataFrame:
    """Drop rows whose key is listed with flag true; false, null or unlisted keys pass.

    Works on a stream as a stream-static anti join.
    """
    blocked = (listing.where(F.col(flag) == F.lit(True)).select(F.col(key).alias("_block_key"))
               .distinct())
    return (df.withColumn("_block_user", user)
            .join(blocked, F.col("_block_user") == F.col("_block_key"), "left_anti")
            .drop("_block_user"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int = 3,
                    rank_col: str | None = None) -> DataFrame:
    """At most ``n`` rows per group in the given order; ties must be broken by ``order``.

    Spark plans a partial group limit before the shuffle, so each map task sends
    at most ``n`` rows per group however skewed the groups are.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    if rank_col:
        return ranked.withColumnRenamed("_rn", rank_col)
    return ranked.drop("_rn")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of a total order (planned as a single take-ordered step)."""
    top = df.orderBy(*order).limit(k)
    if rank_col:
        w = Window.orderBy(*order)
        top = top.withColumn(rank_col, F.row_number().over(w))
    return top


def paginate(df: DataFrame, order: Sequence[Column], page_no: int, page_size: int,
             position_col: str = "position") -> DataFrame:
    """Rows ``(page_no-1)*page_size + 1`` to ``page_no*page_size`` of an order, 1-based pages."""
    if page_no < 1 or page_size < 1:
        raise ValueError("page_no and page_size start at 1")
    start = (page_no - 1) * page_size
    return offset_rows(df, order, start, page_size, position_col)


def offset_rows(df: DataFrame, order: Sequence[Column], start: int, rows: int,
                position_col: str = "position") -> DataFrame:
    """Rows ``start+1`` to ``start+rows`` of an order with their 1-based position.

    Only the first ``start + rows`` rows are kept by a take-ordered step, so no
    task sorts the whole input.
    """
    head = df.orderBy(*order).limit(start + rows)
    w = Window.orderBy(*order)
    return (head.withColumn(position_col, F.row_number().over(w).cast("long"))
            .where(F.col(position_col) > start))


def secondary_sort(df: DataFrame, key: str, value: str, out: str = "sorted_values") -> DataFrame:
    """Per key, values in ascending numeric order, duplicates kept, each followed by a comma."""
    return (df.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.col(value))).alias("_vals"))
            .select(key, F.concat(F.array_join(F.transform("_vals", lambda v: v.cast("string")), ","),
                                  F.lit(",")).alias(out)))


def route_by_parity(df: DataFrame, key: str, out: str = "output") -> DataFrame:
    """Output 0 for odd keys and 1 for even keys."""
    return df.withColumn(out, F.when(F.pmod(F.col(key), F.lit(2)) == 1, 0).otherwise(1).cast("int"))


def tag_partitions(df: DataFrame, out: str = "partition_id") -> DataFrame:
    """Label each row with the index of the partition it sits in."""
    return df.withColumn(out, F.spark_partition_id())
