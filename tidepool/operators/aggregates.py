"""Aggregates: counts, maxima, means, folds and the custom SQL aggregates.

All are native aggregate expressions, so Spark combines partial results on the
map side before the shuffle (the combiner), which keeps hot keys cheap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

from tidepool.functions.text import split_fields


def count_by(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def count_rows(df: DataFrame, key: str | None = None, out: str = "count") -> DataFrame:
    """Rows of a table, or distinct values of ``key`` (rows, not cells, of a cell table)."""
    if key is None:
        return df.agg(F.count(F.lit(1)).alias(out))
    return df.agg(F.count_distinct(F.col(key)).alias(out))


def words(df: DataFrame, col: str, sep: str = " ", out: str = "word") -> DataFrame:
    """One row per word of ``col`` split on ``sep`` (inner empty words kept)."""
    return df.select(F.explode(split_fields(F.col(col), sep)).alias(out))


def word_count(df: DataFrame, col: str, sep: str = " ", out: str = "word_count") -> DataFrame:
    """Occurrences per word, case-sensitive, with partial counts before the shuffle."""
    return words(df, col, sep).groupBy("word").agg(F.count(F.lit(1)).alias(out))


def max_by_key(df: DataFrame, keys: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(F.max(value).alias(out or f"max_{value}"))


def mean_by_key(df: DataFrame, keys: Sequence[str], value: str, out: str = "mean") -> DataFrame:
    """Mean as double from a (sum, count) pair; nulls skipped, all-null groups give null."""
    v = F.col(value).cast("double")
    return (df.groupBy(*keys)
            .agg(F.sum(v).alias("_sum"), F.count(v).alias("_n"))
            .select(*keys, (F.col("_sum") / F.when(F.col("_n") > 0, F.col("_n"))).alias(out)))


def collect_values(col: str | Column, sort: bool = True) -> Column:
    """Non-null values of a group as a list, duplicates kept; no values give ``[]``."""
    c = F.col(col) if isinstance(col, str) else col
    vals = F.collect_list(c)
    return F.array_sort(vals) if sort else vals


def total_letters(col: str | Column) -> Column:
    """Total length in code points of non-null strings; 0 for a group without any."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(F.length(c).cast("long")), F.lit(0).cast("long"))


_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def sum_integral(df: DataFrame, keys: Sequence[str], col: str, out: str = "sum") -> DataFrame:
    """Sum of an integral column as a long per group; no non-null value gives null.

    Floating, decimal and other non-integral columns are refused before running.
    """
    dtype = df.schema[col].dataType
    if not isinstance(dtype, _INTEGRAL):
        raise TypeError(f"sum_integral needs a byte, short, int or long column; {col} is {dtype.simpleString()}")
    return df.groupBy(*keys).agg(F.sum(F.col(col).cast("long")).alias(out))


def fold_sum(df: DataFrame, col: str, zero: int = 0, buckets: int = 0, out: str = "total") -> DataFrame:
    """Fold by addition where ``zero`` enters once per bucket and once more at the merge."""
    seed = zero * (buckets + 1)
    return df.agg((F.coalesce(F.sum(F.col(col).cast("long")), F.lit(0).cast("long")) + F.lit(seed))
                  .cast("long").alias(out))


def fold_concat(df: DataFrame, col: str, order: str, bucket: str, zero: str = "", sep: str = "",
                out: str = "folded") -> DataFrame:
    """Ordered fold by concatenation per explicit bucket, seeded once per bucket and at the merge.

    Each bucket's text is ``zero`` followed by its values in ``order``; the
    result is ``zero`` followed by the bucket texts in bucket order, all joined
    by ``sep``.  The per-bucket step runs in parallel; only one short text per
    bucket reaches the final merge.
    """
    per_bucket = (df.groupBy(bucket)
                  .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"),
                                                            F.col(col).cast("string").alias("v")))).alias("_items"))
                  .select(bucket, F.concat_ws(sep, F.lit(zero), F.transform("_items", lambda s: s["v"]))
                          .alias("_text")))
    merged = per_bucket.agg(F.array_sort(F.collect_list(F.struct(F.col(bucket).alias("b"),
                                                                 F.col("_text").alias("t")))).alias("_b"))
    return merged.select(F.concat_ws(sep, F.lit(zero), F.transform("_b", lambda s: s["t"])).alias(out))


def aggregate_buckets(df: DataFrame, cols: Sequence[str], order: str, bucket: str,
                      sep: str = "") -> DataFrame:
    """Keep the last record (by ``order``) of each bucket, then concatenate field by field.

    Returns one row with one text column per field (values in bucket order
    joined by ``sep``) and ``buckets``, the number of buckets.
    """
    last = (df.groupBy(bucket)
            .agg(F.max_by(F.struct(*[F.col(c).cast("string").alias(c) for c in cols]), F.col(order)).alias("_last")))
    merged = last.agg(F.array_sort(F.collect_list(F.struct(F.col(bucket).alias("b"), F.col("_last").alias("r"))))
                      .alias("_rows"), F.count(F.lit(1)).alias("buckets"))
    def field_of(name: str):
        return lambda s: s["r"][name]

    return merged.select(*[F.concat_ws(sep, F.transform("_rows", field_of(c))).alias(c) for c in cols], "buckets")


def parse_day(col: str | Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date after trimming; impossible days give null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))))


def date_in_range(col: str | Column, start: str, end: str, years_back: int = 0) -> Column:
    """True when the date column lies strictly between ``start`` and ``end``, shifted back by whole years.

    Both bounds are excluded.  Unparseable days give null, so they never match.
    """
    day = F.col(col) if isinstance(col, str) else col
    s = dt.date.fromisoformat(start)
    e = dt.date.fromisoformat(end)
    lo = F.add_months(F.lit(s), -12 * years_back)
    hi = F.add_months(F.lit(e), -12 * years_back)
    return (day > lo) & (day < hi)


def year_on_year(df: DataFrame, keys: Sequence[str], metric: str, day: str, start: str, end: str
                 ) -> DataFrame:
    """Current and previous-year sums over an open date range and their percentage change.

    ``growth_pct = (current - previous) / previous * 100``, and 0.0 when the
    previous sum is 0.
    """
    m = F.col(metric).cast("double")
    cur = F.coalesce(F.sum(F.when(date_in_range(F.col(day), start, end), m)), F.lit(0.0))
    prev = F.coalesce(F.sum(F.when(date_in_range(F.col(day), start, end, years_back=1), m)), F.lit(0.0))
    return (df.groupBy(*keys)
            .agg(cur.alias("current_sales"), prev.alias("previous_sales"))
            .withColumn("growth_pct",
                        F.when(F.col("previous_sales") == 0, F.lit(0.0))
                        .otherwise((F.col("current_sales") - F.col("previous_sales"))
                                   / F.col("previous_sales") * 100.0)))
