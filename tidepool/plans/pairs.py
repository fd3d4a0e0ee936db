"""The secondary-sort job: integer pairs to per-key sorted value lists in two outputs.

Lines are ``key TAB value``.  Odd keys go to output 0 and even keys to output
1; each output is written as ``key TAB values`` text sorted by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import split_fields
from tidepool.operators.relational import route_by_parity, secondary_sort

# Two tab-separated integers; trailing empty fields (extra tabs) do not count.
PAIR_LINE = r"^([+-]?[0-9]+)\t([+-]?[0-9]+)\t*$"


def parse_pairs(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(key, value) longs from two-field tab-separated lines, and the rejected lines.

    One anchored pattern decides validity and yields both fields, so each line
    is scanned a fixed number of times.  Rejected lines carry the reason.
    """
    c = F.col(col)
    key = F.regexp_extract(c, PAIR_LINE, 1).try_cast("long")
    value = F.regexp_extract(c, PAIR_LINE, 2).try_cast("long")
    parsed = lines.select(c.alias(col), F.when(c.rlike(PAIR_LINE), F.struct(key.alias("key"), value.alias("value")))
                          .alias("_p"))
    ok = F.col("_p.key").isNotNull() & F.col("_p.value").isNotNull()
    pairs = parsed.where(ok).select("_p.key", "_p.value")
    n_fields = F.coalesce(F.size(split_fields(c, "\t")), F.lit(0))
    rejected = parsed.where(~F.coalesce(ok, F.lit(False))).select(
        c.alias(col),
        F.when(n_fields != 2, F.concat(F.lit("expected 2 fields, found "), n_fields.cast("string")))
        .otherwise(F.lit("fields are not integers")).alias("reject_reason"))
    return pairs, rejected


def secondary_sort_pairs(lines: DataFrame, out_dir: str) -> DataFrame:
    """Per key, its values ascending and comma-terminated, routed by key parity and written.

    Writes ``outputs/output=0`` and ``outputs/output=1`` folders of
    ``key TAB values`` lines, range-partitioned and sorted by key in one pass,
    and ``_rejected`` with the rejected lines.  Returns
    ``(key, sorted_values, output)``.
    """
    pairs, rejected = parse_pairs(lines)
    result = route_by_parity(secondary_sort(pairs, "key", "value"), "key")
    spark = lines.sparkSession
    result.write.parquet(f"{out_dir}/result")
    saved = spark.read.parquet(f"{out_dir}/result")
    text = F.concat_ws("\t", F.col("key").cast("string"), F.col("sorted_values"))
    (saved.repartitionByRange("output", "key").sortWithinPartitions("output", "key")
     .select(text.alias("value"), "output").write.partitionBy("output").text(f"{out_dir}/outputs"))
    rejected.write.json(f"{out_dir}/_rejected")
    return saved.select("key", "sorted_values", "output")
