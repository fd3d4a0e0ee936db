"""Sharding along a Hilbert curve, so that files can be skipped by several columns at once.

Each of several metadata columns is cut into ranges of about equally many rows.  The
combinations of ranges are cells of a cube, and a Hilbert curve visits neighbouring
cells one after another.  Rows sorted along it and cut into runs give shards with narrow
ranges in every column, so a filter on any of them needs few shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import documents, in_order, stored, total_before
from tidepool.session import run_dir

SHARDS = 16
BITS = 4


def hilbert_index(cell: tuple[int, ...], bits: int) -> int:
    """Position of a cell on the Hilbert curve through a cube of ``2 ** bits`` cells a side."""
    x = list(cell)
    for level in range(bits - 1, 0, -1):  # undo the turns of the smaller curves, largest first
        below = (1 << level) - 1
        for k in range(len(x)):
            if x[k] >> level & 1:
                x[0] ^= below
            else:
                swap = (x[0] ^ x[k]) & below
                x[0] ^= swap
                x[k] ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = 0
    for level in range(bits - 1, 0, -1):
        if x[-1] >> level & 1:
            turn ^= (1 << level) - 1
    index = 0
    for level in range(bits - 1, -1, -1):
        for value in x:
            index = index << 1 | (value ^ turn) >> level & 1
    return index


def range_cuts(df: DataFrame, value: Column, ranges: int) -> list:
    """Values that cut a column of any sortable type into ranges of about equally many rows.

    Each range but the last ends with its cut.  A value with many rows is the cut of several ranges,
    and nulls are the lowest value.  Distinct values are ranked across the cluster; only the cuts are collected.
    """
    counted = in_order(df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n")), "value")
    ranked = total_before(counted, [], ["value"], F.col("n"), "before")
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    reached = [F.when((F.col("before") + F.col("n")) * ranges >= F.lit(total) * k, F.col("before")) for k in range(1, ranges)]
    return list(ranked.agg(*(F.min_by("value", at).alias(f"c{k}") for k, at in enumerate(reached))).first())


def curve_positions(df: DataFrame, dimensions: list[Column], bits: int = BITS) -> DataFrame:
    """Add ``curve``: each row's position along the curve through its dimensions.

    Each dimension is cut into ``2 ** bits`` ranges; equal values stay in one range, and a frequent
    value keeps the room of all ranges that it fills.  The curve is a table of ``2 ** (bits * dimensions)`` numbers.
    """
    side = 1 << bits
    cell = F.lit(0)
    for value in dimensions:
        above = F.lit(0)
        for cut in range_cuts(df, value, side):
            above = above + (value.isNotNull() if cut is None else F.coalesce(value > cut, F.lit(False))).cast("int")
        cell = cell * side + above
    n = len(dimensions)
    curve = [hilbert_index(tuple(k >> bits * (n - 1 - d) & side - 1 for d in range(n)), bits) for k in range(side ** n)]
    return df.withColumn("curve", F.get(F.lit(curve), cell))


def shard_rows(df: DataFrame, order: list[str | Column], shards: int = SHARDS) -> DataFrame:
    """Cut rows in the given order into runs whose row counts differ by at most one.

    Adds ``shard`` and ``slot``, the row's place in its shard from 0, in place of columns of these
    names.  With fewer rows than shards, some shards stay empty.  Rows equal in ``order`` get distinct slots.
    Whole rows are shuffled once, into ordered partitions.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(ordered.withColumn("_place", F.monotonically_increasing_id()), "ordered")
    part, place = F.shiftright("_place", 33).alias("_part"), F.col("_place").bitwiseAND((1 << 33) - 1)
    parts = rows.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.count()
    ahead = parts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_ahead"))
    rank = F.col("_ahead") + place
    # One row for each partition of the shuffle above, so the broadcast side stays small.
    ranked = rows.withColumn("_part", part).join(F.broadcast(ahead), "_part").withColumn("_rank", rank)
    shard = F.expr(f"_rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard).withColumn("slot", F.col("_rank") - first)
            .withColumn("shard", F.col("shard").cast("int")).drop("_place", "_part", "_ahead", "_rank"))


def write_shards(df: DataFrame, path: str, dimensions: list[Column], order: list[str | Column], shards: int = SHARDS) -> DataFrame:
    """Write whole rows into a new folder ``path``, one subfolder a shard, and return them as read from there.

    Rows lie along the curve through ``dimensions``, and by ``order`` within a cell of it, so a filter on
    any dimension skips most files by their statistics.  Adds ``curve``, ``shard`` and ``slot``.
    """
    placed = shard_rows(curve_positions(df, dimensions), ["curve", *order], shards)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into 16 shards of equally many rows by source, language and size, and list what each holds.

    Within a cell, equal texts lie together.
    """
    text = F.coalesce("text", F.lit(""))
    size, checksum = (F.octet_length(text) + 1).cast("long"), F.crc32(F.encode(text, "UTF-8"))
    shards = write_shards(documents(spark, folder), run_dir(spark, "document-shards"), [F.col("source"), F.col("lang"), size], [checksum, "doc_id"])
    return shards.select("doc_id", size.alias("size"), checksum.alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
