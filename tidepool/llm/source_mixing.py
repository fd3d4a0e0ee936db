"""Mixing sources so that every stretch of the corpus has them in their target weights.

Each source is cut into blocks of equal size.  As in Pfair scheduling, a source of weight
w owes its n-th block (from 0) no sooner than n / w and no later than (n + 1) / w blocks into
the mix; of the blocks that are due, the one with the earliest deadline goes next.  No
source is then ever a whole block ahead of its weight or behind it.

With weights in whole parts of a period, the order repeats every period, so one period is
worked out and every document finds its place by itself.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import documents, in_order, stored, total_before

#: Characters of a block.
BLOCK_CHARS = 1 << 16
#: Target weights are sizes to this power: large sources still lead, but less so.
EVENNESS = 0.7


def whole_shares(weights: dict[str, float]) -> dict[str, int]:
    """Weights as whole numbers of blocks in a period, at least one each; largest remainders round up.

    Of many possible periods, the one in which the weights are nearest to whole numbers is taken.
    So weights in whole parts up to that length are met exactly, however often the period repeats.
    """
    shortest = max(1000, 20 * len(weights))
    parts = np.array(list(weights.values()), dtype=float)
    parts /= parts.sum()
    periods = np.arange(shortest, shortest + max(1, min(19 * shortest, 10_000_000 // len(parts))))
    off = np.zeros(len(periods))
    for part in parts:
        whole = np.maximum(np.rint(part * periods), 1)
        off = np.maximum(off, np.abs(part * periods - whole) / periods)
    period = int(periods[np.flatnonzero(off <= off.min() + 1e-12)[0]])
    least = int((parts * period).min() < 1 - 1e-9)  # a source below one block gets one, at the cost of all
    exact = dict(zip(weights, (parts * (period - least * len(parts))).tolist()))
    shares = {name: least + int(x + 1e-9) for name, x in exact.items()}
    for name in sorted(exact, key=lambda n: (shares[n] - exact[n], n))[:period - sum(shares.values())]:
        shares[name] += 1
    return shares


def period_order(shares: dict[str, int]) -> list[tuple[str, int]]:
    """One period of the mix: (source, which of its blocks in the period), earliest deadline first."""
    period = sum(shares.values())
    releases = [(0, -(-period // share), name, 0) for name, share in shares.items()]
    heapq.heapify(releases)
    due: list[tuple[int, str, int]] = []
    order = []
    for slot in range(period):
        while releases and releases[0][0] <= slot:
            _, deadline, name, nth = heapq.heappop(releases)
            heapq.heappush(due, (deadline, name, nth))
        _, name, nth = heapq.heappop(due)
        order.append((name, nth))
        if nth + 1 < shares[name]:
            share = shares[name]
            heapq.heappush(releases, ((nth + 1) * period // share, -(-(nth + 2) * period // share), name, nth + 1))
    return order


def mix_places(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Each document's place in the mix: doc_id, source, block (of its source), slot and start.

    Documents go by ``slot``, then ``start``, their place within the source.  Within a
    source they are in a fixed random order.  All documents stay: where a source ends, the
    others go on in the same proportion.  ``weights`` name every source; without them they
    follow from the sources' sizes.  A null source is one of its own, named ''.  Documents
    with equal id and source go together.  The number of sources must fit the driver.
    """
    sized = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                         (F.coalesce(F.length("text"), F.lit(0)) + 1).cast("long").alias("size"))
             .groupBy("doc_id", "source").agg(F.sum("size").alias("size")))
    rows = stored(sized.withColumn("part", F.spark_partition_id()), "source-sizes")
    if weights is None:
        totals = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
        weights = {r["source"]: r["size"] ** EVENNESS for r in totals}
    if not weights:
        return rows.select("doc_id", "source", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("slot"), F.lit(0).cast("long").alias("start"))
    shares = whole_shares(weights)
    order = [(name, nth, slot, shares[name]) for slot, (name, nth) in enumerate(period_order(shares))]
    period = docs.sparkSession.createDataFrame(order, "source string, nth long, nth_slot long, share long")
    started = total_before(rows, ["source"], [F.xxhash64("doc_id"), "doc_id"], F.col("size"), "start").drop("part")
    share = F.create_map(*(F.lit(x) for item in shares.items() for x in item))[F.col("source")]
    blocks = started.withColumn("block", F.expr(f"start div {block_chars}")).withColumn("nth", F.expr("block") % share)
    slot = F.expr(f"block div share * {len(order)} + nth_slot")
    return blocks.join(F.broadcast(period), ["source", "nth"]).select("doc_id", "source", "block", slot.alias("slot"), "start")


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, place: str | None = None) -> DataFrame:
    """All documents with their columns, in the order of the mix: files and rows follow it.

    ``place`` names a further column for where each document starts in the mix, in
    characters, for steps that have to keep the order.
    """
    places = mix_places(docs, weights).select("doc_id", "source", "slot", "start").toDF("_id", "_source", "_slot", "_start")
    own = [F.col("doc_id").eqNullSafe(F.col("_id")), F.coalesce(F.col("source").cast("string"), F.lit("")) == F.col("_source")]
    added = [F.expr(f"_slot * {BLOCK_CHARS} + _start % {BLOCK_CHARS}").alias(place)] if place else []
    return (docs.join(places, own).repartitionByRange("_slot", "_start").sortWithinPartitions("_slot", "_start")
            .select(*(docs[c] for c in docs.columns), *added))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Give every document its position in a mix of all sources."""
    rows = in_order(mix_places(documents(spark, folder)), "slot", "start")
    return total_before(rows, [], ["slot", "start", "doc_id"], F.lit(1), "position").drop("part")
