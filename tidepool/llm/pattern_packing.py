"""Packing token sequences of a fixed size from documents, with as few sequences as possible.

How many pieces there are of each length is all that decides how well they pack, so
the packing is planned on that histogram (at most one bin per possible length) and
then carried out on any number of pieces:

1. A linear program over *patterns* (sets of lengths that fit one sequence) asks for
   the fewest sequences that hold every piece.  It is solved by multiplicative
   weights: each length has a price, which falls as patterns cover the length.  A
   knapsack dynamic program finds the most valuable patterns at these prices.
2. The fractional pattern counts are rounded as far as the supply of pieces goes,
   and the plan is repeated on what is left; the last few pieces are placed by best fit.
3. Each piece finds its sequence from its rank among the pieces of its length.

Where the order of the documents matters, as in a mix of sources, each stretch of them is
packed by itself, so that the sequences follow that order.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import documents, in_batches, stored, total_before
from tidepool.llm.tokens import encoder, read_tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Characters of documents that are packed together where their order matters: some 2000 sequences.
STRETCH_CHARS = 1 << 24
_ROUNDS = 40
_STEP = 0.25

Patterns = Counter[tuple[tuple[int, int], ...]]  # number of sequences by ((length, times), ...)


def _best_fills(lengths: np.ndarray, prices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Highest price that fits each capacity, and the last length taken for it (-1: none)."""
    value, last = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(int(lengths[0]), size + 1):
        fits = np.searchsorted(lengths, room, "right")
        worth = prices[:fits] + value[room - lengths[:fits]]
        best = int(worth.argmax())
        value[room], last[room] = worth[best], best
    return value, last


def _fractional(lengths: np.ndarray, counts: np.ndarray, size: int) -> dict[tuple[tuple[int, int], ...], float]:
    """Patterns and how often to use each, covering all lengths about equally."""
    weight, covered = np.ones(len(lengths)), np.zeros(len(lengths))
    use: dict[tuple[tuple[int, int], ...], float] = defaultdict(float)
    for _ in range(_ROUNDS):
        prices = weight * lengths
        value, last = _best_fills(lengths, prices, size)
        worth = prices + value[size - lengths]
        gained = np.zeros(len(lengths))
        for k in np.flatnonzero(worth >= (1 - _STEP) * value[size]):
            items, room = Counter([int(k)]), size - int(lengths[k])
            while last[room] >= 0:
                items[int(last[room])] += 1
                room -= int(lengths[last[room]])
            taken = np.fromiter(items.keys(), dtype=np.int64)
            times = np.fromiter(items.values(), dtype=np.int64)
            amount = float((counts[taken] / times).min())
            use[tuple(sorted((int(lengths[i]), n) for i, n in items.items()))] += amount
            gained[taken] += amount * times / counts[taken]
        covered += gained
        weight *= np.exp(-_STEP * gained / max(gained.max(), 1e-12))
    most = covered.max()
    return {pattern: amount / most for pattern, amount in use.items()}


def _best_fit(left: dict[int, int], size: int) -> Patterns:
    """Longest first, each piece into the fullest sequence that has room."""
    open_: dict[int, list[Counter]] = defaultdict(list)
    rooms, done = 0, []
    for length in sorted(left, reverse=True):
        for _ in range(left[length]):
            fitting = rooms >> length
            room = length + (fitting & -fitting).bit_length() - 1 if fitting else size
            held = open_[room].pop() if fitting else Counter()
            if fitting and not open_[room]:
                rooms &= ~(1 << room)
            held[length] += 1
            room -= length
            if room:
                open_[room].append(held)
                rooms |= 1 << room
            else:
                done.append(held)
    return Counter(tuple(sorted(held.items())) for held in [*done, *(h for held in open_.values() for h in held)])


def plan_patterns(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> Patterns:
    """Patterns that hold exactly the pieces of the histogram (number of pieces by length).

    The linear program plans any number of pieces once, and what is left again as long as it is many.
    """
    left = {length: n for length, n in histogram.items() if n > 0 and length < size}
    plan: Patterns = Counter({((size, 1),): histogram[size]} if histogram.get(size) else {})
    remaining = sum(left.values())
    while left:
        lengths = np.array(sorted(left))
        counts = np.array([left[n] for n in lengths.tolist()], dtype=np.float64)
        wanted = _fractional(lengths, counts, size)
        for pattern in sorted(wanted, key=lambda p: (-wanted[p], p)):
            times = min(int(wanted[pattern] + 0.5), *(left[n] // k for n, k in pattern))
            if times and size - sum(n * k for n, k in pattern) <= size // 256:
                plan[pattern] += times
                for n, k in pattern:
                    left[n] -= times * k
        left = {length: n for length, n in left.items() if n}
        before, remaining = remaining, sum(left.values())
        if remaining <= 4 * size or remaining > 0.7 * before:
            break
    return plan + _best_fit_many(left, size)


def _best_fit_many(left: dict[int, int], size: int) -> Patterns:
    """Best fit for any supply: equal shares of each length pack alike, so one share is packed and repeated."""
    shares = max(1, sum(left.values()) // (64 * size))
    plan: Patterns = Counter()
    if shares > 1:
        for pattern, times in _best_fit({n: k // shares for n, k in left.items() if k >= shares}, size).items():
            plan[pattern] += times * shares
        left = {n: k % shares for n, k in left.items()}
        if sum(left.values()) > 64 * size:
            return plan + _best_fit_many(left, size)
    return plan + _best_fit(left, size)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end: int = END_ID,
                 with_ids: bool = False, place: str | None = None) -> DataFrame:
    """Encode whole texts and cut those of more than ``size`` tokens.

    Gives doc_id, piece, start (ids of the document before the piece), length,
    ids_crc32 and, on request, ids as 2-byte little-endian numbers.  ``place`` names a
    column of whole numbers that each piece takes from its document.  A null or empty
    text is the end id alone; other columns of ``docs`` are not read.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in encoder(tokenizer).encode(batch["text"], end):
                wide = part.ids.astype("<u4")
                totals = np.diff(part.bounds)
                parts = -(-totals // size)
                row = np.repeat(np.arange(len(totals)), parts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
                start = piece * size
                length = np.minimum(size, totals[row] - start)
                at = (part.bounds[row] + start).tolist()
                to = (part.bounds[row] + start + length).tolist()
                columns = {
                    "doc_id": batch["doc_id"].take(pa.array(row + part.first)),
                    "piece": pa.array(piece, pa.int32()), "start": pa.array(start), "length": pa.array(length),
                    "ids_crc32": pa.array([zlib.crc32(wide[a:b]) for a, b in zip(at, to)], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([part.ids[a:b].tobytes() for a, b in zip(at, to)], pa.binary())
                if place:
                    columns[place] = batch[place].take(pa.array(row + part.first))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    places = [F.col(place).cast("long")] if place else []
    return in_batches(docs.select(F.col("doc_id").cast("long"), "text", *places), pieces, schema + (f", `{place}` long" if place else ""))


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there; no sequence has gaps.

    ``pieces`` has doc_id, piece and a length from 1 to ``size``; further columns stay.
    An empty table gives an empty table.  Equal rows are separate pieces.
    """
    rows = stored(pieces.withColumn("part", F.spark_partition_id()), "pieces")
    histogram = {r["length"]: r["n"] for r in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    spans: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    used, sequence = Counter(), 0
    for pattern, times in sorted(plan_patterns(histogram, size).items()):
        offset = 0
        for length, n in pattern:  # ranks from, so many of this length in each sequence, first sequence, offset
            spans[length].append((used[length], n, sequence, offset))
            used[length] += times * n
            offset += length * n
        sequence += times
    table = {length: np.array(s, dtype=np.int64).T for length, s in spans.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            out = np.zeros((2, len(ranks)), dtype=np.int64)
            order = np.argsort(lengths, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
                length = int(lengths[own[0]])
                first, each, start, offset = table[length]
                k = np.searchsorted(first, ranks[own], "right") - 1
                nth = ranks[own] - first[k]
                out[:, own] = start[k] + nth // each[k], offset[k] + nth % each[k] * length
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, out)], [*kept.schema.names, "sequence_id", "offset"])

    ranked = total_before(rows, ["length"], ["doc_id", "piece"], F.lit(1), "rank").drop("part")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.drop("rank").schema)
    return in_batches(ranked.withColumn("rank", F.col("rank").cast("long")), place,
                      f"{schema}, sequence_id long, offset long")


def _in_sequences(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, with the sequences in a fixed random order.

    So any run of sequences is a fair sample of the pieces, whatever their lengths.
    """
    plan = plan_patterns(Counter(lengths.tolist()), size)
    number = np.random.default_rng(0).permutation(sum(plan.values()))
    slots, slot_lengths, first = [], [], 0
    for pattern, times in sorted(plan.items()):
        for length, n in pattern:
            slots.append(np.repeat(number[first:first + times], n))
            slot_lengths.append(np.full(times * n, length))
        first += times
    slots, slot_lengths = np.concatenate(slots), np.concatenate(slot_lengths)
    sequence = np.empty(len(lengths), dtype=np.int64)
    sequence[np.argsort(lengths, kind="stable")] = slots[np.lexsort((slots, slot_lengths))]
    order = np.argsort(sequence, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    starts = before[np.searchsorted(sequence[order], sequence[order])]
    offset = np.empty(len(lengths), dtype=np.int64)
    offset[order] = before - starts
    return sequence, offset


def pack_in_order(pieces: DataFrame, place: str, size: int = SEQUENCE_TOKENS, stretch: int = STRETCH_CHARS) -> DataFrame:
    """Like ``pack``, but the sequences follow the pieces' ``place``, a whole number that is not null.

    Pieces are packed with those of the same ``stretch`` of places, which must fit a
    task's memory.  Each stretch may take one sequence more than it would as part of a larger one.
    """
    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        sequence, offset = _in_sequences(rows["length"].to_numpy(), size)
        rows = rows.append_column("nth", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from rows.take(pa.array(np.lexsort((offset, sequence)))).combine_chunks().to_batches()

    def pack_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            own = batch["stretch"].to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
            for a, b in zip(bounds[:-1], bounds[1:]):
                if a < b and held and held[0]["stretch"][0].as_py() != own[a]:
                    yield from packed(held)
                    held = []
                if a < b:
                    held.append(batch.slice(a, b - a))
        if held:
            yield from packed(held)

    dealt = (pieces.withColumn("stretch", F.expr(f"`{place}` div {stretch}")).repartition("stretch")
             .sortWithinPartitions("stretch", place, "doc_id", "piece").drop(place))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
    rows = stored(in_batches(dealt, pack_stretches, f"{schema}, nth long, offset long"), "stretches")
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    first = (rows.groupBy("stretch").agg((F.max("nth") + 1).alias("n"))
             .select("stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))
    columns = [c for c in pieces.columns if c != place]
    return rows.join(F.broadcast(first), "stretch").select(*columns, (F.col("first") + F.col("nth")).alias("sequence_id"), "offset")


def fill_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and ids, from pieces that carry their ids.

    A sequence has at most ``size`` tokens, so each group is small.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts.ids, cast('' as binary), (a, b) -> a || b)").alias("ids")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    pieces = token_pieces(documents(spark, folder), read_tokenizer())
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
