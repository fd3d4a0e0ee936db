"""The trie of turns that conversations share from their start.

A node is a distinct sequence of first turns; the root is the empty one.  Conversations
are sorted by their turns and cut into ranges.  A node is in several ranges only if it lies
on a splitter path, that is, if the last conversation of one range and the first of the next
both start with it.  These nodes are the skeleton.  Every task gets the skeleton, finishes
all other nodes of its range alone, and gives partial sums for the skeleton's nodes, which
are then added up.  So a first turn that most conversations share is worked on by all tasks.

A turn is known by a 16-byte digest of its role and text.  One row holds the digests of
one conversation, which so has to fit in a task's memory; no task holds more than
one range of conversations.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import in_batches, in_order, stored

_DIGEST = 16
_ROWS = 20_000

_PARTS = ("range int, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "first_range int, parent_range int, parent_conv_id long, ends array<long>")


class Trie(NamedTuple):
    """Nodes are named by their depth and the smallest id of their conversations.

    ``nodes`` has one row for each node.  ``ends`` lists the ids of conversations that
    have no more turns than the node, ascending; it is null for nodes of the skeleton,
    as any number of conversations may end there.  ``skeleton_ends`` has those lists in
    blocks: a node's blocks, by ascending ``range``, hold its ids in ascending order.
    """
    nodes: DataFrame
    skeleton_ends: DataFrame


def conversation_turns(rows: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with its ``turns`` in order: array of (digest, size).

    Turns are ordered by ``turn``, null first, then by role and digest, so repeated rows
    and repeated numbers have a fixed order.  A null role or text counts as empty; rows
    without ``conv_id`` belong to no conversation and are left out.  ``size`` is the
    number of code points in the text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).alias("size"))
    in_turn = F.sort_array(F.collect_list(turn))
    return (rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.transform(in_turn, lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns")))


class _Node:
    __slots__ = ("conv_id", "n_convs", "n_children", "n_leaves", "saved", "size", "inner", "first", "ends", "below")

    def __init__(self, conv_id: int, size: int, first: bool):
        self.conv_id, self.size, self.first = conv_id, size, first
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.inner = False      # has a child in this range
        self.ends = array("q")
        self.below = []         # finished children, which wait for this node's smallest conv_id


class _Skeleton(NamedTuple):
    """The trie of the splitter paths, by the number of turns that neighbours among them share."""
    borders: list[int]  # last conversation of the range before and first of this range; -1 at both ends
    inside: list[int]   # first and last conversation of this range


def _shared_turns(a: bytes, b: bytes) -> int:
    ends = range(_DIGEST, min(len(a), len(b)) + 1, _DIGEST)
    for n, end in enumerate(ends):
        if a[end - _DIGEST:end] != b[end - _DIGEST:end]:
            return n
    return len(ends)


def _skeleton(splitters: list[tuple[bytes, bytes]]) -> _Skeleton:
    """The skeleton for the first and last conversation of each range, in order."""
    between = [_shared_turns(a[1], b[0]) for a, b in zip(splitters, splitters[1:])]
    return _Skeleton([-1, *between, -1], [_shared_turns(*s) for s in splitters])


def _range_nodes(rows: Iterator[tuple[int, bytes, list[int]]], part: int, skeleton: _Skeleton) -> Iterator[tuple]:
    """Nodes of one range of sorted conversations: whole ones, and partial sums for those of the skeleton."""
    def begin(node: _Node, depth: int) -> int:
        """The range in which a node begins; with the depth it names a node of the skeleton."""
        p = part
        if node.first:
            while depth <= skeleton.borders[p]:
                p -= 1
                if depth > skeleton.inside[p]:
                    break
        return p

    def close(depth: int, at_end: bool) -> Iterator[tuple]:
        node = path.pop()
        goes_on = at_end and depth <= skeleton.borders[part + 1]
        if not goes_on:
            node.saved -= node.size
            if not node.inner:  # longer conversations sort later, so none exists
                node.n_leaves += 1
        node.saved += node.n_convs * node.size
        if path:
            up = path[-1]
            up.conv_id = min(up.conv_id, node.conv_id)
            up.n_convs += node.n_convs
            up.n_leaves += node.n_leaves
            up.saved += node.saved
            up.n_children += not goes_on
            up.inner = True
        own = (part, depth, node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved)
        if goes_on or begin(node, depth) < part:
            for child in node.below:
                yield *child[:7], None, begin(node, depth), None, child[7]
            yield *own, begin(node, depth), begin(path[-1], depth - 1) if path else None, None, node.ends
        else:
            for child in node.below:
                yield *child[:7], None, None, node.conv_id, child[7]
            if path:
                path[-1].below.append((*own, node.ends))
            else:
                yield *own, None, None, None, node.ends

    path: list[_Node] = []
    before = b""
    for conv_id, digests, sizes in rows:
        first = not path
        if first:
            path.append(_Node(conv_id, 0, True))
        common = _shared_turns(before, digests)
        while len(path) > common + 1:
            yield from close(len(path) - 1, False)
        path.extend(_Node(conv_id, size, first) for size in sizes[common:])
        end = path[-1]
        end.conv_id = min(end.conv_id, conv_id)
        end.n_convs += 1
        end.ends.append(conv_id)
        before = digests
    while path:
        yield from close(len(path) - 1, True)


def prefix_trie(conversations: DataFrame) -> Trie:
    """The trie of conversations given as ``conv_id`` and ``turns``, see :func:`conversation_turns`.

    Columns of ``nodes``: depth, conv_id, parent_conv_id (null for the root), n_convs
    (conversations that start with the node), n_children, n_leaves (childless nodes in its
    subtree), saved_tokens (over its subtree, the size of each node's last turn for every
    conversation but one), ends.  Without conversations there are no nodes.
    """
    digests = F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), ""))
    paths = conversations.select("conv_id", digests.alias("path"), F.col("turns.size").alias("sizes"))
    ranges = in_order(paths, "path", "conv_id", part="range")
    splitters = sorted(ranges.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last")).collect())
    number = {row["range"]: k for k, row in enumerate(splitters)}  # without gaps
    skeleton_paths = _skeleton([(bytes(row["first"]), bytes(row["last"])) for row in splitters])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, int, bytes, list[int]]]:
            for batch in batches:
                for at in range(0, len(batch), 1000):
                    some = batch.slice(at, 1000)
                    yield from zip(*(some[c].to_pylist() for c in ("range", "conv_id", "path", "sizes")))

        found: list[tuple] = []
        for part, group in _grouped(rows()):
            for node in _range_nodes(group, number[part], skeleton_paths):
                found.append(node)
                if len(found) == _ROWS:
                    yield _batch(found)
                    found = []
        if found:
            yield _batch(found)

    dealt = ranges.repartition("range").sortWithinPartitions("range", "path", "conv_id")
    parts = stored(in_batches(dealt, finish, _PARTS), "trie-parts")
    skeleton = (parts.where("first_range is not null").groupBy("first_range", "depth")
                .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
                     F.first("parent_range").alias("parent_range"), F.lit(None).cast("long").alias("parent_conv_id"),
                     F.lit(None).cast("array<long>").alias("ends")))
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    complete = parts.where("first_range is null")
    above = skeleton.select(F.col("first_range").alias("parent_range"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    hanging = (complete.where("parent_range is not null").select(*columns, "parent_range").unionByName(skeleton.select(*columns, "parent_range"))
               .join(above, ["parent_range", "depth"], "left").withColumn("parent_conv_id", F.col("above")))
    names = skeleton.select("first_range", "depth", "conv_id")
    ends = (parts.where("first_range is not null and size(ends) > 0").select("first_range", "depth", "range", "ends")
            .join(names, ["first_range", "depth"]).select("depth", "conv_id", "range", "ends"))
    return Trie(complete.where("parent_range is null").select(columns).unionByName(hanging.select(columns)), ends)


def _grouped(rows: Iterator[tuple]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Rows by their first column, which it removes; each group is read before the next begins."""
    row = next(rows, None)

    def group(key: int) -> Iterator[tuple]:
        nonlocal row
        while row is not None and row[0] == key:
            yield row[1:]
            row = next(rows, None)

    while row is not None:
        yield row[0], group(row[0])


def _batch(nodes: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in _PARTS.split(", ")]
    kinds = [pa.int32(), *[pa.int64()] * 6, pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*nodes), kinds)], names)


def _ends_digests(blocks: DataFrame) -> DataFrame:
    """SHA-256 of each node's ids, read block by block; a task never holds more than one block."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            for row in (r for k in range(len(batch)) for r in batch.slice(k, 1).to_pylist()):
                text = ",".join(map(str, row["ends"])).encode()
                if key == (row["depth"], row["conv_id"]):
                    state.update(b"," + text)
                    continue
                if key:
                    yield pa.RecordBatch.from_pylist([{"depth": key[0], "conv_id": key[1], "digest": state.hexdigest()}])
                key, state = (row["depth"], row["conv_id"]), hashlib.sha256(text)
        if key:
            yield pa.RecordBatch.from_pylist([{"depth": key[0], "conv_id": key[1], "digest": state.hexdigest()}])

    return in_batches(blocks.repartition("depth", "conv_id").sortWithinPartitions("depth", "conv_id", "range"), digest,
                      "depth long, conv_id long, digest string")


def digested_nodes(trie: Trie) -> DataFrame:
    """One row for each node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    ``ends_sha256`` is the SHA-256 of the ids of conversations that end at a node, ascending and joined by commas.
    """
    here = F.sha2(F.array_join(F.coalesce("ends", F.array()).cast("array<string>"), ","), 256)
    alone = trie.nodes.where("ends is not null").withColumn("digest", here)
    skeleton = trie.nodes.where("ends is null").join(_ends_digests(trie.skeleton_ends), ["depth", "conv_id"], "left")
    return (alone.unionByName(skeleton, allowMissingColumns=True)
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("digest", here).alias("ends_sha256")))
