"""Token ids in wavelet-matrix shards: small files that also answer rank and select.

A shard holds the ids of consecutive documents as one plane of bits per binary digit.
Each plane orders the ids stably by the digits above it, so token access, the count of
an id and its occurrences all come from a few bit counts in the one compressed file.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import documents, in_batches, total_before
from tidepool.llm.tokens import encoder, read_tokenizer
from tidepool.session import scratch_dir

SHARD_TOKENS = 1 << 22
END_ID = 1
#: Bytes of a plane between two stored bit counts.
_BLOCK = 512
_SCHEMA = "part int, shard int, tokens long, doc_ids array<long>, ends array<long>, wavelet binary"


class WaveletMatrix:
    """Read access to one shard's ids.

    Layout: number of ids (8 bytes), number of planes (1 byte), then for each plane,
    highest digit first, the number of its zeros (8 bytes) and its bits, and last the
    counts of ones before every 512 bytes of each plane (8 bytes each).
    """

    def __init__(self, data: bytes):
        self.size, planes = int.from_bytes(data[:8], "little"), data[8]
        wide, at = -(-self.size // 8), 9
        self.zeros, self.planes, self.counts = [], [], []
        for _ in range(planes):
            self.zeros.append(int.from_bytes(data[at:at + 8], "little"))
            self.planes.append(np.frombuffer(data, dtype=np.uint8, count=wide, offset=at + 8))
            at += 8 + wide
        blocks = -(-wide // _BLOCK)
        for _ in range(planes):
            self.counts.append(np.frombuffer(data, dtype="<u8", count=blocks, offset=at))
            at += 8 * blocks

    @staticmethod
    def build(ids: np.ndarray) -> bytes:
        planes = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        out, counts = [len(ids).to_bytes(8, "little"), bytes([planes])], []
        for digit in range(planes - 1, -1, -1):
            ones = (ids >> digit & 1).astype(bool)
            low = ids[~ones]
            bits = np.packbits(ones)
            out += [len(low).to_bytes(8, "little"), bits.tobytes()]
            held = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), _BLOCK), dtype=np.int64) if len(bits) else np.zeros(0, int)
            counts.append((np.cumsum(held) - held).astype("<u8").tobytes())
            ids = np.concatenate([low, ids[ones]])
        return b"".join(out + counts)

    def ids(self) -> np.ndarray:
        """All ids in their order."""
        out = np.zeros(self.size, dtype=np.uint16)
        for digit, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            ones = np.unpackbits(plane, count=self.size).astype(bool)
            above = np.empty_like(out)
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] | np.uint16(1 << digit)
            out = above
        return out

    def _ones(self, plane: int, to: int) -> int:
        """Ones among the first ``to`` bits of a plane."""
        whole, rest = divmod(to, 8)
        block = min(whole // _BLOCK, max(0, len(self.counts[plane]) - 1))
        bits = self.planes[plane]
        count = int(self.counts[plane][block]) if len(bits) else 0
        count += int(np.bitwise_count(bits[block * _BLOCK:whole]).sum(dtype=np.int64))
        return count + ((int(bits[whole]) >> (8 - rest)).bit_count() if rest else 0)

    def access(self, place: int) -> int:
        """The id at a place, from 0."""
        value = 0
        for k, zeros in enumerate(self.zeros):
            one = int(self.planes[k][place // 8]) >> (7 - place % 8) & 1
            before = self._ones(k, place)
            place = zeros + before if one else place - before
            value = value << 1 | one
        return value

    def _range(self, token: int, to: int) -> tuple[int, int]:
        """Where the occurrences of an id before place ``to`` lie below the last plane."""
        start = 0
        if token >> len(self.zeros):
            return 0, 0
        for k, zeros in enumerate(self.zeros):
            first, last = self._ones(k, start), self._ones(k, to)
            one = token >> (len(self.zeros) - 1 - k) & 1
            start, to = (zeros + first, zeros + last) if one else (start - first, to - last)
        return start, to

    def rank(self, token: int, to: int) -> int:
        """How often an id occurs before place ``to``."""
        start, end = self._range(token, to)
        return end - start

    def count(self, token: int) -> int:
        return self.rank(token, self.size)

    def select(self, token: int, nth: int) -> int:
        """Place of the ``nth`` occurrence of an id, from 0."""
        start, end = self._range(token, self.size)
        if not 0 <= nth < end - start:
            raise IndexError(f"id {token} occurs {end - start} times")
        place = start + nth
        for k in range(len(self.zeros) - 1, -1, -1):
            one = token >> (len(self.zeros) - 1 - k) & 1
            wanted = place - self.zeros[k] if one else place
            low, high = 0, self.size  # the smallest prefix that holds wanted + 1 such bits
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(k, middle)
                low, high = (middle + 1, high) if (ones if one else middle - ones) <= wanted else (low, middle)
            place = low - 1
        return place

    def occurrences(self, token: int) -> list[int]:
        return [self.select(token, k) for k in range(self.count(token))]


def write_shards(docs: DataFrame, path: str, tokenizer: str, end: int = END_ID,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode whole texts and write them as shards in ascending doc_id order.

    Each file holds one shard: the ids of consecutive documents, each followed by the id
    ``end``.  A shard closes at ``shard_tokens``; a longer document fills its own.  A null
    or empty text is the end id alone.  Documents with equal or null ids are all written,
    null first.  Other columns are not read.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, names, sizes, number, part = [], [], [], 0, 0

        def shard() -> pa.RecordBatch:
            ends = np.cumsum(np.concatenate(sizes))
            row = {"part": part, "shard": number, "tokens": int(ends[-1]), "doc_ids": pa.chunked_array(names).to_pylist(),
                   "ends": ends, "wavelet": WaveletMatrix.build(np.concatenate(held))}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for slice_ in encoder(tokenizer).encode(batch["text"], end):
                part = batch["part"][0].as_py()
                held.append(slice_.ids)
                sizes.append(np.diff(slice_.bounds))
                names.append(batch["doc_id"].slice(slice_.first, len(sizes[-1])))
                if sum(map(len, held)) >= shard_tokens:
                    yield shard()
                    held, names, sizes, number = [], [], [], number + 1
        if held:
            yield shard()

    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("tokens", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("wavelet", pa.binary())])
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id()))
    in_batches(ordered, shards, _SCHEMA).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The stored shards: part, shard (both in document order), tokens, doc_ids, ends, wavelet."""
    return spark.read.schema(_SCHEMA).parquet(path)


def document_ids(shards: DataFrame, with_ids: bool = False) -> DataFrame:
    """Documents read back: part, shard, doc_id, before (ids of the shard before it), n_tokens, ids_crc32.

    ``with_ids`` adds the ids as 2-byte little-endian numbers.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids = WaveletMatrix(batch["wavelet"][k].as_py()).ids()
                ends = batch["ends"][k].values.to_numpy()
                starts = np.r_[0, ends[:-1]]
                wide, spans = ids.astype("<u4"), list(zip(starts.tolist(), ends.tolist()))
                columns = {
                    "part": pa.array(np.full(len(ends), batch["part"][k].as_py(), dtype=np.int32)),
                    "shard": pa.array(np.full(len(ends), batch["shard"][k].as_py(), dtype=np.int32)),
                    "doc_id": batch["doc_ids"][k].values, "before": pa.array(starts), "n_tokens": pa.array(ends - starts),
                    "ids_crc32": pa.array([zlib.crc32(wide[a:b]) for a, b in spans], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "part int, shard int, doc_id long, before long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    return in_batches(shards.select("part", "shard", "doc_ids", "ends", "wavelet"), rows, schema)


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shards and read each one's place, size and checksum back."""
    path = f"{scratch_dir(spark)}/tables/token-shards-{uuid.uuid4().hex[:12]}"
    write_shards(documents(spark, folder), path, read_tokenizer())
    shards = read_shards(spark, path)
    starts = total_before(shards.select("part", "shard", "tokens"), [], ["shard"], F.col("tokens"), "ahead")
    return (document_ids(shards).join(F.broadcast(starts.drop("tokens")), ["part", "shard"])
            .select("doc_id", (F.col("ahead") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
