"""A classifier of text quality, learned from labelled documents.

Words get vectors by random indexing: each word has a fixed random index vector, and a
word's own vector is the sum of the index vectors of its neighbours over the whole corpus,
so words used alike have similar vectors.  A document is the average of its words' vectors and of the differences
between neighbouring ones.  A network of two layers turns that into a score; a temperature,
fitted on documents kept aside, makes the score a probability one can trust.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.language_id import held_out
from tidepool.llm.tables import documents, in_batches
from tidepool.llm.words import SPACE, mix, text_slices

#: Labelled documents that training may see, about.
SAMPLE = 20_000
BUCKETS = 1 << 14
DIMENSIONS = 32
HIDDEN = 32
EPOCHS = 30
BATCH = 64
RATE = 0.003

_PIECE = 1 << 20
_BLOCK = 64  # buckets whose vectors travel together
_LETTER, _DIGIT = 256, 257
#: Bytes of one kind form a word: letters, digits, or one repeated symbol; 0 is white space.
_KIND = np.arange(256, dtype=np.int16)
_KIND[SPACE] = 0
_KIND[ord("0"):ord("9") + 1] = _DIGIT
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = _LETTER
_POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, dtype=np.uint64), dtype=np.uint64)


class Model(NamedTuple):
    vectors: np.ndarray   # of each bucket of words
    mean: np.ndarray      # of each feature in training
    scale: np.ndarray
    inner: np.ndarray     # first layer, its last row the bias
    outer: np.ndarray     # second layer, likewise, divided by the temperature


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """A long text in pieces of about a megabyte, cut at white space where there is any."""
    while len(data) > _PIECE:
        spaces = np.flatnonzero(SPACE[data[_PIECE // 2:_PIECE]])
        cut = _PIECE // 2 + int(spaces[-1]) if len(spaces) else _PIECE
        yield data[:cut]
        data = data[cut:]
    yield data


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word, and the text that it is in."""
    kind = _KIND[data]
    begins = np.ones(len(data), dtype=bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    hashes = np.add.reduceat(_POWERS[place & 255] * (data + np.uint64(1)), starts)
    words = kind[starts] != 0
    starts = starts[words]
    return (mix(hashes[words]) % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(bounds, starts, "right") - 1


def _batch_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of words and the position of their text in the batch, piece by piece."""
    for first, data, bounds in text_slices(texts):
        if len(bounds) == 2:
            for piece in _pieces(data):
                buckets, _ = _words(piece, np.array([0, len(piece)]))
                yield buckets, np.full(len(buckets), first)
        else:
            buckets, owners = _words(data, bounds)
            yield buckets, owners + first


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places and their signs for each bucket: its random index vector has no other values."""
    rng = np.random.default_rng(7)
    return rng.integers(0, DIMENSIONS, (2, BUCKETS)), rng.choice([-1.0, 1.0], (2, BUCKETS))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all buckets of words, from each word's neighbours in all texts.

    Tasks send sums by blocks of buckets, which are added up as they arrive; the driver gets one table of fixed size.
    """
    places, signs = _index_vectors()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            for buckets, owners in _batch_words(batch["text"]):
                together = owners[1:] == owners[:-1]
                left, right = buckets[:-1][together], buckets[1:][together]
                for place, sign in zip(places, signs):
                    for word, near in ((left, right), (right, left)):
                        sums += np.bincount(word * DIMENSIONS + place[near], sign[near], BUCKETS * DIMENSIONS)
        blocks = sums.reshape(-1, _BLOCK * DIMENSIONS)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_pydict({"block": pa.array(used, pa.int32()),
                                          "sums": pa.array([blocks[k].astype("<f4").tobytes() for k in used], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch["block"].to_pylist(), batch["sums"]):
                totals[block] = totals.get(block, 0) + np.frombuffer(sums.as_py(), "<f4").astype(np.float64)
        yield pa.RecordBatch.from_pydict({"block": pa.array(totals, pa.int32()),
                                          "sums": pa.array([t.tobytes() for t in totals.values()], pa.binary())})

    schema = "block int, sums binary"
    vectors = np.zeros((BUCKETS // _BLOCK, _BLOCK * DIMENSIONS))
    for row in in_batches(in_batches(docs.select("text"), count, schema).repartition("block"), add, schema).collect():
        vectors[row["block"]] = np.frombuffer(row["sums"])
    vectors = vectors.reshape(BUCKETS, DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return vectors.astype(np.float32)


def _pooled(texts: pa.Array, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of each text, and its number of words."""
    sums, n = np.zeros((len(texts), 2 * DIMENSIONS)), np.zeros(len(texts), dtype=np.int64)
    for buckets, owners in _batch_words(texts):
        if not len(buckets):
            continue
        firsts = np.flatnonzero(np.diff(owners, prepend=-1))
        values = vectors[buckets]
        steps = np.abs(np.diff(values, axis=0, prepend=values[:1]))
        steps[firsts] = 0
        there = owners[firsts]
        sums[there, :DIMENSIONS] += np.add.reduceat(values, firsts)
        sums[there, DIMENSIONS:] += np.add.reduceat(steps, firsts)
        n[there] += np.diff(firsts, append=len(owners))
    return np.c_[sums / np.maximum(n, 1)[:, None], np.log1p(n)], n


def _samples(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of about ``size`` labelled documents, chosen by the hash of their id."""
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, size / max(known.count(), 1))
    chosen = known.where(F.xxhash64("doc_id") <= int(share * (2 ** 64 - 1)) - 2 ** 63) if share < 1 else known

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, _ = _pooled(batch["text"], vectors)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].cast(pa.int64()), "quality": batch["quality"].cast(pa.int32()),
                                              "features": pa.array([f.astype("<f4").tobytes() for f in found], pa.binary())})

    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")  # bounded by ``size``
    rows = sorted(map(tuple, in_batches(texts, features, "doc_id long, quality int, features binary").collect()))
    return (np.array([np.frombuffer(f, "<f4") for _, _, f in rows]).reshape(len(rows), 2 * DIMENSIONS + 1),
            np.array([q > 0 for _, q, _ in rows], dtype=np.float64))


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.c_[x, np.ones(len(x))]


def train(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, size: int = SAMPLE, seed: int = 1) -> Model:
    """Fit the network to the documents in ``labels`` (doc_id, quality 0 or 1).

    Rows without id or label teach nothing.  Without any labelled text every score is 0.5.
    """
    features, good = _samples(docs, labels, vectors, size)
    rng = np.random.default_rng(seed)
    mean, scale = (features.mean(axis=0), features.std(axis=0) + 1e-6) if len(good) else (np.zeros(features.shape[1]), np.ones(features.shape[1]))
    layers = [rng.normal(0, 0.1, (features.shape[1] + 1, HIDDEN)), np.zeros((HIDDEN + 1, 1))]
    order = rng.permutation(len(good))
    aside, taught = order[:len(order) // 5], order[len(order) // 5:]
    x = _with_one((features - mean) / scale)
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    step = 0
    for _ in range(EPOCHS):
        rng.shuffle(taught)
        for at in range(0, len(taught), BATCH):
            some = taught[at:at + BATCH]
            hidden = np.tanh(x[some] @ layers[0])
            error = (_chance(_with_one(hidden) @ layers[1]) - good[some, None]) / len(some)
            back = error @ layers[1][:-1].T * (1 - hidden ** 2)
            step += 1
            for k, slope in enumerate((x[some].T @ back, _with_one(hidden).T @ error)):
                slope += 1e-4 * layers[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                layers[k] -= RATE * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    if len(aside):
        raw = (_with_one(np.tanh(x[aside] @ layers[0])) @ layers[1])[:, 0]
        loss = [-np.log(np.where(good[aside] > 0, _chance(raw / t), _chance(-raw / t)) + 1e-12).mean() for t in np.geomspace(0.2, 20, 60)]
        layers[1] /= np.geomspace(0.2, 20, 60)[int(np.argmin(loss))]
    return Model(vectors, mean, scale, *layers)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """Quality of whole texts: doc_id, score (0 to 1, higher is better) and predicted (1 from a score of 0.5).

    A null text or one without any word has score 0.  Only doc_id and text are read; each row gives one row.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, n = _pooled(batch["text"], model.vectors)
            hidden = np.tanh(_with_one((features - model.mean) / model.scale) @ model.inner)
            found = np.where(n > 0, _chance(_with_one(hidden) @ model.outer)[:, 0], 0.0)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": found, "predicted": (found >= 0.5).astype(np.int32)})

    return in_batches(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double, predicted int")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, having learned from the labels of two thirds of them."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    found = scored(docs, train(docs, labels.where(~held_out()), word_vectors(docs)))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
