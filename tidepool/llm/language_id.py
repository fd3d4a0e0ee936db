"""Language identification from subwords.

A text is the average of its subwords' embeddings, which a linear softmax layer turns into
a probability for each language.  Subwords are runs of three and four bytes of a word and
its edges, hashed to a fixed number of embeddings.  The model is trained by stochastic
gradient descent on a bounded sample of labelled texts.  On texts kept aside from training,
a temperature makes its probabilities honest, and a score is found below which a prediction
had better be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import documents, in_batches
from tidepool.llm.words import LOWER, text_slices

#: Labelled texts of each language that training may see, about.
SAMPLE_PER_LANGUAGE = 1000
BUCKETS = 1 << 15
DIMENSIONS = 16
EPOCHS = 5
RATE = 2.0
#: Share of right answers wanted among accepted predictions.
PRECISION = 0.99
UNDETERMINED = "und"

#: Bytes of a word: letters of a-z, and all of other letters' UTF-8 bytes; anything else is an edge.
_LETTERS = np.where((np.arange(256) >= 128) | (LOWER >= ord("a")) & (LOWER <= ord("z")), LOWER, 0).astype(np.uint32)


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # each subword's part in each language's score: its embedding times the linear layer
    bias: np.ndarray
    threshold: float    # predictions with lower scores are rejected


def _subwords(data: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket of the run that starts at each byte, for runs of three and four; 0 where a run spans an edge."""
    letters = np.r_[_LETTERS[data], np.zeros(4, dtype=np.uint32)]
    n = len(data)
    for width in (3, 4):
        key = np.full(n, width, dtype=np.uint32)
        for k in range(width):
            key = key * np.uint32(0x01000193) + letters[k:k + n]
        key ^= key >> np.uint32(15)
        key *= np.uint32(0x846CA68B)
        key = (key >> np.uint32(17)) % np.uint32(BUCKETS - 1) + np.uint32(1)
        for k in range(1, width - 1):
            key[letters[k:k + n] == 0] = 0
        yield key


def hash_bound(share: float) -> int:
    """The greatest of the ``share`` smallest 64-bit hashes."""
    return int(min(1.0, share) * (2 ** 64 - 1)) - 2 ** 63 if share < 1 else 2 ** 63 - 1


def _labelled(docs: DataFrame, per_language: int) -> DataFrame:
    """A sample of labelled texts by the hash of their id: about ``per_language`` of each language."""
    known = docs.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return known
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, hash_bound(per_language / n))))
    return known.filter(F.xxhash64("doc_id") <= share[F.col("lang")])


def _features(sample: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, buckets and their shares for each sampled text; no text has more than ``BUCKETS``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, data, bounds in text_slices(batch["text"]):
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    times = np.bincount(np.concatenate(list(_subwords(data[a:b]))), minlength=BUCKETS)
                    times[0] = 0
                    there = np.flatnonzero(times)
                    if len(there):
                        rows.append({"lang": batch["lang"][first + k].as_py(), "buckets": there.astype("<u2").tobytes(),
                                     "shares": (times[there] / times.sum()).astype("<f4").tobytes()})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    found = in_batches(sample.select("text", "lang"), count, "lang string, buckets binary, shares binary").collect()
    ordered = sorted((r["lang"], bytes(r["buckets"]), bytes(r["shares"])) for r in found)
    return [(lang, np.frombuffer(buckets, "<u2"), np.frombuffer(shares, "<f4")) for lang, buckets, shares in ordered]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, seed: int = 1) -> Model:
    """Fit a model to the labelled documents; rows without text or language teach nothing.

    Without any labelled text the model knows no language.
    """
    texts = _features(_labelled(docs, per_language))
    languages = sorted({lang for lang, _, _ in texts})
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), dtype=np.float32), np.zeros(0), 0.0)
    rng = np.random.default_rng(seed)
    rng.shuffle(texts)
    aside, taught = texts[:len(texts) // 5], texts[len(texts) // 5:]
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32), np.zeros(len(languages), dtype=np.float32)
    steps, step = EPOCHS * len(taught), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(taught)):
            lang, buckets, shares = taught[k]
            rate = RATE * (1 - step / steps)
            step += 1
            hidden = shares @ embeddings[buckets]
            error = _softmax(hidden @ layer + bias)
            error[languages.index(lang)] -= 1
            back = layer @ error
            layer -= rate * np.outer(hidden, error)
            bias -= rate * 0.1 * error
            embeddings[buckets] -= rate * len(buckets) ** 0.5 * np.outer(shares, back)
    scores = embeddings @ layer
    scores[0] = 0
    return _calibrated(Model(languages, scores, bias, 0.0), aside or taught)


def _calibrated(model: Model, aside: list[tuple[str, np.ndarray, np.ndarray]]) -> Model:
    raw = np.array([shares @ model.scores[buckets] for _, buckets, shares in aside]) + model.bias
    right = np.array([model.languages.index(lang) for lang, _, _ in aside])
    sharpness = min(np.geomspace(0.05, 20, 60), key=lambda s: -np.log(_softmax(raw * s)[np.arange(len(right)), right] + 1e-12).mean())
    best = _softmax(raw * sharpness)
    order = np.argsort(-best.max(axis=1))
    correct = np.cumsum(best.argmax(axis=1)[order] == right[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(correct >= PRECISION)
    threshold = float(best.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return Model(model.languages, (model.scores * sharpness).astype(np.float32), model.bias * sharpness, threshold)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Language of whole texts: doc_id, lang_pred, score and accepted.

    A text without any letter, or null, is ``und`` with score 0, and not accepted; so is
    every text if the model knows no language.  Only doc_id and text are read.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch["text"]):
                n = len(bounds) - 1
                raw, grams = np.zeros((n, len(model.languages))), np.zeros(n)
                if model.languages:
                    apart = np.insert(data, bounds[1:], ord(" "))  # an edge after each text, as in training
                    starts, edges = bounds[:-1] + np.arange(n), bounds[1:] + np.arange(n)
                    for buckets in _subwords(apart):
                        buckets[edges] = 0
                        grams += np.add.reduceat(buckets > 0, starts, dtype=np.int64)
                        for k in range(len(model.languages)):
                            raw[:, k] += np.add.reduceat(model.scores[:, k][buckets], starts, dtype=np.float64)
                lettered = np.array([any(map(str.isalpha, data[a:b].tobytes().decode())) for a, b in zip(bounds[:-1], bounds[1:])], dtype=bool)
                if model.languages:
                    chance = _softmax(raw / np.maximum(grams, 1)[:, None] + model.bias)
                    best, score = chance.argmax(axis=1), np.where(lettered, chance.max(axis=1), 0.0)
                    names = np.where(lettered, np.array(model.languages, dtype=object)[best], UNDETERMINED)
                else:
                    score, names = np.zeros(n), np.full(n, UNDETERMINED, dtype=object)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, n), "lang_pred": pa.array(names.tolist(), pa.string()),
                    "score": pa.array(score), "accepted": pa.array((score > 0) & (score >= model.threshold))})

    return in_batches(docs.select(F.col("doc_id").cast("long"), "text"), label, "doc_id long, lang_pred string, score double, accepted boolean")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is in the third that no model learns from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, having learned from two thirds of them."""
    docs = documents(spark, folder)
    found = predict(docs, train(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
