"""Quality rules that compare a text's histograms with those of its language.

Ordinary prose uses letters, capitals, digits and punctuation, and common words, in
shares that are much the same for all texts of a language.  The corpus itself gives these
references.  A text whose histograms lie far from every language's, by Jensen-Shannon
distance, is rejected, and so is one with hardly any common words of any language; texts
too short for a steady histogram are spared these comparisons.
Plain counts of repeated words and of length come first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import documents, in_batches
from tidepool.llm.words import SPACE, Words, hashed_words, mix, windows

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: A word is common from this share of its language's words.
COMMON_SHARE = 1 / 500
#: Largest distances of accepted texts, and the characters or words a text needs to be compared.
MAX_CHARACTER_DISTANCE, MIN_CHARACTERS = 0.3, 200
MAX_WORD_DISTANCE, MIN_COMPARED_WORDS = 0.45, 50
#: A text needs this part of the common words that a language's texts have on average.
MIN_COMMON_PART = 0.25
#: Languages whose common words are less of their texts, such as those without spaces, are not asked for them.
MIN_COMMON_WORDS = 0.2

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Classes of bytes: lower-case and other letters, capitals, digits, space, punctuation, symbols.
_CLASSES = np.full(256, 5, dtype=np.uint8)
_CLASSES[list(b".,;:!?'\"()-")] = 4
_CLASSES[SPACE] = 3
_CLASSES[ord("0"):ord("9") + 1] = 2
_CLASSES[ord("A"):ord("Z") + 1] = 1
_CLASSES[ord("a"):ord("z") + 1] = 0
_CLASSES[128:] = 0
N_CLASSES = 6
#: Words of a language that a task holds, about, before it looks for the common ones among them.
_HELD_WORDS = 500_000


class References(NamedTuple):
    """One row a language: shares of the character classes, and of common words (by hash, ascending)."""

    characters: np.ndarray
    words: np.ndarray
    vocabulary: np.ndarray
    languages: list[str]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Bytes and word hashes of each language's texts, slice by slice."""
    for batch in batches:
        names = np.array(batch["lang"].to_pylist(), dtype=object)
        for part in hashed_words(batch["text"]):
            own = names[part.first:part.first + len(part.bounds) - 1]
            for name in dict.fromkeys(own):
                mine = own == name
                yield name, part.data[np.repeat(mine, np.diff(part.bounds))], part.hashes[np.repeat(mine, np.diff(part.word_bounds))]


def _rows(name: str, kind: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"lang": pa.array([name]).take(pa.array(np.zeros(len(keys), dtype=np.int64))),
                                       "kind": np.full(len(keys), kind), "key": keys.view(np.int64), "n": n})


def language_references(docs: DataFrame) -> References:
    """Histograms of each language over all its documents; texts without a language give none.

    Every word of every text counts, so the references do not depend on how rows are dealt.
    A word that is common in a language is common in some part of its texts.  So a first pass
    finds the words common in any part, at most ``1 / COMMON_SHARE`` each, and a second
    counts these over all texts.  No other word leaves its task.
    """
    def common_somewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(N_CLASSES, dtype=np.int64))
        words: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

        def found(name: str) -> Iterator[pa.RecordBatch]:
            parts = words.pop(name)
            keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            n = np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)
            common = n / max(1, n.sum()) >= COMMON_SHARE
            yield _rows(name, 1, keys[common], n[common])
            yield _rows(name, 2, np.zeros(1, dtype=np.int64), n.sum(keepdims=True))

        for name, data, hashes in _by_language(batches):
            classes[name] += np.bincount(_CLASSES[data], minlength=N_CLASSES)
            words[name].append(np.unique(hashes, return_counts=True))
            if sum(len(k) for k, _ in words[name]) > _HELD_WORDS:
                yield from found(name)
        for name in list(words):
            yield from found(name)
        for name, n in classes.items():
            yield _rows(name, 0, np.arange(N_CLASSES), n)

    schema = "lang string, kind long, key long, n long"
    named = docs.select("text", F.col("lang").cast("string")).where("lang is not null")
    summed = in_batches(named, common_somewhere, schema).groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")).collect()
    totals = {r["lang"]: r["n"] for r in summed if r["kind"] == 2}
    somewhere: dict[str, list[int]] = defaultdict(list)
    for r in summed:
        if r["kind"] == 1:
            somewhere[r["lang"]].append(r["key"])
    sought = {name: np.sort(np.array(keys, dtype=np.int64).view(np.uint64)) for name, keys in somewhere.items()}

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {name: np.zeros(len(keys), dtype=np.int64) for name, keys in sought.items()}
        for name, _, hashes in _by_language(batches):
            if name in sought:
                place = np.minimum(np.searchsorted(sought[name], hashes), len(sought[name]) - 1)
                counts[name] += np.bincount(place[sought[name][place] == hashes], minlength=len(sought[name]))
        for name, n in counts.items():
            yield _rows(name, 1, sought[name], n)

    counted = in_batches(named, occurrences, schema).groupBy("lang", "key").agg(F.sum("n").alias("n")).collect() if sought else []
    common = [(r["lang"], np.int64(r["key"]).view(np.uint64), share) for r in counted if (share := r["n"] / totals[r["lang"]]) >= COMMON_SHARE]
    languages = sorted({name for name, _, _ in common})
    vocabulary = np.unique(np.array([key for _, key, _ in common], dtype=np.uint64))
    characters, words = np.zeros((len(languages), N_CLASSES)), np.zeros((len(languages), len(vocabulary) + 1))
    for name, key, share in common:
        words[languages.index(name), np.searchsorted(vocabulary, key)] = share
    for r in summed:
        if r["kind"] == 0 and r["lang"] in languages:
            characters[languages.index(r["lang"]), r["key"]] = r["n"]
    words[:, -1] = 1 - words.sum(axis=1)
    return References(characters / np.maximum(1, characters.sum(axis=1, keepdims=True)), words, vocabulary, languages)


def distance(counts: np.ndarray, references: np.ndarray) -> float:
    """Smallest Jensen-Shannon distance (0 to 1) of a histogram to any reference; 0 if there is none."""
    if not len(references):
        return 0.0
    there = np.flatnonzero(counts)
    p, q = counts[there] / counts.sum(), references[:, there]
    m = (p + q) / 2
    apart = p * np.log2(p / m) + np.where(q > 0, q * np.log2(np.where(q > 0, q, 1) / m), 0)
    return float(np.sqrt(np.clip((apart.sum(axis=1) + 1 - q.sum(axis=1)) / 2, 0, 1)).min())


def _has_common_words(counts: np.ndarray, references: References, language: str) -> bool:
    """Whether a text has enough common words of any language that is known by them.

    ``counts`` has the text's words by place in the vocabulary, others last.  A text is
    spared if its own ``language`` is not known by them, but not for having none.
    """
    usual = 1 - references.words[:, -1]
    known = usual >= MIN_COMMON_WORDS
    if not known.any() or language and not any(name == language and k for name, k in zip(references.languages, known)):
        return True
    shares = (references.words[known, :-1] > 0) @ counts[:-1] / counts.sum()
    return bool((shares >= MIN_COMMON_PART * usual[known]).any())


def _repeated_words(part: Words) -> np.ndarray:
    """For each text, its words in a run of eight words that the text has more than once."""
    counts = np.diff(part.word_bounds)
    texts = np.repeat(np.arange(len(counts)), counts)
    runs = windows(part.hashes, REPEAT_WINDOW)
    inside = texts[:len(runs)] == texts[len(texts) - len(runs):]
    keys = mix(runs + texts[:len(runs)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys[inside])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(part.hashes) + 1, dtype=np.int64)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        starts = np.flatnonzero(inside & (twice[place] == keys))
        covered[starts] += 1
        np.subtract.at(covered, starts + REPEAT_WINDOW, 1)
    return np.diff(np.r_[0, np.cumsum(np.cumsum(covered[:-1]) > 0)][part.word_bounds])


def measures(texts: pa.Array, references: References, languages: pa.Array) -> dict[str, np.ndarray]:
    """All measures of a batch of texts, and the verdict ``kept``; a null counts as empty."""
    names = [n or "" for n in languages.cast(pa.string()).to_pylist()]
    columns = defaultdict(list)
    for part in hashed_words(texts):
        n_words = np.diff(part.word_bounds)
        before = np.zeros((2, len(part.data) + 1), dtype=np.int64)
        np.cumsum(~SPACE[part.data] & (part.data & 0xC0 != 0x80), out=before[0, 1:])
        np.cumsum(_SYMBOLS[part.data], out=before[1, 1:])
        word_chars, n_symbols = np.diff(before[:, part.bounds], axis=1)
        n_repeat_words = _repeated_words(part)
        failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)
        common = len(references.vocabulary)
        if common:
            place = np.minimum(np.searchsorted(references.vocabulary, part.hashes), common - 1)
            place[references.vocabulary[place] != part.hashes] = common
        else:
            place = np.zeros(len(part.hashes), dtype=np.int64)
        n_dup_lines, by_character, by_word = (np.zeros(len(n_words), dtype=t) for t in (np.int64, float, float))
        common_enough = np.ones(len(n_words), dtype=bool)
        classes = _CLASSES[part.data]
        for k, (a, b) in enumerate(zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist())):
            lines = [x for x in part.data[a:b].tobytes().split(b"\n") if x and not x.isspace()]
            n_dup_lines[k] = len(lines) - len(set(lines))
            if b - a >= MIN_CHARACTERS:
                by_character[k] = distance(np.bincount(classes[a:b], minlength=N_CLASSES), references.characters)
            if n_words[k] >= MIN_COMPARED_WORDS:
                own = place[part.word_bounds[k]:part.word_bounds[k + 1]]
                counts = np.bincount(own, minlength=common + 1)
                by_word[k] = distance(counts, references.words)
                common_enough[k] = _has_common_words(counts, references, names[part.first + k])
        kept = ~failed & (by_character <= MAX_CHARACTER_DISTANCE) & (by_word <= MAX_WORD_DISTANCE) & common_enough
        for name, values in {"n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols, "n_dup_lines": n_dup_lines,
                             "n_repeat_words": n_repeat_words, "base_failed": failed, "kept": kept,
                             "character_distance": by_character, "word_distance": by_word}.items():
            columns[name].append(values)
    return {name: np.concatenate(values) for name, values in columns.items()}


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with all their columns."""
    references = language_references(docs)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(measures(batch["text"], references, batch["lang"])["kept"]))

    return in_batches(docs, passing, docs.schema)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and say whether it is kept."""
    docs = documents(spark, folder)
    references = language_references(docs)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **measures(batch["text"], references, batch["lang"])})

    return in_batches(docs.select("doc_id", "text", "lang"), judge,
                      "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                      "base_failed boolean, kept boolean, character_distance double, word_distance double")
