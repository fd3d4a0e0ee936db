"""Words that are one edit apart, and the usual form of each.

The sorted vocabulary is scanned with the rows of the edit matrix.  A row belongs to a
shared start of words, so it is worked out once for all words that have this start, and only its
three cells around the diagonal matter.  Once all three exceed one edit, the whole range of
words with that start is skipped.

Two words one edit apart share their first half or their last half.  So the scan
runs twice, over words and over reversed words, and looks only at words that share the half.
The vocabulary is cut into ranges of bounded size, whatever words have in common; a word is also
compared with other ranges where its half goes on.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import in_batches, stored

WORDS_PER_RANGE = 20_000
_WORD = re.compile("[A-Za-zÀ-ÿ]+")
_NO_WORD = re.compile("[^A-Za-zÀ-ÿ]")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
_PIECE = 1 << 20
_COUNTED = 200_000
_QUERIES = 10_000


def _pieces(text: str) -> Iterator[str]:
    """A text in pieces of about a million characters that cut no word."""
    at = 0
    while at < len(text):
        after = _NO_WORD.search(text, at + _PIECE)
        to = after.start() if after else len(text)
        yield text[at:to]
        at = to


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each ``word`` in whole texts: runs of Latin letters, with A-Z as a-z."""
    def batch_of(counts: Counter[str]) -> pa.RecordBatch:
        words = Counter()
        for word, n in counts.items():
            words[word.translate(_LOWER)] += n
        return pa.RecordBatch.from_pydict({"word": pa.array(words.keys(), pa.string()), "n": pa.array(words.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for piece in _pieces(text.as_py() or ""):
                    counts.update(_WORD.findall(piece))
                    if len(counts) > _COUNTED:
                        yield batch_of(counts)
                        counts = Counter()
        yield batch_of(counts)

    return in_batches(docs.select("text"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.array(words, dtype=f"U{max(length, 1)}").view(np.uint32).reshape(len(words), -1)


def _one_edit(queries: list[str], words: list[str], half: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in ``queries`` and ``words`` with one edit, and equal in the first ``half``.

    Words are distinct and sorted.  All words have one length, as have all queries; words are as long, or longer by one.
    """
    width, length = len(queries[0]), len(words[0])
    letters = _codes(words, length)
    differs = letters[1:] != letters[:-1]
    shared = np.r_[-1, differs.argmax(axis=1)]  # with the word before
    begins = [np.flatnonzero(shared < depth) for depth in range(length + 1)]  # first word of each start of that length
    asked = np.pad(_codes(queries, width), ((0, 0), (0, 2)))
    starts = np.array([words[k][:half] for k in begins[half]])
    place = np.searchsorted(starts, np.array([q[:half] for q in queries]))
    there = np.flatnonzero(np.append(starts, "")[place] == np.array([q[:half] for q in queries]))
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    for some in np.array_split(there, math.ceil(len(there) / _QUERIES) or 1):
        query, node = some, place[some]
        before, same, after = (np.full(len(some), edits, dtype=np.int8) for edits in (1 if half else 2, 0, 1))
        for depth in range(half, length):
            first = np.searchsorted(begins[depth + 1], np.append(begins[depth], len(words)))
            n = first[node + 1] - first[node]
            from_ = np.repeat(np.arange(len(node)), n)
            node = first[node][from_] + np.arange(len(from_)) - np.repeat(np.cumsum(n) - n, n)
            query, before, same, after = query[from_], before[from_], same[from_], after[from_]
            letter = letters[begins[depth + 1][node], depth]
            next_before = np.minimum(before + (letter != asked[query, depth - 1]), same + 1)
            next_same = np.minimum(np.minimum(same + (letter != asked[query, depth]), after + 1), next_before + 1)
            next_after = np.minimum(after + (letter != asked[query, depth + 1]), next_same + 1)
            near = np.flatnonzero(np.minimum(np.minimum(next_before, next_same), next_after) <= 1)
            query, node = query[near], node[near]
            before, same, after = next_before[near], next_same[near], next_after[near]
        hit = (same if length == width else before) == 1
        found.append((query[hit], node[hit]))
    return np.concatenate([q for q, _ in found]), np.concatenate([w for _, w in found])


def _half(length: int, reverse: bool) -> int:
    return length - length // 2 if reverse else length // 2


def _near_in_range(keys: list[str], counts: list[int], own: list[bool], reverse: bool) -> pa.RecordBatch:
    """For each word its number of near words in a range, and the best of them."""
    words = np.array([k[::-1] for k in keys] if reverse else keys, dtype=object)
    by_length: dict[int, list[int]] = {}
    for k, key in enumerate(keys):
        by_length.setdefault(len(key), []).append(k)
    targets, nears = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for length, asking in by_length.items():
        for longer in (0, 1):
            here = np.array([k for k in by_length.get(length + longer, []) if own[k]], dtype=np.int64)
            if not len(here):
                continue
            query, near = _one_edit([keys[k] for k in asking], [keys[k] for k in here], _half(length, reverse))
            query, near = np.array(asking)[query], here[near]
            if reverse:  # pairs that share the first half too are found among unreversed words
                apart = [a[:length // 2] != b[:length // 2] for a, b in zip(words[query], words[near])]
                query, near = query[apart], near[apart]
            targets += [query, near] if longer else [query]
            nears += [near, query] if longer else [near]
    target, near, n = np.concatenate(targets), np.concatenate(nears), np.array(counts, dtype=np.int64)
    rank = np.empty(len(words), dtype=np.int64)
    rank[np.argsort(words, kind="stable")] = np.arange(len(words))
    order = np.lexsort((rank[near], -n[near], target))
    target, near = target[order], near[order]
    first = np.flatnonzero(np.diff(target, prepend=-1))
    return pa.RecordBatch.from_pydict({
        "word": pa.array(words[target[first]], pa.string()), "n_near": np.diff(first, append=len(target)),
        "near": pa.array(words[near[first]], pa.string()), "near_n": n[near[first]]})


def _ranges_to_search(key: str, half: int, firsts: list[str], lasts: list[str], starts: list[str]) -> Iterator[int]:
    """Ranges that may hold words one edit from ``key`` that share its first ``half``."""
    low, high = bisect_left(lasts, key[:half]), bisect_right(firsts, key[:half] + chr(0x10FFFF))
    for k in range(low, high):
        start = starts[k]
        if high > low + 1 and not key.startswith(start):
            same = len(commonprefix((key, start)))
            rest, n = start[same + 1:], len(start)
            if not (rest.startswith(key[same + 1:n]) or start[same:].startswith(key[same + 1:n + 1]) or rest.startswith(key[same:n - 1])):
                continue  # all words of the range start with something more than one edit away
        yield k


def _near_words(vocabulary: DataFrame, n_ranges: int, reverse: bool) -> DataFrame:
    """word, n_near, near, near_n for near words that share the first half; with ``reverse`` only the last half."""
    key = F.reverse("word") if reverse else F.col("word")
    ranges = stored(vocabulary.select(key.alias("key"), "n").repartitionByRange(n_ranges, "key").withColumn("range", F.spark_partition_id()),
                    "word-ranges")
    edges = sorted(ranges.groupBy("range").agg(F.min("key"), F.max("key")).collect())
    numbers, firsts, lasts = ([e[k] for e in edges] for k in range(3))
    starts = [commonprefix(edge) for edge in zip(firsts, lasts)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(numbers[k], key, n, numbers[k] == own) for key, n, own in zip(*(batch[c].to_pylist() for c in ("key", "n", "range")))
                    for k in _ranges_to_search(key, _half(len(key), reverse), firsts, lasts, starts)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.string(), pa.int64(), pa.bool_()))],
                                                 ["range", "key", "n", "own"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("range", "key", "n", "own"))))
        for _, group in groupby(rows, itemgetter(0)):
            _, keys, counts, own = zip(*group)
            yield _near_in_range(list(keys), list(counts), list(own), reverse)

    dealt = in_batches(ranges, deal, "range int, key string, n long, own boolean")
    return in_batches(dealt.repartition(n_ranges, "range").sortWithinPartitions("range", "key"), scan,
                      "word string, n_near long, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one.  Each pass doubles the steps taken, and counts at least double with each step."""
    at = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = at.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = stored(at.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                              F.col("further").isNotNull().alias("moved")), "word-roots")
        at = step.drop("moved")
        if step.where("moved").isEmpty():
            return at


def spelling_variants(words: DataFrame, min_ratio: int = 2) -> DataFrame:
    """The usual form of each word: word, form, root, n, n_near, form_n.

    ``words`` has distinct, non-empty ``word`` and their counts ``n``.  Near words differ by one
    inserted, deleted or replaced code point; ``n_near`` counts them.  ``form`` is the most
    frequent near word, the first in code-point order among equals, if it is at least ``min_ratio`` times as frequent as the
    word, else null.  ``root`` is where the forms end: the word itself if it has none.
    """
    vocabulary = stored(words.select("word", "n"), "vocabulary")
    n_ranges = math.ceil(vocabulary.count() / WORDS_PER_RANGE) or 1
    near = _near_words(vocabulary, n_ranges, False).unionByName(_near_words(vocabulary, n_ranges, True))
    nothing = vocabulary.select("word", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("near"), "n")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    found = (near.unionByName(nothing, allowMissingColumns=True).groupBy("word")
             .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")))
    usual = -F.col("best.less") >= min_ratio * F.col("n")
    forms = stored(found.select("word", "n", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                                F.when(usual, -F.col("best.less")).alias("form_n")), "word-forms")
    return (forms.join(_roots(forms.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
