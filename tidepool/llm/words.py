"""Whole batches of texts as word hashes, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  Texts are taken in slices of a quarter megabyte, so memory does
not grow with the batch; a longer text is a slice of its own, and its words are hashed part by part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    first: int            # index of the slice's first text in its batch
    data: np.ndarray      # UTF-8 bytes of the slice's texts
    bounds: np.ndarray    # where each text starts in data, and the end
    starts: np.ndarray    # where each word starts in data
    ends: np.ndarray      # where each word ends in data
    hashes: np.ndarray    # 64-bit hash of each word
    word_bounds: np.ndarray  # where each text's words start in hashes, and the end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First index, bytes and bounds of slices of the texts; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, raw[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def _parts(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about a slice's size that end at white space; texts of a usual slice are one range."""
    at = 0
    while len(bounds) == 2 and len(data) - at > 2 * SLICE_BYTES:
        to = at + SLICE_BYTES
        while to < len(data) and not (space := SPACE[data[to:to + SLICE_BYTES]]).any():
            to += SLICE_BYTES
        if to >= len(data):
            break
        to += int(space.argmax())
        yield at, to
        at = to
    yield at, len(data)


def _hashed(data: np.ndarray, edges: np.ndarray, powers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word; no word goes on over one of the ``edges``."""
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(last) + 1
    if not len(starts):
        return starts, ends, np.zeros(0, dtype=np.uint64)
    place = np.arange(len(data), dtype=np.int64)
    place -= np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    place[~inside] = 0
    if (longest := int(place.max()) + 1) > len(powers):
        powers = _powers(longest)
    worth = powers[place]
    worth *= (data.astype(np.uint64) + np.uint64(1)) * inside
    return starts, ends, mix(np.add.reduceat(worth, starts))


def hashed_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Word hashes of all texts, slice by slice; with ``lower``, A-Z count as a-z."""
    powers = _powers(256)
    for first, data, bounds in text_slices(texts):
        if lower:
            data = LOWER[data]
        edges = bounds[:-1][bounds[:-1] < len(data)]
        found = []
        for at, to in _parts(data, bounds):
            starts, ends, hashes = _hashed(data[at:to], edges if at == 0 else edges[:0], powers)
            found.append((starts + at, ends + at, hashes))
        starts, ends, hashes = found[0] if len(found) == 1 else map(np.concatenate, zip(*found))
        yield Words(first, data, bounds, starts, ends, hashes, np.searchsorted(starts, bounds))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, by the index of its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out *= np.uint64(_BASE)
        out += hashes[k:k + n]
    return mix(out)
